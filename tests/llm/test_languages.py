"""Language identification on made-up languages with their own syllables."""

import random

import numpy as np

from helpwise.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ré"], "bb": ["sch", "ung", "er", "ß", "ein"], "cc": ["вo", "да", "ро", "ни", "ст"]}


def made_text(language, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def some_texts(seed, each=40):
    rng = random.Random(seed)
    return [(made_text(lang, rng.randint(3, 60), rng), lang) for lang in SYLLABLES for _ in range(each)]


def learnt(spark):
    rows = [*some_texts(1), (None, "aa"), ("", "bb"), ("KALO 12", "aa"), ("kalo", None)]
    return languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_of_new_texts(spark):
    rng = random.Random(3)
    new = some_texts(2) + [(made_text("aa", 70, rng) + " " + made_text("cc", 30, rng), "mixed"), (None, "und"), ("", "und"), ("12 +3\n!", "und")]
    docs = spark.createDataFrame(new, "text string, language string").withColumnRenamed("language", "lang")
    found = languages.identify_languages(docs, learnt(spark)).collect()
    assert [r.lang for r in found if r.lang not in ("mixed", r.language.main)] == []
    mixed = next(r.language for r in found if r.lang == "mixed")
    assert mixed.main == "aa" and set(mixed.shares) == {"aa", "cc"} and abs(mixed.shares["aa"] - 0.7) < 0.08
    assert all(0 <= r.language.score <= 1 for r in found)
    assert all(r.language.score == 0 and r.language.shares == {} for r in found if r.lang == "und")


def test_counts_cover_every_labelled_text(spark):
    model = learnt(spark)
    assert model.languages == ["aa", "bb", "cc"]
    assert np.allclose(np.exp(model.log_shares), [41 / 122, 41 / 122, 40 / 122])
    assert np.allclose(np.exp(model.log_grams.astype(float)).sum(0), 1, atol=1e-4)


def test_long_texts_count_in_whole(spark, monkeypatch):
    rng = random.Random(5)
    text = made_text("aa", 300, rng) + " " + made_text("bb", 900, rng) + " " + "ka" * 900
    whole = learnt(spark).mixtures([text])
    monkeypatch.setattr(languages, "BLOCK", 500)
    assert "".join(languages.segments(text)) == text
    cut = learnt(spark).mixtures([text])
    assert cut[0][0] == whole[0][0] == "bb"
    assert abs(cut[0][2]["bb"] - whole[0][2]["bb"]) < 0.01
    assert list(languages.blocks(["x" * 400, None, "y" * 90, "z" * 800, ""])) == [(0, 3), (3, 4), (4, 5)]


def test_nothing_learnt_nothing_known(spark):
    model = languages.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert model.mixtures(["kalo", None]) == [("und", 0.0, {})] * 2
