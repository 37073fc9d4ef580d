"""Every pipeline stage on made-up documents, null, empty and repeated ones included."""

import random

import pytest

import corpus_pipeline
from helpwise.llm import toxicity

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_text(rng, words=40):
    return " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, path = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    texts = [made_text(rng) + (" grumblish grumblish" if i % 4 == 0 else "") for i in range(400)]
    texts[101], texts[102], texts[103] = texts[105], None, ""
    texts[106] = texts[107] + " more"
    texts[109] += " write to someone@example.com or 10.0.0.1"
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[110], (None, texts[111] + " x y z", "en", None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 == 0), 1) for i in range(0, 400, 2)] + [(None, 1, 1), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def test_toxic_documents_go(spark, tables, documents):
    kept = STAGES["toxicity"](spark, documents, tables)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == documents.columns
    clean = [r.doc_id for r in documents.collect() if r.doc_id is None or r.doc_id % 4]
    assert len([i for i in ids if i is not None and i % 4 == 0]) <= 5
    assert len(ids) >= 0.97 * len(clean) and {102, 103} <= set(ids)


def test_one_of_each_group_of_copies_stays(spark, tables, documents):
    kept = STAGES["near copies"](spark, documents, tables)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == documents.columns
    assert len({101, 105} & set(ids)) == len({106, 107} & set(ids)) == 1 and ids.count(110) == 1
    assert {1, 2, 3, 200} <= set(ids)


def test_personal_data_is_masked(spark, tables, documents):
    masked = STAGES["personal data"](spark, documents, tables)
    rows = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == documents.columns and masked.count() == documents.count()
    assert "example.com" not in rows[109].text and "10.0.0.1" not in rows[109].text and rows[109].n_chars == len(rows[109].text)
    assert rows[1].text == documents.where("doc_id = 1").first().text and rows[102].text in (None, "")


def test_sources_meet_their_weights(spark, tables, documents):
    mixed = STAGES["source mix"](spark, documents, tables)
    assert mixed.columns == documents.columns
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert count["s0"] > 1.8 * count["s1"]
    assert set(mixed.collect()) <= set(documents.collect())


def test_all_texts_are_packed(spark, tables, documents):
    pieces = STAGES["packing"](spark, documents, tables).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
    whole = pieces.drop_duplicates(["doc_id", "start"]).groupby("doc_id").length.sum()
    assert (whole == pieces.groupby("doc_id").doc_tokens.first()).all() and whole[103] == 1


def test_stages_follow_each_other(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert len({101, 105} & ids) <= 1 and len([i for i in ids if i is not None and i % 4 == 0]) <= 5


def test_thresholds_use_every_label(spark):
    """A language of 60 rows, too rare for a small fitting sample, still gets its own cut."""
    rows = [(i, "en", 0.9 if i % 2 else 0.1, i % 2) for i in range(2000)] + [(i, "xx", 0.3 if i % 2 else 0.05, i % 2) for i in range(2000, 2060)]
    rows += [(3000, None, 0.5, 1), (None, "en", 0.5, 1), (3001, "yy", 0.9, 1)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, score double, toxic int")
    cuts = toxicity.calibrate_languages(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert set(cuts) == {"en", "xx"} and 0.06 < cuts["xx"] < 0.3 and 0.11 < cuts["en"] < 0.9
