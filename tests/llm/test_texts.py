"""Corpus operators on small made-up texts, compared with the vocabulary's library or with plain versions."""

import hashlib
import re
import zlib

import numpy as np
import pytest

from helpwise.llm import chat, mixing, packing, pii, quality, text_links, tokens, toxicity
from helpwise.llm.vocabulary import default_vocabulary

# Made up for the tests: white space of all kinds, special strings, long runs, letters beyond ASCII.
ODD_TEXTS = ["", None, " ", "  a", "a  b", "a \n b\n", "x  y", "it's 12,5 % of <|endoftext|> <|endoftext|>x", "é漢字🙂 ok",
             "ab" * 3000, "a\tb \t c", "\x1c x\x1f", "!" * 700 + " end", "one two three four five"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_vocabulary())


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en", "s") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None), (3, "  a", "en", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_token_counts_match_the_library(odd_docs, library):
    for row in tokens.count_tokens(odd_docs, default_vocabulary()).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
        assert row.n_bytes == len((row.text or "").encode())


def test_packed_sequences_restore_every_document(odd_docs, library):
    pieces = packing.pack_sequences(odd_docs, default_vocabulary(), length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    stream = np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()
    expected = [library.encode(t or "", add_special_tokens=False).ids + [0] for t in [*ODD_TEXTS, "no id", "  a"]]
    assert len(stream) == sum(map(len, expected))
    assert all(r.length == 64 for r in packing.assemble_sequences(pieces, 64).selectExpr("length(ids) div 4 length", "padding").collect()
               if r.padding) and all(r.offset < 64 for r in rows)
    at, found = 0, []
    for r in rows:
        if r.start == 0:
            found.append(stream[at:at + r.doc_tokens])
        at += r.length
    assert sorted(found) == sorted(expected)
    assert packing.pack_sequences(odd_docs.limit(0), default_vocabulary()).count() == 0


def test_mix_meets_targets_and_limits(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "case when id % 3 = 0 then 'a' when id % 30 = 1 then null else 'b' end source",
                                        "id % 17 size", "'x' target")
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == 3000 and rows["copies"].between(0, 2).all()
    taken = (rows["size"] * rows["copies"]).groupby(rows["source"].fillna("-")).sum()
    by = rows.groupby(rows["source"].fillna("-")).first()
    assert np.allclose(taken, by["target"], rtol=0.03)
    assert abs(by["target"].sum() - 1.5 * by["source_size"].sum()) < 1e-6
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(rows.doc_id, rows.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\n~1"), (1, 1, "assistant", "<"), (2, 0, "assistant", None),
             (2, 1, "assistant", "~0<|x\\"), (None, 0, None, "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(rows).select("conv_id", "first_invalid_turn", chat.read_turns("formatted").alias("turns"),
                                                 chat.trained_text(chat.F.col("segments")).alias("loss")).collect()
    found = {r.conv_id: r for r in out}
    assert [tuple(t) for t in found[1].turns] == [(r, t) for c, _, r, t in turns if c == 1]
    assert found[1].loss == "<" and found[1].first_invalid_turn is None
    assert found[2].loss == "~0<|x\\" and found[2].first_invalid_turn == 0
    assert [tuple(t) for t in found[None].turns] == [("", "")]


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return pii.ordered(found)


def test_fixed_patterns_match_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(5000):  # made-up strings from the patterns' own characters
        text = "".join(rng.choice([*"a1@.+- (50", "1.2", "@a.b", "4111 1111 1111 1111"], 40))
        assert pii.pattern_spans(text) == plain_spans(text), text
    assert pii.pattern_spans("a" * 300_000 + " " + "1" * 300_000) == []


def test_tagger_finds_spans_and_masks_them(spark):
    rng = np.random.default_rng(1)  # made-up addresses
    texts = [f"word {'x' * int(rng.integers(9))} mail {''.join(rng.choice([*'abcdef'], 6))}@site{i % 7}.org now" for i in range(80)]
    tagger = pii.train_tagger(texts, [pii.pattern_spans(t) for t in texts])
    found = pii.tagged_spans(tagger, texts)
    assert sum(set(pii.pattern_spans(t)) <= set(f) for t, f in zip(texts, found, strict=True)) >= 70
    docs = spark.createDataFrame([(1, "to a@b.org!"), (2, None), (3, ""), (4, "no data")], "doc_id long, text string")
    masked = pii.find_personal_data(docs, tagger)
    assert {r.doc_id: r.masked for r in masked.collect()} == {1: "to [EMAIL]!", 2: None, 3: "", 4: "no data"}


def test_tagger_adds_what_the_patterns_lose(spark):
    """Made-up cards beside other digits and phone numbers without a plus sign, other ones than in training."""
    docs = spark.createDataFrame([("mail me@site.org or +44 20 7946 0958 now",), ("from 10.1.2.3",)], "text string")
    tagger = pii.fit_tagger(docs)
    texts, spans = pii.made_up_texts(800, seed=77)
    base = [pii.pattern_spans(t) for t in texts]
    every = [pii.merged(b, m, t) for b, m, t in zip(base, pii.tagged_spans(tagger, texts), texts, strict=True)]
    planted = [(i, s) for i, own in enumerate(spans) for s in own]
    lost = [(i, s) for i, s in planted if s not in base[i]]
    found = sum(s in every[i] for i, s in lost)
    assert all(set(b) <= set(e) for b, e in zip(base, every, strict=True))
    assert len(lost) > 400 and found >= 0.9 * len(lost), (found, len(lost))
    assert sum(bool(e) for e, own, b in zip(every, spans, base, strict=True) if not own and not b) <= 3


def test_tagged_stretches_are_cut_to_exact_spans():
    card, other = "4111 1111 1111 1111", "5500000000000004"  # public test numbers
    assert pii.exact_spans("card", 3, 30, f"no {card} {other} 12") == [("card", 3, 22), ("card", 23, 39)]
    assert pii.exact_spans("card", 0, 16, "4111111111111112") == []
    assert pii.exact_spans("phone", 6, 12, "at (555) 010-1234, ok") == [("phone", 3, 17)]
    assert pii.exact_spans("phone", 0, 12, "2021-010-1234") == []
    assert pii.exact_spans("email", 0, 7, "a@b.org") == [("email", 0, 7)] and pii.exact_spans("ip", 0, 5, "1.2.3") == []


def brute_links(texts, threshold=0.8):
    sets = []
    for t in texts:
        words = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: a and b and len(a & b) >= threshold * len(a | b)
    return [sum(bool(near(a, b)) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]


def test_text_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 120)) for _ in range(6)]
    texts = ["", None, "...", "one two", "One, two"]
    for text in base:
        for k in range(12):
            words = text.split()
            for place in rng.integers(0, 120, k // 3):
                words[place] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in text_links.link_texts(docs).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == brute_links(texts)
    assert rows[4].class_id == 3 and rows[1].class_id == 1
    kept = text_links.drop_near_copies(docs.unionByName(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(i for i, r in rows.items() if r.kept)
    assert text_links.link_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("threshold", "common", "own"), [(0.8, 40, 5), (0.5, 20, 10)])
def test_pairs_right_at_the_threshold_are_linked(spark, threshold, common, own):
    rng = np.random.default_rng(6)
    texts = []
    for _ in range(2000):  # made-up pairs of texts that share just enough words
        words = [f"w{x}" for x in rng.integers(0, 2 ** 60, common + 2 * own)]
        texts += [" ".join(words[:common + own]), " ".join(words[:common] + words[common + own:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = text_links.link_texts(docs, threshold=threshold, n=1)
    assert links.where("n_links = 1 and class_id = doc_id - doc_id % 2").count() == len(texts)


def test_classifiers_on_unseen_texts(spark):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice([*"abcdefghij"], 5))
    rows = []
    for i in range(600):  # made-up corpus: one word marks toxic texts, symbols mark poor ones
        words = [word() for _ in range(30)]
        toxic, poor = i % 4 == 0, i % 5 == 0
        words[7] = "grumblish" + word()[:2] if toxic else words[7]
        rows.append((i, " ".join(w + "%%%" if poor else w for w in words), "en", int(toxic), int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    held = docs.where("doc_id >= 450").unionByName(docs.selectExpr("-1 doc_id", "null text", "null lang", "0 toxic", "1 quality").limit(1))
    known = docs.where("doc_id < 450")
    model = toxicity.fit_toxicity(docs.drop("toxic", "quality"), known.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(held.withColumnRenamed("toxic", "label"), model).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["label"] == 1)).mean() > 0.95
    held, known = quality.describe_texts(held), quality.describe_texts(known)
    scored = quality.score_quality(held, quality.fit_quality(known)).where("doc_id >= 0").toPandas()
    assert ((scored["score"] >= 0.3) == (scored["quality"] == 1)).mean() > 0.95
    assert quality.score_quality(held, quality.fit_quality(known.limit(0))).where("score = 0.5").count() == held.count()


def test_checksums_of_pieces(odd_docs):
    piece = packing.pack_sequences(odd_docs, default_vocabulary()).selectExpr("ids", "crc32(ids) c").first()
    assert piece.c == zlib.crc32(piece.ids)
    assert hashlib.md5(b"").digest() == odd_docs.where("doc_id = 0").select(text_links.text_node()).first()[0]
