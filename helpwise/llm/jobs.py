"""Corpus jobs: each takes (spark, tables_dir), applies one operator to its whole table and returns the result.

Tables are Parquet files or folders named `<table>.parquet` below `tables_dir`:
`documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding, label), `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm import (
    chat,
    embedding_links,
    languages,
    mixing,
    packing,
    pii,
    quality,
    text_links,
    tokens,
    topk,
    toxicity,
    vector_codes,
    whitening,
)
from helpwise.llm.common import sound_vector, stored
from helpwise.llm.vocabulary import default_vocabulary


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, each with a checksum of its ids."""
    pieces = packing.pack_sequences(read_table(spark, tables_dir, "documents"), default_vocabulary(), length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def link_near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_links.link_embeddings(read_table(spark, tables_dir, "embeddings"), cosine=0.93)


def link_near_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of documents whose word 5-grams have a Jaccard similarity of 0.8 or more."""
    links = text_links.link_texts(read_table(spark, tables_dir, "documents"), threshold=0.8, n=5)
    return links.select("doc_id", "n_links", "class_id", "kept")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    return topk.top_inner_products(read_table(spark, tables_dir, "embeddings"), lambda i: i % 20 == 0, k=20, scale=64)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_tagger(docs))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources with weights 3, 1, 2 takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def held_out() -> Column:
    """Every fifth document by checksum of its id: its label is never learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the model learns from labels outside the held-out fifth."""
    docs = quality.describe_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    docs = stored(docs.select("doc_id", "statistics"), "quality")  # texts are read once and never shuffled
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "quality")
    model = quality.fit_quality(docs.join(labels, "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def judge_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """The `keep` columns of all documents with score and rejected; learns from labels outside the held-out fifth.

    Texts are scored once and stored, so the languages' thresholds can use every labelled score.
    """
    known = labels.where(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known))
    scored = stored(scored.select(*keep, "score"), "toxicity")
    return scored.withColumn("rejected", toxicity.is_toxic(toxicity.calibrate_languages(scored, known)))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; `rejected` is the decision at its language's own threshold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = judge_toxicity(docs, read_table(spark, tables_dir, "labels"), ["doc_id", "lang"])
    return judged.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "rejected")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained text, read back from the formatted conversations."""
    formatted = chat.format_conversations(conversations)
    turns = chat.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat.trained_text(F.col("segments"))
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "first_invalid_turn")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = tokens.count_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary(), limit=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight codebook indexes, its squared error, its label's total error, and a digest of the codebooks."""
    coded = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"), keep=("vec_id", "label"),
                                          scale=4096, parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    errors = coded.codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.codes.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document; the model learns from languages outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(~held_out()))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language")["main"].alias("lang_pred"),
                        F.col("language")["score"].alias("score"), F.col("language")["shares"].alias("shares"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened leading 32 components of every embedding, one row a component.

    Components are taken of floor(64 * x) + 1000000.  A deviation beyond 64 bits is NULL.
    """
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * 64) + 1000000)
    vectors = read_table(spark, tables_dir, "embeddings").where(sound_vector(F.col("embedding"))).select("vec_id", whole.alias("v"))
    white = whitening.whiten_vectors(vectors, components=32)
    explained = F.array(*map(F.lit, white.explained)).cast("array<double>")
    return (white.rows.select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(white.count).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), explained[F.col("pos")].alias("explained"),
                    F.lit(white.identity_error).alias("identity_error")))
