"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), where `docs` is what the stage before
kept and `sf_dir` holds the other tables, and returns a DataFrame.  All but the
last return the columns of `docs`.  `run` stores every stage's result, so a
restart or a lost executor never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm import jobs, mixing, packing, pii, text_links
from helpwise.llm.common import stored
from helpwise.llm.vocabulary import default_vocabulary


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects at their language's threshold."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang")
    judged = jobs.judge_toxicity(rows, jobs.read_table(spark, sf_dir, "labels"), ["row", "doc_id", "lang"])
    return judged.where(~F.coalesce("rejected", F.lit(False))).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return text_links.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    masked = pii.find_personal_data(rows, pii.fit_tagger(docs))
    changed = {"text": F.col("masked"), "n_chars": F.coalesce(F.length("masked").cast("long"), F.col("row.n_chars"))}
    return masked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", mixing.word_count().alias("size"))
    mixed = mixing.mix_sources(rows)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 1024 tokens, with their token ids."""
    return packing.pack_sequences(docs, default_vocabulary(), length=1024)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the stored result of the last one."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
