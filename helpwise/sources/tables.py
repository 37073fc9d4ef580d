"""Declared schemas and readers for the raw input tables.

Every reader declares its schema, so no job pays for schema inference.  A
column that a file lacks is read as NULL, and one of another type fails.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import epoch_ms_to_ts

REVIEW_RECORD_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.LongType()),
])

PRODUCT_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

PREDICTION_ROW_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("probability_helpful", T.DoubleType()),
])

VALIDATION_SCORE_SCHEMA = T.StructType([
    T.StructField("score_row", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

TUNING_TRIAL_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("study", T.StringType()),
    T.StructField("config_no", T.IntegerType()),
    T.StructField("num_leaves", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("min_data_in_leaf", T.IntegerType()),
    T.StructField("num_iterations", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("auc_pr", T.DoubleType()),
    T.StructField("auc_roc", T.DoubleType()),
    T.StructField("finished_at", T.TimestampType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

SCHEMAS = {
    "review_records": REVIEW_RECORD_SCHEMA,
    "product_lines": PRODUCT_LINE_SCHEMA,
    "review_lines": REVIEW_LINE_SCHEMA,
    "prediction_rows": PREDICTION_ROW_SCHEMA,
    "validation_scores": VALIDATION_SCORE_SCHEMA,
    "tuning_trials": TUNING_TRIAL_SCHEMA,
    "sentiment_lexicon": LEXICON_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread_rows(df: DataFrame, rows_in_task: int = 25_000) -> DataFrame:
    """Deal the rows of a stored table over more tasks where its files leave most of them to a few.

    One task reads a whole row group, which may hold a million rows.  That is too
    many for work on their texts.  Tables in small pieces stay as they are.
    """
    held = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    if max(held, default=0) <= 2 * rows_in_task:
        return df
    return df.repartition(math.ceil(sum(held) / rows_in_task))


def read_review_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw review JSON lines (plain or gzip) with the declared review schema."""
    return spark.read.schema(REVIEW_RECORD_SCHEMA).json(path)


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Raw review rows renamed and typed into the review row layout.

    Repeated rows are kept; ``ts`` is the epoch-millisecond timestamp floored
    to whole seconds, and year/month are taken from it in UTC.
    """
    ts = epoch_ms_to_ts(F.col("timestamp"))
    return raw.select(
        F.col("asin").alias("review_id"),
        F.col("text").alias("review_text"),
        F.col("rating").cast("double").alias("star_rating"),
        F.col("helpful_vote").cast("bigint").alias("helpful_votes"),
        F.col("user_id"),
        F.col("parent_asin").alias("product_id"),
        ts.alias("ts"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
    )
