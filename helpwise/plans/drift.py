"""Whether arriving reviews still look like the stored ones that the models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.drift import drift_figures, value_counts_of_sides
from ..operators.features import add_wordlist_columns, basic_columns, temporal_columns
from ..session import new_work_dir
from ..sources.tables import typed_reviews
from ..streaming.ingest import kept_rows
from .reviews import reviews
from .streams import ingest

NUMBERS = ["star_rating", "helpful_votes", "review_length", "word_count", "avg_word_len", "sent_score", "hour_of_day"]
IDS = ["user_id", "product_id"]


def watched_columns(rows: DataFrame) -> DataFrame:
    """The watched model inputs of typed review rows."""
    made = basic_columns(F.col("review_text"), F.col("star_rating")) | temporal_columns(F.col("ts"))
    return add_wordlist_columns(rows, "review_text").select(*[made[c].alias(c) if c in made else F.col(c) for c in [*NUMBERS, *IDS]])


def compare_reviews(base: DataFrame, arrivals: DataFrame, folder: str) -> DataFrame:
    """Missing and unknown values, means and the largest distribution gap of typed review rows; counts go to `folder`."""
    value_counts_of_sides(watched_columns(base), watched_columns(arrivals), NUMBERS, IDS).write.parquet(f"{folder}/values")
    return drift_figures(base.sparkSession.read.parquet(f"{folder}/values"), NUMBERS, IDS)


def input_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving reviews compared with the stored ones, one row per watched column."""
    out = new_work_dir(spark, "drift")
    return compare_reviews(typed_reviews(reviews(spark, tables_dir)), kept_rows(spark, ingest(spark, tables_dir, f"{out}/stream")), out)
