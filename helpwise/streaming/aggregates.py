"""Aggregations over the ingested review stream.

Both jobs read the ingest job's fact table as a file stream.  Each micro-batch
is reduced to partial totals, written under ``batch=N`` with dynamic partition
overwrite, and the current result merges the partial totals of all batches.
Counts, sums, minima and maxima merge exactly, so there is no state to evict
and no row is too late or too far in the future to count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ingest import FACT_SCHEMA
from .parse import late_flag


def _fact_stream(spark: SparkSession, ingest_dir: str) -> DataFrame:
    return spark.readStream.schema(FACT_SCHEMA).option("basePath", f"{ingest_dir}/fact").parquet(f"{ingest_dir}/fact")


def _write_totals(stream: DataFrame, out_dir: str, name: str, keys: dict[str, Column], totals: list[Column]) -> None:
    def handle(batch, batch_id):
        part = batch.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(*totals)
        (part.withColumn("batch", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/{name}"))

    q = (stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").trigger(availableNow=True).start())
    q.awaitTermination()


REVIEW_TOTALS = {"review_count": F.sum, "rating_sum": F.sum, "rating_n": F.sum, "first_ts": F.min, "last_ts": F.max}


def merged_totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Totals per key over all batches."""
    parts = spark.read.parquet(path)
    return parts.groupBy(*keys).agg(*[f(c).alias(c) for c, f in REVIEW_TOTALS.items() if c in parts.columns])


def _review_totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("review_count"), F.sum("star_rating").alias("rating_sum"),
            F.count("star_rating").alias("rating_n")]


def run_daily_product_counts(spark: SparkSession, ingest_dir: str, out_dir: str, late_hours: int = 24) -> None:
    """Event-day counts and rating sums per product; lines over `late_hours` after their event time are dropped."""
    on_time = _fact_stream(spark, ingest_dir).where(~late_flag(F.col("arrived_at"), F.col("ts"), late_hours))
    _write_totals(on_time, out_dir, "daily_product_counts",
                  {"product_id": F.col("product_id"), "event_day": F.to_date("ts")}, _review_totals())


def run_user_profile(spark: SparkSession, ingest_dir: str, out_dir: str) -> None:
    """Running per-user totals: reviews, rating sum and count, first and last review time."""
    _write_totals(_fact_stream(spark, ingest_dir), out_dir, "user_profile", {"user_id": F.col("user_id")},
                  [*_review_totals(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")])
