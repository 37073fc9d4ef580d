"""Rows of files with large pieces are dealt over many tasks."""

from pyspark.sql import functions as F

from helpwise.plans import reviews
from helpwise.sources.tables import REVIEW_RECORD_SCHEMA, spread_rows


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_one_large_piece_is_dealt_over_tasks(spark, tmp_path):
    spark.range(0, 1000, 1, 1).write.parquet(f"{tmp_path}/one")
    stored = spark.read.parquet(f"{tmp_path}/one")
    dealt = spread_rows(stored, rows_in_task=100)
    assert max(rows_by_task(stored)) == 1000 and max(rows_by_task(dealt)) < 200
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    assert spread_rows(stored, rows_in_task=500) is stored


def test_text_features_do_not_stay_in_one_task(spark, tmp_path):
    made = spark.range(0, 60_000, 1, 1).select(F.lit("good film").alias("text"), F.col("id").alias("helpful_vote"))
    made.write.parquet(f"{tmp_path}/review_records.parquet")
    stored = spark.read.schema(REVIEW_RECORD_SCHEMA).parquet(f"{tmp_path}/review_records.parquet")
    found = reviews._text_features(stored)
    assert max(rows_by_task(found)) < 30_000 and found.count() == 60_000
