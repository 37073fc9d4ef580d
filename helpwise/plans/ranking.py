"""Which reviews a shop shows first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..models.stages import load_model
from ..session import new_work_dir
from .catalog import fact_rows, imputed_products
from .modeling import fast_feature_rows, featurized, fit_gbt, score_frame
from .reviews import reviews

REVIEW = ["asin", "user_id", "timestamp", "text"]


def top_reviews(scored: DataFrame, k: int = 10) -> DataFrame:
    """The `k` reviews of each parent_asin with the highest probability_helpful, ranked from 1.

    Rows that agree in product, asin, user, timestamp and text are one review
    with its highest probability.  Ties go to the later timestamp, then to the
    smaller user, asin and text, NULL first.  Products with fewer reviews list
    them all.  Each task drops what cannot be in a product's first `k` before
    anything is shuffled by product, so a very common product costs no task more.
    """
    once = scored.groupBy("parent_asin", *REVIEW).agg(F.max("probability_helpful").alias("probability_helpful"))
    order = Window.partitionBy("parent_asin").orderBy(
        F.desc("probability_helpful"), F.desc("timestamp"), *[F.col(c).asc_nulls_first() for c in ("user_id", "asin", "text")])
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "parent_asin", "rank", *REVIEW, "probability_helpful")


def top_helpful_reviews(spark: SparkSession, tables_dir: str, model_dir: str | None = None, k: int = 10) -> DataFrame:
    """Score every review with the saved boosted trees (trained first without `model_dir`) and list each product's first `k`."""
    if model_dir is None:
        model_dir = f"{new_work_dir(spark, 'top_reviews')}/model_dir"
        fit_gbt(spark, tables_dir, model_dir, d=(rows := featurized(spark, tables_dir)))
        rows.unpersist()
    raw = reviews(spark, tables_dir)
    fact = fact_rows(raw, imputed_products(spark, tables_dir), carry=["timestamp"])
    counted = raw.select("user_id", F.col("parent_asin").alias("product_id"), F.col("rating").cast("double").alias("star_rating"))
    scored = score_frame(*load_model(model_dir), fast_feature_rows(fact, counted))
    return top_reviews(scored.select(F.col("product_id").alias("parent_asin"), F.col("review_id").alias("asin"), "user_id",
                                     "timestamp", F.col("review_text").alias("text"), "probability_helpful"), k)
