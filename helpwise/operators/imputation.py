"""Group-wise imputation of product attributes, split into fit and apply.

Fit learns per-category statistics (exact lower median price, mean rating)
and overall fallbacks; apply fills NULLs with a join on category and
``coalesce``.  The fitted table holds one row per category, so it can be saved
and reused on later data without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import exact_quantiles

UNKNOWN = "Unknown"


@dataclass
class GroupImputer:
    category_stats: DataFrame          # category, median_price, mean_rating
    global_median_price: float | None
    global_mean_rating: float | None
    default_price: float = 0.0
    default_rating: float = 3.0

    def apply(self, products: DataFrame) -> DataFrame:
        """Fill NULLs; adds price_was_null and rating_was_null flags.  Non-NULL values never change."""
        p = products.withColumn("category", F.coalesce(F.col("category"), F.lit(UNKNOWN)))
        j = p.join(self.category_stats, "category", "left")
        price_fill = F.coalesce(F.col("median_price"), F.lit(self.global_median_price).cast("double"),
                                F.lit(self.default_price))
        rating_fill = F.coalesce(F.col("mean_rating"), F.lit(self.global_mean_rating).cast("double"),
                                 F.lit(self.default_rating))
        return j.select(
            "product_id",
            F.coalesce("product_title", F.lit(UNKNOWN)).alias("product_title"),
            F.coalesce("brand", F.lit(UNKNOWN)).alias("brand"),
            "category",
            F.coalesce("price", price_fill).alias("price"),
            F.coalesce("average_rating", rating_fill).alias("average_rating"),
            F.coalesce("rating_number", F.lit(0)).cast("int").alias("rating_number"),
            F.col("price").isNull().cast("int").alias("price_was_null"),
            F.col("average_rating").isNull().cast("int").alias("rating_was_null"),
        )


def fit_group_imputer(products: DataFrame) -> GroupImputer:
    """Learn category and overall statistics from one row per product."""
    p = products.withColumn("category", F.coalesce(F.col("category"), F.lit(UNKNOWN)))
    med = exact_quantiles(p, ["category"], "price", {"median_price": 0.5}, method="lower")
    means = p.groupBy("category").agg(F.avg("average_rating").alias("mean_rating"))
    stats = means.join(med, "category", "left")
    glob_med = exact_quantiles(p, [], "price", {"m": 0.5}, method="lower").first()
    glob_mean = p.agg(F.avg("average_rating").alias("r")).first()["r"]
    return GroupImputer(stats, glob_med["m"] if glob_med else None, glob_mean)


def impute_by_group(products: DataFrame) -> DataFrame:
    return fit_group_imputer(products).apply(products)
