"""The metadata features of a review: its own shape, its user, product and category, its time, and their products.

`fit_metadata_statistics` learns from training rows; `add_metadata_features`
applies what it learnt.  A training row's helpful rates leave out its own label,
and later rows never have their label read.  Values that count are real ones: a
price or catalogue rating that was filled in leaves its flag at 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import flag, safe_div
from .features import basic_columns, completeness_columns, interaction_columns, temporal_columns
from .joins import join_null_safe
from .ordered import exact_quantiles, running_sum

# In this order, so that a named set is the first so many of them.
METADATA_FEATURES = [
    "star_rating", "review_length", "review_length_log",
    "rating_deviation", "is_long_review", "user_review_count", "product_review_count",
    "user_avg_rating", "user_helpful_ratio", "product_avg_rating", "product_helpful_ratio", "price", "price_log",
    "product_avg_rating_meta", "product_total_ratings",
    "has_metadata", "has_price", "has_product_rating", "is_expensive", "user_consistency", "meta_review_rating_gap",
    "category_review_count", "is_popular_category",
    "user_avg_review_length", "product_avg_review_length", "product_rating_stddev", "day_of_week", "is_weekend",
    "is_peak_hour", "is_holiday_season", "quarter", "rating_x_length", "user_product_activity", "price_x_rating",
    "user_experience_score", "category_price_percentile", "category_rating_percentile",
]
FEATURE_SETS = {"baseline": 3, "v1": 7, "v2": 15, "v3": 23, "full": 37}
POPULAR_OVER = 1000


def feature_set(name: str) -> list[str]:
    """The columns of a named feature set; each set contains the ones before it."""
    if name not in FEATURE_SETS:
        raise ValueError(f"no feature set {name}; there are {', '.join(FEATURE_SETS)}")
    return METADATA_FEATURES[:FEATURE_SETS[name]]


def _real(value: str, filled: str) -> Column:
    return F.when(F.col(filled) == 0, F.col(value))


def with_own_values(rows: DataFrame) -> DataFrame:
    """Add what a row says by itself; `real_price` and `real_rating` are NULL where the catalogue had no value."""
    basic = basic_columns(F.col("review_text"), F.col("star_rating"))
    return rows.withColumns({**basic, "real_price": _real("price", "price_was_null"),
                             "real_rating": _real("product_avg_rating_meta", "rating_was_null")})


def _entity(rows: DataFrame, key: str, prefix: str, label_col: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count("*").alias(f"{prefix}_review_count"), F.avg("star_rating").alias(f"{prefix}_avg_rating"),
        F.avg("review_length").alias(f"{prefix}_avg_review_length"),
        F.coalesce(F.stddev_samp("star_rating"), F.lit(0.0)).alias(f"{prefix}_rating_stddev"),
        F.sum(label_col).alias(f"{prefix}_positives"))


def fit_metadata_statistics(train: DataFrame, label_col: str) -> dict[str, DataFrame]:
    """Statistics by user, product and category, and how often each category has each price and catalogue rating."""
    train = with_own_values(train)
    counts = train.groupBy("category").agg(F.count("*").alias("category_review_count"))
    medians = exact_quantiles(train, ["category"], "real_price", {"category_median_price": 0.5}, method="lower")
    return {
        "user": _entity(train, "user_id", "user", label_col),
        "product": _entity(train, "product_id", "product", label_col),
        "category": join_null_safe(counts, medians, ["category"]),
        **{name: train.groupBy("category", F.col(name).alias("value")).agg(F.count("*").alias("n"))
           for name in ("real_price", "real_rating")},
    }


def _percentile(rows: DataFrame, counts: DataFrame, value: str, name: str) -> DataFrame:
    """Percent rank of `value` among the counted training rows of its category; 0.5 without a value.

    Values that training never saw enter the order with a count of 0.
    """
    seen = counts.unionByName(rows.select("category", F.col(value).alias("value"), F.lit(0).cast("long").alias("n")).distinct())
    seen = seen.groupBy("category", "value").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("category").agg(F.sum("n").alias("total"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))),
                                                                              F.lit(0)).alias("missing"))
    below = running_sum(seen.where("value IS NOT NULL"), ["category"], "value", ["n"])
    rank = join_null_safe(below, totals, ["category"]).select(
        "category", F.col("value").alias(value),
        F.when(F.col("total") > 1, F.least((F.col("missing") + F.col("cum_n") - F.col("n")) / (F.col("total") - 1), F.lit(1.0)))
        .otherwise(0.0).alias(name))
    return join_null_safe(rows, rank, ["category", value]).withColumn(name, F.coalesce(name, F.lit(0.5)))


def add_metadata_features(rows: DataFrame, statistics: dict[str, DataFrame], label_col: str | None = None) -> DataFrame:
    """Add METADATA_FEATURES to fact rows that carry price_was_null and rating_was_null.

    Give `label_col` for the rows that `statistics` were learnt from: their own
    label then leaves the helpful rates.  Users, products and categories unseen
    in training get counts of 0, a rating of 3 and a length of 50.
    """
    d = with_own_values(rows)
    for key in ("user", "product", "category"):
        d = join_null_safe(d, statistics[key], [key if key == "category" else f"{key}_id"])
    d = _percentile(d, statistics["real_price"], "real_price", "category_price_percentile")
    d = _percentile(d, statistics["real_rating"], "real_rating", "category_rating_percentile")
    own = F.col(label_col) if label_col else F.lit(0)
    for key in ("user", "product"):
        others = F.col(f"{key}_review_count") - (1 if label_col else 0)
        d = d.withColumn(f"{key}_helpful_ratio", F.when(others > 0, safe_div(F.col(f"{key}_positives") - own, others)).otherwise(0.0))
        d = d.fillna({f"{key}_review_count": 0, f"{key}_avg_rating": 3.0, f"{key}_avg_review_length": 50.0, f"{key}_rating_stddev": 0.0})
    d = d.fillna({"category_review_count": 0}).withColumn("user_consistency", 1 / (1 + F.col("user_rating_stddev")))
    interactions = interaction_columns(
        F.col("star_rating"), F.col("review_length"), F.col("user_review_count"), F.col("product_review_count"),
        F.col("rating_deviation"), F.lit(0.0), F.col("real_price"), F.col("user_consistency"), F.col("user_helpful_ratio"))
    return d.withColumns({
        **temporal_columns(F.col("ts")),
        **completeness_columns(F.col("real_price"), F.col("real_rating"), F.col("product_total_ratings")),
        **{name: value for name, value in interactions.items() if name in METADATA_FEATURES},
        "is_expensive": flag(F.coalesce(F.col("real_price") > F.col("category_median_price"), F.lit(False))),
        "is_popular_category": flag(F.col("category_review_count") > POPULAR_OVER),
        "meta_review_rating_gap": F.coalesce(F.abs(F.col("real_rating") - F.col("product_avg_rating")), F.lit(0.0)),
    }).select(*rows.columns, *[c for c in METADATA_FEATURES if c not in rows.columns])
