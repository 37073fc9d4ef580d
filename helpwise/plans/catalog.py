"""Jobs joining review rows to the product catalogue, including the whole ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from ..functions.text import whitespace_pieces
from ..operators import features as feat
from ..operators import labels, profiles, quality, reports
from ..operators.imputation import fit_group_imputer
from ..operators.joins import join_null_safe
from ..session import new_work_dir
from ..sources.products import read_products as _read_products
from ..sources.tables import read_table
from .products import set_aside_bad_lines
from .reviews import KEYS, reviews


def reviews_with_products(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Every review row (repeats kept) with its product's raw attributes; NULLs when unlisted.

    The product side is one row per product, so the left join never adds
    rows.  Adaptive execution broadcasts it when small and splits the hot
    product's partition when not.
    """
    p = _read_products(read_table(spark, tables_dir, "product_lines"))
    if columns:
        p = p.select("product_id", *columns)
    return reviews(spark, tables_dir).join(p, F.col("parent_asin") == F.col("product_id"), "left").drop("product_id")


def product_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: review statistics and the gap to the catalogue rating."""
    df = reviews(spark, tables_dir)
    prof = profiles.entity_profile(df, "parent_asin", F.col("rating"), whitespace_pieces(F.col("text")), "product")
    cat = _read_products(read_table(spark, tables_dir, "product_lines")).select(
        F.col("product_id").alias("parent_asin"), "average_rating")
    j = join_null_safe(prof, cat, ["parent_asin"], "left")
    gap = F.coalesce(F.abs(F.col("average_rating") - F.col("product_avg_rating")), F.lit(0.0))
    return j.select(F.col("parent_asin").alias("product_id"), "product_review_count", "product_avg_rating",
                    "product_avg_length", "product_rating_std", gap.alias("meta_review_rating_gap"))


def completeness_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reviews_with_products(spark, tables_dir, ["price", "average_rating", "rating_number"])
    cols = feat.completeness_columns(F.col("price"), F.col("average_rating"), F.col("rating_number"))
    return df.select(*KEYS, "parent_asin", *[c.alias(n) for n, c in cols.items()])


def above_category_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's price against the lower median price of its category's review rows."""
    df = reviews_with_products(spark, tables_dir, ["category", "price"]).select(*KEYS, "category", "price")
    j = profiles.group_lower_median(df, "category", "price", "category_median_price")
    exp = F.coalesce(F.col("price") > F.col("category_median_price"), F.lit(False))
    return j.select(*KEYS, "category", "price", "category_median_price",
                    F.when(exp, 1).otherwise(0).cast("int").alias("is_expensive"))


def category_popularity(spark: SparkSession, tables_dir: str, popular_over: int = 1000) -> DataFrame:
    df = reviews_with_products(spark, tables_dir, ["category"])
    g = df.groupBy("category").agg(F.count(F.lit(1)).alias("category_review_count"))
    return g.withColumn("is_popular_category", F.when(F.col("category_review_count") > popular_over, 1)
                        .otherwise(0).cast("int"))


CATEGORY_POPULARITY_SQL = """
with p as (
  select line->>'parent_asin' as product_id, line->>'main_category' as category, line_no,
         row_number() over (partition by line->>'parent_asin' order by line_no desc) as rn
  from product_lines where json_valid(line) and json_type(line) = 'OBJECT'
       and json_type(line, '$.parent_asin') = 'VARCHAR' and line->>'parent_asin' <> ''),
r as (select r.*, p.category from review_records r left join (select * from p where rn = 1) p on r.parent_asin = p.product_id)
select category, count(*) as category_review_count,
       cast(case when count(*) > 1000 then 1 else 0 end as int) as is_popular_category
from r group by category
"""


def category_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent rank of price and catalogue rating within the review rows of each category."""
    df = reviews_with_products(spark, tables_dir, ["category", "price", "average_rating"]).select(
        *KEYS, "category", "price", "average_rating")
    df = profiles.group_percent_rank(df, "category", "price", "category_price_percentile")
    df = profiles.group_percent_rank(df, "category", "average_rating", "category_rating_percentile")
    return df.select(*KEYS, "category", "price", "average_rating", "category_price_percentile",
                     "category_rating_percentile")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the 20 smallest vote values, of every rating, and of the 10 most reviewed categories."""
    df = reviews_with_products(spark, tables_dir, ["category"])
    limits = {"helpful_vote": (20, [F.col("_num").asc()]),
              "category": (10, [F.desc("rows"), F.col("value").asc_nulls_first()])}
    return reports.value_counts(df, {"helpful_vote": F.col("helpful_vote"), "rating": F.col("rating"),
                                     "category": F.col("category")}, limits)


def label_rate_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful rate by catalogue-rating bucket and by price bucket."""
    df = reviews_with_products(spark, tables_dir, ["price", "average_rating"])
    rating_b = reports.bucket_ladder(F.col("average_rating"), [2, 3, 4, 4.5], ["<2", "2-3", "3-4", "4-4.5", ">=4.5"])
    price_b = reports.bucket_ladder(F.col("price"), [10, 20, 50, 100], ["<10", "10-20", "20-50", "50-100", ">=100"],
                                    missing=~(F.col("price") > 0))
    out = reports.label_rates(df, {"catalogue_rating": rating_b, "price": price_b},
                              labels.helpful_label(F.col("helpful_vote")), value_name="bucket")
    return out.select("dimension", "bucket", "total", "positives", "rate")


def imputed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product with its gaps filled; catalogue lines are parsed once, as every statistic reads all products."""
    path = f"{new_work_dir(spark, 'products')}/parsed"
    _read_products(read_table(spark, tables_dir, "product_lines")).write.parquet(path)
    p = spark.read.parquet(path)
    return fit_group_imputer(p).apply(p)


def review_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review fact rows (not written): typed reviews left-joined to imputed products."""
    return fact_rows(reviews(spark, tables_dir), imputed_products(spark, tables_dir))


def fact_rows(raw_reviews: DataFrame, products: DataFrame, carry: list[str] | None = None,
              carry_product: list[str] | None = None) -> DataFrame:
    """Fact rows from raw review rows and imputed products; `carry` review and `carry_product` product columns pass through."""
    carry, carry_product = carry or [], carry_product or []
    r = _typed_with(raw_reviews, carry)
    p = products.select(
        "product_id", "product_title", "brand", "category", "price", *carry_product,
        F.col("average_rating").alias("product_avg_rating_meta"),
        F.col("rating_number").alias("product_total_ratings"))
    j = r.join(p, "product_id", "left")
    return j.select(
        *carry, *carry_product,
        "review_id", "review_text", "star_rating", "helpful_votes", "user_id", "product_id", "ts", "year", "month",
        "product_title", "brand",
        F.coalesce("category", F.lit("Unknown")).alias("category"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("product_avg_rating_meta", F.lit(3.0)).alias("product_avg_rating_meta"),
        F.coalesce("product_total_ratings", F.lit(0)).cast("int").alias("product_total_ratings"),
        whitespace_pieces(F.col("review_text")).alias("review_length"),
        labels.helpful_label(F.col("helpful_votes")).alias("is_helpful"),
    )


def _typed_with(raw: DataFrame, carry: list[str]) -> DataFrame:
    from ..functions.numeric import epoch_ms_to_ts

    ts = epoch_ms_to_ts(F.col("timestamp"))
    return raw.select(
        *carry,
        F.col("asin").alias("review_id"), F.col("text").alias("review_text"),
        F.col("rating").cast("double").alias("star_rating"), F.col("helpful_vote").cast("bigint").alias("helpful_votes"),
        "user_id", F.col("parent_asin").alias("product_id"), ts.alias("ts"), F.year(ts).alias("year"),
        F.month(ts).alias("month"))


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the fact table partitioned by year and month.

    A range repartition on (year, month, ts) gives balanced tasks that each
    cover a contiguous time span, so a busy month is split across tasks and
    each task writes few files.
    """
    (fact.repartitionByRange("year", "month", "ts").write.mode(mode)
     .partitionBy("year", "month").parquet(path))


def build_review_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest job: typed reviews joined to imputed products, labelled, written by year/month.

    Side outputs under `out_dir`: unusable catalogue lines and their number, a key
    uniqueness report (the job carries on when ids repeat), and frequency
    reports of the lowest vote values, the label and the categories.
    """
    out = out_dir or new_work_dir(spark, "review_fact")
    set_aside_bad_lines(read_table(spark, tables_dir, "product_lines"), out)
    write_fact(review_fact(spark, tables_dir), f"{out}/fact")
    fact = spark.read.parquet(f"{out}/fact")
    quality.check_unique_key(fact, "review_id").write.mode("overwrite").json(f"{out}/reports/unique_key")
    reports.value_counts(
        fact, {"helpful_votes": F.col("helpful_votes"), "is_helpful": F.col("is_helpful"), "category": F.col("category")},
        {"helpful_votes": (20, [F.col("_num").asc()])}).write.mode("overwrite").json(f"{out}/reports/value_counts")
    return fact.select("review_id", "review_text", "star_rating", "helpful_votes", "user_id", "product_id", "ts",
                       F.col("year").cast("int"), F.col("month").cast("int"), "product_title", "brand", "category",
                       "price", "product_avg_rating_meta", "product_total_ratings", "review_length", "is_helpful")


