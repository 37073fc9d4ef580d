"""Tolerant parsing of the product catalogue's JSON lines.

A line is usable when it parses as one JSON object with a non-empty string
``parent_asin``.  Blank and unparseable lines are kept aside (quarantined)
instead of failing the job.  A JSON ``null`` and an absent key are told apart
with ``json_object_keys``: an absent text attribute becomes ``''`` and a null
one stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The catalogue fields read by the ingest job; everything else is ignored.
PRODUCT_FIELDS = T.StructType([
    T.StructField("parent_asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_number", T.IntegerType()),
])

PRODUCT_COLUMNS = ["product_id", "product_title", "brand", "category", "price", "average_rating", "rating_number"]


def parse_price(raw: Column) -> Column:
    """Keep only digits and dots and read the rest as a double; NULL if not a number."""
    digits = F.regexp_replace(raw, r"[^0-9.]", "")
    return F.when(digits == "", F.lit(None).cast("double")).otherwise(digits.try_cast("double"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Parse (line_no, line) into catalogue fields plus `keys` and a `good` flag."""
    keys = F.json_object_keys("line")
    j = F.from_json("line", PRODUCT_FIELDS)
    asin_type = F.schema_of_variant(F.variant_get(F.try_parse_json("line"), "$.parent_asin", "variant"))
    good = keys.isNotNull() & j.parent_asin.isNotNull() & (j.parent_asin != "") & (asin_type == "STRING")
    return lines.select("line_no", "line", keys.alias("keys"), j.alias("j"), F.coalesce(good, F.lit(False)).alias("good"))


def _text_field(keys: Column, value: Column, key: str) -> Column:
    return F.when(~F.array_contains(keys, key), F.lit("")).otherwise(value)


def product_rows(parsed: DataFrame) -> DataFrame:
    """Typed catalogue rows, one per good line (repeats kept), with line_no."""
    k, j = F.col("keys"), F.col("j")
    return parsed.where("good").select(
        "line_no",
        j.parent_asin.alias("product_id"),
        _text_field(k, j.title, "title").alias("product_title"),
        _text_field(k, j.store, "store").alias("brand"),
        _text_field(k, j.main_category, "main_category").alias("category"),
        parse_price(j.price).alias("price"),
        j.average_rating.alias("average_rating"),
        j.rating_number.alias("rating_number"),
    )


def latest_per_product(rows: DataFrame) -> DataFrame:
    """One row per product: the line with the highest line_no wins.

    A grouped ``max_by`` keeps this a partial (map-side) aggregation, so a
    product delivered many times never lands whole in one task.
    """
    payload = F.struct(*[c for c in PRODUCT_COLUMNS if c != "product_id"])
    agg = rows.groupBy("product_id").agg(
        F.max_by(payload, F.col("line_no")).alias("p"),
        F.count(F.lit(1)).alias("versions"),
        F.max("line_no").alias("last_line_no"),
    )
    return agg.select("product_id", "p.*", "versions", "last_line_no")


def read_products(lines: DataFrame) -> DataFrame:
    """The product table: one typed row per product_id from raw catalogue lines."""
    return latest_per_product(product_rows(parsed_lines(lines))).select(*PRODUCT_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that are blank, do not parse, or lack a usable parent_asin."""
    return parsed_lines(lines).where(~F.col("good")).select("line_no", "line")


def raw_prices(lines: DataFrame) -> DataFrame:
    """(line_no, raw_price, price) for every parsed line with a non-null price."""
    p = parsed_lines(lines)
    raw = F.col("j.price")
    return (p.where(F.col("keys").isNotNull() & raw.isNotNull())
            .select("line_no", raw.alias("raw_price"), parse_price(raw).alias("price")))
