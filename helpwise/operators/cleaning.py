"""Schema normalisation and constant fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target column -> (aliases in order of preference, type, value when absent).
STANDARD_COLUMNS = {
    "review_id": (["review_id", "id", "asin"], "string", None),
    "review_text": (["review_text", "text", "cleaned_text"], "string", ""),
    "user_id": (["user_id"], "string", None),
    "product_id": (["product_id", "parent_asin"], "string", None),
    "star_rating": (["star_rating", "rating"], "double", None),
    "price": (["price"], "double", None),
}


def normalize_columns(df: DataFrame, spec: dict = STANDARD_COLUMNS) -> DataFrame:
    """One `select` mapping the first alias present onto each target column.

    Values are only retyped (``try_cast``); an absent text column becomes ''
    and any other absent target a typed NULL column.
    """
    present = set(df.columns)
    cols = []
    for target, (aliases, dtype, absent) in spec.items():
        src = next((a for a in aliases if a in present), None)
        if src is None:
            cols.append(F.lit(absent).cast(dtype).alias(target))
        else:
            cols.append(F.col(src).try_cast(dtype).alias(target) if dtype != "string"
                        else F.col(src).cast("string").alias(target))
    return df.select(*cols)


def fill_defaults(df: DataFrame, values: dict) -> DataFrame:
    """Constant fill per column, for columns that exist."""
    return df.fillna({k: v for k, v in values.items() if k in df.columns})
