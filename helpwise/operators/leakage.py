"""Columns that give the label away: a deny list, and an audit of how well each column alone separates the classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from .ordered import running_sum

# Never model inputs: votes and what is computed from them, labels under other names, and predictions.
DENIED_COLUMNS = [
    "helpful_votes", "total_votes", "helpful_ratio", "vote_ratio", "is_helpful_times_len", "helpfulness_x_length",
    "label_ratio", "probability_helpful", "helpful", "target_helpful",
]


def drop_leaky_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name is exactly one of DENIED_COLUMNS."""
    return df.drop(*DENIED_COLUMNS)


def audit_columns(df: DataFrame, columns: list[str], label_col: str) -> DataFrame:
    """column_name, rows, auc_roc and denied for each numeric column of `columns`.

    auc_roc is the chance that a random positive row has a higher value than a
    random negative one, equal values counting half, over the rows where the
    column is not NULL; NULL if either class is absent there.  Values are
    compared to 9 decimals.

    All columns are ranked at once: rows are counted by column and value before
    anything is ordered, and running sums over those counts are cut into ranges
    that follow both the column and its values.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.round(F.col(c).cast("double"), 9).alias("value"))
                      for i, c in enumerate(columns)])
    long = df.select(F.col(label_col).alias("_label"), F.inline(pairs)).where("value IS NOT NULL")
    counts = long.groupBy("place", "column_name", "value").agg(
        F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") != 1).alias("neg"))
    # One rising key for (column, value): the column's place plus the value squeezed into 0 to 1.
    value = F.col("value")
    key = F.col("place") + F.coalesce(F.nanvl(0.5 + 0.5 * value / (1 + F.abs(value)), F.lit(0.999)), F.lit(0.999))
    below = running_sum(counts, ["place", "column_name"], "value", ["neg"], bucket_key=key)
    wins = F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)
    found = below.groupBy("column_name").agg(F.sum(F.col("pos") + F.col("neg")).alias("rows"), F.sum("pos").alias("p"),
                                             F.sum("neg").alias("n"), F.sum(wins).alias("wins"))
    names = df.sparkSession.createDataFrame([(c, c in DENIED_COLUMNS) for c in columns], "column_name string, denied boolean")
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), safe_div(F.col("wins"), F.col("p").cast("double") * F.col("n")))
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("rows", F.lit(0)).alias("rows"), auc.alias("auc_roc"), "denied")
