"""The helpfulness label and class-balance statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_div


def helpful_label(votes: Column, threshold: int = 0) -> Column:
    """1 when the vote count exceeds `threshold`, else 0 (NULL votes give 0)."""
    return F.when(votes > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def define_label(df: DataFrame, votes_col: str = "helpful_vote", threshold: int = 0,
                 label_col: str = "is_helpful") -> DataFrame:
    return df.withColumn(label_col, helpful_label(F.col(votes_col), threshold))


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """One row: positives, negatives, total, positive share, neg/pos ratio and suggested weight."""
    agg = df.agg(F.count_if(F.col(label_col) == 1).alias("positives"),
                 F.count_if(F.col(label_col) == 0).alias("negatives"),
                 F.count(F.lit(1)).alias("total"))
    ratio = F.when(F.col("positives") == 0, F.lit(0.0)).otherwise(safe_div(F.col("negatives"), F.col("positives")))
    return agg.select(
        "positives", "negatives", "total",
        safe_div(F.col("positives"), F.col("total")).alias("positive_share"),
        ratio.alias("neg_pos_ratio"),
        F.when(F.col("positives") == 0, F.lit(1.0)).otherwise(ratio).alias("suggested_weight"),
    )


def threshold_sweep_counts(df: DataFrame, votes_col: str, thresholds: list[int]) -> DataFrame:
    """Positives and share under each candidate vote threshold, from one scan."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(votes_col) > t).alias(f"_p{i}") for i, t in enumerate(thresholds)])
    rows = F.array(*[F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"_p{i}").alias("positives"))
                     for i, t in enumerate(thresholds)])
    return (agg.select("_n", F.inline(rows))
            .select("threshold", "positives", safe_div(F.col("positives"), F.col("_n")).alias("share")))


def class_weights(df: DataFrame, label_col: str, clamp: tuple[float, float] | None = (0.1, 10.0)) -> DataFrame:
    """Per label: rows and weight; positives weigh negatives/positives (clamped), negatives 1.

    A table with a single class is an error, raised when the result is computed.
    """
    counts = df.agg(F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg"))
    w = safe_div(F.col("neg"), F.col("pos"), None)
    if clamp:
        w = F.least(F.greatest(w, F.lit(clamp[0])), F.lit(clamp[1]))
    checked = F.when((F.col("pos") == 0) | (F.col("neg") == 0),
                     F.raise_error(F.lit("class weights need both classes in the label column"))).otherwise(w)
    rows = F.array(F.struct(F.lit(0).alias("label"), F.col("neg").alias("rows"), F.lit(1.0).alias("weight")),
                   F.struct(F.lit(1).alias("label"), F.col("pos").alias("rows"), checked.cast("double").alias("weight")))
    return counts.select(F.inline(rows))


def positive_weight(df: DataFrame, label_col: str, clamp: tuple[float, float] | None = (0.1, 10.0)) -> float:
    """The positive-class weight as a number (one small aggregate)."""
    row = class_weights(df, label_col, clamp).where("label = 1").first()
    return float(row["weight"])


def with_class_weight(df: DataFrame, label_col: str, weight: float, weight_col: str = "weight") -> DataFrame:
    return df.withColumn(weight_col, F.when(F.col(label_col) == 1, F.lit(float(weight))).otherwise(F.lit(1.0)))
