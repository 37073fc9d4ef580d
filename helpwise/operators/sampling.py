"""Reproducible sampling, splits and folds.

Every draw is a seeded hash of the row's values (see
``functions.hashing.uniform``), so results never depend on partitioning or
row order, identical rows share a fate, and split filters are plain
deterministic predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import uniform
from .ordered import global_row_number


def row_draw(df: DataFrame, seed: int, cols: list[str] | None = None, salt: str = "") -> F.Column:
    return uniform([F.col(c) for c in (cols or df.columns)], seed, salt)


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample: keep rows whose draw is below `fraction`."""
    return df.where(row_draw(df, seed, salt="sample") < F.lit(fraction))


def assign_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, split_col: str = "split",
                 cols: list[str] | None = None) -> DataFrame:
    """'train' when the row's draw is below 1 - test_size, else 'test'.  The label is not used."""
    u = row_draw(df, seed, cols, salt="split")
    return df.withColumn(split_col, F.when(u < F.lit(1.0 - test_size), F.lit("train")).otherwise(F.lit("test")))


def stratified_holdout(df: DataFrame, label_col: str, val_frac: float = 0.1, seed: int = 42,
                       cols: list[str] | None = None, flag_col: str = "is_validation") -> DataFrame:
    """Flag a `val_frac` share of each class for validation; NULL labels stay in training.

    The draw is independent of the label, so each class is cut at the same
    share without a per-class sample or an anti join.
    """
    u = row_draw(df, seed, cols, salt="holdout")
    return df.withColumn(flag_col, F.col(label_col).isNotNull() & (u < F.lit(val_frac)))


def stratified_kfold(df: DataFrame, label_col: str, k: int = 3, seed: int = 42,
                     cols: list[str] | None = None, fold_col: str = "fold") -> DataFrame:
    """Seeded shuffle within each class, then fold = position mod k.

    Per-class fold sizes differ by at most one.  Positions come from bucketed
    row numbers, so a two-valued label never funnels a class into one task.
    """
    d = df.withColumn("_u", row_draw(df, seed, cols, salt="kfold"))
    d = global_row_number(d, [label_col], [("_u", False)], name="_rn")
    return d.withColumn(fold_col, F.pmod(F.col("_rn") - 1, F.lit(k)).cast("int")).drop("_u", "_rn")


def modulo_kfold(df: DataFrame, id_col: str, k: int = 3, fold_col: str = "fold") -> DataFrame:
    return df.withColumn(fold_col, F.pmod(F.col(id_col), F.lit(k)).cast("int"))
