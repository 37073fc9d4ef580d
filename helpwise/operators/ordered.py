"""Order-dependent computations that scale past one task.

Running sums, exact quantiles and global row numbers need an order over a
whole group.  A window ordered over an unpartitioned (or hot) group runs in
a single task, so these helpers split the order key into value buckets:

1. bucket boundaries come from ``percentile_approx`` over the key (a bounded
   array of cut points, never the data); their number follows the row count;
2. per-(group, bucket) totals are aggregated; their running offsets are a
   window over at most ``groups x buckets`` rows;
3. the fine-grained window runs per (group, bucket), in parallel, and adds
   the bucket's offset.

For running sums the caller aggregates ties to one row per order value first.
For row numbers, a value that many rows share gets buckets of its own, cut by
the next order column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_null_safe

ROWS_IN_BUCKET = 200_000
FINEST = 256  # cut points asked for at first, enough for FINEST * ROWS_IN_BUCKET rows
MOST = 10_000


def cut_points(df: DataFrame, key: Column, n_buckets: int | None = None) -> list[float]:
    """Approximate quantiles of `key` that cut `df` into about ROWS_IN_BUCKET rows each, or into `n_buckets`.

    A value that fills several buckets is repeated; few rows give no cut.
    """
    def quantiles(n: int) -> tuple[int, list[float]]:
        row = df.agg(F.count("*").alias("n"), F.percentile_approx(key, [i / n for i in range(1, n)], max(10000, 5 * n)).alias("b")).first()
        return row["n"], [float(b) for b in row["b"] or []]

    rows, found = quantiles(FINEST)
    wanted = min(MOST, n_buckets or math.ceil(rows / ROWS_IN_BUCKET))
    if wanted <= 1 or not found:
        return []
    if wanted > FINEST:
        return quantiles(wanted)[1]
    return [found[i * FINEST // wanted - 1] for i in range(1, wanted)]


def bucket_of(key: Column, cuts: list[float]) -> Column:
    """A non-decreasing integer bucket of `key` (NULL -> 0)."""
    if not cuts:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda b: b < key)), F.lit(0))


def _order(c: str, descending: bool) -> Column:
    return F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()


def _offsets(d: DataFrame, group_cols: list[str], measures: dict[str, Column]) -> DataFrame:
    """Per (group, bucket `_b`): the sum of each measure over the group's earlier buckets."""
    totals = d.groupBy(*group_cols, "_b").agg(*[m.alias(name) for name, m in measures.items()])
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*group_cols, "_b", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in measures])


def running_sum(df: DataFrame, group_cols: list[str], order_col: str, measures: list[str], descending: bool = False,
                n_buckets: int | None = None, prefix: str = "cum_", bucket_key: Column | None = None) -> DataFrame:
    """Add ``cum_<m>``: the sum of `m` over rows of the same group ordered at or before this row.

    `df` must hold one row per (group, order value).  `bucket_key` cuts the
    buckets instead of the order column where groups differ in scale; within a
    group it must not fall when the order column rises.
    """
    key = F.col(order_col).cast("double") if bucket_key is None else bucket_key
    cuts = cut_points(df, key, n_buckets)
    here = [*group_cols, *(["_b"] if cuts else [])]
    w = Window.partitionBy(*here).orderBy(_order(order_col, descending)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if not cuts:
        return df.withColumns({f"{prefix}{m}": F.sum(m).over(w) for m in measures})
    b = bucket_of(key, cuts)
    d = df.withColumn("_b", -b if descending else b)
    d = join_null_safe(d, _offsets(d, group_cols, {f"_o_{m}": F.sum(m) for m in measures}), here, "left")
    return d.withColumns({f"{prefix}{m}": F.col(f"_o_{m}") + F.sum(m).over(w) for m in measures}).drop(
        "_b", *[f"_o_{m}" for m in measures])


def row_buckets(df: DataFrame, order: list[tuple[str, bool]], n_buckets: int | None = None) -> Column | None:
    """Buckets that follow the order [(column, descending), ...]; None where one is enough.

    Where many rows share a value of the first column, that value stands alone
    and its rows are cut by the second column.
    """
    (first, desc), key = order[0], F.col(order[0][0]).cast("double")
    cuts = cut_points(df, key, n_buckets)
    if not cuts:
        return None
    b = bucket_of(key, cuts)
    common = sorted({c for c, d in zip(cuts, cuts[1:], strict=False) if c == d})
    if not common or len(order) == 1 or df.schema[order[1][0]].dataType.typeName() == "string":
        return -b if desc else b
    alone = F.coalesce(key.isin(common), F.lit(False))
    b = 2 * b + alone.cast("int")
    second = F.col(order[1][0]).cast("double")
    inner = cut_points(df.where(alone), second, max(1, len(cuts) - len(set(cuts)) + len(common)))
    part = F.when(alone, -bucket_of(second, inner) if order[1][1] else bucket_of(second, inner)).otherwise(0)
    return (-b if desc else b).cast("long") * (2 * len(inner) + 2) + part


def global_row_number(df: DataFrame, group_cols: list[str], order: list[tuple[str, bool]],
                      n_buckets: int | None = None, name: str = "rn") -> DataFrame:
    """1-based row number within each group for the order [(column, descending), ...]."""
    b = row_buckets(df, order, n_buckets)
    here = [*group_cols, *([] if b is None else ["_b"])]
    number = F.row_number().over(Window.partitionBy(*here).orderBy(*[_order(c, dsc) for c, dsc in order]))
    if b is None:
        return df.withColumn(name, number.cast("bigint"))
    d = df.withColumn("_b", b)
    d = join_null_safe(d, _offsets(d, group_cols, {"_o": F.count("*")}), here, "left")
    return d.withColumn(name, (F.col("_o") + number).cast("bigint")).drop("_b", "_o")


def value_counts_cumulative(df: DataFrame, group_cols: list[str], value_col: str,
                            n_buckets: int | None = None) -> DataFrame:
    """Per (group, non-null value): ``n`` rows, ``cum_n`` rows at or below it, ``total`` rows in group."""
    vals = (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n")))
    cum = running_sum(vals, group_cols, value_col, ["n"], n_buckets=n_buckets)
    if group_cols:
        tot = vals.groupBy(*group_cols).agg(F.sum("n").alias("total"))
        return join_null_safe(cum, tot, group_cols, "left")
    total = vals.agg(F.sum("n").alias("t")).first()["t"] or 0
    return cum.withColumn("total", F.lit(int(total)).cast("bigint"))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, qs: dict[str, float],
                    method: str = "linear", n_buckets: int | None = None) -> DataFrame:
    """Exact quantiles of non-null `value_col` per group, one column per entry of `qs`.

    ``linear``: interpolate between order statistics at position q * (n - 1).
    ``lower``: the smallest value with at least a share q of values at or below it.
    Groups with no non-null value are absent from the result.
    """
    c = value_counts_cumulative(df, group_cols, value_col, n_buckets)
    v = F.col(value_col).cast("double")
    aggs = []
    for name, q in qs.items():
        if method == "lower":
            aggs.append(F.min(F.when(F.col("cum_n") >= F.lit(q) * F.col("total"), v)).alias(name))
        else:
            pos = F.lit(q) * (F.col("total") - 1)
            aggs.append(F.min(F.when(F.col("cum_n") >= F.floor(pos) + 1, v)).alias(f"_{name}_lo"))
            aggs.append(F.min(F.when(F.col("cum_n") >= F.ceil(pos) + 1, v)).alias(f"_{name}_hi"))
    aggs.append(F.max("total").alias("_total"))
    out = c.groupBy(*group_cols).agg(*aggs)
    if method != "lower":
        for name, q in qs.items():
            pos = F.lit(q) * (F.col("_total") - 1)
            frac = pos - F.floor(pos)
            lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
            out = out.withColumn(name, lo + frac * (hi - lo)).drop(f"_{name}_lo", f"_{name}_hi")
    return out.drop("_total")
