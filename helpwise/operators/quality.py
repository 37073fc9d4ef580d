"""Data-quality profiles and checks.  Each profile is one scan of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import safe_div


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in schema order: NULL counts and shares, plus the table-wide NULL-cell share.

    Only NULL counts as missing; empty strings, empty arrays and NaN are values.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"), F.col(f"_n{i}").alias("null_count"))
                     for i, c in enumerate(cols)])
    total_nulls = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0))
    out = agg.select("_rows", total_nulls.alias("_all"), F.inline(rows))
    pct = safe_div(F.col("null_count") * 100.0, F.col("_rows"))
    return out.select(
        "pos", "column_name", "null_count",
        (F.col("_rows") - F.col("null_count")).alias("non_null_count"),
        pct.alias("null_pct"),
        (F.col("null_count") == 0).alias("is_complete"),
        (pct > 50).alias("over_half"),
        safe_div(F.col("_all") * 100.0, F.col("_rows") * len(cols)).alias("table_null_pct"),
    ).orderBy("pos").drop("pos")


def check_not_null(df: DataFrame, required: list[str]) -> DataFrame:
    """One row per required column: ``not_null:<col>``, violations, passed.  Never raises."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(required)])
    rows = F.array(*[F.struct(F.lit(f"not_null:{c}").alias("check"), F.col(f"_v{i}").alias("violations"))
                     for i, c in enumerate(required)])
    return agg.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def check_unique_key(df: DataFrame, key_col: str) -> DataFrame:
    """Rows against distinct non-NULL keys; distinct counting is a two-level aggregate, not one task."""
    per_key = df.groupBy(key_col).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(F.sum("_n").alias("rows"), F.count(F.col(key_col)).alias("distinct_ids"))
    return agg.select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_ids",
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_ids")).cast("bigint").alias("surplus")) \
        .withColumn("passed", F.col("surplus") == 0)


def check_binary_label(df: DataFrame, label_col: str, group_col: str | None = None, all_name: str = "all") -> DataFrame:
    """Per group and overall: NULL, invalid, positive and negative label counts and a pass flag."""
    lab = F.col(label_col)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(lab.isNull()).alias("null_labels"),
            F.count_if(lab.isNotNull() & ~lab.isin(0, 1)).alias("invalid"),
            F.count_if(lab == 1).alias("positives"), F.count_if(lab == 0).alias("negatives")]
    if group_col:
        g = df.groupBy(F.col(group_col).alias("model")).agg(*aggs)
        total = g.agg(*[F.sum(c).cast("bigint").alias(c) for c in ["rows", "null_labels", "invalid", "positives", "negatives"]])
        out = g.unionByName(total.withColumn("model", F.lit(all_name)))
    else:
        out = df.agg(*aggs).withColumn("model", F.lit(all_name))
    return out.select("model", "rows", "null_labels", "invalid", "positives", "negatives",
                      ((F.col("invalid") == 0) & (F.col("positives") > 0) & (F.col("negatives") > 0)).alias("passed"))


def null_cooccurrence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where both, only `a`, or only `b` is NULL; every pattern appears."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 F.count_if(F.col(a).isNull() & F.col(b).isNull()).alias("both"),
                 F.count_if(F.col(a).isNull() & F.col(b).isNotNull()).alias("first"),
                 F.count_if(F.col(a).isNotNull() & F.col(b).isNull()).alias("second"))
    rows = F.array(F.struct(F.lit("both").alias("pattern"), F.col("both").alias("products")),
                   F.struct(F.lit(f"{a}_only").alias("pattern"), F.col("first").alias("products")),
                   F.struct(F.lit(f"{b}_only").alias("pattern"), F.col("second").alias("products")))
    return agg.select("_n", F.inline(rows)).select("pattern", "products",
                                                   safe_div(F.col("products"), F.col("_n")).alias("share"))


def null_rate_by_group(df: DataFrame, group_col: str, value_col: str, top: int = 10) -> DataFrame:
    """The `top` groups with the highest NULL share of `value_col` (NULL is a group of its own)."""
    g = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("products"),
                                  F.count_if(F.col(value_col).isNull()).alias("null_prices"))
    g = g.withColumn("null_pct", safe_div(F.col("null_prices") * 100.0, F.col("products")))
    return g.orderBy(F.desc("null_pct"), F.desc("products"), F.col(group_col).asc_nulls_first()).limit(top)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def suggest_imputation(df: DataFrame, median_fn=None) -> DataFrame:
    """Per column: NULL count, a strategy (none, drop, median, mean, mode, constant) and a fill value.

    All columns' counts, means and spreads come from one aggregate; string
    modes from one grouped count per string column; medians from the exact
    quantile helper.  Fill values are rendered as text.
    """
    from .ordered import exact_quantiles

    fields = df.schema.fields
    num = [f.name for f in fields if isinstance(f.dataType, _NUMERIC)]
    strs = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
    for c in num:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_mean_{c}"), F.stddev_samp(F.col(c).cast("double")).alias(f"_std_{c}")]
    stats = df.agg(*aggs).first()
    rows_n = stats["_rows"]
    out = []
    for i, f in enumerate(fields):
        nulls = stats[f"_n{i}"]
        c = f.name
        if nulls == 0:
            out.append((c, nulls, "none", None))
        elif c in num:
            if nulls < 0.05 * rows_n:
                out.append((c, nulls, "drop", None))
                continue
            mean, std = stats[f"_mean_{c}"], stats[f"_std_{c}"]
            if mean is not None and std is not None and mean != 0 and std / mean > 1:
                med = exact_quantiles(df, [], c, {"m": 0.5}).first()
                out.append((c, nulls, "median", _short(med["m"] if med else None)))
            else:
                out.append((c, nulls, "mean", _short(mean)))
        elif c in strs:
            top = (df.where(F.col(c).isNotNull()).groupBy(c).count()
                   .orderBy(F.desc("count"), F.asc(c)).limit(1).first())
            if top is not None and top["count"] > 0.5 * rows_n:
                out.append((c, nulls, "mode", top[c]))
            else:
                out.append((c, nulls, "constant", "Unknown"))
        else:
            out.append((c, nulls, "constant", None))
    schema = "column_name string, null_count bigint, strategy string, fill_value string"
    return df.sparkSession.createDataFrame(out, schema)


def _short(x):
    if x is None:
        return None
    if isinstance(x, float) and x.is_integer():
        return str(x)
    return repr(x) if isinstance(x, float) else str(x)
