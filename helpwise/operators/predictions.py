"""Checks, clean-up and summaries of prediction files (id, probability, file position)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from .ordered import exact_quantiles, running_sum


def missing(p) -> F.Column:
    return p.isNull() | F.isnan(p)


def validate_predictions(preds: DataFrame, expected_ids: DataFrame, id_col: str = "review_id",
                         prob_col: str = "probability_helpful") -> DataFrame:
    """One row per check with violations and passed; never raises."""
    types = dict(preds.dtypes)
    columns_ok = set(preds.columns) == {id_col, prob_col} and types.get(id_col) == "string" \
        and types.get(prob_col) == "double"
    p = F.col(prob_col)
    stats = preds.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(id_col).isNull() | missing(p)).alias("no_nulls"),
        F.count_if(~missing(p) & ((p < 0) | (p > 1))).alias("in_range"))
    file_ids = preds.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    exp = expected_ids.select(F.col(expected_ids.columns[0]).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    distinct_ids = file_ids.count()
    coverage = exp.join(file_ids, "_id", "left_anti").count()
    unknown = file_ids.join(exp, "_id", "left_anti").count()
    row = stats.first()
    checks = [("columns", 0 if columns_ok else 1), ("no_nulls", row["no_nulls"]), ("in_range", row["in_range"]),
              ("unique_ids", row["rows"] - distinct_ids), ("coverage", coverage), ("unknown_ids", unknown)]
    out = preds.sparkSession.createDataFrame([(c, int(v)) for c, v in checks], "check string, violations bigint")
    return out.withColumn("passed", F.col("violations") == 0)


def dedupe_predictions(preds: DataFrame, strategy: str = "first", id_col: str = "review_id",
                       prob_col: str = "probability_helpful", order_col: str = "row_no") -> DataFrame:
    """One row per id: the first or last row in file order, or the mean of valid probabilities.

    A grouped ``min_by``/``max_by`` is a partial aggregation, so an id repeated
    millions of times is combined map-side.
    """
    row = F.struct(F.col(order_col).alias("o"), F.col(prob_col).alias("p"))
    if strategy == "first":
        agg = preds.groupBy(id_col).agg(F.min_by(row, F.col(order_col)).alias("k"))
        return agg.select(id_col, F.col("k.p").alias(prob_col), F.col("k.o").alias(order_col))
    if strategy == "last":
        agg = preds.groupBy(id_col).agg(F.max_by(row, F.col(order_col)).alias("k"))
        return agg.select(id_col, F.col("k.p").alias(prob_col), F.col("k.o").alias(order_col))
    if strategy == "average":
        p = F.col(prob_col)
        agg = preds.groupBy(id_col).agg(F.avg(F.when(~missing(p), p)).alias(prob_col), F.min(order_col).alias(order_col))
        return agg
    raise ValueError(f"unknown strategy {strategy!r}")


def duplicate_report(preds: DataFrame, id_col: str = "review_id") -> DataFrame:
    per = preds.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.struct(F.col(id_col).alias("id"), F.col("n")), F.struct(-F.col("n"), F.col(id_col)))
    agg = per.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_ids"), top.alias("top"))
    return agg.select(
        F.col("total_rows").cast("bigint").alias("total_rows"), "distinct_ids",
        (F.col("total_rows") - F.col("distinct_ids")).cast("bigint").alias("surplus_rows"),
        safe_div((F.col("total_rows") - F.col("distinct_ids")) * 100.0, F.col("total_rows")).alias("surplus_pct"),
        F.col("top.id").alias("top_id"), F.col("top.n").alias("top_id_rows"))


def multiplicity_histogram(preds: DataFrame, id_col: str = "review_id") -> DataFrame:
    per = preds.groupBy(id_col).agg(F.count(F.lit(1)).alias("multiplicity"))
    return (per.groupBy("multiplicity").agg(F.count(F.lit(1)).alias("ids"))
            .withColumn("rows", F.col("multiplicity") * F.col("ids")))


def prediction_summary(preds: DataFrame, id_col: str = "review_id", prob_col: str = "probability_helpful") -> DataFrame:
    p = F.col(prob_col)
    present = preds.where(~missing(p))
    counts = preds.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(id_col).alias("distinct_ids"),
                       F.count_if(missing(p)).alias("missing"),
                       F.count_if(~missing(p) & ((p < 0) | (p > 1))).alias("out_of_range"),
                       F.avg(F.when(~missing(p), p)).alias("mean"), F.stddev_samp(F.when(~missing(p), p)).alias("std"),
                       F.min(F.when(~missing(p), p)).alias("min"), F.max(F.when(~missing(p), p)).alias("max"))
    qs = exact_quantiles(present.select(prob_col), [], prob_col, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    q = qs.first()
    qv = {k: (q[k] if q else None) for k in ["p25", "p50", "p75", "p90"]}
    out = counts.select("rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("duplicate_rows"),
                        "missing", "out_of_range", "mean", "std", "min", "max",
                        *[F.lit(v).cast("double").alias(k) for k, v in qv.items()])
    return out


def score_histogram(preds: DataFrame, prob_col: str = "probability_helpful", bins: int = 50) -> DataFrame:
    p = F.col(prob_col)
    present = preds.where(~missing(p))
    r = present.agg(F.min(p).alias("lo"), F.max(p).alias("hi")).first()
    spark = preds.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if r["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("bigint").alias("rows"))
    lo, hi = float(r["lo"]), float(r["hi"])
    w = (hi - lo) / bins
    b = F.lit(1) if w == 0 else F.least(F.floor((p - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins))
    counts = present.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    j = grid.join(counts, "bin", "left")
    return j.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")).orderBy("bin")


BANDS = ["0.0-0.3", "0.3-0.5", "0.5-0.7", "0.7-1.0", "missing", "outside"]


def score_bands(preds: DataFrame, prob_col: str = "probability_helpful") -> DataFrame:
    p = F.col(prob_col)
    band = (F.when(missing(p), "missing").when((p < 0) | (p > 1), "outside").when(p <= 0.3, "0.0-0.3")
            .when(p <= 0.5, "0.3-0.5").when(p <= 0.7, "0.5-0.7").otherwise("0.7-1.0"))
    agg = preds.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(band == b).alias(f"_b{i}") for i, b in enumerate(BANDS)])
    items = F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"_b{i}").alias("rows")) for i, b in enumerate(BANDS)])
    return agg.select("_n", F.inline(items)).select("band", "rows", safe_div(F.col("rows"), F.col("_n")).alias("share"))


def score_ecdf(preds: DataFrame, prob_col: str = "probability_helpful") -> DataFrame:
    p = F.col(prob_col)
    present = preds.where(~missing(p)).select((p + F.lit(0.0)).alias("value"))
    per = present.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    total = per.agg(F.sum("rows").alias("t")).first()["t"] or 0
    cum = running_sum(per, [], "value", ["rows"])
    return cum.select("value", "rows", F.col("cum_rows"), safe_div(F.col("cum_rows"), F.lit(total)).alias("cum_share"))
