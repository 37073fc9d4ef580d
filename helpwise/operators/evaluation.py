"""Binary-classification metrics over (group, label, score) rows.

Curves and areas are exact: one point per distinct score.  Rows are first
counted per (group, score); cumulative true and false positives come from
bucketed running sums (``operators.ordered``), so a model with billions of
scored rows is never ordered inside one task.  Each trapezoid needs the
previous point, which is the row's cumulative count minus its own count, so
no ``lag`` window is needed either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from .ordered import running_sum


def score_counts(df: DataFrame, group_col: str, label_col: str, score_col: str) -> DataFrame:
    """Per (group, distinct score): positives and negatives, with cumulative counts at score >= t."""
    s = df.where(F.col(score_col).isNotNull())
    per = s.groupBy(group_col, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) != 1).alias("neg"))
    cum = running_sum(per, [group_col], "threshold", ["pos", "neg"], descending=True)
    totals = per.groupBy(group_col).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, group_col, "left")


def curves(df: DataFrame, group_col: str, label_col: str, score_col: str) -> DataFrame:
    """Threshold, tp, fp, precision, recall and false-positive rate per distinct score."""
    c = score_counts(df, group_col, label_col, score_col)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return c.select(group_col, "threshold", tp.alias("tp"), fp.alias("fp"),
                    safe_div(tp, tp + fp).alias("precision"), safe_div(tp, F.col("P")).alias("recall"),
                    safe_div(fp, F.col("N")).alias("fpr"))


def areas(df: DataFrame, group_col: str, label_col: str, score_col: str) -> DataFrame:
    """Rows, trapezoidal AUC-PR and AUC-ROC, and step-wise average precision per group."""
    c = score_counts(df, group_col, label_col, score_col)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    prec = safe_div(tp, tp + fp)
    prev_prec = F.when(ptp + pfp == 0, prec).otherwise(safe_div(ptp, ptp + pfp))
    d_recall = safe_div(F.col("pos"), F.col("P"))
    roc = safe_div(F.col("neg"), F.col("N")) * (safe_div(tp, F.col("P")) + safe_div(ptp, F.col("P"))) / 2
    return c.groupBy(group_col).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum(d_recall * (prec + prev_prec) / 2).alias("auc_pr"),
        F.sum(roc).alias("auc_roc"),
        F.when(F.max("P") > 0, F.sum(d_recall * prec)).alias("average_precision"),
    )


def confusion_counts(df: DataFrame, group_col: str | None, label_col: str, score_col: str,
                     threshold: float = 0.5) -> DataFrame:
    """tp, tn, fp, fn per group (absent cells 0), predicting 1 when score >= threshold."""
    s = df.where(F.col(score_col).isNotNull())
    pred = F.col(score_col) >= F.lit(threshold)
    y = F.col(label_col) == 1
    aggs = [F.count_if(pred & y).alias("tp"), F.count_if(~pred & ~y).alias("tn"),
            F.count_if(pred & ~y).alias("fp"), F.count_if(~pred & y).alias("fn")]
    return s.groupBy(group_col).agg(*aggs) if group_col else s.agg(*aggs)


def _f1(p: Column, r: Column) -> Column:
    return safe_div(2 * p * r, p + r)


def class_metrics(tp: Column, tn: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Precision/recall/F1 of each class, supports and accuracy from confusion counts."""
    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    return {"p1": p1, "r1": r1, "f1_1": _f1(p1, r1), "p0": p0, "r0": r0, "f1_0": _f1(p0, r0),
            "s1": tp + fn, "s0": tn + fp, "n": tp + tn + fp + fn, "acc": safe_div(tp + tn, tp + tn + fp + fn)}


def binary_metrics(counts: DataFrame, group_col: str) -> DataFrame:
    m = class_metrics(*[F.col(c) for c in ["tp", "tn", "fp", "fn"]])
    return counts.select(group_col, m["acc"].alias("accuracy"), m["p1"].alias("precision"),
                         m["r1"].alias("recall"), m["f1_1"].alias("f1"))


def weighted_metrics(counts: DataFrame, group_col: str) -> DataFrame:
    m = class_metrics(*[F.col(c) for c in ["tp", "tn", "fp", "fn"]])

    def w(a, b):
        return safe_div(a * m["s0"] + b * m["s1"], m["n"])

    return counts.select(group_col, w(m["p0"], m["p1"]).alias("precision_weighted"),
                         w(m["r0"], m["r1"]).alias("recall_weighted"), w(m["f1_0"], m["f1_1"]).alias("f1_weighted"))


def classification_report(counts: DataFrame, group_col: str) -> DataFrame:
    m = class_metrics(*[F.col(c) for c in ["tp", "tn", "fp", "fn"]])
    null = F.lit(None).cast("double")

    def row(item, p, r, f, s):
        return F.struct(F.lit(item).alias("item"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def wavg(a, b):
        return safe_div(a * m["s0"] + b * m["s1"], m["n"])

    rows = F.array(
        row("0", m["p0"], m["r0"], m["f1_0"], m["s0"]),
        row("1", m["p1"], m["r1"], m["f1_1"], m["s1"]),
        row("accuracy", null, null, m["acc"], m["n"]),
        row("macro avg", (m["p0"] + m["p1"]) / 2, (m["r0"] + m["r1"]) / 2, (m["f1_0"] + m["f1_1"]) / 2, m["n"]),
        row("weighted avg", wavg(m["p0"], m["p1"]), wavg(m["r0"], m["r1"]), wavg(m["f1_0"], m["f1_1"]), m["n"]),
    )
    return counts.select(group_col, F.inline(rows))


def confusion_matrix(counts: DataFrame, group_col: str) -> DataFrame:
    tp, tn, fp, fn = [F.col(c) for c in ["tp", "tn", "fp", "fn"]]
    return counts.select(group_col, "tp", "tn", "fp", "fn", safe_div(tp, tp + fn).alias("tpr"),
                         safe_div(fn, tp + fn).alias("fnr"), safe_div(tn, tn + fp).alias("tnr"),
                         safe_div(fp, tn + fp).alias("fpr"))


def threshold_sweep(df: DataFrame, group_col: str, label_col: str, score_col: str,
                    thresholds: list[float]) -> DataFrame:
    """Precision, recall and F1 of class 1 at each threshold, in one aggregate; best F1 flagged."""
    s = df.where(F.col(score_col).isNotNull())
    y = F.col(label_col) == 1
    aggs = [F.count_if(y).alias("_P")]
    for i, t in enumerate(thresholds):
        pred = F.col(score_col) >= F.lit(t)
        aggs += [F.count_if(pred & y).alias(f"_tp{i}"), F.count_if(pred & ~y).alias(f"_fp{i}")]
    g = s.groupBy(group_col).agg(*aggs)
    items = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_tp{i}").alias("tp"),
                               F.col(f"_fp{i}").alias("fp")) for i, t in enumerate(thresholds)])
    long = g.select(group_col, "_P", F.inline(items))
    p = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_div(F.col("tp"), F.col("_P"))
    long = long.select(group_col, "threshold", p.alias("precision"), r.alias("recall"), _f1(p, r).alias("f1"))
    w = Window.partitionBy(group_col).orderBy(F.desc("f1"), F.asc("threshold"))
    return long.withColumn("best", F.row_number().over(w) == 1)


def brier_score(df: DataFrame, group_col: str, label_col: str, score_col: str) -> DataFrame:
    both = F.col(score_col).isNotNull() & F.col(label_col).isNotNull()
    sq = F.when(both, F.pow(F.col(score_col) - F.col(label_col).cast("double"), 2))
    return df.groupBy(group_col).agg(F.count_if(both).alias("rows"), F.avg(sq).alias("brier"))
