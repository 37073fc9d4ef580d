"""Jobs over hold-out model scores and tuning logs: metrics, baselines, blends, leaderboards."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_div, weighted_blend
from ..operators import evaluation as ev
from ..operators import quality, sampling
from ..operators.ordered import global_row_number
from ..sources.tables import read_table

G, Y, S = "model", "label", "score"


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "validation_scores")


def area_under_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoidal AUC-PR and AUC-ROC per model over every distinct score."""
    return ev.areas(scores(spark, tables_dir), G, Y, S).select(G, "rows", "auc_pr", "auc_roc")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.areas(scores(spark, tables_dir), G, Y, S).select(G, "average_precision")


# Shared by the curve, area and precision checks: cumulative counts per distinct score.
_CUM_SQL = """
with s as (select model, score, count(*) filter (where label = 1) as pos, count(*) filter (where label is distinct from 1) as neg
           from validation_scores where score is not null group by model, score),
c as (select model, score, pos, neg,
             sum(pos) over (partition by model order by score desc rows between unbounded preceding and current row) as tp,
             sum(neg) over (partition by model order by score desc rows between unbounded preceding and current row) as fp,
             sum(pos) over (partition by model) as P, sum(neg) over (partition by model) as N
      from s)
"""

AREA_UNDER_CURVES_SQL = _CUM_SQL + """
select model, sum(pos + neg) as rows,
       sum(case when P = 0 then 0 else pos / P end *
           ((case when tp + fp = 0 then 0 else tp / (tp + fp) end) +
            (case when (tp - pos) + (fp - neg) = 0 then (case when tp + fp = 0 then 0 else tp / (tp + fp) end)
                  else (tp - pos) / ((tp - pos) + (fp - neg)) end)) / 2) as auc_pr,
       sum(case when N = 0 then 0 else neg / N end *
           ((case when P = 0 then 0 else tp / P end) + (case when P = 0 then 0 else (tp - pos) / P end)) / 2) as auc_roc
from c group by model
"""

AVERAGE_PRECISION_SQL = _CUM_SQL + """
select model, case when max(P) > 0 then sum(pos / P * (tp / (tp + fp))) end as average_precision
from c group by model
"""


def pr_roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.curves(scores(spark, tables_dir), G, Y, S)


PR_ROC_CURVES_SQL = _CUM_SQL + """
select model, score as threshold, tp, fp, case when tp + fp = 0 then 0 else tp / (tp + fp) end as precision,
       case when P = 0 then 0 else tp / P end as recall, case when N = 0 then 0 else fp / N end as fpr
from c
"""


def _counts(spark, tables_dir, threshold=0.5):
    return ev.confusion_counts(scores(spark, tables_dir), G, Y, S, threshold)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(_counts(spark, tables_dir), G)


_CONF_SQL = """
with k as (select model, count(*) filter (where score >= 0.5 and label = 1) as tp,
                  count(*) filter (where score < 0.5 and label is distinct from 1) as tn,
                  count(*) filter (where score >= 0.5 and label is distinct from 1) as fp,
                  count(*) filter (where score < 0.5 and label = 1) as fn
           from validation_scores where score is not null group by model)
"""

CONFUSION_MATRIX_SQL = _CONF_SQL + """
select model, tp, tn, fp, fn, coalesce(tp / nullif(tp + fn, 0), 0) as tpr, coalesce(fn / nullif(tp + fn, 0), 0) as fnr,
       coalesce(tn / nullif(tn + fp, 0), 0) as tnr, coalesce(fp / nullif(tn + fp, 0), 0) as fpr
from k
"""


def binary_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return ev.binary_metrics(_counts(spark, tables_dir, threshold), G)


BINARY_METRICS_SQL = _CONF_SQL + """
, m as (select model, tp, tn, fp, fn, coalesce(tp / nullif(tp + fp, 0), 0) as p, coalesce(tp / nullif(tp + fn, 0), 0) as r from k)
select model, coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) as accuracy, p as precision, r as recall,
       coalesce(2 * p * r / nullif(p + r, 0), 0) as f1
from m
"""


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.weighted_metrics(_counts(spark, tables_dir), G)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(_counts(spark, tables_dir), G)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = [round(0.10 + 0.05 * i, 2) for i in range(16)]
    return ev.threshold_sweep(scores(spark, tables_dir), G, Y, S, grid)


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.brier_score(scores(spark, tables_dir), G, Y, S)


BRIER_SCORE_SQL = """
select model, count(*) filter (where score is not null and label is not null) as rows,
       avg(case when score is not null and label is not null then (score - label) * (score - label) end) as brier
from validation_scores group by model
"""


def compare_models(spark: SparkSession, tables_dir: str, baseline: str = "logreg", target: float = 0.80) -> DataFrame:
    """AUC-PR, AUC-ROC, accuracy and F1 per model, with gain over `baseline` and gap to `target`."""
    df = scores(spark, tables_dir)
    a = ev.areas(df, G, Y, S).select(G, "auc_pr", "auc_roc")
    b = ev.binary_metrics(ev.confusion_counts(df, G, Y, S, 0.5), G).select(G, "accuracy", "f1")
    models = df.select(G).distinct()
    j = models.join(a, G, "left").join(b, G, "left").fillna(0.0, ["auc_pr", "auc_roc", "accuracy", "f1"])
    base = j.where(F.col(G) == baseline).select(F.col("auc_pr").alias("_base")).first()
    base_v = float(base["_base"]) if base else 0.0
    gain = F.col("auc_pr") - F.lit(base_v)
    return j.select(G, "auc_pr", "auc_roc", "accuracy", "f1", gain.alias("gain"),
                    (F.lit(100.0) * gain / F.lit(base_v)).alias("gain_pct") if base_v != 0
                    else F.lit(None).cast("double").alias("gain_pct"),
                    (F.lit(target) - F.col("auc_pr")).alias("gap_to_target"))


def check_binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_binary_label(scores(spark, tables_dir), Y, G)


CHECK_BINARY_LABEL_SQL = """
with g as (select model, count(*) as rows, count(*) filter (where label is null) as null_labels,
                  count(*) filter (where label is not null and label not in (0, 1)) as invalid,
                  count(*) filter (where label = 1) as positives, count(*) filter (where label = 0) as negatives
           from validation_scores group by model),
a as (select * from g union all
      select 'all', sum(rows), sum(null_labels), sum(invalid), sum(positives), sum(negatives) from g)
select model, rows::bigint as rows, null_labels::bigint as null_labels, invalid::bigint as invalid,
       positives::bigint as positives, negatives::bigint as negatives,
       invalid = 0 and positives > 0 and negatives > 0 as passed
from a
"""


def modulo_kfold(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return sampling.modulo_kfold(scores(spark, tables_dir), "sample_id", k).select("score_row", "sample_id", "fold")


MODULO_KFOLD_SQL = "select score_row, sample_id, cast(sample_id % 3 as int) as fold from validation_scores"


def ensemble_blend(spark: SparkSession, tables_dir: str, weight_logreg: float = 0.3, weight_gbt: float = 0.7) -> DataFrame:
    """Weighted mean of the two models' scores for samples scored by both; 1 at >= 0.5."""
    blended = weighted_blend({"logreg_score": weight_logreg, "gbt_score": weight_gbt})
    df = scores(spark, tables_dir)
    g = df.groupBy("sample_id").agg(
        F.max("label").alias("label"),
        F.count_if(F.col(G) == "logreg").alias("_nl"), F.count_if(F.col(G) == "gbt").alias("_ng"),
        F.max(F.when(F.col(G) == "logreg", F.col(S))).alias("logreg_score"),
        F.max(F.when(F.col(G) == "gbt", F.col(S))).alias("gbt_score"))
    return (g.where((F.col("_nl") > 0) & (F.col("_ng") > 0))
            .select("sample_id", F.col("label").cast("int"), "logreg_score", "gbt_score", blended.alias("blended"))
            .withColumn("predicted", F.when(F.col("blended").isNull(), F.lit(None))
                        .when(F.col("blended") >= 0.5, 1).otherwise(0).cast("int")))


ENSEMBLE_BLEND_SQL = """
with g as (select sample_id, max(label) as label, count(*) filter (where model = 'logreg') nl,
                  count(*) filter (where model = 'gbt') ng,
                  max(case when model = 'logreg' then score end) as logreg_score,
                  max(case when model = 'gbt' then score end) as gbt_score
           from validation_scores group by sample_id)
select sample_id, label::int as label, logreg_score, gbt_score, 0.3 * logreg_score + 0.7 * gbt_score as blended,
       cast(case when 0.3 * logreg_score + 0.7 * gbt_score is null then null
                 when 0.3 * logreg_score + 0.7 * gbt_score >= 0.5 then 1 else 0 end as int) as predicted
from g where nl > 0 and ng > 0
"""


def select_pseudo_labels(spark: SparkSession, tables_dir: str, min_prob: float = 0.9, top_pct: float = 0.1,
                         pseudo_weight: float = 0.3, model: str = "gbt") -> DataFrame:
    """The most confident scores on each side as down-weighted pseudo-labels."""
    df = scores(spark, tables_dir).where((F.col(G) == model) & F.col(S).isNotNull()).select("sample_id", S)
    return pseudo_labels(df, "sample_id", S, min_prob, top_pct, pseudo_weight)


def pseudo_labels(df: DataFrame, id_col: str, score_col: str, min_prob: float = 0.9, top_pct: float = 0.1,
                  pseudo_weight: float = 0.3) -> DataFrame:
    """Keep floor(count * top_pct) highest scores >= min_prob (label 1) and lowest <= 1 - min_prob (label 0).

    Ties go to the lower id.  Positions are bucketed global row numbers, so
    neither side is ranked inside one task.
    """
    s = F.col(score_col)
    low = round(1.0 - min_prob, 12)
    side = F.when(s >= F.lit(min_prob), 1).when(s <= F.lit(low), 0)
    d = df.withColumn("pseudo_label", side.cast("int")).where(F.col("pseudo_label").isNotNull())
    counts = {r["pseudo_label"]: r["n"] for r in d.groupBy("pseudo_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    d = d.withColumn("_key", F.when(F.col("pseudo_label") == 1, -s).otherwise(s))
    d = global_row_number(d, ["pseudo_label"], [("_key", False), (id_col, False)], name="_rn")
    keep_pos, keep_neg = (math.floor(round(counts.get(k, 0) * top_pct, 9)) for k in (1, 0))
    keep = F.when(F.col("pseudo_label") == 1, F.lit(keep_pos)).otherwise(F.lit(keep_neg))
    return d.where(F.col("_rn") <= keep).select(id_col, score_col, "pseudo_label",
                                                F.lit(float(pseudo_weight)).alias("weight"))


SELECT_PSEUDO_LABELS_SQL = """
with s as (select sample_id, score, case when score >= 0.9 then 1 when score <= 0.1 then 0 end as side
           from validation_scores where model = 'gbt' and score is not null),
r as (select *, row_number() over (partition by side order by case when side = 1 then -score else score end, sample_id) as rn,
             count(*) over (partition by side) as n
      from s where side is not null)
select sample_id, score, side::int as pseudo_label, 0.3::double as weight from r where rn <= floor(n * 0.1)
"""


def dummy_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority class, train prior and constant one half scored on the hold-out labels."""
    train = read_table(spark, tables_dir, "review_records")
    tr = train.agg(F.count_if(F.col("helpful_vote") > 0).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    prior = tr["pos"] / tr["n"] if tr["n"] else 0.0
    majority = 1.0 if tr["pos"] >= tr["n"] - tr["pos"] else 0.0
    test = scores(spark, tables_dir).groupBy("sample_id").agg(F.max("label").alias("label"))
    strategies = [("majority", majority), ("prior", float(prior)), ("half", 0.5)]
    agg = test.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == 1).alias("_pos"),
                   *[F.count_if(F.col("label") == F.lit(1 if v >= 0.5 else 0)).alias(f"_hit{i}")
                     for i, (_, v) in enumerate(strategies)])
    items = F.array(*[F.struct(F.lit(n).alias("strategy"), F.lit(float(v)).alias("score"),
                               F.col(f"_hit{i}").alias("_hit")) for i, (n, v) in enumerate(strategies)])
    return agg.select("test_rows", "_pos", F.inline(items)).select(
        "strategy", "score", safe_div(F.col("_hit"), F.col("test_rows")).alias("accuracy"),
        safe_div(F.col("_pos"), F.col("test_rows")).alias("average_precision"), "test_rows")


def cv_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration: fold count, mean/std/min/max AUC-PR and rank within its study.

    A fold logged twice counts once (latest finished_at, then highest
    trial_id); failed folds (NULL AUC-PR) are left out.
    """
    t = read_table(spark, tables_dir, "tuning_trials")
    latest = t.groupBy("study", "config_no", "fold").agg(
        F.max_by(F.col("auc_pr"), F.struct("finished_at", "trial_id")).alias("auc_pr"))
    stats = latest.groupBy("config_no").agg(
        F.first("study").alias("study"), F.count("auc_pr").alias("folds"), F.avg("auc_pr").alias("mean_auc_pr"),
        F.stddev_samp("auc_pr").alias("std_auc_pr"), F.min("auc_pr").alias("min_auc_pr"),
        F.max("auc_pr").alias("max_auc_pr"))
    w = Window.partitionBy("study", F.col("folds") > 0).orderBy(F.desc("mean_auc_pr"), F.asc("config_no"))
    rank = F.when(F.col("folds") > 0, F.row_number().over(w)).cast("int")
    return stats.select("config_no", "study", "folds", "mean_auc_pr", "std_auc_pr", "min_auc_pr", "max_auc_pr",
                        rank.alias("rank"))


CV_LEADERBOARD_SQL = """
with l as (select study, config_no, fold, arg_max(auc_pr, (finished_at, trial_id)) as auc_pr
           from tuning_trials group by study, config_no, fold),
s as (select config_no, min(study) as study, count(auc_pr) as folds, avg(auc_pr) as mean_auc_pr,
             stddev_samp(auc_pr) as std_auc_pr, min(auc_pr) as min_auc_pr, max(auc_pr) as max_auc_pr
      from l group by config_no)
select *, cast(case when folds > 0 then row_number() over (partition by study, folds > 0
                                                         order by mean_auc_pr desc, config_no) end as int) as rank
from s
"""

