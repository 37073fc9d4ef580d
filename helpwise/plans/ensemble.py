"""Both saved helpfulness models and their weighted blend, compared on the test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import weighted_blend
from ..models.stages import load_model
from ..operators import evaluation as ev
from ..session import new_work_dir
from ..sources.sinks import write_record
from .modeling import LABEL, featurized, fit_gbt, fit_logreg, score_frame


def blend_quality(scored: DataFrame, weights: dict[str, float], label: str = LABEL) -> DataFrame:
    """One row of metrics per score column of `weights` and one for their blend, 'ensemble'.

    Every row of `scored` counts, repeated ones too.
    """
    scores = {name: F.col(name) for name in weights} | {"ensemble": weighted_blend(weights)}
    long = scored.select(label, F.inline(F.array(*[F.struct(F.lit(n).alias("model"), p.alias("p")) for n, p in scores.items()])))
    cells = ev.confusion_counts(long, "model", label, "p")
    found = ev.areas(long, "model", label, "p").join(ev.binary_metrics(cells, "model").select("model", "accuracy"), "model")
    return found.join(ev.weighted_metrics(cells, "model"), "model").select(
        "model", "rows", "auc_pr", "auc_roc", "accuracy", "precision_weighted", "recall_weighted", "f1_weighted")


def evaluate_ensemble(spark: SparkSession, tables_dir: str, weight_logreg: float = 0.3, weight_gbt: float = 0.7,
                      logreg_dir: str | None = None, gbt_dir: str | None = None) -> DataFrame:
    """Load both saved models, score the test rows with each, and report both and their blend.

    The second model scores the rows that the first one returns, so both
    probabilities stand in one row and repeated review ids need no join.  A
    model whose folder is not given is trained and saved first.
    """
    weights = {"logreg": weight_logreg, "gbt": weight_gbt}
    weighted_blend(weights)  # wrong weights fail before any training
    out = new_work_dir(spark, "ensemble")
    rows = None
    if logreg_dir is None:
        logreg_dir = f"{out}/logreg"
        rows = fit_logreg(spark, tables_dir, logreg_dir)[2]
    rows = featurized(spark, tables_dir) if rows is None else rows
    if gbt_dir is None:
        gbt_dir = f"{out}/gbt"
        fit_gbt(spark, tables_dir, gbt_dir, d=rows)
    scored = rows.where("split = 'test'")
    for name, folder in (("logreg", logreg_dir), ("gbt", gbt_dir)):
        model, sidecar = load_model(folder)
        scored = score_frame(model, sidecar, scored).select(*scored.columns, F.col("probability_helpful").alias(name))
    scored.select(LABEL, *weights).write.parquet(f"{out}/scores")
    rows.unpersist()
    blend_quality(spark.read.parquet(f"{out}/scores"), weights).write.parquet(f"{out}/metrics")
    found = spark.read.parquet(f"{out}/metrics")
    write_record(spark, {"weights": weights, "metrics": {r["model"]: r.asDict() for r in found.collect()}}, f"{out}/run_record")
    return found
