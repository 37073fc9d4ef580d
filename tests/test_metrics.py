import pytest
from pyspark.sql import functions as F

from helpwise.operators import evaluation as ev
from helpwise.operators.labels import class_weights


def four_rows(spark):
    return spark.createDataFrame([("m", 1, 0.9), ("m", 0, 0.8), ("m", 1, 0.7), ("m", 0, 0.1), ("m", 1, None)],
                                 "model string, label int, score double")


def test_areas_on_the_documented_case(spark):
    r = ev.areas(four_rows(spark), "model", "label", "score").first()
    assert r["rows"] == 4
    assert r["auc_roc"] == pytest.approx(0.75)
    assert r["auc_pr"] == pytest.approx(0.791667, abs=1e-6)
    assert r["average_precision"] == pytest.approx(0.833333, abs=1e-6)


def test_brier(spark):
    r = ev.brier_score(four_rows(spark), "model", "label", "score").first()
    assert r["rows"] == 4 and r["brier"] == pytest.approx(0.1875)


def test_areas_match_brute_force_with_ties(spark):
    import random

    rnd = random.Random(7)
    rows = [("a", rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    got = ev.areas(df, "model", "label", "score").first()
    P = sum(r[1] for r in rows)
    N = len(rows) - P
    pts = []
    for t in sorted({r[2] for r in rows}, reverse=True):
        tp = sum(1 for r in rows if r[2] >= t and r[1] == 1)
        fp = sum(1 for r in rows if r[2] >= t and r[1] == 0)
        pts.append((tp, fp))
    roc, pr, ap, prev = 0.0, 0.0, 0.0, (0, 0)
    first_prec = pts[0][0] / sum(pts[0])
    for tp, fp in pts:
        roc += (fp - prev[1]) / N * (tp + prev[0]) / P / 2
        prec = tp / (tp + fp)
        pprec = first_prec if prev == (0, 0) else prev[0] / (prev[0] + prev[1])
        pr += (tp - prev[0]) / P * (prec + pprec) / 2
        ap += (tp - prev[0]) / P * prec
        prev = (tp, fp)
    assert got["auc_roc"] == pytest.approx(roc)
    assert got["auc_pr"] == pytest.approx(pr)
    assert got["average_precision"] == pytest.approx(ap)


def counts_frame(spark, tp, tn, fp, fn):
    return spark.createDataFrame([("m", tp, tn, fp, fn)], "model string, tp long, tn long, fp long, fn long")


def test_golden_binary_and_report(spark):
    c = counts_frame(spark, 420888, 1240988, 61063, 12341)
    b = ev.binary_metrics(c, "model").first()
    assert (b["precision"], b["recall"], b["f1"], b["accuracy"]) == pytest.approx((0.873300, 0.971514, 0.919793, 0.957699), abs=1e-6)
    rep = {r["item"]: r for r in ev.classification_report(c, "model").collect()}
    assert rep["macro avg"]["f1"] == pytest.approx(0.945534, abs=1e-6)
    assert rep["accuracy"]["precision"] is None


def test_golden_weighted(spark):
    w = ev.weighted_metrics(counts_frame(spark, 115487, 173008, 204257, 7964), "model").first()
    assert (w["precision_weighted"], w["recall_weighted"], w["f1_weighted"]) == pytest.approx((0.809344, 0.576165, 0.595508), abs=1e-6)


def test_class_weight_rule(spark):
    small = spark.createDataFrame([(1,), (0,), (0,), (0,), (None,)], "label int")
    w = {r["label"]: (r["rows"], r["weight"]) for r in class_weights(small, "label").collect()}
    assert w == {0: (3, 1.0), 1: (1, 3.0)}
    skewed = spark.createDataFrame([(1,)] + [(0,)] * 30, "label int")
    assert {r["label"]: r["weight"] for r in class_weights(skewed, "label").collect()}[1] == 10.0


def test_single_class_is_an_error(spark):
    with pytest.raises(Exception):
        class_weights(spark.createDataFrame([(0,), (0,)], "label int"), "label").collect()
