"""Blended scores on rows made up for the test, and both saved models on the small tables."""

import pytest

from helpwise.plans import ensemble

ROWS = [(1, 0.9, 0.2), (1, 0.4, 0.9), (0, 0.6, 0.1), (0, 0.1, 0.3), (0, 0.1, 0.3)]


def test_every_row_counts_for_every_model(spark):
    scored = spark.createDataFrame(ROWS, "is_helpful int, logreg double, gbt double")
    found = {r["model"]: r for r in ensemble.blend_quality(scored, {"logreg": 0.3, "gbt": 0.7}).collect()}
    assert {m: r["rows"] for m, r in found.items()} == {"logreg": 5, "gbt": 5, "ensemble": 5}
    # Blended scores: 0.41, 0.75, 0.25, 0.24, 0.24, so both helpful rows come first but only one reaches 0.5.
    assert found["ensemble"]["auc_roc"] == pytest.approx(1) and found["ensemble"]["accuracy"] == pytest.approx(0.8)
    assert found["logreg"]["auc_roc"] == pytest.approx(5 / 6) and found["logreg"]["accuracy"] == pytest.approx(0.6)
    assert found["gbt"]["auc_roc"] == pytest.approx(4 / 6) and found["gbt"]["accuracy"] == pytest.approx(0.8)


def test_weights_must_sum_to_one(spark, sf001):
    with pytest.raises(ValueError, match="sum to 1"):
        ensemble.evaluate_ensemble(spark, sf001, weight_gbt=0.6)
