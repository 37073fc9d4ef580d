"""Outputs that must not change or lose rows: stream totals, CSV values, boosting rounds, negation factors."""

from pyspark.sql import functions as F

from helpwise.models.stages import best_round, fit_gbt_with_patience
from helpwise.operators.sentiment import add_sentiment


def test_boosting_goes_on_past_a_worse_round(spark):
    assert best_round([0.9, 0.95, 0.8, 0.85], patience=3) == (3, False)
    assert best_round([0.9, 0.95, 0.96, 0.8], patience=2) == (1, True)
    rows = spark.range(600).selectExpr("cast(id % 20 as double) x", "cast(id * 7919 % 20 + id * 31 % 13 > 14 as int) label", "1D w", "id * 31 % 7 = 0 held")
    model = fit_gbt_with_patience(rows, ["x"], "label", "w", "held", max_iter=6, patience=3, num_leaves=2, min_data_in_leaf=1)
    assert model.stages[-1].getNumTrees == 6


def test_each_negation_word_has_its_factor(spark):
    lexicon = {"valence": {"good": 2.0}, "negation": {"not": -0.74, "hardly": -0.2}}
    rows = spark.createDataFrame([("not good",), ("hardly good",), ("good",)], "t string")
    scores = {r.t: r.compound for r in add_sentiment(rows, "t", lexicon).collect()}
    squash = lambda s: s / (s * s + 15) ** 0.5
    assert abs(scores["not good"] - squash(-1.48)) < 1e-9 and abs(scores["hardly good"] - squash(-0.4)) < 1e-9
    assert abs(scores["good"] - squash(2.0)) < 1e-9
