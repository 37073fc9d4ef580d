"""Arriving rows against stored ones, on rows made up for the test."""

import math
import random

from helpwise.operators import drift, ordered
from helpwise.plans.drift import compare_reviews

SCHEMA = "x double, who string"


def figures(spark, base, arrivals):
    counts = drift.value_counts_of_sides(spark.createDataFrame(base, SCHEMA), spark.createDataFrame(arrivals, SCHEMA), ["x"], ["who"])
    return {r["feature"]: r for r in drift.drift_figures(counts, ["x"], ["who"]).collect()}


def brute_gap(base, arrivals):
    def share(side, v):
        return sum(x <= v for x in side) / len(side)
    return max(abs(share(base, v) - share(arrivals, v)) for v in base + arrivals)


def test_documented_gap_and_missing_values(spark):
    base = [(1.0, "a"), (2.0, "a"), (3.0, None), (4.0, "b")]
    found = figures(spark, base, [(3.0, "a"), (4.0, "c"), (None, "c"), (math.nan, None)])
    x, who = found["x"], found["who"]
    assert (x.max_gap, x.base_missing_pct, x.arrival_missing_pct, x.unseen_pct, x.base_mean, x.arrival_mean) == (0.5, 0, 50, 0, 2.5, 3.5)
    assert (who.base_missing_pct, who.arrival_missing_pct, who.max_gap, who.base_mean) == (25, 25, None, None)
    assert abs(who.unseen_pct - 200 / 3) < 1e-9


def test_an_empty_side_gives_nulls(spark):
    found = figures(spark, [(1.0, "a")], [])
    assert found["x"][1:] == (0.0, None, None, 1.0, None, None)
    assert [r[1:] for r in figures(spark, [], []).values()] == [(None,) * 6] * 2


def test_gap_over_many_buckets_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_IN_BUCKET", 50)
    rng = random.Random(4)
    base = [float(rng.choice([7, rng.randrange(500)])) for _ in range(900)]
    arrivals = [float(rng.randrange(100, 700)) for _ in range(300)]
    found = figures(spark, [(x, "a") for x in base], [(x, "a") for x in arrivals])["x"]
    assert abs(found.max_gap - brute_gap(base, arrivals)) < 1e-12
    assert abs(found.unseen_pct - 100 * sum(x not in set(base) for x in arrivals) / 300) < 1e-9


def test_review_columns(spark, tmp_path):
    schema = "review_text string, star_rating double, helpful_votes bigint, user_id string, product_id string, ts timestamp"
    base = spark.sql("select 'a good phone' review_text, 5D star_rating, 0L helpful_votes, 'u' user_id, 'p' product_id, "
                     "timestamp'2023-06-15 14:30:00' ts")
    found = {r["feature"]: r for r in compare_reviews(base, spark.createDataFrame([(None, None, 2, "v", "p", None)], schema), str(tmp_path)).collect()}
    assert len(found) == 9
    assert (found["review_length"].base_mean, found["review_length"].arrival_mean) == (3, 1)
    assert (found["hour_of_day"].base_mean, found["hour_of_day"].arrival_missing_pct) == (14, 100)
    assert (found["user_id"].unseen_pct, found["product_id"].unseen_pct) == (100, 0)
