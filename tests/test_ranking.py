"""A product's first reviews, on rows made up for the test."""

import random

from helpwise.plans.ranking import top_reviews

SCHEMA = "parent_asin string, asin string, user_id string, timestamp long, text string, probability_helpful double"


def test_ties_repeats_and_short_lists(spark):
    rows = [("p", "a", "u", 1, "x", 0.5), ("p", "a", "u", 1, "x", 0.9), ("p", "a", "u", 2, None, 0.7), ("p", "b", "t", 2, "y", 0.7),
            ("p", "a", "t", 2, "y", 0.7), ("p", "a", "t", 2, None, 0.7), ("p", "a", "s", 3, "z", 0.7), ("q", "a", None, 1, "", 0.1)]
    found = top_reviews(spark.createDataFrame(rows, SCHEMA), k=5).orderBy("parent_asin", "rank").collect()
    assert [tuple(r) for r in found] == [
        ("p", 1, "a", "u", 1, "x", 0.9), ("p", 2, "a", "s", 3, "z", 0.7), ("p", 3, "a", "t", 2, None, 0.7), ("p", 4, "a", "t", 2, "y", 0.7),
        ("p", 5, "b", "t", 2, "y", 0.7), ("q", 1, "a", None, 1, "", 0.1)]


def test_a_common_product_is_cut_before_its_shuffle(spark):
    rng = random.Random(2)
    rows = [("hot" if i % 10 else f"p{i}", "a", f"u{i}", i, "x", rng.random()) for i in range(3000)]
    found = top_reviews(spark.createDataFrame(rows, SCHEMA))
    hot = [r.timestamp for r in found.where("parent_asin = 'hot'").orderBy("rank").collect()]
    assert hot == [r[3] for r in sorted((r for r in rows if r[0] == "hot"), key=lambda r: -r[5])[:10]]
    assert found.count() == 310
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
