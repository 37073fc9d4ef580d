"""Metadata features, their named sets and the leakage audit, on small tables made up for the test."""

import random
from datetime import datetime

import pytest

from helpwise.operators.leakage import DENIED_COLUMNS, audit_columns, drop_leaky_columns
from helpwise.operators.metadata_features import (
    METADATA_FEATURES,
    add_metadata_features,
    feature_set,
    fit_metadata_statistics,
)
from helpwise.plans.metadata import feature_set_scores
from helpwise.plans.modeling import numeric_feature_columns

FACT = ("user_id string, product_id string, category string, star_rating double, review_text string, ts timestamp, is_helpful int, "
        "price double, price_was_null int, product_avg_rating_meta double, rating_was_null int, product_total_ratings int")
DAY = datetime(2023, 11, 4, 10)  # a Saturday morning in November
TRAIN = [
    ("u", "p", "Film", 5.0, "good film", DAY, 1, 10.0, 0, 4.5, 0, 7),
    ("u", "q", "Film", 2.0, "bad", DAY, 0, 20.0, 0, 3.0, 1, 0),
    ("v", "p", "Film", 4.0, "a b c", DAY, 1, 10.0, 0, 4.5, 0, 7),
    ("w", "r", "Film", None, None, DAY, 0, 12.0, 1, 2.0, 0, 3),
]
TEST = [("u", "p", "Film", 3.0, "x", DAY, None, 15.0, 0, 4.5, 0, 7), ("new", "new", "Other", 3.0, "x", DAY, None, 0.0, None, 3.0, None, 0)]


@pytest.fixture(scope="module")
def features(spark):
    train, test = spark.createDataFrame(TRAIN, FACT), spark.createDataFrame(TEST, FACT)
    learnt = fit_metadata_statistics(train, "is_helpful")
    rows = add_metadata_features(train, learnt, "is_helpful").collect(), add_metadata_features(test, learnt).collect()
    return {(r.user_id, r.product_id, mode): r for mode, own in zip(("train", "test"), rows, strict=True) for r in own}


def test_training_rows_leave_out_their_own_label(features):
    row = features["u", "p", "train"]
    assert (row.user_review_count, row.user_helpful_ratio, row.product_review_count, row.product_helpful_ratio) == (2, 0.0, 2, 1.0)
    assert features["u", "q", "train"].user_helpful_ratio == 1.0
    assert features["w", "r", "train"].user_helpful_ratio == 0.0


def test_later_rows_use_what_training_stored(features):
    row = features["u", "p", "test"]
    assert (row.user_review_count, row.user_avg_rating, row.user_helpful_ratio, row.product_helpful_ratio) == (2, 3.5, 0.5, 1.0)
    assert (row.category_review_count, row.is_expensive, row.is_weekend, row.is_peak_hour, row.is_holiday_season) == (4, 1, 1, 1, 1)
    # Training prices are NULL, 10, 10 and 20: three of four rows come before 15.
    assert row.category_price_percentile == 1.0 and features["u", "q", "train"].category_price_percentile == 1.0
    assert features["u", "p", "train"].category_price_percentile == pytest.approx(1 / 3)
    new = features["new", "new", "test"]
    assert (new.user_review_count, new.user_avg_rating, new.user_avg_review_length, new.user_consistency) == (0, 3.0, 50.0, 1.0)
    assert (new.category_review_count, new.category_price_percentile, new.user_helpful_ratio) == (0, 0.5, 0.0)


def test_filled_in_values_are_no_real_ones(features):
    filled = features["w", "r", "train"]
    assert (filled.price, filled.has_price, filled.price_log, filled.price_x_rating, filled.has_product_rating) == (12.0, 0, 0.0, 0.0, 1)
    assert (features["u", "q", "train"].has_price, features["u", "q", "train"].has_product_rating) == (1, 0)
    assert features["u", "q", "train"].meta_review_rating_gap == 0.0
    assert features["u", "p", "train"].meta_review_rating_gap == 0.0 and features["w", "r", "train"].meta_review_rating_gap == 1.0


def test_feature_sets_grow(features):
    sizes = [len(feature_set(n)) for n in ("baseline", "v1", "v2", "v3", "full")]
    assert sizes == [3, 7, 15, 23, 37] and len(set(METADATA_FEATURES)) == 37
    assert feature_set("v2")[:7] == feature_set("v1")
    with pytest.raises(ValueError, match="no feature set v9"):
        feature_set("v9")


def test_audit_equals_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 0.1, 0.2, 1e6, -3.0, float("nan")]), rng.randint(0, 5) + i % 3, int(i % 3 == 0), 7.0) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, x double, helpful_votes long, is_helpful int, same double")
    found = {r.column_name: r for r in audit_columns(df, ["x", "helpful_votes", "same"], "is_helpful").collect()}

    def plain(place):
        order = lambda v: (v != v, v)
        ups, downs = ([order(r[place]) for r in rows if r[place] is not None and r[3] == y] for y in (1, 0))
        return sum((u > d) + 0.5 * (u == d or (u[0] and d[0])) for u in ups for d in downs) / len(ups) / len(downs)

    assert found["x"].auc_roc == pytest.approx(plain(1)) and found["x"].rows == sum(r[1] is not None for r in rows)
    assert found["helpful_votes"].auc_roc == pytest.approx(plain(2)) and found["same"].auc_roc == 0.5
    assert [found[c].denied for c in ("x", "helpful_votes", "same")] == [False, True, False]
    one_class = audit_columns(df.where("is_helpful = 1"), ["x", "same"], "is_helpful").collect()
    assert [r.auc_roc for r in one_class] == [None, None]
    assert {r.rows for r in audit_columns(df.limit(0), ["x"], "is_helpful").collect()} == {0}


def test_denied_columns_never_become_inputs(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4)], "helpful_votes long, is_helpful int, price double, Helpful_Ratio_2 int")
    assert drop_leaky_columns(df).columns == ["is_helpful", "price", "Helpful_Ratio_2"]
    assert numeric_feature_columns(df) == ["price", "Helpful_Ratio_2"]
    assert len(DENIED_COLUMNS) == 10


def test_a_useful_feature_shows_in_its_set(spark):
    rows = [("test" if i % 4 == 0 else "train", i % 5 // 4, *[float(i * 7 % 11)] * 3, 1000.0 * (i % 5), *[0.0] * 33, i) for i in range(800)]
    names = ", ".join(f"{c} double" for c in METADATA_FEATURES)
    table = spark.createDataFrame(rows, f"mode string, is_helpful int, {names}, helpful_votes int")
    scores = feature_set_scores(table, ["baseline", "v1"]).groupBy("feature_set", "is_helpful").avg("p").collect()
    means = {(r.feature_set, r.is_helpful): r["avg(p)"] for r in scores}
    assert means["v1", 1] > 0.9 > 0.1 > means["v1", 0]
    assert abs(means["baseline", 1] - means["baseline", 0]) < 0.1
