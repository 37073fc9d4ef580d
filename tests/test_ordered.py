import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpwise.operators import ordered
from helpwise.operators.ordered import exact_quantiles, global_row_number, row_buckets, running_sum


def test_running_sum_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, float(v), rnd.randint(1, 5)) for g in ("a", "b", None) for v in rnd.sample(range(1000), 150)]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = {(r["g"], r["v"]): r["cum_n"] for r in running_sum(df, ["g"], "v", ["n"], n_buckets=8).collect()}
    for g in ("a", "b", None):
        mine = sorted((v, n) for gg, v, n in rows if gg == g)
        acc = 0
        for v, n in mine:
            acc += n
            assert got[(g, v)] == acc


def test_descending_running_sum(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (3.0, 3)], "v double, n long")
    got = {r["v"]: r["cum_n"] for r in running_sum(df, [], "v", ["n"], descending=True, n_buckets=2).collect()}
    assert got == {3.0: 3, 2.0: 5, 1.0: 6}


def test_exact_quantiles_linear_and_lower(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    lin = exact_quantiles(df, [], "x", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    arr = np.array([v for v in vals if v is not None])
    assert lin["q1"] == pytest.approx(np.quantile(arr, 0.25))
    assert lin["m"] == pytest.approx(np.quantile(arr, 0.5))
    assert lin["q3"] == pytest.approx(np.quantile(arr, 0.75))
    low = exact_quantiles(df, [], "x", {"m": 0.5}, method="lower").first()
    assert low["m"] == 3.0


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(500).select((F.col("id") % 2).alias("g"), (F.rand(1) * 10).cast("int").cast("double").alias("v"),
                                 "id")
    out = global_row_number(df, ["g"], [("v", True), ("id", False)], n_buckets=4).collect()
    for g in (0, 1):
        rows = sorted((r["rn"], -r["v"], r["id"]) for r in out if r["g"] == g)
        assert [r[0] for r in rows] == list(range(1, 251))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_a_common_value_spreads_over_several_buckets(spark):
    # 900 of 1,000 rows share one score; the rest of the order is the id.
    rows = [(i, 0.5 if i % 10 else i / 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, score double").repartition(7)
    for down in ((True, False), (False, True), (True, True)):
        order = [("score", down[0]), ("id", down[1])]
        got = [(r["id"]) for r in global_row_number(df, [], order, n_buckets=10).orderBy("rn").collect()]
        signs = [-1 if d else 1 for d in down]
        assert got == [i for i, _ in sorted(rows, key=lambda r: (signs[0] * r[1], signs[1] * r[0]))]
        sizes = [r["count"] for r in df.groupBy(row_buckets(df, order, 10).alias("b")).count().collect()]
        assert max(sizes) < 250


def test_buckets_follow_the_row_count(spark, monkeypatch):
    df = spark.range(3000).selectExpr("cast(id as double) v")
    assert ordered.cut_points(df, df.v) == []
    monkeypatch.setattr(ordered, "ROWS_IN_BUCKET", 100)
    assert len(ordered.cut_points(df, df.v)) == 29
    monkeypatch.setattr(ordered, "ROWS_IN_BUCKET", 10)
    assert 290 < len(set(ordered.cut_points(df, df.v))) < 300
