from pyspark.sql import functions as F

from helpwise.operators import sampling


def test_split_is_reproducible_under_repartition(spark):
    df = spark.range(4000).select(F.col("id"), (F.col("id") % 7).alias("x"))
    a = sampling.assign_split(df, 0.2, 42)
    b = sampling.assign_split(df.repartition(13).sortWithinPartitions(F.desc("id")), 0.2, 42)
    left = {r["id"]: r["split"] for r in a.collect()}
    right = {r["id"]: r["split"] for r in b.collect()}
    assert left == right
    share = sum(1 for v in left.values() if v == "test") / len(left)
    assert abs(share - 0.2) < 0.03


def test_identical_rows_share_a_fate(spark):
    df = spark.createDataFrame([("a", 1)] * 50 + [("b", 2)] * 50, "k string, v int")
    fates = {(r["k"], r["split"]) for r in sampling.assign_split(df, 0.5, 1).collect()}
    assert len(fates) == 2


def test_stratified_kfold_balanced(spark):
    df = spark.range(1001).select("id", (F.col("id") % 4 == 0).cast("int").alias("label"))
    out = sampling.stratified_kfold(df, "label", 3, 42).groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in out if r["label"] == lab]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_holdout_keeps_null_labels_in_training(spark):
    df = spark.createDataFrame([(i, None if i % 10 == 0 else i % 2) for i in range(2000)], "id long, label int")
    out = sampling.stratified_holdout(df, "label", 0.1, 42)
    assert out.where(F.col("label").isNull() & F.col("is_validation")).count() == 0
    share = out.where("label = 1 and is_validation").count() / out.where("label = 1").count()
    assert abs(share - 0.1) < 0.04
