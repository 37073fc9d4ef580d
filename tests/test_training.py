"""Fitting on stored features, cutting boosted trees, and the tuning grids."""

import pytest
from pyspark.sql import functions as F

from helpwise.models import stages
from helpwise.plans import modeling


def some_rows(spark, count=400):
    return spark.range(count).selectExpr("cast(id % 17 as double) x", "cast(id * 7919 % 23 as double) y",
                                         "cast(id % 17 + id * 31 % 13 > 14 as int) label", "1D w", "id % 5 = 0 held", "cast(id as string) text")


def test_cut_trees_equal_a_shorter_fit(spark):
    rows = some_rows(spark)
    long, short = (stages.gbt_pipeline(["x", "y"], "label", "w", max_iter=n, num_leaves=4, min_data_in_leaf=1).fit(rows) for n in (9, 4))
    cut = stages.first_rounds(long.stages[-1], 4)
    ready = stages.PipelineModel(long.stages[:-1]).transform(rows)
    scores = [m.transform(ready).select(stages.vector_to_array("probability")[1]).collect() for m in (cut, short.stages[-1])]
    assert scores[0] == scores[1] and cut.getNumTrees == 4


def test_stored_features_name_no_single_feature(spark):
    rows = some_rows(spark)
    pipe = stages.logreg_pipeline(["x"], "text", "label", "w", num_features=64, min_doc_freq=1, max_iter=5)
    features = stages.Pipeline(stages=pipe.getStages()[:-1]).fit(rows)
    ready = stages.stored_features(features, rows, ["label"])
    assert ready.schema["features"].metadata == {"ml_attr": {"num_attrs": 65}} and ready.count() == 400
    plain, stored = pipe.fit(rows), stages.fit_on_stored(pipe, rows, ["label", "w"])
    both = [m.transform(rows).select(stages.vector_to_array("probability")[1].alias("p")).agg(F.sum("p")).first()[0] for m in (plain, stored)]
    assert both[0] == pytest.approx(both[1], rel=1e-6)


def test_each_text_is_read_once_to_fit(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    pipe = stages.logreg_pipeline(["x"], "text", "label", "w", num_features=64, min_doc_freq=1, max_iter=2)
    stages.fit_on_stored(pipe, some_rows(spark).withColumn("text", counted("text")), ["label", "w"])
    assert read.value == 400


def test_vector_norms_need_no_dense_vectors(spark, sf001):
    few, many = (modeling.tfidf_norm_by_label(spark, sf001, num_features=n).orderBy("is_helpful").collect() for n in (2 ** 16, 2 ** 20))
    assert [r["rows"] for r in few] == [r["rows"] for r in many] and sum(r["rows"] for r in many) > 1000
    assert all(a.mean_norm == pytest.approx(b.mean_norm, rel=0.02) for a, b in zip(few, many, strict=True))
