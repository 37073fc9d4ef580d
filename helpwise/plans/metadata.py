"""Metadata features for training and later rows, the audit of what leaks the label, and a comparison of feature sets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.stages import logreg_pipeline, probability_of_one
from ..operators import evaluation as ev
from ..operators import labels
from ..operators.leakage import audit_columns, drop_leaky_columns
from ..operators.metadata_features import (
    FEATURE_SETS,
    METADATA_FEATURES,
    add_metadata_features,
    feature_set,
    fit_metadata_statistics,
)
from ..session import new_work_dir
from .modeling import LABEL, labelled_fact

IDS = ["review_id", "user_id", "product_id"]


def metadata_feature_table(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the metadata features of all reviews under `out_dir` and read them back.

    The joined review rows are stored once.  Statistics of the training rows are
    stored next, and both training and test rows get their features from those,
    so a later batch can be featurised the same way.  `helpful_votes` stays in
    this table for audits.
    """
    fact = labelled_fact(spark, tables_dir, carry_product=["price_was_null", "rating_was_null"])
    fact.select("split", *IDS, LABEL, "helpful_votes", "review_text", "star_rating", "ts", "category", "price", "price_was_null",
                "product_avg_rating_meta", "rating_was_null", "product_total_ratings").write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    statistics = {}
    for name, table in fit_metadata_statistics(train, LABEL).items():
        table.write.parquet(f"{out_dir}/statistics/{name}")
        statistics[name] = spark.read.parquet(f"{out_dir}/statistics/{name}")
    both = add_metadata_features(train, statistics, LABEL).unionByName(add_metadata_features(test, statistics))
    columns = [F.col("split").alias("mode"), *IDS, LABEL, "helpful_votes", *METADATA_FEATURES]
    both.select(*columns).write.partitionBy("mode").parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features").select("mode", *IDS, LABEL, "helpful_votes", *METADATA_FEATURES)


def metadata_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All metadata features of every review, in train mode (own label left out) and test mode (stored statistics)."""
    return drop_leaky_columns(metadata_feature_table(spark, tables_dir, new_work_dir(spark, "metadata_features")))


def leakage_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well every candidate model input separates helpful reviews by itself, and whether the deny list bars it.

    The feature table without denied columns is written to `out_dir`/inputs.
    """
    out = out_dir or new_work_dir(spark, "leakage_audit")
    table = metadata_feature_table(spark, tables_dir, out)
    drop_leaky_columns(table).write.parquet(f"{out}/inputs")
    return audit_columns(table.where("mode = 'train'"), [*METADATA_FEATURES, "helpful_votes"], LABEL)


def feature_set_scores(table: DataFrame, sets: list[str], parallelism: int = 3) -> DataFrame:
    """Test rows of the feature table scored by one class-weighted logistic model a set: (feature_set, label, p)."""
    table = drop_leaky_columns(table)
    train = table.where("mode = 'train'").persist(StorageLevel.MEMORY_AND_DISK)
    weighted = labels.with_class_weight(train, LABEL, labels.positive_weight(train, LABEL, clamp=None))

    def fit(name: str):
        return logreg_pipeline([c for c in feature_set(name) if c in table.columns], None, LABEL, "weight").fit(weighted)

    with ThreadPoolExecutor(parallelism) as pool:
        models = dict(zip(sets, pool.map(fit, sets), strict=True))
    train.unpersist()
    scored = [model.transform(table.where("mode = 'test'")) for model in models.values()]
    rows = [s.select(F.lit(name).alias("feature_set"), LABEL, probability_of_one(s).alias("p")) for name, s in zip(sets, scored, strict=True)]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the same logistic model on each named feature set, and the gain over the smallest set."""
    table = metadata_feature_table(spark, tables_dir, new_work_dir(spark, "feature_sets"))
    names = list(FEATURE_SETS)
    areas = {r["feature_set"]: r for r in ev.areas(feature_set_scores(table, names), "feature_set", LABEL, "p").collect()}
    base = areas[names[0]]["auc_pr"] if areas else None
    return spark.createDataFrame(
        [(n, FEATURE_SETS[n], areas[n]["rows"], areas[n]["auc_pr"], areas[n]["auc_roc"], areas[n]["auc_pr"] - base) for n in names if n in areas],
        "feature_set string, features int, test_rows bigint, auc_pr double, auc_roc double, gain double")
