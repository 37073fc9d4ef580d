"""Feature, training, tuning and scoring jobs for the helpfulness model.

Rows are split once by a seeded hash of the raw review row (see
``operators.sampling``); the same split feeds every job here, so a model
trained by one job can be scored by another.  Fitted stages, models and run
records are written under the session's checkpoint folder.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.stages import (FAST_NUMERICS, depth_for_leaves, fit_gbt_with_patience, fit_on_stored, load_model, logreg_pipeline,
                             numeric_stages, probability_of_one, save_model, text_stages, vector_size)
from ..operators import evaluation as ev
from ..operators import labels, quality, sampling
from ..operators.features import add_wordlist_columns
from ..operators.joins import join_null_safe
from ..operators.leakage import drop_leaky_columns
from ..session import new_work_dir
from ..sources.sinks import CSV_WRITE, read_record, write_record
from .catalog import fact_rows, imputed_products
from .reviews import label_col, reviews

LABEL = "is_helpful"
FAST_COLUMNS = ["review_id", "user_id", "product_id", "is_helpful", "cleaned_text", "word_count", "char_count",
                "avg_word_len", "is_long_review", "sent_pos", "sent_neg", "sent_score", "review_length",
                "review_length_log", "rating_deviation", "user_review_count", "user_avg_rating",
                "product_review_count", "product_avg_rating", "price", "price_log", "star_rating"]
FIT_COLUMNS = ["review_id", "user_id", "product_id", "ts", "review_text", "star_rating", "helpful_votes", "split", LABEL]


# --- features ------------------------------------------------------------------------

def fast_feature_rows(fact: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add the seventeen numeric text, rating, user and product features to fact rows.

    User and product statistics are grouped aggregates joined back on the key.
    They are counted over `counted` (user_id, product_id, star_rating) if given:
    the raw reviews of the same rows, which spares joining the catalogue again.
    """
    length = F.length("review_text").cast("int")
    d = add_wordlist_columns(fact, "review_text").select(
        "*", length.alias("review_length_c"), (F.col("star_rating") - F.lit(3.0)).alias("rating_deviation"))
    d = d.drop("review_length").withColumnRenamed("review_length_c", "review_length")
    d = d.withColumn("review_length_log", F.when(F.col("review_length") > 0, F.log1p(F.col("review_length").cast("double")))
                     .otherwise(F.lit(0.0)))
    users, prods = review_profiles(fact if counted is None else counted)
    d = join_null_safe(join_null_safe(d, users, ["user_id"], "left"), prods, ["product_id"], "left")
    return d.withColumn("price_log", F.when(F.col("price") > 0, F.log1p(F.col("price"))))


def review_profiles(counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Review count and mean rating per user and per product."""
    return tuple(counted.groupBy(f"{side}_id").agg(F.count(F.lit(1)).alias(f"{side}_review_count"),
                                                   F.avg("star_rating").alias(f"{side}_avg_rating")) for side in ("user", "product"))


def rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User, product and rating of every raw review."""
    return reviews(spark, tables_dir).select("user_id", F.col("parent_asin").alias("product_id"),
                                             F.col("rating").cast("double").alias("star_rating"))


def labelled_fact(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42,
                  carry_product: list[str] | None = None) -> DataFrame:
    """Fact rows carrying the train/test split of their raw review row."""
    raw = reviews(spark, tables_dir)
    split = sampling.assign_split(raw, test_size, seed, cols=raw.columns)
    return fact_rows(split, imputed_products(spark, tables_dir), carry=["split"], carry_product=carry_product)


def fast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast features for every fact row, with split and raw text."""
    return fast_feature_rows(labelled_fact(spark, tables_dir), rated(spark, tables_dir))


def featurized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, text, label, split and fast features of every fact row, persisted for repeated fits.

    Only what fits and scoring read is kept: the cleaned text alone would double the memory.
    """
    d = fast_features(spark, tables_dir).select(*FIT_COLUMNS, *[c for c in FAST_NUMERICS if c not in FIT_COLUMNS])
    return d.persist(StorageLevel.MEMORY_AND_DISK)


def featurize_reviews_fast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job (fast preset): fill, pack the 17 numerics, save the stages, write the table."""
    out = out_dir or new_work_dir(spark, "features_fast")
    d = fast_features(spark, tables_dir)
    stages = Pipeline(stages=numeric_stages(FAST_NUMERICS, "features")).fit(d)
    stages.write().overwrite().save(f"{out}/stages")
    table = stages.transform(d).select(*FAST_COLUMNS, "features")
    table.write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select(*FAST_COLUMNS)


def featurize_reviews_full(spark: SparkSession, tables_dir: str, num_features: int = 20000, min_doc_freq: int = 5,
                           out_dir: str | None = None) -> DataFrame:
    """Fast features plus hashed TF-IDF of the text (IDF fitted on train rows), packed into one vector."""
    out = out_dir or new_work_dir(spark, "features_full")
    d = fast_features(spark, tables_dir)
    pipe = Pipeline(stages=[*numeric_stages(FAST_NUMERICS), *text_stages("review_text", num_features, min_doc_freq),
                            _assembler(["numeric_features", "text_tfidf"])])
    model = pipe.fit(d.where("split = 'train'"))
    model.write().overwrite().save(f"{out}/stages")
    table = model.transform(d).select("review_id", "split", LABEL, "features")
    table.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    return stored.select("review_id", "split", LABEL, F.lit(vector_size(stored)).alias("feature_dim"),
                         "features")


def _assembler(inputs):
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=inputs, outputCol="features")


# --- training --------------------------------------------------------------------------

def _metrics(scored: DataFrame, names: list[str]) -> DataFrame:
    """Metric rows (metric, value) for a frame with `is_helpful` and `p`."""
    s = scored.select(F.lit("m").alias("_g"), LABEL, "p").persist(StorageLevel.MEMORY_AND_DISK)
    a = ev.areas(s, "_g", LABEL, "p").first()
    c = ev.confusion_counts(s, "_g", LABEL, "p", 0.5)
    b = ev.binary_metrics(c, "_g").first()
    w = ev.weighted_metrics(c, "_g").first()
    values = {"auc_pr": a["auc_pr"], "auc_roc": a["auc_roc"], "accuracy": b["accuracy"],
              "precision_weighted": w["precision_weighted"], "recall_weighted": w["recall_weighted"],
              "f1_weighted": w["f1_weighted"]}
    s.unpersist()
    return scored.sparkSession.createDataFrame([(n, float(values[n] or 0.0)) for n in names], "metric string, value double")


def _weighted_train(train: DataFrame, clamp=None) -> tuple[DataFrame, float]:
    weight = labels.positive_weight(train, LABEL, clamp)
    return labels.with_class_weight(train, LABEL, weight), weight


def _class_counts(df: DataFrame) -> dict:
    r = df.agg(F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")).first()
    return {"positives": int(r["pos"]), "negatives": int(r["neg"])}


def fit_logreg(spark: SparkSession, tables_dir: str, out_dir: str, num_features: int = 20000, min_doc_freq: int = 5,
               reg_param: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100):
    """Fit the class-weighted text + numeric logistic regression; save model, sidecar and run record."""
    d = featurized(spark, tables_dir)
    train, weight = _weighted_train(d.where("split = 'train'"), clamp=None)
    pipe = logreg_pipeline(FAST_NUMERICS, "review_text", LABEL, "weight", num_features, min_doc_freq, reg_param,
                           elastic_net, max_iter)
    model = fit_on_stored(pipe, train, [LABEL, "weight"])
    test = d.where("split = 'test'")
    scored = model.transform(test)
    dim = vector_size(scored)
    save_model(model, out_dir, {"id_col": "review_id", "features_col": "features", "numFeatures": dim})
    scored = scored.withColumn("p", probability_of_one(scored))
    metrics = _metrics(scored, ["auc_pr", "auc_roc", "accuracy", "f1_weighted"])
    record = {"model": "logreg", **_class_counts(train), "test_rows": test.count(), "positive_weight": weight,
              "params": {"numFeatures": num_features, "minDocFreq": min_doc_freq, "regParam": reg_param,
                         "elasticNetParam": elastic_net, "maxIter": max_iter},
              "feature_dim": dim, "metrics": {r["metric"]: r["value"] for r in metrics.collect()}}
    write_record(spark, record, f"{out_dir}/run_record")
    return model, metrics, d


def train_logreg_helpfulness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class-weighted logistic regression on TF-IDF and numerics; held-out metric rows."""
    _, metrics, d = fit_logreg(spark, tables_dir, out_dir or new_work_dir(spark, "logreg"))
    rows = metrics.collect()
    d.unpersist()
    return spark.createDataFrame(rows, "metric string, value double")


GBT_PARAMS = {"num_leaves": 50, "learning_rate": 0.05, "min_data_in_leaf": 50, "max_iter": 500,
              "bagging_fraction": 0.8, "feature_fraction": 0.8}


def _gbt_frame(train: DataFrame, val_frac: float = 0.1, seed: int = 42) -> DataFrame:
    """Train rows with a stratified validation flag for early stopping."""
    return sampling.stratified_holdout(train, LABEL, val_frac, seed, cols=["review_id", "user_id", "ts", "review_text",
                                                                           "star_rating", "helpful_votes"],
                                       flag_col="is_val")


def fit_gbt(spark: SparkSession, tables_dir: str, out_dir: str, params: dict | None = None, d: DataFrame | None = None):
    """Fit class-weighted boosted trees with early stopping; save model, sidecar and run record."""
    p = {**GBT_PARAMS, **(params or {})}
    d = d if d is not None else featurized(spark, tables_dir)
    train = d.where("split = 'train'")
    check = quality.check_binary_label(train, LABEL).first()
    if not check["passed"]:
        raise ValueError("training labels must be 0 or 1 with both classes present")
    train, weight = _weighted_train(train, clamp=(0.1, 10.0))
    train = _gbt_frame(train)
    model = fit_gbt_with_patience(train, FAST_NUMERICS, LABEL, "weight", "is_val", **p)
    test = d.where("split = 'test'")
    scored = model.transform(test)
    dim = vector_size(scored)
    save_model(model, out_dir, {"id_col": "review_id", "features_col": "features", "numFeatures": dim})
    scored = scored.withColumn("p", probability_of_one(scored))
    metrics = _metrics(scored, ["auc_pr", "auc_roc", "accuracy", "precision_weighted", "recall_weighted", "f1_weighted"])
    record = {"model": "gbt", **_class_counts(train), "positive_weight": weight, "params": p,
              "trees": model.stages[-1].getNumTrees, "max_depth": depth_for_leaves(p["num_leaves"]),
              "feature_dim": dim, "metrics": {r["metric"]: r["value"] for r in metrics.collect()}}
    write_record(spark, record, f"{out_dir}/run_record")
    return model, metrics, d


def train_gbt_helpfulness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class-weighted boosted trees with early stopping on a stratified 10% of train; held-out metrics."""
    _, metrics, d = fit_gbt(spark, tables_dir, out_dir or new_work_dir(spark, "gbt"))
    rows = metrics.collect()
    d.unpersist()
    return spark.createDataFrame(rows, "metric string, value double")


def run_metrics_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per training run (both model families): counts, weight, parameters, dimension, metrics."""
    root = new_work_dir(spark, "runs")
    _, _, d = fit_logreg(spark, tables_dir, f"{root}/logreg")
    fit_gbt(spark, tables_dir, f"{root}/gbt", d=d)
    d.unpersist()
    recs = spark.read.text([f"{root}/logreg/run_record", f"{root}/gbt/run_record"])
    schema = ("model string, positives bigint, negatives bigint, positive_weight double, feature_dim int, "
              "metrics map<string,double>, params map<string,double>")
    return recs.select(F.from_json("value", schema).alias("r")).select("r.*")


# --- scoring -----------------------------------------------------------------------------

def score_frame(model, sidecar: dict, rows: DataFrame) -> DataFrame:
    """Score rows with a saved model after checking the feature dimension against its sidecar."""
    scored = model.transform(rows)
    dim = vector_size(scored, sidecar.get("features_col", "features"))
    if dim != int(sidecar["numFeatures"]):
        raise ValueError(f"feature dimension {dim} differs from the model's {sidecar['numFeatures']}")
    return scored.withColumn("probability_helpful", probability_of_one(scored))


def score_reviews(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Whole scoring job: one probability per test review row, written as CSV and validated."""
    out = out_dir or new_work_dir(spark, "scoring")
    d = featurized(spark, tables_dir)
    if model_dir is None:
        model_dir = f"{out}/model_dir"
        fit_gbt(spark, tables_dir, model_dir, d=d)
    model, sidecar = load_model(model_dir)
    start = time.time()
    test = d.where("split = 'test'")
    preds = score_frame(model, sidecar, test).select("review_id", "probability_helpful")
    preds.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    stored.write.options(**CSV_WRITE).csv(f"{out}/predictions")
    from ..operators.predictions import validate_predictions

    validate_predictions(stored, test.select("review_id")).write.mode("overwrite").json(f"{out}/validation")
    write_record(spark, {"rows_scored": stored.count(), "seconds": round(time.time() - start, 3)}, f"{out}/run_stats")
    d.unpersist()
    return stored


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted logistic model with its stages and sidecar, reload it, and score both ways.

    The reloaded model scores the rows that the first one returns, so both probabilities stand in one row.
    """
    out = new_work_dir(spark, "roundtrip")
    model, _, d = fit_logreg(spark, tables_dir, out)
    test = d.where("split = 'test'")
    before = model.transform(test)
    before = before.select(*test.columns, probability_of_one(before).alias("p_before"))
    reloaded, sidecar = load_model(out)
    after = reloaded.transform(before)
    if int(sidecar["numFeatures"]) != vector_size(after):
        raise ValueError("sidecar dimension does not match the reloaded model")
    after.select("review_id", "p_before", probability_of_one(after).alias("p_after")).write.parquet(f"{out}/comparison")
    d.unpersist()
    return spark.read.parquet(f"{out}/comparison")


# --- self-training ---------------------------------------------------------------------------

def stored_profiles(spark: SparkSession, tables_dir: str, folder: str) -> list[DataFrame]:
    """Product prices and user and product profiles, written to `folder` once for all batches that need them."""
    products = imputed_products(spark, tables_dir).select("product_id", "price")
    found = []
    for name, table in zip(("products", "users", "reviewed"), (products, *review_profiles(rated(spark, tables_dir))), strict=True):
        table.write.parquet(f"{folder}/{name}")
        found.append(spark.read.parquet(f"{folder}/{name}"))
    return found


def arrival_feature_rows(kept: DataFrame, profiles: list[DataFrame]) -> DataFrame:
    """Featurise arriving review rows as at training from the tables of `stored_profiles`."""
    products, users, prods = profiles
    rows = kept.join(products, "product_id", "left").withColumn("price", F.coalesce("price", F.lit(0.0)))
    rows = add_wordlist_columns(rows, "review_text")
    rows = rows.select("*", F.length("review_text").cast("int").alias("review_length"),
                       (F.col("star_rating") - F.lit(3.0)).alias("rating_deviation"))
    rows = rows.withColumn("review_length_log", F.when(F.col("review_length") > 0,
                                                       F.log1p(F.col("review_length").cast("double"))).otherwise(0.0))
    rows = join_null_safe(join_null_safe(rows, users, ["user_id"], "left"), prods, ["product_id"], "left")
    return rows.withColumn("price_log", F.when(F.col("price") > 0, F.log1p(F.col("price"))))


def self_train_gbt(spark: SparkSession, tables_dir: str, rounds: int = 2, min_prob: float = 0.9, top_pct: float = 0.1,
                   pseudo_weight: float = 0.3, stop_band: tuple[float, float] = (0.80, 0.85)) -> DataFrame:
    """Self-training rounds: refit on train plus that round's confident pseudo-labels from arriving reviews.

    Each round scores the unlabelled arrivals with the current best model,
    keeps the most confident rows per side, refits on the original training
    rows plus those (not cumulative), and keeps the model with the best
    validation AUC-PR.  It stops when no candidate is confident enough or
    validation AUC-PR lands in `stop_band`.
    """
    from .scores import pseudo_labels
    from .streams import ingest

    out = new_work_dir(spark, "self_train")
    d = featurized(spark, tables_dir)
    train_all, weight = _weighted_train(d.where("split = 'train'"), clamp=(0.1, 10.0))
    train_all = _gbt_frame(train_all)
    fit_rows, val_rows = train_all.where(~F.col("is_val")), train_all.where("is_val")
    arrivals = kept_rows_of(spark, ingest(spark, tables_dir, f"{out}/stream"))
    unlabelled = arrival_feature_rows(arrivals, stored_profiles(spark, tables_dir, f"{out}/profiles"))
    unlabelled = unlabelled.persist(StorageLevel.MEMORY_AND_DISK)

    def fit(rows):
        held = val_rows.select(*cols).withColumn("is_val", F.lit(True))
        rows = rows.select(*cols).withColumn("is_val", F.lit(False)).unionByName(held)
        return fit_gbt_with_patience(rows, FAST_NUMERICS, LABEL, "weight", "is_val", **GBT_PARAMS)

    def val_auc(model):
        s = model.transform(val_rows)
        return ev.areas(s.select(F.lit("v").alias("g"), LABEL, probability_of_one(s).alias("p")), "g", LABEL, "p") \
            .first()["auc_pr"]

    cols = ["review_id", "user_id", "product_id", "review_text", *FAST_NUMERICS, LABEL, "weight"]
    best = fit(fit_rows)
    best_auc = val_auc(best)
    log = [(0, 0, float(best_auc), True)]
    for r in range(1, rounds + 1):
        scored = _score_for_pseudo(best, unlabelled)
        picked = pseudo_labels(scored, "line_no", "p", min_prob, top_pct, pseudo_weight)
        n = picked.count()
        if n == 0:
            log.append((r, 0, None, False))
            break
        pseudo = unlabelled.join(picked.select("line_no", F.col("pseudo_label").alias(LABEL),
                                               F.col("weight")), "line_no")
        model = fit(fit_rows.select(*cols).unionByName(pseudo.select(*cols)))
        auc = val_auc(model)
        improved = auc > best_auc
        if improved:
            best, best_auc = model, auc
        log.append((r, int(n), float(auc), bool(improved)))
        if stop_band[0] <= auc <= stop_band[1]:
            break
    save_model(best, f"{out}/best", {"id_col": "review_id", "features_col": "features", "numFeatures": len(FAST_NUMERICS)})
    unlabelled.unpersist()
    d.unpersist()
    return spark.createDataFrame(log, "round int, pseudo_rows bigint, val_auc_pr double, kept_as_best boolean")


def _score_for_pseudo(model, rows: DataFrame) -> DataFrame:
    s = model.transform(rows)
    return s.select("line_no", probability_of_one(s).alias("p"))


def kept_rows_of(spark: SparkSession, stream_dir: str) -> DataFrame:
    from ..streaming.ingest import kept_rows

    return kept_rows(spark, stream_dir)


# --- model utilities -------------------------------------------------------------------------

def assemble_numeric(df: DataFrame, columns: list[str], out_col: str = "features") -> DataFrame:
    """Pack `columns` into one vector; absent columns count as 0 and NULL/NaN values are filled with 0."""
    from pyspark.ml.feature import VectorAssembler

    d = df
    for c in columns:
        d = d.withColumn(f"_{c}_f", F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
                         if c in df.columns else F.lit(0.0))
    return VectorAssembler(inputCols=[f"_{c}_f" for c in columns], outputCol=out_col).transform(d) \
        .drop(*[f"_{c}_f" for c in columns])


def numeric_feature_columns(df: DataFrame, label_col: str = LABEL) -> list[str]:
    """Numeric columns other than the label, those that would give it away, and names containing '_id', 'text' or 'cleaned'."""
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
    return [c for c, t in drop_leaky_columns(df).dtypes if t in numeric and c != label_col
            and not any(s in c for s in ("_id", "text", "cleaned"))]


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train's numeric column list packed into one vector for train and test rows alike."""
    from pyspark.ml.functions import vector_to_array

    d = fast_features(spark, tables_dir)
    cols = numeric_feature_columns(d.where("split = 'train'").drop("year", "month"))
    out = assemble_numeric(d, cols)
    return out.select("review_id", "split", LABEL, F.lit(len(cols)).alias("feature_dim"),
                      vector_to_array("features").alias("features"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named numeric features of the boosted-tree model ranked by importance, and of a numeric-only
    logistic model ranked by absolute coefficient."""
    out = new_work_dir(spark, "importance")
    gbt, _, d = fit_gbt(spark, tables_dir, f"{out}/gbt")
    imp = gbt.stages[-1].featureImportances.toArray().tolist()
    train, _ = _weighted_train(d.where("split = 'train'"))
    lr = logreg_pipeline(FAST_NUMERICS, None, LABEL, "weight").fit(train)
    coef = lr.stages[-1].coefficients.toArray().tolist()
    d.unpersist()
    rows = [("gbt", n, float(v)) for n, v in zip(FAST_NUMERICS, imp)] + \
           [("logreg", n, abs(float(v))) for n, v in zip(FAST_NUMERICS, coef)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"),
                                                                                           "feature")))


def extract_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of each test row from the probability vector and, independently, from raw margins."""
    out = new_work_dir(spark, "extract_probability")
    model, _, d = fit_gbt(spark, tables_dir, f"{out}/gbt")
    scored = model.transform(d.where("split = 'test'"))
    res = scored.select("review_id", probability_of_one(scored).alias("from_probability"), "rawPrediction")
    margins = res.drop("from_probability")
    res = res.select("review_id", "from_probability", probability_of_one(margins).alias("from_margins"))
    res.write.mode("overwrite").parquet(f"{out}/probabilities")
    d.unpersist()
    return spark.read.parquet(f"{out}/probabilities")


def weak_labels_kmeans(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Two k-means clusters of the standardised numeric features; the cluster with longer reviews is 1."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler

    d = fast_features(spark, tables_dir)
    v = assemble_numeric(d, FAST_NUMERICS, "raw_features")
    scaled = StandardScaler(inputCol="raw_features", outputCol="features").fit(v).transform(v)
    clustered = KMeans(k=2, maxIter=20, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled) \
        .transform(scaled)
    means = {r["cluster"]: r["m"] for r in clustered.groupBy("cluster").agg(F.avg("review_length").alias("m")).collect()}
    longer = max(means, key=lambda k: (means[k] or 0.0, -k))
    return clustered.select("review_id", "user_id", "review_length", "cluster",
                            F.when(F.col("cluster") == longer, 1).otherwise(0).cast("int").alias("weak_label"))


def tfidf_norm_by_label(spark: SparkSession, tables_dir: str, num_features: int = 20000, min_doc_freq: int = 5) -> DataFrame:
    """Vector size, non-zeros and sparsity of hashed TF-IDF vectors, and per-class token counts and L2 norms.

    Vectors are written once and read back as plain columns, which gives their
    stored values; a dense array would hold `num_features` numbers a row.
    """
    df = reviews(spark, tables_dir)
    d = label_col(df).select(LABEL, F.col("text").alias("review_text"))
    model = Pipeline(stages=text_stages("review_text", num_features, min_doc_freq)).fit(d)
    path = f"{new_work_dir(spark, 'tfidf_norms')}/vectors"
    model.transform(d).select(LABEL, F.size("_terms").alias("tokens"), "text_tfidf").write.parquet(path)
    plain = f"{LABEL} int, tokens int, text_tfidf struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
    nz = F.filter("text_tfidf.values", lambda x: x != 0)
    t = spark.read.schema(plain).parquet(path).select(
        LABEL, "tokens", F.size(nz).alias("nnz"), F.sqrt(F.aggregate(nz, F.lit(0.0), lambda a, x: a + x * x)).alias("norm"))
    g = t.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"), F.avg("tokens").alias("mean_tokens"),
                             F.stddev_samp("tokens").alias("std_tokens"), F.avg("norm").alias("mean_norm"),
                             F.stddev_samp("norm").alias("std_norm"), F.avg("nnz").alias("mean_nonzeros"))
    return g.select(F.lit(num_features).alias("vector_size"), LABEL, "rows", "mean_nonzeros",
                    (F.lit(1.0) - F.col("mean_nonzeros") / F.lit(float(num_features))).alias("sparsity"),
                    "mean_tokens", "std_tokens", "mean_norm", "std_norm")


def stream_score_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each arriving review with the saved boosted-tree model as its micro-batch lands.

    Scores are appended per batch (idempotent on replay) to a prediction
    table; product prices and user and product profiles are written once before
    the stream and joined to each batch.
    """
    from ..streaming.ingest import FACT_SCHEMA
    from .streams import ingest

    out = new_work_dir(spark, "score_stream")
    model_dir = f"{out}/model"
    fit_gbt(spark, tables_dir, model_dir)[2].unpersist()
    model, sidecar = load_model(model_dir)
    stream_dir = ingest(spark, tables_dir, f"{out}/stream")
    profiles = stored_profiles(spark, tables_dir, f"{out}/profiles")

    def handle(batch, batch_id):
        scored = score_frame(model, sidecar, arrival_feature_rows(batch, profiles)).select(
            "line_no", "review_id", "probability_helpful")
        (scored.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/predictions"))

    stream = spark.readStream.schema(FACT_SCHEMA).option("basePath", f"{stream_dir}/fact").parquet(f"{stream_dir}/fact")
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoints/score")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/predictions").select("line_no", "review_id", "probability_helpful")
