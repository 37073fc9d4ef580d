"""Feature stages, classifiers and model persistence.

Everything that learns from data is a ``pyspark.ml`` stage, so the fitted
feature stages (IDF weights, fills, assembly) are saved together with the
classifier in one ``PipelineModel`` and scoring reuses exactly what training
fitted.  A JSON sidecar written through Spark records the id column, the
feature column and the feature dimension.
"""

from __future__ import annotations

import math

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, SQLTransformer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.sinks import read_record, write_record

# The seventeen numeric review features, in vector order.
FAST_NUMERICS = [
    "word_count", "char_count", "avg_word_len", "is_long_review", "sent_pos", "sent_neg", "sent_score",
    "review_length", "review_length_log", "rating_deviation", "user_review_count", "user_avg_rating",
    "product_review_count", "product_avg_rating", "price", "price_log", "star_rating",
]


ROWS_IN_TASK = 50_000  # where boosted trees grow: about as long as it takes to start a task


def fill_stage(columns: list[str], value: float = 0.0, suffix: str = "_f") -> SQLTransformer:
    """Fill NULL (and NaN) numerics with a constant before assembly; the filled copies end in `suffix`."""
    exprs = ", ".join(f"coalesce(nanvl(cast(`{c}` as double), {value}D), {value}D) AS `{c}{suffix}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def numeric_stages(columns: list[str], out_col: str = "numeric_features") -> list:
    return [fill_stage(columns), VectorAssembler(inputCols=[f"{c}_f" for c in columns], outputCol=out_col,
                                                 handleInvalid="error")]


def text_stages(text_col: str, num_features: int = 20000, min_doc_freq: int = 5, out_col: str = "text_tfidf") -> list:
    """Lower-cased whitespace tokens, stop words removed, hashed term counts weighted by IDF."""
    return [
        SQLTransformer(statement=f"SELECT *, coalesce(`{text_col}`, '') AS `_text` FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"\s+", toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="_tokens", outputCol="_terms"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol=out_col, minDocFreq=min_doc_freq),
    ]


def logreg_pipeline(numerics: list[str], text_col: str | None, label_col: str, weight_col: str,
                    num_features: int = 20000, min_doc_freq: int = 5, reg_param: float = 0.0,
                    elastic_net: float = 0.0, max_iter: int = 100) -> Pipeline:
    stages = numeric_stages(numerics)
    inputs = ["numeric_features"]
    if text_col:
        stages += text_stages(text_col, num_features, min_doc_freq)
        inputs.append("text_tfidf")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label_col, weightCol=weight_col,
                                     maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net))
    return Pipeline(stages=stages)


def depth_for_leaves(num_leaves: int) -> int:
    """Level-wise trees: the depth whose full tree has at least `num_leaves` leaves."""
    return max(1, math.ceil(math.log2(max(2, num_leaves))))


def gbt_pipeline(numerics: list[str], label_col: str, weight_col: str, num_leaves: int = 50,
                 learning_rate: float = 0.05, min_data_in_leaf: int = 50, max_iter: int = 500,
                 bagging_fraction: float = 0.8, feature_fraction: float = 0.8,
                 seed: int = 42) -> Pipeline:
    gbt = GBTClassifier(featuresCol="features", labelCol=label_col, weightCol=weight_col, maxIter=max_iter,
                        stepSize=learning_rate, maxDepth=depth_for_leaves(num_leaves),
                        minInstancesPerNode=min_data_in_leaf, subsamplingRate=bagging_fraction,
                        featureSubsetStrategy=str(feature_fraction), seed=seed)
    return Pipeline(stages=[*numeric_stages(numerics, "features"), gbt])


def best_round(losses: list[float], patience: int) -> tuple[int, bool]:
    """The round (from 1) of lowest loss before `patience` rounds pass without a better one, and whether they passed."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def stored_features(features: PipelineModel, rows: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` and the feature vector of all rows, written once and read back for repeated passes.

    An assembled vector's schema names every single feature, 20,000 of them with
    text.  Classifiers ship that schema with each task of each iteration, which
    costs more than the iteration itself, so only the number of features is kept.
    """
    ready = features.transform(rows)
    bare = F.col("features").alias("features", metadata={"ml_attr": {"num_attrs": vector_size(ready)}})
    path = f"{new_work_dir(rows.sparkSession, 'training')}/features"
    ready.select(bare, *columns).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def fit_on_stored(pipeline: Pipeline, rows: DataFrame, columns: list[str]) -> PipelineModel:
    """Fit a pipeline whose last stage is a classifier that needs `columns` beside the features.

    Hashed terms are stored before their weights are learnt, so that each text
    is split once and not again for its features.
    """
    *features, classifier = pipeline.getStages()
    weighed = next((i for i, stage in enumerate(features) if isinstance(stage, IDF)), 0)
    fitted = Pipeline(stages=features[:weighed]).fit(rows)
    if weighed:
        hashed = fitted.transform(rows)
        inputs = {features[weighed].getInputCol(), *features[-1].getInputCols()} & set(hashed.columns)
        path = f"{new_work_dir(rows.sparkSession, 'training')}/hashed"
        hashed.select(*sorted(inputs), *columns).write.parquet(path)
        rows = rows.sparkSession.read.parquet(path)
    rest = Pipeline(stages=features[weighed:]).fit(rows)
    return PipelineModel([*fitted.stages, *rest.stages, classifier.fit(stored_features(rest, rows, columns))])


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after its first `rounds` trees."""
    own, gateway = model._java_obj, SparkContext._gateway
    jvm = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(jvm.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i, tree in zip(range(rounds), own.trees(), strict=False):
        trees[i], weights[i] = tree, model.treeWeights[i]
    cut = jvm.classification.GBTClassificationModel(own.uid(), trees, weights, own.numFeatures(), own.numClasses())
    return GBTClassificationModel(own.copyValues(cut, jvm.param.ParamMap.empty()))


def in_few_tasks(rows: DataFrame, rows_in_task: int) -> DataFrame:
    """The same rows in at most one task for each `rows_in_task` of them."""
    return rows.coalesce(math.ceil(rows.count() / rows_in_task) or 1)


def grow_trees(gbt: GBTClassifier, ready: DataFrame, validation_col: str, patience: int = 50,
               rows_in_task: int = ROWS_IN_TASK) -> GBTClassificationModel:
    """Boosted trees on stored features, with as many rounds as serve the validation rows best.

    Trees grow on the rows outside validation until `patience` rounds bring no
    lower validation loss or the classifier's own limit is reached; the model is
    then cut back to its best round.  Most models settle in the first fit; one
    that does not is grown again to twice the size.

    A tree takes a few short jobs, so few rows are kept in few tasks; fits that
    run side by side fill the cluster with larger ones.
    """
    grow, held = ready.where(~F.col(validation_col)), ready.where(F.col(validation_col)).persist()
    grow = in_few_tasks(grow, rows_in_task).persist()
    most = gbt.getMaxIter()
    rounds = min(most, patience + 10)
    while True:
        model = gbt.copy({gbt.maxIter: rounds}).fit(grow)
        best, settled = best_round(model.evaluateEachIteration(held), patience)
        if settled or rounds == most:
            break
        rounds = min(most, 2 * rounds)
    grow.unpersist()
    held.unpersist()
    return first_rounds(model, best)


def fit_gbt_with_patience(train: DataFrame, numerics: list[str], label_col: str, weight_col: str, validation_col: str,
                          max_iter: int = 500, patience: int = 50, **params) -> PipelineModel:
    """Boosted trees over `numerics`, stopped and cut as in `grow_trees`."""
    *features, gbt = gbt_pipeline(numerics, label_col, weight_col, max_iter=max_iter, **params).getStages()
    features = Pipeline(stages=features).fit(train)
    ready = stored_features(features, train, [label_col, weight_col, validation_col])
    return PipelineModel([*features.stages, grow_trees(gbt, ready, validation_col, patience)])


def probability_of_one(df: DataFrame, prob_col: str = "probability", raw_col: str = "rawPrediction",
                       logistic: bool = False) -> Column:
    """Class-1 probability: element 1 of the probability vector (element 0 if it has one element);
    without one, the sigmoid of a single margin or the softmax of two.

    A logistic regression's two margins are -m and m with m the log odds; set
    `logistic` for those, since a softmax would count m twice.
    """
    if prob_col in df.columns:
        arr = vector_to_array(F.col(prob_col))
        return F.when(F.size(arr) >= 2, arr[1]).otherwise(arr[0])
    arr = vector_to_array(F.col(raw_col))
    one = F.lit(1.0) / (F.lit(1.0) + F.exp(-arr[0]))
    two = F.lit(1.0) / (F.lit(1.0) + F.exp(arr[0] - arr[1]))
    if logistic:
        two = F.lit(1.0) / (F.lit(1.0) + F.exp(-arr[1]))
    return F.when(F.size(arr) >= 2, two).otherwise(one)


def vector_size(df: DataFrame, col: str = "features") -> int:
    """Feature dimension from the column's ML metadata (no data pass); falls back to the first row."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    row = df.select(col).first()
    return int(row[0].size) if row else 0


def save_model(model: PipelineModel, path: str, sidecar: dict) -> None:
    model.write().overwrite().save(f"{path}/model")
    write_record(model_session(), sidecar, f"{path}/sidecar")


def load_model(path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/model")
    return model, read_record(model_session(), f"{path}/sidecar")


def model_session():
    from pyspark.sql import SparkSession

    return SparkSession.active()
