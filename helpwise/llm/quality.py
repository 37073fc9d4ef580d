"""Quality scores: kernel ridge on document statistics by random Fourier features, calibrated by isotonic regression.

The statistics describe the text only.  Random Fourier features approximate a
Gaussian kernel on them; every task adds up its own normal equations, and the
sums fit the ridge weights, so all labelled rows count at any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("log words", "word length", "distinct words", "most frequent word", "repeated neighbours",
              "capitals", "digits", "symbols", "worst line: symbols", "worst line: capitals",
              "worst line: distinct words", "log lines", "distinct lines", "words a line")
FEATURES = 192
BINS = 500
# Letters of words, by the class that the statistics count.
UPPER, DIGIT, SYMBOL = 1, 2, 4


def character_classes(size: int = 0x3000) -> np.ndarray:
    """A flag for each character below `size`: capital, digit, or a symbol that prose rarely holds."""
    table = np.zeros(size + 1, np.uint8)
    for code in range(size):
        c = chr(code)
        table[code] = UPPER if c.isupper() else DIGIT if c.isdigit() else (
            SYMBOL if not c.isalnum() and not c.isspace() and c not in ".,;:'\"-()?" else 0)
    return table


CLASSES = character_classes()


def statistics(text: str | None) -> list[float]:
    """The values that STATISTICS names; zeros for an empty text."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = CLASSES[np.minimum(codes, len(CLASSES) - 1)]
    lines = text.split("\n")
    starts = np.cumsum([0, *(len(x) + 1 for x in lines[:-1])])
    starts = np.minimum(starts, len(codes) - 1)
    sizes = np.maximum(np.diff(np.append(starts, len(codes))), 20)
    symbol, upper = kinds == SYMBOL, kinds == UPPER
    chars = len(text)
    counts = Counter(words)
    plainest = 1.0
    for line in lines:
        own = line.split()
        if len(own) >= 8:
            plainest = min(plainest, len(set(own)) / len(own) * max(1.0, len(own) / 60))
    return [np.log1p(len(words)), chars / len(words), len(counts) / len(words) ** 0.8,
            max(counts.values()) / len(words), sum(map(eq, words, words[1:])) / len(words),
            upper.mean(), (kinds == DIGIT).mean(), symbol.mean(),
            (np.add.reduceat(symbol, starts, dtype=float) / sizes).max(),
            (np.add.reduceat(upper, starts, dtype=float) / sizes).max(), plainest,
            np.log1p(len(lines)), len(set(lines)) / len(lines), np.log1p(len(words) / len(lines))]


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray = None  # raw scores and
    levels: np.ndarray = None  # the calibrated value from each on

    def features(self, values: np.ndarray) -> np.ndarray:
        waves = np.cos((values - self.centre) / self.spread @ self.directions + self.phases)
        return np.column_stack([np.ones(len(values)), waves * np.sqrt(2 / FEATURES)])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.steps, self.levels)


def isotonic(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to `values` in weighted squares (pooling adjacent violators)."""
    blocks: list[list[float]] = []
    for value, size in zip(values, sizes, strict=True):
        blocks.append([value, size, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def describe_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `statistics`, the values that STATISTICS names, of every whole text."""
    @F.pandas_udf("array<double>")
    def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(t) for t in batch], dtype=object)

    return docs.withColumn("statistics", values(F.col(text)))


def normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of z z' and z y over all rows of (values, label), added up by task and then by matrix row."""
    size = FEATURES + 2  # bias, waves and the label
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                z = shared.value.features(np.array(batch.column(0).to_pylist(), float))
                z = np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
                total += z.T @ z
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["row", "sums"])

    parts = rows.select("values", "label").mapInArrow(add_up, "row int, sums array<double>")
    sums = parts.groupBy("row").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)])
    table = sums.orderBy("row").toPandas().drop(columns="row").to_numpy()
    return table[:-1, :-1], table[:-1, -1]


def fit_quality(described: DataFrame, label: str = "quality", ridge: float = 1e-5,
                width: float = 2.5, seed: int = 5) -> QualityModel:
    """Fit on all labelled rows of described texts; rows with a null label are skipped.

    Only sums and at most BINS calibration points reach Spark's driver.  An
    empty table gives a model that scores everything 0.5.
    """
    rng = np.random.default_rng(seed)
    k = len(STATISTICS)
    rows = described.where(F.col(label).isNotNull()).select(F.col("statistics").alias("values"),
                                                            F.col(label).cast("double").alias("label")).persist()
    moments = rows.agg(*[f(F.col("values")[i]).alias(f"{n}{i}") for i in range(k)
                         for n, f in (("mean", F.mean), ("std", F.stddev_pop))]).first()
    centre = np.array([moments[f"mean{i}"] or 0.0 for i in range(k)])
    spread = np.array([moments[f"std{i}"] or 1.0 for i in range(k)])
    model = QualityModel(centre, spread, rng.normal(0, 1 / width, (k, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if moments["mean0"] is None:
        rows.unpersist()
        return model
    squares, products = normal_equations(rows, model)
    model.weights = np.linalg.solve(squares + ridge * squares[0, 0] * np.eye(len(squares)), products)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def raw(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.raw(np.array(values.tolist(), float)))

    bins = (rows.select(F.round(F.least(F.greatest(raw("values"), F.lit(-0.25)), F.lit(1.25)) * BINS / 1.5).alias("bin"),
                        "label").groupBy("bin").agg(F.count("*").alias("n"), F.avg("label").alias("share"))
            .orderBy("bin").toPandas())
    rows.unpersist()
    model.steps = bins["bin"].to_numpy() * 1.5 / BINS
    model.levels = isotonic(bins["share"].to_numpy(), bins["n"].to_numpy())
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Add score (0 to 1, higher is better) to described texts; null and empty ones have zero statistics."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.array(values.tolist(), float).reshape(len(values), -1)))

    return described.withColumn("score", scored("statistics"))
