"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word is the sum of hashed embeddings of the word and of its first letters, so
inflected forms share what was learnt.  Filters of several widths run over the
whole text, each keeps its maximum, and a logistic layer turns these into a
score.  Only the text is an input.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16
PREFIXES = (3, 4, 5, 6)
DIM = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
# Words that one worker remembers the vectors of; a full memory starts afresh.
MEMORY = 250_000
# Words that go through the filters at once.
CHUNK = 60_000


def buckets_of(word: str) -> list[int]:
    """Embedding rows of a word: row 0 for a part that the word is too short for."""
    parts = [f"={word}", *(word[:n] if len(word) >= n else "" for n in PREFIXES)]
    return [zlib.crc32(p.encode()) % (BUCKETS - 1) + 1 if p else 0 for p in parts]


class Words(dict):
    """Row numbers of words in the order in which they were first seen; row 0 is padding."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        found = self[word] = len(self) + 1
        self.new.append(word)
        return found


@dataclass
class TextCnn:
    embeddings: np.ndarray  # (BUCKETS, DIM)
    filters: dict[int, np.ndarray]  # width -> (width, DIM, FILTERS)
    biases: np.ndarray  # (len(WIDTHS) * FILTERS,)
    weights: np.ndarray  # (len(WIDTHS) * FILTERS,)
    bias: float = 0.0

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Filter responses at each word; the text must be followed by max(WIDTHS) - 1 rows of zeros."""
        n = len(vectors) - max(WIDTHS) + 1
        out = np.empty((n, len(WIDTHS) * FILTERS), np.float32)
        for k, width in enumerate(WIDTHS):
            part = out[:, k * FILTERS:(k + 1) * FILTERS]
            np.matmul(vectors[:n], self.filters[width][0], out=part)
            for j in range(1, width):
                part += vectors[j:n + j] @ self.filters[width][j]
        return out

    def logits(self, maxima: np.ndarray) -> np.ndarray:
        return np.maximum(maxima + self.biases, 0) @ self.weights + self.bias


class TextScorer:
    """Applies a trained classifier to whole texts, remembering word vectors."""

    def __init__(self, model: TextCnn):
        self.model = model
        self.forget()

    def forget(self):
        self.words = Words()
        self.vectors = np.zeros((1 << 14, DIM), np.float32)

    def learn_words(self):
        new = self.words.new
        if new:
            end = len(self.words) + 1
            while end > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
            rows = np.array([buckets_of(w) for w in new])
            self.vectors[end - len(new):end] = self.model.embeddings[rows].sum(1)
            self.words.new = []

    def scores(self, texts) -> np.ndarray:
        gap = [0] * (max(WIDTHS) - 1)
        maxima, rows, bounds = [], [], []
        for text in texts:
            if len(self.words) > MEMORY and not rows:
                self.forget()
            found = WORDS.findall((text or "").lower())
            bounds.append(len(rows))
            rows += map(self.words.__getitem__, found) if found else [0]
            bounds.append(len(rows))
            rows += gap
            if len(rows) > CHUNK:
                maxima.append(self.pooled(rows, bounds))
                rows, bounds = [], []
        if rows:
            maxima.append(self.pooled(rows, bounds))
        if not maxima:
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.model.logits(np.concatenate(maxima)).astype(float)))

    def pooled(self, rows: list[int], bounds: list[int]) -> np.ndarray:
        self.learn_words()
        responses = self.model.responses(self.vectors[np.array(rows)])
        if bounds[-1] >= len(responses):
            bounds = bounds[:-1]
        return np.maximum.reduceat(responses, bounds, axis=0)[::2]


def train_text_cnn(texts: list[str], labels: np.ndarray, epochs: int = 5, seed: int = 3) -> TextCnn:
    """Fit the classifier by gradient descent on whole texts.

    The first embedding coordinate starts at the shrunken log odds of its
    bucket, which gives the filters a direction to begin with even where few
    rows are labelled.  The last fifth of the rows sets the final bias, so that
    a score of 0.5 separates the classes best.  With one class only, the score
    is that class's share.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, float)
    width = max(WIDTHS)
    model = TextCnn(rng.normal(0, 0.05, (BUCKETS, DIM)).astype(np.float32),
                    {w: rng.normal(0, 0.1, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS},
                    np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(len(WIDTHS) * FILTERS, 0.1, np.float32))
    model.embeddings[0] = 0
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        model.weights[:], model.bias = 0, 9.0 if share == 1 else -9.0
        return model
    words = Words()
    rows = [np.array([*map(words.__getitem__, WORDS.findall((t or "").lower())), *[0] * width]) for t in texts]
    parts = np.zeros((len(words) + 1, 1 + len(PREFIXES)), np.int64)
    parts[1:] = [buckets_of(w) for w in words.new]
    order = rng.permutation(len(rows))
    held = order[: len(order) // 5] if min(labels.sum(), (1 - labels).sum()) >= 20 else order
    learn = np.setdiff1d(order, held) if len(held) < len(order) else order

    seen = np.zeros((2, BUCKETS))
    for i in learn:
        seen[int(labels[i]), np.unique(parts[np.unique(rows[i])])] += 1
    total = [max(1, (labels[learn] == c).sum()) for c in (0, 1)]
    odds = np.log((seen[1] + 0.5) / (total[1] + 1)) - np.log((seen[0] + 0.5) / (total[0] + 1))
    known = seen.sum(0)
    # A bucket of one or two texts says nothing about others.
    model.embeddings[:, 0] = np.where(known >= 3, odds * known / (known + 3), 0) / (1 + len(PREFIXES))
    model.embeddings[0] = 0
    for w in WIDTHS:
        model.filters[w][0, 0] += 1.0
    model.biases[:] = -1.0
    model.bias = float(np.log(share / (1 - share)))

    rate = 0.05
    sums = {k: np.full_like(v, 1e-3) for k, v in
            {"e": model.embeddings, "b": model.biases, "w": model.weights, **model.filters}.items()}
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(learn), max(1, len(learn) // 32)):
            tops, at = [], []
            vectors = {}
            for i in batch:
                vectors[i] = model.embeddings[parts[rows[i]]].sum(1)
                responses = model.responses(vectors[i])
                best = responses.argmax(0)
                at.append(best)
                tops.append(responses[best, np.arange(len(best))])
            pooled = np.array(tops) + model.biases
            hidden = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-(hidden @ model.weights + model.bias))) - labels[batch]
            error *= np.where(labels[batch] == 1, 0.5 / share, 0.5 / (1 - share)) / len(batch)
            back = error[:, None] * model.weights * (pooled > 0)
            grads = {"w": error @ hidden, "b": back.sum(0), **{w: np.zeros_like(f) for w, f in model.filters.items()}}
            touched, moves = [], []
            for i, best, g in zip(batch, at, back, strict=True):
                for k, w in enumerate(WIDTHS):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    for j in range(w):
                        place = best[own] + j
                        grads[w][j] += (vectors[i][place] * g[own, None]).T
                        touched.append(parts[rows[i][place]])
                        moves.append(np.repeat((model.filters[w][j] * g[own]).T[:, None], parts.shape[1], 1))
            touched = np.concatenate(touched).ravel()
            ids, inverse = np.unique(touched, return_inverse=True)
            grad = np.zeros((len(ids), DIM), np.float32)
            np.add.at(grad, inverse, np.concatenate(moves).reshape(-1, DIM))
            sums["e"][ids] += grad ** 2
            model.embeddings[ids] -= rate * grad / np.sqrt(sums["e"][ids])
            model.embeddings[0] = 0
            for key, value in (("w", model.weights), ("b", model.biases), *model.filters.items()):
                sums[key] += grads[key] ** 2
                value -= (rate * grads[key] / np.sqrt(sums[key])).astype(np.float32)
            model.bias -= rate * float(error.sum())

    scores = TextScorer(model).scores([texts[i] for i in held])
    model.bias -= float(np.log(cut / (1 - cut))) if 0 < (cut := best_threshold(scores, labels[held])) < 1 else 0.0
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest F1, midway between the scores on its two sides; 0.5 without positives."""
    if not labels.sum():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + labels.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = 0  # equal scores can't be parted
    best = int(f1.argmax())
    below = ranked[best + 1] if best + 1 < len(ranked) else 0.0
    return float(np.clip((ranked[best] + below) / 2, 1e-4, 1 - 1e-4))


@dataclass
class ToxicityModel:
    network: TextCnn


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 4000) -> ToxicityModel:
    """Train on at most `max_rows` labelled documents, chosen by a hash of the key before any text is read.

    Rows without a label are skipped.  Decisions by language come from `calibrate_languages`.
    """
    chosen = known_labels(labels, key, label).orderBy(F.xxhash64("key"), "label").limit(max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = rows.join(F.broadcast(chosen), "key").toPandas().sort_values(["key", "text", "label"], ignore_index=True)
    return ToxicityModel(train_text_cnn(sample["text"].tolist(), sample["label"].to_numpy(float)))


def known_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    return labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"))


def calibrate_languages(scored: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", lang: str = "lang",
                        bins: int = 1000) -> dict[str, float]:
    """The decision threshold of every language from all of its labelled documents.

    `scored` has key, language and score; scores never see the language.  Labels
    are counted by language and score bin, and the cut between two bins with the
    highest F1 is taken.  A language with fewer than 20 labelled rows of either
    class has none.
    """
    rows = scored.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.floor(F.col("score") * bins).alias("bin"))
    counts = rows.where("lang IS NOT NULL").join(known_labels(labels, key, label), "key").groupBy("lang", "bin").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")).toPandas()
    thresholds = {}
    for language, own in counts.sort_values("bin", ascending=False).groupby("lang"):
        toxic, rows = own["toxic"].sum(), own["rows"].sum()
        if min(toxic, rows - toxic) >= 20:
            f1 = 2 * own["toxic"].cumsum() / (own["rows"].cumsum() + toxic)
            best = int(f1.to_numpy().argmax())
            lower = (own["bin"].iloc[best + 1] + 1) / bins if best + 1 < len(own) else 0.0
            thresholds[language] = (own["bin"].iloc[best] / bins + lower) / 2
    return thresholds


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1) to `docs`, replacing a column of that name.

    Every whole text is scored; null and empty texts score like a text without
    any known word.
    """
    network = docs.sparkSession.sparkContext.broadcast(model.network)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(network.value)
        for batch in batches:
            yield pd.Series(scorer.scores(batch))

    return docs.withColumn("score", scored(F.col(text)))


def is_toxic(thresholds: dict[str, float], lang: str = "lang") -> Column:
    """Whether `score` reaches the threshold of the row's language."""
    threshold = F.lit(0.5)
    for language, value in thresholds.items():
        threshold = F.when(F.col(lang) == language, value).otherwise(threshold)
    return F.col("score") >= threshold
