"""Language identification for texts that may mix languages.

Every language is a distribution over hashed letter n-grams, counted over all
labelled texts.  A text is a mixture: each of its words comes from one language.
Expectation-maximisation estimates the languages' shares from the words'
likelihoods, and a penalised likelihood decides which languages the text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.llm.common import SUMS, add_up, slices

BUCKETS = 2 ** 16  # hashed n-grams
GRAM = 4  # letters in an n-gram, fewer at the start of a word
BLOCK = 300_000  # characters handled at once
ROUNDS = 10  # of expectation-maximisation
LEAST = -25.0  # log-likelihood of a word against its best language: one odd word does not settle a text
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BLOCK characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        own = len(text or "")
        if size and size + own > BLOCK:
            yield start, i
            start, size = i, 0
        size += own
    if start < len(texts):
        yield start, len(texts)


def segments(text: str) -> Iterator[str]:
    """A long text in stretches of about BLOCK characters, cut between words (or within an endless one)."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        while end < min(len(text), start + 2 * BLOCK) and text[end].isalpha():
            end += 1
        yield text[start:end]
        start = end


def word_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, starts, owners): the n-gram buckets of all words, where each word starts, and its text.

    Words are runs of letters in lower case.  An n-gram ends at every letter, and
    the first and last letter of a word differ from the same letter inside.
    """
    texts = [t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters()[codes]
    first, last = letter & ~np.append(False, letter[:-1]), letter & ~np.append(letter[1:], False)
    ends = np.cumsum([len(t) for t in texts])
    owners = np.searchsorted(ends, np.flatnonzero(first), "right")
    marked = (codes + first * np.uint32(1 << 21) + last * np.uint32(1 << 22))[letter].astype(np.uint64)
    starts = np.flatnonzero(first[letter])
    place = np.arange(len(marked)) - np.repeat(starts, np.diff(np.append(starts, len(marked))))
    hashed = marked.copy()
    for back in range(1, GRAM):
        hashed *= np.uint64(0x9E3779B97F4A7C15)
        hashed[back:] += np.where(place[back:] >= back, marked[:-back], 0)
    hashed ^= hashed >> np.uint64(31)
    return ((hashed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int64), starts, owners


@dataclass
class LanguageModel:
    """Known languages, each language's share of the labelled texts, and the log-probability of every n-gram in it."""
    languages: list[str]
    log_shares: np.ndarray
    log_grams: np.ndarray  # (BUCKETS, languages)

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The log-likelihood of every word in every language, and the word's text."""
        if len(texts) == 1:
            found = [word_grams([part]) for part in segments(texts[0] or "")]
        else:
            found = [word_grams([t or "" for t in texts])]
        found = [(np.add.reduceat(self.log_grams[grams], starts, axis=0), owners) for grams, starts, owners in found if len(starts)]
        if not found:
            return np.zeros((0, len(self.languages))), np.zeros(0, np.int64)
        return np.concatenate([w for w, _ in found]), np.concatenate([o for _, o in found])

    def mixtures(self, texts: list[str | None]) -> list[tuple[str, float, dict[str, float]]]:
        """For each text its main language, that language's share before others are ruled out, and the shares of the set chosen."""
        out = [(UNKNOWN, 0.0, {})] * len(texts)
        likelihoods, owners = self.words(texts)
        if not len(owners) or not self.languages:
            return out
        present, firsts, own = np.unique(owners, return_index=True, return_inverse=True)
        counts = np.diff(np.append(firsts, len(owners)))
        likelihoods = np.ascontiguousarray(likelihoods.T)  # languages by words: sums over languages stay fast
        relative = np.maximum(likelihoods - likelihoods.max(0), LEAST)
        weights = np.exp(relative)

        def estimate(rows: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """For some texts: shares of the allowed languages by expectation-maximisation, and the log-likelihood they reach."""
            mine, sizes = np.zeros(len(present), bool), counts[rows]
            mine[rows] = True
            seen = weights if mine.all() else weights[:, mine[own]]
            place, starts = np.repeat(np.arange(len(rows)), sizes), np.cumsum(sizes) - sizes
            shares = (allowed / allowed.sum(1, keepdims=True)).T.astype(np.float32)
            for _ in range(ROUNDS):
                mixed = seen * shares[:, place]
                mixed /= mixed.sum(0)
                shares = np.add.reduceat(mixed, starts, axis=1) / sizes.astype(np.float32)
            reached = np.log((seen * shares[:, place]).sum(0)).astype(float)
            return shares.T.astype(float), np.add.reduceat(reached, starts)

        rows = np.arange(len(present))
        every, _ = estimate(rows, np.ones((len(present), len(self.languages))))
        alone = np.add.reduceat(relative.astype(float), firsts, axis=1).T + self.log_shares
        main = alone.argmax(1)
        chosen = np.zeros_like(every)
        chosen[rows, main] = 1
        score, shares = alone[rows, main], chosen.copy()
        for _ in range(1, len(self.languages)):
            # One language more pays if the likelihood gains more than naming the language and its share costs.
            wider = chosen[rows]
            wider[np.arange(len(rows)), np.where(wider > 0, -1, every[rows]).argmax(1)] = 1
            costs = 0.5 * (wider.sum(1) - 1) * np.log(counts[rows] + 1) - (wider * self.log_shares).sum(1)
            able = -costs > score[rows]  # no set of languages reaches a relative likelihood above 0
            rows, wider, costs = rows[able], wider[able], costs[able]
            if not len(rows):
                break
            mixed, reached = estimate(rows, wider)
            better = reached - costs > score[rows]
            rows = rows[better]
            chosen[rows], shares[rows], score[rows] = wider[better], mixed[better], (reached - costs)[better]
        main = shares.argmax(1)
        for row, text in enumerate(present):
            own_shares = {self.languages[i]: float(shares[row, i]) for i in np.flatnonzero(chosen[row])}
            out[text] = (self.languages[main[row]], float(every[row, main[row]]), own_shares)
        return out


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the n-grams of all labelled texts by language; rows with a null language or text are skipped.

    Only one table of counts for each language reaches Spark's driver.  An empty
    table gives a model that knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, end in blocks(texts):
                for part in segments(texts[start]) if end == start + 1 else [None]:
                    grams, starts, owners = word_grams(texts[start:end] if part is None else [part])
                    sizes = np.diff(np.append(starts, len(grams)))
                    own = np.repeat(owners, sizes)
                    for name in set(names[start:end]):
                        mine = np.array([n == name for n in names[start:end]])
                        total = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                        total[:-1] += np.bincount(grams[mine[own]], minlength=BUCKETS)
            for name in names:
                totals[name][-1] += 1
        if totals:
            yield slices(totals)

    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).cast("string"), F.col(language).cast("string"))
    counts = add_up(rows.mapInArrow(count, SUMS), np.int64)
    names = sorted(counts)
    if not names:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    table = np.array([counts[name] for name in names], float).T
    grams = table[:-1] + 0.1
    return LanguageModel(names, np.log(table[-1] / table[-1].sum()), np.log(grams / grams.sum(0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `language`: main (the language with the largest share), score (that share, 0 to 1) and shares by language.

    `score` is the share before any language is ruled out, so a doubtful text
    scores lower.  Null texts and those without a letter are `und` with score 0
    and no shares, as is everything if the model knows no language.  A column
    named `language` is replaced; all others and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("main string, score double, shares map<string,double>")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            found = [row for start, end in blocks(texts) for row in shared.value.mixtures(texts[start:end])]
            yield pd.DataFrame(found, columns=["main", "score", "shares"])

    return docs.withColumn("language", identified(F.col(text)))
