"""Exact top-k search by inner product over vectors of whole numbers.

Vectors are grouped by length (norm) into buckets, longest first.  For a query
with a k-th best score s so far, a vector x can only compete if its cosine with
the query reaches s / (|q| |x|).  Per bucket that local threshold decides how to
prune: a low one leaves only a bound on the vector's length, a high one confines
the query's strongest coordinates to narrow ranges.  What is left is verified by
its product, so nothing in the result is approximate.  Queries that only length
prunes share one matrix product for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from helpwise.llm.common import stored

BUCKET = 2048  # vectors in a bucket
QUERIES = 2048  # queries in a block
STREAMS = 4  # tasks that share the buckets of a query block
COORDINATES = 3  # strongest coordinates of a query that prune
HIGH_COSINE = 0.98  # from this local threshold on, coordinates leave so few vectors that a shared product costs more


class Bucket:
    """Vectors of similar length, longest first, with every coordinate's sorted order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
        order = np.lexsort((ids, -norms))
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]
        self.places = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.places, 0)

    def candidates(self, query: np.ndarray, norm: float, least: float) -> np.ndarray | slice | None:
        """Positions that can reach the score `least`; None if the whole bucket can't."""
        longest = self.norms[0]
        if least <= 0 or not norm or not longest:
            return slice(None) if least <= 0 else None
        cosine = least / (norm * longest) * (1 - 1e-9)
        if cosine > 1:
            return None
        end = int(np.searchsorted(-self.norms, -least / norm * (1 - 1e-9), "right"))
        if cosine < HIGH_COSINE:
            return slice(0, end)
        # With unit vectors q and x, x_f lies within cosine * q_f -+ sqrt((1 - cosine^2)(1 - q_f^2)),
        # or farther out in the direction of q_f.
        hits = np.zeros(len(self.ids), np.uint8)
        strongest = np.argpartition(-np.abs(query), min(COORDINATES, len(query)) - 1)[:COORDINATES]
        for f in strongest:
            q = query[f] / norm
            slack = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - q * q)))
            low = -1.0 if -q >= cosine else cosine * q - slack
            high = 1.0 if q >= cosine else cosine * q + slack
            # Back to the vectors' own lengths, which run from shortest to longest in the bucket.
            low *= longest if low < 0 else self.norms[-1]
            high *= longest if high > 0 else self.norms[-1]
            column = self.sorted[:, f]
            spare = 1e-6 + 1e-7 * longest  # for rounding
            a, b = np.searchsorted(column, low - spare, "left"), np.searchsorted(column, high + spare, "right")
            hits[self.places[a:b, f]] += 1
        hits[end:] = 0
        return np.flatnonzero(hits == len(strongest))


class Best:
    """The k highest scores of each query of a block over all buckets met so far, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        self.least = np.full(len(queries), np.iinfo(np.int64).min)  # the k-th best score, once there are k
        self.found = [np.zeros(0, np.int64)] * 3  # place of the query, id, score

    def meet(self, bucket: Bucket) -> None:
        reach = self.norms * bucket.norms[0]
        cosine = np.where(self.least > 0, self.least / np.maximum(reach, 1e-300) * (1 - 1e-9), 0)
        high = (cosine >= HIGH_COSINE) & (cosine <= 1)
        for query in np.flatnonzero(high):
            place = bucket.candidates(self.queries[query], self.norms[query], self.least[query])
            if place is not None and len(bucket.ids[place]):
                self.add(np.array([query]), bucket.ids[place], (bucket.vectors[place] @ self.queries[query])[None])
        low = np.flatnonzero(cosine < HIGH_COSINE)
        if len(low):
            needed = (self.least[low] / np.maximum(self.norms[low], 1e-300)).min() * (1 - 1e-9)
            end = len(bucket.ids) if needed <= 0 else int(np.searchsorted(-bucket.norms, -needed, "right"))
            # No partial sum exceeds the product of the lengths, so floats of enough digits are exact and much quicker.
            most = self.norms[low].max() * bucket.norms[0]
            exact = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
            vectors = bucket.vectors[:end].T.astype(exact)
            for at in range(0, len(low), 256):  # many equal scores would fill the memory otherwise
                part = low[at:at + 256]
                self.add(part, bucket.ids[:end], self.queries[part].astype(exact) @ vectors)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores (queries, ids) that can still be among the best."""
        bound = self.least[queries]
        if len(ids) > self.k + 1 and (bound == np.iinfo(np.int64).min).any():
            # One more than k, since a query's own row does not count.
            bound = np.maximum(bound, np.partition(scores, len(ids) - self.k - 1, 1)[:, len(ids) - self.k - 1].astype(np.int64))
        rows, places = np.nonzero(scores >= bound[:, None])
        new = [queries[rows], ids[places], scores[rows, places].astype(np.int64)]
        other = new[1] != self.query_ids[new[0]]
        if not other.any():
            return
        touched = np.zeros(len(self.queries), bool)
        touched[new[0][other]] = True
        again = touched[self.found[0]]
        query, vec_id, score = (np.concatenate([old[again], x[other]]) for old, x in zip(self.found, new, strict=True))
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        keep = rank < self.k
        self.found = [np.concatenate([old[~again], x[keep]]) for old, x in zip(self.found, (query, vec_id, score), strict=True)]

    def rows(self) -> pd.DataFrame:
        query, vec_id, score = self.found
        return pd.DataFrame({"query_id": self.query_ids[query], "vec_id": vec_id, "score": score})


def whole_numbers(vectors: DataFrame, scale: int, vector_id: str, embedding: str) -> DataFrame:
    """(vec_id, dim, v, norm): each component as floor(scale * x) in double precision.

    Vectors that are null, empty, or hold null or non-finite components are left
    out.  A scaled vector of length 2^31 or more raises an error, since its products
    may not fit 64 bits.
    """
    parts = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall(F.col(embedding).cast("array<double>"),
                     lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    too_long = F.raise_error(F.concat(F.lit("too long for exact 64-bit products: vector "), F.col("vec_id").cast("string")))
    return (vectors.where(F.col(embedding).isNotNull() & (F.size(embedding) > 0) & sound)
            .select(F.col(vector_id).cast("long").alias("vec_id"), F.size(embedding).alias("dim"), parts.alias("v"))
            .withColumn("norm", F.when(norm < 2 ** 31, norm).otherwise(too_long.cast("double"))))


def packed(rows: DataFrame, group: str) -> DataFrame:
    """One row per (dim, group): ids and vectors of all its rows as packed 64-bit numbers."""
    def pack(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dim": [own["dim"].iloc[0]], "block": [own[group].iloc[0]],
                             "longest": [own["norm"].max()], "ids": [own["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.array(own["v"].tolist(), np.int32).tobytes()]})

    return rows.groupBy("dim", group).applyInPandas(pack, "dim int, block long, longest double, ids binary, vectors binary")


def top_inner_products(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, vector_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The k highest inner products of every query: (query_id, rank, vec_id, score).

    `is_query` is a condition on the vector id; every other row of the same
    dimension is a candidate.  Ties go to the smaller id, and a query with fewer
    than k candidates gets them all.  Rows with null id take no part, and repeated
    rows count once.

    Queries travel in blocks.  A few tasks share the buckets of a block, and each
    takes its own from the longest on and carries the scores to beat along, so it
    returns no more than k rows a query however many vectors there are.
    """
    rows = whole_numbers(vectors.where(F.col(vector_id).isNotNull()), scale, vector_id, embedding)
    rows = stored(rows.dropDuplicates(["vec_id", "v"]), "top-products")
    counts = rows.agg(F.count("*").alias("n"), F.count_if(is_query(F.col("vec_id"))).alias("q")).first()
    # Buckets by length: cut points from approximate quantiles; where many lengths are equal, a level has several buckets.
    buckets = max(1, round(counts["n"] / BUCKET))
    cuts = rows.approxQuantile("norm", [i / buckets for i in range(1, buckets)], 0.2 / buckets) if buckets > 1 else []
    distinct = sorted(set(cuts))
    level = F.lit(len(distinct)).cast("long")
    if distinct:
        level = level - F.size(F.filter(F.array(*map(F.lit, distinct)), lambda c: c < F.col("norm")))
    levels = rows.withColumn("level", level)
    shares = levels.groupBy("dim", "level").agg(F.ceil(F.count("*") / BUCKET).alias("shares"))
    share = F.pmod(F.xxhash64("vec_id", "v"), F.col("shares"))
    dealt = levels.join(F.broadcast(shares), ["dim", "level"]).withColumn("bucket", F.col("level") * 2 ** 32 + share)
    blocks = stored(packed(dealt, "bucket"), "top-products")
    queries = rows.where(is_query(F.col("vec_id"))).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, round(counts["q"] / QUERIES)))))
    asked = stored(packed(queries, "block"), "top-products")
    found = run_search(asked, blocks, k)
    ranked = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_search(asked: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Search all buckets for every query block of their dimension: (query_id, vec_id, score), at most k rows a query and stream."""
    streams = F.explode(F.sequence(F.lit(0), F.lit(STREAMS - 1)))
    columns = ["dim", "asked", "stream", "longest", "ids", "vectors"]
    heads = asked.withColumn("asked", F.col("block")).withColumn("stream", streams).withColumn("longest", F.lit(float("inf")))
    dealt = blocks.withColumn("stream", F.pmod(F.xxhash64("block"), F.lit(STREAMS)).cast("int")).join(
        F.broadcast(asked.select("dim", F.col("block").alias("asked"))), "dim")
    # A stream starts with its queries; its buckets follow, longest first.
    rows = heads.select(*columns).unionByName(dealt.select(*columns))
    key = ["dim", "asked", "stream"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            for row in batch.itertuples():
                ids, vectors = np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, np.int32).reshape(-1, row.dim)
                if row.longest < np.inf:
                    best.meet(Bucket(ids, vectors.astype(np.int64)))
                    continue
                if best:
                    yield best.rows()
                best = Best(ids, vectors.astype(np.int64), k)
        if best:
            yield best.rows()

    return rows.repartition(*key).sortWithinPartitions(*key, F.desc("longest")).mapInPandas(
        run, "query_id long, vec_id long, score long")
