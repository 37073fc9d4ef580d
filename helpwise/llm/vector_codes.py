"""Vectors compressed to one codebook index per part (product quantisation), on whole numbers.

Every vector is cut into equal parts, and each part position has a small
codebook that rounds of assigning and averaging refine.  Most parts stay with
their entry from round to round, and bounds prove it without comparing them
again: each part keeps an upper bound on the distance to its own entry, its b
closest other entries with ordered lower bounds, and one outer bound for all the
rest.  When entries move, the bounds move with them.  A part whose bounds leave
room for another entry is compared in whole numbers, with as many entries as the
bounds leave open.  b shrinks to what the parts turn out to need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.llm.common import SLICES, add_up, binary_rows, number_rows, slices, sound_vector, stored

SLACK = 1e-6  # bounds are kept in 32 bits and give way by this share
COVERED = 0.98  # share of compared parts for which b entries shall suffice


def bounds_type(parts: int, near: int) -> np.dtype:
    """What a vector keeps between rounds: per part its entry, the `near` closest others and the bounds."""
    return np.dtype([("own", "u1", (parts,)), ("near", "u1", (parts, near)),
                     ("upper", "f4", (parts,)), ("lower", "f4", (parts, near + 1))])


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances in whole numbers; `entries` is one list for all rows or one list a row."""
    gaps = x[:, None, :] - entries
    return np.einsum("nkd,nkd->nk", gaps, gaps)


def compare_all(x: np.ndarray, entries: np.ndarray, near: int) -> tuple[np.ndarray, ...]:
    """(own, near, upper, lower) of parts compared with every entry; ties go to the lower index."""
    squares = distances(x, entries)
    order = np.argsort(squares, axis=1, kind="stable")
    roots = np.sqrt(np.take_along_axis(squares, order, 1))
    outer = roots[:, near + 1:near + 2] if near + 1 < len(entries) else np.full((len(x), 1), np.inf)
    return order[:, 0], order[:, 1:near + 1], roots[:, 0] * (1 + SLACK), np.hstack([roots[:, 1:near + 1], outer]) * (1 - SLACK)


def follow(x: np.ndarray, entries: np.ndarray, moves: np.ndarray, own: np.ndarray, near: np.ndarray,
           upper: np.ndarray, lower: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Parts after their entries moved by `moves`: the new (own, near, upper, lower), and how many parts needed how many bounds."""
    own, near, b = own.astype(np.int64), near.astype(np.int64), near.shape[1]
    upper = (upper + moves[own]) * (1 + SLACK)
    lower = np.hstack([lower[:, :b] - moves[near], lower[:, b:] - moves.max()])
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]  # a bound also covers the entries behind it
    lower -= np.abs(np.where(np.isfinite(lower), lower, 0)) * SLACK
    rows = np.flatnonzero(upper >= lower[:, 0])
    upper[rows] = np.sqrt(distances(x[rows], entries[own[rows]][:, None])[:, 0]) * (1 + SLACK)
    depth = (lower[rows] <= upper[rows, None]).sum(1)
    needed = np.bincount(depth, minlength=b + 2)
    far = rows[depth > b]
    if len(far):
        own[far], near[far], upper[far], lower[far] = compare_all(x[far], entries, b)
    for z in range(1, b + 1):
        some = rows[depth == z]
        if not len(some):
            continue
        open_entries = np.sort(np.column_stack([own[some], near[some, :z]]), axis=1)  # ascending, so ties go to the lower index
        squares = distances(x[some], entries[open_entries])
        order = np.argsort(squares, axis=1, kind="stable")
        ranked, roots = np.take_along_axis(open_entries, order, 1), np.sqrt(np.take_along_axis(squares, order, 1))
        own[some], near[some, :z] = ranked[:, 0], ranked[:, 1:]
        upper[some], lower[some, :z] = roots[:, 0] * (1 + SLACK), roots[:, 1:] * (1 - SLACK)
    return (own, near, upper, lower), needed


def assign(x: np.ndarray, codebooks: np.ndarray, near: int, kept: np.ndarray | None = None,
           moves: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors (rows, parts, width) to their nearest entries; `kept` holds the bounds of the round before.

    Returns the new bounds and the count of parts by the number of bounds they needed.
    """
    parts, entries = codebooks.shape[:2]
    state, needed = np.zeros(len(x), bounds_type(parts, near)), np.zeros(entries + 2, np.int64)
    for p in range(parts):
        if kept is None:
            found = compare_all(x[:, p], codebooks[p], near)
        else:
            # Fewer entries than before: the first one left out bounds all behind it.
            lower = np.minimum.accumulate(kept["lower"][:, p, ::-1].astype(float), axis=1)[:, ::-1][:, :near + 1]
            found, depths = follow(x[:, p], codebooks[p], moves[p], kept["own"][:, p], kept["near"][:, p, :near],
                                   kept["upper"][:, p].astype(float), lower)
            needed[:len(depths)] += depths
        for name, values in zip(("own", "near", "upper", "lower"), found, strict=True):
            state[name][:, p] = values
    return state, needed


def entry_sums(x: np.ndarray, own: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry: the sum of its parts, then their number."""
    out = np.zeros((x.shape[1], entries, x.shape[2] + 1), np.int64)
    for p in range(x.shape[1]):
        for e in np.unique(own[:, p]):
            mine = x[own[:, p] == e, p]
            out[p, e, :-1], out[p, e, -1] = mine.sum(0), len(mine)
    return out


@dataclass
class VectorCodes:
    """`codes` has the kept columns of every vector with code (hex digits) and error; `codebooks` is (parts, entries, width)."""
    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(vectors: DataFrame, keep: tuple[str, ...] = ("vec_id", "label"), vector_id: str = "vec_id",
                     embedding: str = "embedding", scale: int = 4096, parts: int = 8, entries: int = 16,
                     rounds: int = 6) -> VectorCodes:
    """Code every vector by the nearest codebook entry of each part, two hex digits a part.

    Components become floor(scale * x).  The codebooks start as the vectors with
    the `entries` smallest ids (nulls last, equal ids by their vectors), so fewer
    vectors give fewer entries.  In each round every part goes to its nearest
    entry (squared distance, ties to the lower index) and each entry becomes the
    rounded-down mean of its parts; one without parts stays.  A last assignment
    gives code and error, the squared distance over all parts.

    Vectors that are null, empty or hold null or non-finite components are left
    out; repeated rows count as often as they occur, and a null id is coded like
    any other.  An empty table gives no codes and no entries.  Of other columns,
    those in `keep` are returned, except where named code or error.  Vectors of
    different lengths, a length that does not divide into the parts, and
    components too large for 64-bit distances raise an error.

    The bounds live in an on-disk cache that each round derives from the one
    before row by row, so a lost executor costs its own rows only.
    """
    if entries > 256:
        raise ValueError("two hex digits hold at most 256 entries")
    rows = vectors.where(sound_vector(F.col(embedding))).select(
        F.struct(*keep).alias("row"), F.col(vector_id).alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    row_type = rows.schema["row"].dataType.simpleString()
    names = [c for c in keep if c not in ("code", "error")]
    if not first:
        empty = rows.select(*[F.col("row")[c].alias(c) for c in names], F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return VectorCodes(empty, np.zeros((parts, 0, 0), np.int64))
    size = len(first[0]["v"])
    if size % parts:
        raise ValueError(f"vectors of {size} components do not divide into {parts} equal parts")
    largest = int((2 ** 63 / (4 * size)) ** 0.5) - 1  # differences of twice this size still have 64-bit squares and sums

    def whole(column: pa.Array) -> np.ndarray:
        if len(column) and set(np.diff(column.offsets.to_numpy())) != {size}:
            raise ValueError(f"not all vectors have {size} components")
        numbers = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
        if len(numbers) and np.abs(numbers).max() > largest:
            raise ValueError("components too large for exact 64-bit distances")
        return numbers.astype(np.int64).reshape(len(column), parts, -1)

    def read(batch: pa.RecordBatch, near: int | None) -> tuple[np.ndarray, np.ndarray | None]:
        """The batch's vectors in parts, and their bounds once a round has left some."""
        if near is None:
            return whole(batch.column("v")), None
        x = number_rows(batch.column("x"), np.int32).astype(np.int64).reshape(batch.num_rows, parts, -1)
        return x, number_rows(batch.column("bounds"), bounds_type(parts, near))[:, 0]

    def one_round(codebooks: np.ndarray, near: int, before: int | None, moves: np.ndarray | None):
        """Every vector with its new bounds, then the task's sums in rows of their own."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, depths = np.zeros((parts, count, size // parts + 1), np.int64), np.zeros(count + 2, np.int64)
            names, kind = ["row", "x", "bounds", "slice", "sums"], None
            for batch in batches:
                if batch.num_rows:
                    x, kept = read(batch, before)
                    bounds, needed = assign(x, codebooks, near, kept, moves)
                    totals += entry_sums(x, bounds["own"], count)
                    depths += needed
                    kind, n = batch.column("row").type, batch.num_rows
                    yield pa.RecordBatch.from_arrays([batch.column("row"), binary_rows(x.reshape(n, -1).astype(np.int32)),
                                                      binary_rows(bounds), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
            if kind:
                own = slices({"": np.concatenate([totals.ravel(), depths])})
                yield pa.RecordBatch.from_arrays([pa.nulls(SLICES, kind), *[pa.nulls(SLICES, pa.binary())] * 2,
                                                  own.column("slice"), own.column("sums")], names)
        return run

    def last_round(codebooks: np.ndarray, near: int, before: int | None, moves: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x, kept = read(batch, before)
                    own = assign(x, codebooks, near, kept, moves)[0]["own"]
                    gaps = x - codebooks[np.arange(parts), own]
                    yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes().hex() for c in own]),
                                                      pa.array(np.einsum("npd,npd->n", gaps, gaps))], ["row", "code", "error"])
        return run

    codebooks = np.stack([whole(pa.array([r["v"]], pa.list_(pa.float64())))[0] for r in first], axis=1)
    count = codebooks.shape[1]
    near = min(max(1, count // 4), count - 1)
    state, cached, before, moves = rows.select("row", "v"), None, None, None
    for _ in range(rounds):
        after = state.mapInArrow(one_round(codebooks, near, before, moves),
                                 f"row {row_type}, x binary, bounds binary, slice int, sums binary").persist(StorageLevel.DISK_ONLY)
        sums = add_up(after.where("sums IS NOT NULL").select(F.lit("").alias("key"), "slice", "sums"), np.int64)[""]
        if cached is not None:
            cached.unpersist()
        totals, needed = sums[:-(count + 2)].reshape(parts, count, -1), sums[-(count + 2):]
        members = totals[:, :, -1:]
        updated = np.where(members > 0, totals[:, :, :-1] // np.maximum(members, 1), codebooks)
        moves = np.sqrt(((updated - codebooks).astype(float) ** 2).sum(2)) * (1 + SLACK)
        state, cached, before, codebooks = after.where("sums IS NULL"), after, near, updated
        if needed.any():
            enough = int(np.searchsorted(np.cumsum(needed), COVERED * needed.sum()))
            near = min(near, max(enough, count // 8, 1))
    codes = stored(state.mapInArrow(last_round(codebooks, near, before, moves), f"row {row_type}, code string, error long"),
                   "vector-codes")
    if cached is not None:
        cached.unpersist()
    return VectorCodes(codes.select(*[F.col("row")[c].alias(c) for c in names], "code", "error"), codebooks)
