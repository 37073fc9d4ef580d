"""Whitening of vectors by their leading principal components, found by a block Jacobi-Davidson method.

The covariance matrix is never formed.  The method only asks for its product
with a block of directions, and each product is one pass over the centred
vectors.  On the driver, Rayleigh-Ritz in a small subspace gives approximate
eigenvectors.  For those not yet exact, a few steps of MINRES solve the projected
correction equation, again by such products, and the corrections widen the
subspace.  Eigenvectors are locked once their residual reaches double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.llm.common import SUMS, add_up, binary_rows, number_rows, slices, stored

EXACT = 2.0 ** -44  # residual, relative to the largest eigenvalue
SPARE = 8  # more directions than asked for in the first block
INNER = 4  # MINRES steps for each correction


def orthonormal(block: np.ndarray, against: np.ndarray | None = None) -> np.ndarray:
    """An orthonormal basis of what `block` adds to the orthonormal columns of `against`."""
    for _ in range(2):  # once more for directions that nearly vanished
        if against is not None:
            block = block - against @ (against.T @ block)
        block, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = block[:, sizes > 1e-10 * max(sizes[0], 1e-300)] if len(sizes) else block
    return block


def corrections(product: Callable, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(A - value)(I - QQ') t = -residual, one a column, with Q = `found`.

    INNER steps of MINRES for all columns at once: each column has its own
    Krylov basis and takes its combination of least residual.
    """
    def project(block: np.ndarray) -> np.ndarray:
        return block - found @ (found.T @ block)

    start = project(-residuals)
    lengths = np.linalg.norm(start, axis=0)
    bases = [start / np.maximum(lengths, 1e-300)]
    small = np.zeros((start.shape[1], INNER + 1, INNER))
    for step in range(INNER):
        block = project(product(bases[-1]) - bases[-1] * values)
        for _ in range(2):
            for i, own in enumerate(bases):
                shares = (own * block).sum(0)
                small[:, i, step] += shares
                block = block - own * shares
        rest = np.linalg.norm(block, axis=0)
        going = rest > 1e-12 * np.abs(small[:, :, step]).max(1)
        small[:, step + 1, step] = np.where(going, rest, 0)
        bases.append(np.where(going, block / np.maximum(rest, 1e-300), 0))
    out = np.zeros_like(start)
    for column in range(start.shape[1]):
        target = np.zeros(INNER + 1)
        target[0] = lengths[column]
        shares = np.linalg.lstsq(small[column], target, rcond=None)[0]
        out[:, column] = sum(s * own[:, column] for s, own in zip(shares, bases, strict=False))
    return out


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 29,
                       passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The matrix of `size` rows is symmetric with no negative eigenvalue and is
    only known by `product(block)`.
    """
    basis = orthonormal(np.random.default_rng(seed).normal(size=(size, min(size, count + SPARE))))
    image = product(basis)
    for _ in range(passes):
        small = basis.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        found, own = basis @ turns[:, :count], values[:count]
        residuals = image @ turns[:, :count] - found * own
        unlocked = np.linalg.norm(residuals, axis=0) > EXACT * abs(own[0])
        if not unlocked.any():
            return own, found
        if basis.shape[1] + unlocked.sum() > max(4 * count, 2 * SPARE):  # restart from the best directions
            keep = min(basis.shape[1], count + SPARE)
            basis, image = basis @ turns[:, :keep], image @ turns[:, :keep]
        wider = corrections(product, found, own[unlocked], residuals[:, unlocked])
        wider = orthonormal(wider / np.maximum(np.linalg.norm(wider, axis=0), 1e-300), basis)
        basis, image = np.hstack([basis, wider]), np.hstack([image, product(wider)])
    raise RuntimeError("the eigenvectors did not reach double precision")


@dataclass
class Whitened:
    """`rows` has the kept columns of every vector with deviation and whitened, one value a component."""
    rows: DataFrame
    count: int  # vectors
    explained: list[float]  # each component's share of the total variance
    identity_error: float  # largest difference between the covariance of `whitened` and the identity


def whiten_vectors(vectors: DataFrame, keep: tuple[str, ...] = ("vec_id",), vector: str = "v",
                   components: int = 32) -> Whitened:
    """Project vectors of whole numbers (array<bigint>) on their leading components and scale each to variance 1.

    Sums are exact, and every component of a vector is centred as (n * x - sum) / n
    with an exact numerator, so a large common offset costs no digits.
    `deviation` is the exact sum of those squared numerators, decimal(38, 0).

    All rows take part, repeated ones and those with null ids too.  There are at
    most as many components as dimensions, and none without variance: equal
    vectors and a single one get an empty `whitened`.  An empty table gives an
    empty result.  Null vectors and components raise an error, as do vectors of different lengths and numbers
    whose sums leave 64 bits.  Only the columns in `keep` are returned, except where named deviation or whitened.
    """
    row_type = vectors.select(F.struct(*keep)).schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers, ends = batch.column("v"), batch.column("v").offsets.to_numpy()
                if numbers.null_count or numbers.flatten().null_count or len(set(np.diff(ends))) > 1:
                    raise ValueError("vectors must have one length and no nulls")
                x = numbers.flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("row"), binary_rows(x)], ["row", "x"])

    rows = vectors.select(F.struct(*keep).alias("row"), F.col(vector).cast("array<bigint>").alias("v"))
    rows = stored(rows.mapInArrow(pack, f"row {row_type}, x binary"), "whitening")
    names = [c for c in keep if c not in ("deviation", "whitened")]

    def total(task: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray | None:
        """The sum of `task(x)` over all vectors."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = None
            for batch in batches:
                if batch.num_rows:
                    more = task(number_rows(batch.column("x"), np.int64))
                    own = more if own is None else own + more
            if own is not None:
                yield slices({"": own})
        return add_up(rows.select("x").mapInArrow(run, SUMS), dtype).get("")

    bounds = rows.agg(F.count("*").alias("n"), F.max(F.length("x")).alias("most"), F.min(F.length("x")).alias("least")).first()
    n, size = bounds["n"], (bounds["most"] or 0) // 8
    if bounds["most"] != bounds["least"]:
        raise ValueError("vectors must have one length and no nulls")
    most = 2 ** 62 // max(n, 1)

    def add(x: np.ndarray) -> np.ndarray:
        if x.size and (x.max() > most or x.min() < -most):
            raise ValueError("numbers too large for exact 64-bit sums")
        return x.sum(0)

    sums = total(add, np.int64) if n and size else np.zeros(0, np.int64)

    def numerators(x: np.ndarray) -> np.ndarray:
        return n * x - sums

    def product(block: np.ndarray) -> np.ndarray:
        def task(x: np.ndarray) -> np.ndarray:
            centred = numerators(x) / n
            return centred.T @ (centred @ block)
        return total(task, np.float64).reshape(block.shape) / n

    def variance(x: np.ndarray) -> np.ndarray:
        return ((numerators(x) / n) ** 2).sum().reshape(1)

    values, found, trace = np.zeros(0), np.zeros((size, 0)), 0.0
    if len(sums):
        trace = float(total(variance, np.float64)[0]) / n
    if trace > 0:
        values, found = leading_eigenpairs(product, size, min(components, size))
        varied = values > size * EXACT * values[0]
        values, found = values[varied], found[:, varied]
    scaled = found / np.sqrt(values)
    error = 0.0
    if len(values):
        def moments(x: np.ndarray) -> np.ndarray:
            white = numerators(x) / n @ scaled
            return np.vstack([white.T @ white, white.sum(0)])
        squares = total(moments, np.float64).reshape(-1, len(values)) / n
        error = float(np.abs(squares[:-1] - np.outer(squares[-1], squares[-1]) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = numerators(number_rows(batch.column("x"), np.int64)) if size else np.zeros((batch.num_rows, 0), np.int64)
                white = own / n @ scaled
                if own.size and size * float(np.abs(own).max()) ** 2 < 2 ** 62:
                    squares = pa.array((own * own).sum(1)).cast(pa.decimal128(38, 0))
                else:
                    squares = pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in own], pa.decimal128(38, 0))
                ends = np.arange(len(own) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column("row"), squares, pa.ListArray.from_arrays(ends, white.ravel())],
                                                 ["row", "deviation", "whitened"])

    out = rows.mapInArrow(project, f"row {row_type}, deviation decimal(38,0), whitened array<double>")
    return Whitened(out.select(*[F.col("row")[c].alias(c) for c in names], "deviation", "whitened"), n,
                    [float(v) / trace for v in values], error)
