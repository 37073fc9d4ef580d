"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpwise.session import new_work_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH = 1000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and every reader sees the same rows.  Python gets BATCH rows at a time
    meanwhile, since whole texts make Spark's usual batches large.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, job)}/rows"
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(min(BATCH, int(usual)) if int(usual) > 0 else BATCH))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def map_groups(rows: DataFrame, group: str, run, schema: str) -> DataFrame:
    """Call `run(frame)` on all rows of each value of `group`, which must be few enough for one task's memory.

    Groups are sorted within their partition and taken one after another from
    the same stream, so hundreds of thousands of small groups cost little.
    `run` returns a list of rows in the order of `schema`.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            if rest and rest[0][group].iloc[0] == batch[group].iloc[-1]:
                rest.append(batch)  # still the same group
                continue
            frame = pd.concat([*rest, batch], ignore_index=True) if rest else batch
            values = frame[group].to_numpy()
            cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1)]
            out = [row for a, b in zip(cuts, cuts[1:], strict=False) for row in run(frame.iloc[a:b])]
            rest = [frame.iloc[cuts[-1]:]]
            yield pd.DataFrame(out, columns=names)
        if rest:
            yield pd.DataFrame(run(pd.concat(rest, ignore_index=True)), columns=names)

    return rows.repartition(group).sortWithinPartitions(group).mapInPandas(stream, schema)


def in_tiles(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Add `tile` so that any two members of a group meet in some tile of at most about 2 * `size` rows.

    A group within `size` is one tile.  A larger one is dealt into parts, and
    every pair of parts is a tile, as is every part with itself: `alone` is true
    there.  In the others only rows of different `part` are to be compared, so
    that each pair is met once.  Groups of one row are left out.
    """
    parts = rows.groupBy(group).agg(F.count("*").alias("members")).where("members > 1").select(
        group, F.ceil(F.col("members") / size).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(member, F.lit("part")), F.col("parts")).cast("int")
    dealt = rows.join(parts, group).withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumn("tile", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))).withColumn(
        "alone", F.col("part") == F.col("other")).drop("parts", "other")


def sound_vector(vector: Column) -> Column:
    """True for a vector that holds something and no null, NaN or infinite component."""
    parts = vector.cast("array<double>")
    return F.coalesce((F.size(parts) > 0) & F.forall(
        parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def number_rows(column: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    """The binary values of a column, all equally long, as one row of numbers each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def binary_rows(numbers: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(numbers)], pa.binary())


SUMS = "key string, slice int, sums binary"
SLICES = 16


def slices(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One task's arrays as rows of SUMS, cut into SLICES so that several tasks can add them up."""
    rows = [(key, i, part.tobytes()) for key, own in sums.items() for i, part in enumerate(np.array_split(own.ravel(), SLICES))]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int32(), pa.binary()))],
                                      ["key", "slice", "sums"])


def add_up(partial: DataFrame, dtype: type) -> dict[str, np.ndarray]:
    """Add the tasks' arrays (rows of SUMS) by key; only the totals reach Spark's driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, place, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = np.frombuffer(own, dtype)
                totals[key, place] = totals[key, place] + own if (key, place) in totals else own
        columns = [[k for k, _ in totals], [p for _, p in totals], [t.tobytes() for t in totals.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.binary()), strict=True)],
                                         ["key", "slice", "sums"])

    found: dict[str, list] = {}
    for row in partial.repartition("key", "slice").mapInArrow(run, SUMS).collect():
        found.setdefault(row["key"], []).append((row["slice"], np.frombuffer(row["sums"], dtype)))
    return {key: np.concatenate([own for _, own in sorted(parts, key=lambda p: p[0])]) for key, parts in found.items()}
