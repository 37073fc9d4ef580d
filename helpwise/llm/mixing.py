"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Documents per cell: a source is cut into cells of about this size, so that
# no task has to order a whole source.
CELL_DOCS = 500


def word_count(text: str = "text"):
    """Number of stretches without space, tab or line break; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add `target` to one row per source: (source, docs, source_size).

    The sources, by code point with null last, take `weights` in turn and share
    `share` times the sum of sizes.  No target passes `most` times its source's
    size; what is above goes to the other sources by weight.  The sources that
    stop at their limit are those with the lowest limit per unit of weight, so
    one ordered pass finds them.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    position = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    ranked = W.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    ahead = ranked.rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("pool") - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0))) / (
        F.sum("weight").over(ranked.rowsBetween(W.currentRow, W.unboundedFollowing)))
    free = ~F.col("full")
    rest = F.col("pool") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    target = F.when(free, rest * F.col("weight") / F.sum(F.when(free, F.col("weight"))).over(everything))
    return (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("pool", share * F.sum("source_size").over(everything))
            .withColumn("full", F.col("limit") <= level * F.col("weight"))
            .withColumn("target", F.coalesce(target, F.col("limit")))
            .select("source", "docs", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7, size: str = "size", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add source_size, target and copies to `docs`: how often the mix takes each document.

    Every document of a source expects target / source_size copies.  Prefix
    sums of these run through the source, from one random offset per source,
    and a document is taken once per whole number that its share crosses.  The
    draw depends on the rows' values and `seed` only, so reruns agree.  Within
    a cell the documents run by size, which keeps the words taken close to the
    target.  Null is a source of its own; a null size counts as 0; repeated
    rows are separate documents.
    """
    kept = docs.columns
    rows = docs.select(F.struct(*[F.col(c) for c in kept]).alias("row"), F.col(source).alias("source"),
                       F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(key), F.col(size)).alias("draw"))
    sizes = rows.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of_source")
    # The range of xxhash64(doc) is cut into cells by source, about CELL_DOCS each.
    rows = (rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("cell", F.pmod(F.col("draw"), F.ceil(F.col("docs") / CELL_DOCS).cast("long"))))
    cells = rows.groupBy("source", "cell").agg(F.count("*").alias("cell_docs"))
    by_cell = W.partitionBy("source").orderBy("cell")
    cells = cells.select(F.col("source").alias("of_source"), F.col("cell").alias("of_cell"),
                         (F.sum("cell_docs").over(by_cell) - F.col("cell_docs")).alias("before"))
    rows = rows.withColumn("place", F.row_number().over(W.partitionBy("source", "cell").orderBy("size", "draw")))
    rows = rows.join(cells, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("cell") == F.col("of_cell")))
    # An offset in steps of 1/1024 adds without rounding.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1024)) / 1024
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    place = F.col("before") + F.col("place")
    copies = F.floor(place * expected + offset) - F.floor((place - 1) * expected + offset)
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "copies": copies.cast("long")}
    return rows.select(*[F.col("row")[c].alias(c) for c in kept if c not in added],
                       *[value.alias(name) for name, value in added.items()])
