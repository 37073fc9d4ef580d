"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes.  First every node links its
    larger neighbours to its smallest one, then every node links its smaller
    neighbours to the smallest.  A group of any size becomes a star around its
    smallest node within a number of rounds that grows with the logarithm of its
    width.  Minima are aggregates joined back, so a node with very many
    neighbours is split like any skewed join key.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = (both.join(least, F.col("a") == F.col("node")).where("b > a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct())
        larger = stored(larger, "components")
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"), F.count("*").alias("links"))
        linked = larger.join(least, F.col("a") == F.col("node"))
        smaller = linked.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                                  F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        after = stored(smaller.select("e.*").where("a <> b").distinct(), "components")
        mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        if after.agg(*mark).first() == edges.agg(*mark).first():
            roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        edges = after
