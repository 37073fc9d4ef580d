"""Near-duplicate embeddings: links by cosine and their connected components."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.llm.common import stored
from helpwise.llm.components import connected_components
from helpwise.llm.hnsw import SmallWorld

SHARD = 8192  # vectors in one graph
TOGETHER = 1024  # queries asked at once
AUDITED = 64  # of these, queries whose links are checked against all vectors of the graph
RECALL = 0.98  # share of the audited links that a search must find


def links_between(index: SmallWorld, queries: np.ndarray, cosine: float, beam: int = 32,
                  given: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """A boolean (queries, indexed vectors) table of pairs whose cosine reaches the bound.

    `given` holds the queries and the indexed vectors before rounding, which decide
    in the end; the search uses the rounded ones.

    A query whose beam ends above the bound is asked again with a beam four times
    as wide.  Then a sample is audited against all vectors of the graph, and while
    it misses links, all queries start from a wider beam.  Where the sample has few
    links, its two nearest vectors are audited as well.  Where a beam would hold half
    of the graph, the query meets all its vectors instead.
    """
    size = len(index.vectors)
    sample = np.random.default_rng(4).permutation(len(queries))[:AUDITED]
    near = queries[sample] @ index.vectors.T
    truth, nearest = near >= cosine, -np.sort(-near, 1)[:, :2]
    while True:
        found = np.zeros((len(queries), size), bool)
        asking, width = np.arange(len(queries)), beam
        while len(asking):
            if 2 * width > size:
                found[asking] = queries[asking] @ index.vectors.T >= cosine - 1e-5
                break
            ids, sims = index.search(queries[asking], width)
            rows, places = np.nonzero((sims >= cosine - 1e-5) & (ids >= 0))
            found[asking[rows], ids[rows, places]] = True
            asking, width = asking[sims[:, -1] >= cosine], 4 * width
        good = (found[sample] & truth).sum() >= RECALL * truth.sum()
        if good and truth.sum() < AUDITED and 2 * beam <= size:
            good = (index.search(queries[sample], beam)[1][:, :2] >= nearest - 1e-5).mean() >= RECALL
        if good:
            break
        beam *= 4
    asked, indexed = given or (queries, index.vectors)
    for query, own in enumerate(found):  # the bound holds in double precision
        if len(places := np.flatnonzero(own)):
            own[places] = exact_cosine(asked[query:query + 1], indexed[places]) >= cosine
    return found


def exact_cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return (vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))).astype(np.float32)


def roots_of(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected to each of `size` positions by the pairs (a, b)."""
    root = np.arange(size)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def linked_nodes(nodes: np.ndarray, copies: np.ndarray, found: np.ndarray, asking: int) -> pd.DataFrame:
    """Links and smallest connected node of every linked node.

    `found` tells which of the first nodes (columns) are linked with which later
    ones (rows, from position `asking`; 0 where a shard is searched for itself).
    """
    order = np.argsort(nodes, kind="stable")
    place = np.argsort(order)
    links, root, columns = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), found.shape[1]
    for at in range(0, len(found), 128):
        rows, b = np.nonzero(found[at:at + 128])
        a = rows + at + asking
        links += np.bincount(a, copies[b], len(nodes)).astype(np.int64)
        if asking:
            links[:columns] += np.bincount(b, copies[a], columns).astype(np.int64)
        root = roots_of(len(nodes), root[place[a]], root[place[b]])[root]
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": nodes[order][root[place]][linked]})


def link_embeddings(vectors: DataFrame, cosine: float = 0.93, vector_id: str = "vec_id", embedding: str = "embedding",
                    group: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors of one non-null `group` and dimension are linked when their cosine
    reaches the bound.  n_links counts the vectors linked directly,
    component_id is the smallest id that links reach, and kept marks its owner.
    Vectors that are null, all zero or hold null or non-finite components link
    with nothing; a vector without an id keeps a null component.

    Equal vectors are compared once and counted as often as they occur.  Each
    group is dealt into shards and every shard gets a navigable small-world graph.
    Two shards of a group meet in the graph of one of them, so a task loads a few
    megabytes at a time however large the group is, and the shards share the work.
    """
    numbers = F.col(embedding).cast("array<double>")
    sound = (numbers.isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(numbers, lambda x: x != 0) & F.col(group).isNotNull() & F.col(vector_id).isNotNull())
    rows = vectors.select(F.col(vector_id).alias("vec_id"), F.col(group).alias("of"), F.col(embedding).alias("vector"),
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    copies = stored(rows.where("sound").groupBy("of", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                    "embedding-links")
    sizes = copies.groupBy("of", F.size("vector").alias("dim")).agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = (copies.withColumn("dim", F.size("vector")).join(sizes, ["of", "dim"])
             .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards"))))

    def build(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("node")
        unit = np.array(own["vector"].tolist(), float)
        unit /= 2.0 ** np.frexp(np.abs(unit).max(1, keepdims=True))[1]  # keeps squares of extreme components finite
        short = unit.astype(np.float32)
        given = short if (short == unit).all() else unit
        unit = unit_vectors(unit)
        points = pickle.dumps((own["node"].to_numpy(), own["copies"].to_numpy(), given))
        return pd.DataFrame({"of": own["of"].iloc[:1], "dim": own["dim"].iloc[:1], "shard": own["shard"].iloc[:1],
                             "shards": own["shards"].iloc[:1], "points": [points], "graph": [pickle.dumps(SmallWorld(unit))]})

    kind = dict(dealt.dtypes)
    graphs = stored(dealt.groupBy("of", "dim", "shard").applyInPandas(
        build, f"of {kind['of']}, dim int, shard long, shards long, points binary, graph binary"), "embedding-links")
    # Of two shards, the one that holds the graph alternates, so that all search about equally often.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    asking = (graphs.select("of", "dim", F.col("shard").alias("other"), F.col("points").alias("asking"), every.alias("shard"))
              .where("shard = other or (other > shard) = ((other + shard) % 2 = 0)"))
    pairs = asking.join(graphs, ["of", "dim", "shard"])

    def search(own: pd.DataFrame) -> pd.DataFrame:
        (nodes, copies, given), index = pickle.loads(own["points"].iloc[0]), pickle.loads(own["graph"].iloc[0])
        alone = own["shard"].iloc[0] == own["other"].iloc[0]
        more, more_copies, asked = pickle.loads(own["asking"].iloc[0])
        found = np.concatenate([links_between(index, unit_vectors(part), cosine, given=(part, given))
                                for part in (asked[at:at + TOGETHER] for at in range(0, len(asked), TOGETHER))])
        if alone:
            found |= found.T
            np.fill_diagonal(found, False)
            return linked_nodes(nodes, copies, found, 0)
        return linked_nodes(np.concatenate([nodes, more]), np.concatenate([copies, more_copies]), found, len(nodes))

    links = stored(pairs.groupBy("of", "dim", "shard", "other").applyInPandas(search, "node long, links long, root long"),
                   "embedding-links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (copies.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left")
             .select("of", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return (rows.join(nodes.withColumn("sound", F.lit(True)), ["of", "vector", "sound"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
