"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian candidate pruning.

Signatures of MinHash values bring candidates together.  Their values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a tolerance.
The remaining ones are verified on their sets of n-grams, so every reported link
is exact.  Bands and tolerance are chosen so that a pair right at the threshold is
overlooked about twice in 100,000 times, and a more similar one less often still.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.llm.common import in_tiles, map_groups, stored
from helpwise.llm.components import connected_components
from helpwise.llm.embedding_links import roots_of

WORD = re.compile(r"\w+")
VALUES = 140  # MinHash values of a text, unless a low threshold needs more
MISSED = 2e-5  # chance that a pair at the threshold shares no band
STEP = 20  # MinHash values compared at a time
TOLERANCE = 1e-6
TILE = 512
MEMORY = 250_000

PLACES = np.random.default_rng(29).integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)


class WordNumbers(dict):
    """A 64-bit number for each word; a full memory starts afresh."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, n: int, numbers: WordNumbers) -> np.ndarray:
    """64-bit hashes of the word n-grams in order; a shorter text is one n-gram, one without words none."""
    words = WORD.findall((text or "").lower())
    values = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    size = min(n, len(values))
    if not size:
        return values
    out = np.zeros(len(values) - size + 1, np.uint64)
    for i in range(size):
        out += values[i:len(out) + i] * PLACES[i]
    out ^= out >> np.uint64(31)
    return out * PLACES[63]


def bands_for(threshold: float) -> tuple[int, int]:
    """(bands, values in a band): the longest bands that a pair at the threshold misses with a chance of MISSED at most."""
    for rows in range(len(PLACES), 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-min(threshold, 0.999) ** rows))
        if bands * rows <= VALUES:
            break
    return bands, rows


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of `count` MinHash functions."""
    draw = np.random.default_rng(31)
    return (draw.integers(1, 2 ** 32, count, dtype=np.uint32) | np.uint32(1), draw.integers(0, 2 ** 32, count, dtype=np.uint32))


def signature(grams: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty set of n-grams."""
    low = np.full(len(factors), 2 ** 32 - 1, np.uint32)
    small = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(small), 512):
        np.minimum(low, (small[at:at + 512, None] * factors + shifts).min(0), out=low)
    return low


def least_matches(threshold: float) -> list[int]:
    """Matches needed after each STEP values for a posterior of TOLERANCE, from a flat prior on the similarity."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    threshold = min(threshold, 0.999)  # some of the grid lies above
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        for matches in range(n + 1):
            weight = matches * np.log(grid) + (n - matches) * np.log(1 - grid)
            weight = np.exp(weight - weight.max())
            if weight[grid >= threshold].sum() >= TOLERANCE * weight.sum():
                break
        needed.append(matches)
    return needed


def likely_pairs(signatures: np.ndarray, allowed: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of the allowed pairs that survive every comparison step."""
    a, b = np.nonzero(allowed)
    matches = np.zeros(len(a), np.int32)
    for i, least in enumerate(needed):
        part = signatures[:, i * STEP:(i + 1) * STEP]
        for at in range(0, len(a), 200_000):
            own = slice(at, at + 200_000)
            matches[own] += (part[a[own]] == part[b[own]]).sum(1, dtype=np.int32)
        keep = matches >= least
        a, b, matches = a[keep], b[keep], matches[keep]
    return a, b


def pairs_of(frame: pd.DataFrame) -> np.ndarray:
    """Which rows of a tile are to be compared: each pair once."""
    part = frame["part"].to_numpy()
    allowed = np.triu(np.ones((len(part), len(part)), bool), 1)
    return allowed if frame["alone"].iloc[0] else allowed & (part[:, None] != part)


def similar(sets: list[np.ndarray], allowed: np.ndarray, threshold: float) -> np.ndarray:
    """The allowed pairs whose Jaccard similarity reaches the threshold, from exact intersections."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    column = np.concatenate([[0], np.cumsum(np.diff(values[order]) != 0)])
    counts = np.bincount(column)
    shared = counts[column] > 1  # an n-gram of one text is in no intersection
    rank = np.cumsum(counts > 1) - 1
    rows, columns = owner[order][shared], rank[column[shared]]
    common = np.zeros(allowed.shape, np.float32)
    for at in range(0, int(columns.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(columns, (at, at + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[rows[a:b], columns[a:b] - at] = 1
        common += held @ held.T
    return allowed & (common >= threshold * (sizes[:, None] + sizes - common) - 1e-6)


def forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest position that the pairs connect it to."""
    return nodes[roots_of(len(nodes), a, b)]


def sign_texts(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """(node, signature, bands) of each row of (node, text) that has words.

    The signature keeps a byte of each of the first VALUES MinHash values: equal
    values stay equal, and few others become so.
    """
    count, rows = bands_for(threshold)
    functions = hash_functions(max(VALUES, count * rows))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            nodes, signatures, bands = [], [], []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams = shingles(text, n, numbers)
                if len(grams):
                    low = signature(grams, *functions)
                    nodes.append(node)
                    signatures.append((low[:VALUES] >> np.uint32(8)).astype(np.uint8).tobytes())
                    mixed = low[:count * rows].reshape(count, rows) * PLACES[:rows]
                    bands.append((mixed.sum(1, dtype=np.uint64) * PLACES[10] + np.arange(count, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["node", "signature", "bands"])

    return docs.mapInArrow(sign, "node binary, signature binary, bands array<bigint>")


def text_node(text: str = "text"):
    """The 16 bytes that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def link_texts(docs: DataFrame, threshold: float = 0.8, n: int = 5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, node (see `text_node`), n_links, class_id and kept.

    Two documents are linked when the Jaccard similarity of their sets of word
    n-grams (lower case, letters and digits) reaches `threshold`.  n_links
    counts the documents linked directly, class_id is the smallest doc_id that
    links reach, and kept marks one row with that id.  A text of fewer than n words
    is one n-gram; a null text or one without words links with nothing.

    Equal texts are one node and are counted, not compared.  Candidates share a
    band of MinHash values.  Buckets and groups of any size are compared in
    tiles of bounded size, and tasks return counts and spanning links, never all
    pairs.
    """
    node = text_node(text)
    texts = docs.select(node.alias("node"), F.col(text).alias("text"))
    signed = stored(sign_texts(texts, n, threshold), "text-links").dropDuplicates(["node"])
    signed = stored(signed, "text-links")
    needed = least_matches(threshold)

    def compare(frame: pd.DataFrame) -> list[tuple]:
        signatures = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(len(frame), -1)
        nodes = frame["node"].to_numpy()
        a, b = likely_pairs(signatures, pairs_of(frame), needed)
        root = forest(nodes, a, b)
        return [(x, y) for x, y in zip(nodes, root, strict=True) if x != y]

    buckets = in_tiles(signed.select("node", F.explode("bands").alias("bucket")), "bucket", "node", TILE)
    likely = map_groups(buckets.join(signed.select("node", "signature"), "node")
                        .select("tile", "part", "alone", "node", "signature"), "tile", compare, "a binary, b binary")
    groups = connected_components(likely)

    # Exact sets of n-grams, only for texts that have a likely partner.
    ids = docs.select(F.col(doc_id).alias("doc_id"), node.alias("node"))
    copies = stored(ids.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "text-links")

    @F.pandas_udf("binary")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = WordNumbers()
        for batch in batches:
            yield pd.Series([np.unique(shingles(t, n, numbers)).tobytes() for t in batch], dtype=object)

    grouped = (mark_possible_members(texts, groups).where("possible").join(groups, "node").dropDuplicates(["node"])
               .select("node", "component", grams("text").alias("grams")))
    grouped = stored(grouped.join(copies.select("node", "copies"), "node"), "text-links")

    def verify(frame: pd.DataFrame) -> list[tuple]:
        nodes, counts = frame["node"].to_numpy(), frame["copies"].to_numpy()
        linked = similar([np.frombuffer(g, np.uint64) for g in frame["grams"]], pairs_of(frame), threshold)
        root = forest(nodes, *np.nonzero(linked))
        links = linked @ counts + linked.T @ counts
        return [(x, int(k), y) for x, k, y in zip(nodes, links, root, strict=True) if k]

    tiles = in_tiles(grouped, "component", "node", TILE).select("tile", "part", "alone", "node", "copies", "grams")
    links = stored(map_groups(tiles, "tile", verify, "node binary, links long, root binary"), "text-links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))

    known = (copies.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = known.join(first, "component").select("node", "links", "copies", "class_id")
    wordless = known.join(signed.select("node"), "node", "left_anti").select("node", F.lit(True).alias("wordless"))
    known = known.join(wordless, "node", "left")
    alone = F.coalesce("wordless", F.lit(False))
    return (ids.join(known, "node")
            .select("doc_id", "node", F.when(alone, 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def mark_possible_members(rows: DataFrame, members: DataFrame, words: int = 2 ** 20) -> DataFrame:
    """Add `possible` to rows: true for every node in `members`, and for few others.

    The members set bits in a table of at most `words` 64-bit numbers, which
    therefore can be broadcast at any input size.  The more members there are,
    the more other rows are marked; a join of the marked ones settles it.
    """
    place = F.xxhash64("node")
    word, bit = F.pmod(place, F.lit(words)), F.pmod(F.shiftright(place, 24), F.lit(64)).cast("int")
    table = (members.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("set"))
             .groupBy("word").agg(F.bit_or("set").alias("set")))
    possible = F.call_function("shiftrightunsigned", "set", "bit").bitwiseAND(F.lit(1)) == 1
    return (rows.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(table), "word", "left")
            .select(*rows.columns, F.coalesce(possible, F.lit(False)).alias("possible")))


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with one document of each class of near copies: the one with the smallest id.

    Documents without words and those without an id stay, unless an id'd copy
    is there; of rows that repeat both id and text one stays.
    """
    links = link_texts(docs.select(doc_id, text), text=text, doc_id=doc_id)
    other = F.col("class_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    marked = links.groupBy(F.col("doc_id").alias("of_id"), F.col("node").alias("of_node")).agg(
        F.max(other).alias("gone"), F.count("*").alias("times"))
    marked = stored(marked.where("gone or times > 1"), "text-links")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), text_node(text).alias("node"))
    rows = mark_possible_members(rows, marked.select(F.col("of_node").alias("node")))
    # Only rows that may go or repeat are shuffled with their texts.
    settled = (rows.where("possible").join(
        marked.where("gone"), F.col("id").eqNullSafe(F.col("of_id")) & (F.col("node") == F.col("of_node")), "left_anti")
        .dropDuplicates(["id", "node"]))
    return rows.where("not possible").unionByName(settled).select("row.*")
