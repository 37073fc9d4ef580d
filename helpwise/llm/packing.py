"""Packing token streams into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from helpwise.llm.common import stored
from helpwise.llm.vocabulary import TokenEncoder

END_OF_TEXT = (0).to_bytes(4, "little")


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Token ids of each document with its place in its task's stream: (part, part_start, doc_id, tokens, ids).

    `ids` packs unsigned 32-bit little-endian ids and ends with id 0.  A null
    text is an empty one.  `part_start` counts the ids that the same task
    emitted before.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = TokenEncoder(content.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            # Small output batches: ids take more room than the texts they come from.
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [encoder.encode(t) + END_OF_TEXT for t in rows.column(1).to_pylist()]
                starts = []
                for x in ids:
                    starts.append(start)
                    start += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), rows.column(0),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["part", "part_start", "doc_id", "tokens", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        encode, f"part int, part_start long, doc_id {kind}, tokens long, ids binary")


def pack_sequences(docs: DataFrame, vocabulary_path: str, length: int = 1024, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Concatenate all documents and cut the stream every `length` tokens.

    Returns one row per piece: doc_id, doc_tokens, start (ids of the document
    before the piece), length, sequence_id, offset (in the sequence) and ids
    (packed).  A document that crosses a boundary has a piece on either side.
    Only the last sequence can be short.  Every row of `docs` is packed,
    repeated and null ids included; an empty table gives an empty result.

    Pass one encodes every document once and stores the ids with their place in
    their task's stream.  Prefix sums over one total per task then give each
    document its global offset, and pass two cuts it at the boundaries.
    """
    encoded = stored(encode_documents(docs, vocabulary_path, text, doc_id), "packing")
    # One row per task of the first pass, whatever the number of documents.
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(W.orderBy("part")) - F.col("total")).alias("before"))
    placed = encoded.join(F.broadcast(before), "part").withColumn("at", F.col("before") + F.col("part_start"))

    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("tokens") - 1) / length)

    def piece(k):
        begin = F.greatest(k * length, F.col("at"))
        size = F.least((k + 1) * length, F.col("at") + F.col("tokens")) - begin
        start = begin - F.col("at")
        return F.struct(start.alias("start"), size.alias("length"), k.alias("sequence_id"),
                        (begin - k * length).alias("offset"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"))

    pieces = placed.select("doc_id", F.col("tokens").alias("doc_tokens"),
                           F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
    return pieces.select("doc_id", "doc_tokens", "piece.*")


def assemble_sequences(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """The sequences themselves: (sequence_id, ids, tokens, padding), ids packed and padded with id 0.

    A sequence is padded to `length`, but for one whose size is a power of two,
    which accelerators take as it is.
    """
    sequences = (pieces.groupBy("sequence_id")
                 .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
                      F.sum("length").alias("tokens")))
    size = F.col("tokens")
    padding = F.when(size.bitwiseAND(size - 1) == 0, 0).otherwise(length - size)
    joined = F.aggregate("parts", F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    blank = F.repeat(F.lit("00000000"), padding.cast("int"))
    return sequences.select("sequence_id", F.concat(joined, F.unhex(blank)).alias("ids"), "tokens",
                            padding.cast("long").alias("padding"))
