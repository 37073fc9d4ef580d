"""Text and CSV files as delivered, with every line or record numbered by its place in the file.

Spark reads large files in blocks, several at a time and the largest file
first, so row order says nothing about a record's place.  Here every block
counts its own lines or records, the few block totals become prefix sums, and
each block adds its offset.  Several files (the parts of a written folder)
follow each other in name order.

A quoted CSV value may hold line breaks, so a line can belong to the record
before it.  Whether a line starts inside quotes is the parity of all quotes
before it, again from totals by block.  One file is therefore read by as many
tasks as it has blocks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .sinks import CSV_READ

BLOCK = ["file", "block"]


def _lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """(file, block, place, value): lines with their block of the file and an order within it."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")


def _before(measure: Column | str, order: Window) -> Column:
    return F.coalesce(F.sum(measure).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a text file or folder, numbered from 0 in file order."""
    lines = _lines(spark, path)
    blocks = lines.groupBy(*BLOCK).agg(F.count("*").alias("lines"))
    offsets = blocks.select(*BLOCK, _before("lines", Window.orderBy(*BLOCK)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("place")) - 1
    return lines.withColumn("own", place).join(offsets, BLOCK).select((F.col("offset") + F.col("own")).alias("line_no"),
                                                                      F.col("value").alias("line"))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record, text): the records of CSV files, numbered from 1 (the header) in each file."""
    lines = _lines(spark, path, "\n").withColumn("quotes", F.regexp_count("value", F.lit('"')))
    here = Window.partitionBy(*BLOCK).orderBy("place")
    filled = ~F.col("value").isin("", "\r")
    lines = lines.withColumn("odd", _before("quotes", here) % 2)
    # Records begun so far in the block, for a block that starts outside quotes and for one that starts inside.
    lines = lines.select("*", *[F.sum((filled & (F.col("odd") == start)).cast("long")).over(here).alias(f"begun{start}")
                                for start in (0, 1)])
    out = f"{new_work_dir(spark, 'delivered_csv')}/lines"
    lines.write.parquet(out)
    lines = spark.read.parquet(out)
    blocks = lines.groupBy(*BLOCK).agg(F.sum("quotes").alias("quotes"), F.max("begun0").alias("begun0"), F.max("begun1").alias("begun1"))
    broken = blocks.groupBy("file").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1").first()
    if broken:
        raise ValueError(f"a quoted value never ends in {broken['file']}")
    along = Window.partitionBy("file").orderBy("block")
    blocks = blocks.withColumn("inside", _before("quotes", along) % 2)
    begun = F.when(F.col("inside") == 0, F.col("begun0")).otherwise(F.col("begun1"))
    blocks = blocks.select(*BLOCK, "inside", _before(begun, along).alias("offset"))
    lines = lines.join(blocks, BLOCK).select(
        *BLOCK, "place", "value", (F.col("offset") + begun).alias("record"),
        ((F.col("inside") + F.col("odd")) % 2 == 1).alias("continues"),
        ((F.col("inside") + F.col("odd") + F.col("quotes")) % 2 == 1).alias("continued"))
    whole = lines.where(~F.col("continues") & ~F.col("continued") & filled)
    parts = lines.where(F.col("continues") | F.col("continued")).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", "value")))["value"].alias("values"))
    text = whole.select("file", "record", "value").unionByName(
        parts.select("file", "record", F.array_join("values", "\n").alias("value")))
    return text.select("file", "record", F.regexp_replace("value", r"\r$", "").alias("text"))


def read_delivered_csv(spark: SparkSession, path: str, columns: dict[str, str], row_name: str = "file_row") -> DataFrame:
    """`columns` (name: type) of CSV files with headers, and each record's position over all files, from 1.

    Columns are found by name in each file's own header; others are ignored and a
    missing one raises an error.  Strings stay exactly as they are: outer spaces,
    quotes, line breaks, "NULL" and the empty string (written as "").  A value
    with nothing at all between its commas is NULL.  Repeated records stay; blank
    lines between records are none.  A value that does not fit its type is an
    error.
    """
    records = _records(spark, path)
    width = records.where("record = 1").agg(F.max(F.regexp_count("text", F.lit(","))).alias("commas")).first()["commas"]
    if width is None:
        raise ValueError(f"no header in {path}")
    cells = [f"c{i}" for i in range(width + 1)]
    parsed = F.from_csv("text", ", ".join(f"{c} string" for c in cells), CSV_READ)
    records = records.select("file", "record", parsed.alias("cells"))
    values = F.array(*[F.col("cells")[c] for c in cells])
    names = F.transform(values, lambda name: F.regexp_replace(name, "^\ufeff", ""))
    files = records.groupBy("file").agg(F.max(F.when(F.col("record") == 1, names)).alias("names"), F.max("record").alias("records"))
    files = files.select("file", _before(F.col("records") - 1, Window.orderBy("file")).alias("offset"),
                         *[F.array_position("names", name).cast("int").alias(f"at{i}") for i, name in enumerate(columns)])
    incomplete = files.where(reduce(or_, [F.col(f"at{i}") == 0 for i in range(len(columns))])).first()
    if incomplete:
        missing = [name for i, name in enumerate(columns) if incomplete[f"at{i}"] == 0]
        raise ValueError(f"{incomplete['file']} has no column {', '.join(missing)}")
    rows = records.where("record > 1").join(files, "file").withColumn("values", values)
    typed = []
    for i, (name, kind) in enumerate(columns.items()):
        value = F.get("values", F.col(f"at{i}") - 1)
        typed.append((value if kind == "string" else F.nullif(F.trim(value), F.lit("")).cast(kind)).alias(name))
    return rows.select((F.col("offset") + F.col("record") - 1).alias(row_name), *typed)
