"""Files as delivered: order over parts and blocks, line breaks in quotes, columns by name."""

import pytest

from helpwise.plans.predictions import read_prediction_file
from helpwise.sources.delivered_csv import numbered_lines, read_delivered_csv


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 4 KB, so that a few hundred lines already take several."""
    names = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "1"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_keep_file_order_over_parts_and_blocks(spark, tmp_path, small_blocks):
    ids = [f"id {i}" + ("\nsecond, line\n\n" * (i % 40) if i % 7 == 0 else "") + "'" * (i % 3) for i in range(1500)]
    parts = {"part-0.csv": ids[:20], "part-1.csv": ids[20:1400], "part-2.csv": [], "part-3.csv": ids[1400:]}
    for name, own in parts.items():  # the second part is the largest and would be read first
        header = "extra,probability_helpful,review_id\n" if name == "part-1.csv" else "review_id,probability_helpful\n"
        row = '"a ""b""",{1},"{0}"\n' if name == "part-1.csv" else '"{0}",{1}\n'
        (tmp_path / name).write_text(header + "".join(row.format(x, ids.index(x) / 8) for x in own), newline="")
    read = read_prediction_file(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    rows = [tuple(r) for r in read.orderBy("file_row").collect()]
    assert rows == [(i + 1, x, i / 8) for i, x in enumerate(ids)]


def test_values_stay_as_delivered(spark, tmp_path):
    text = ('﻿"probability_helpful",note,review_id\r\n0.5,,\\N\r\n\r\nNaN,x,NULL\r\n,x, 007 \r\n1.5,x,""\r\n"",x,\r\n'
            '-1,"a\r\n,b","say ""hi"""\r\n0.5,,\\N')
    (tmp_path / "one.csv").write_text(text, newline="")
    rows = [(r.file_row, r.review_id, str(r.probability_helpful)) for r in read_prediction_file(spark, str(tmp_path)).orderBy("file_row").collect()]
    assert rows == [(1, "\\N", "0.5"), (2, "NULL", "nan"), (3, " 007 ", "None"), (4, "", "1.5"), (5, None, "None"),
                    (6, 'say "hi"', "-1.0"), (7, "\\N", "0.5")]


@pytest.mark.parametrize(("text", "message"), [
    ("review_id,probability\na,1\n", "no column probability_helpful"), ("", "no header"),
    ('review_id,probability_helpful\n"a,1\n', "never ends"), ("review_id,probability_helpful\na,high\n", "CAST_INVALID_INPUT")])
def test_unusable_files_raise(spark, tmp_path, text, message):
    (tmp_path / "one.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_prediction_file(spark, str(tmp_path / "one.csv")).collect()


def test_any_columns_can_be_read(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,x\n2,y\n")
    rows = read_delivered_csv(spark, str(tmp_path), {"b": "string", "a": "int"}, "n").orderBy("n").collect()
    assert [tuple(r) for r in rows] == [(1, "x", 1), (2, "y", 2)]


def test_lines_are_numbered_over_files(spark, tmp_path, small_blocks):
    for name, first, last in (("a", 0, 10), ("b", 10, 2000), ("c", 2000, 2005)):
        (tmp_path / name).write_text("".join(f"line {i}\n" for i in range(first, last)))
    rows = numbered_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(i, f"line {i}") for i in range(2005)]
