import json

from helpwise.plans import reviews

# Catalogue lines made up for the test: a product delivered three times, one of them in the second delivery, and bad lines.
FIRST = [(0, '{"parent_asin": "A", "title": "one", "price": 5}'), (1, "broken"), (2, '{"parent_asin": "A", "title": "two"}'),
         (3, '{"parent_asin": "B", "title": "b"}')]
SECOND = [(4, '{"parent_asin": "A", "title": "three"}'), (5, '{"parent_asin": "C"}'), (6, "")]


def deliver(spark, path, rows):
    spark.createDataFrame(rows, "line_no long, line string").write.parquet(f"{path}/product_lines.parquet")
    return str(path)


def test_description_follows_the_stored_schema(spark, tmp_path):
    spark.createDataFrame([("x", 1), ("x", 1)], "asin string, extra int").write.parquet(f"{tmp_path}/review_records.parquet")
    rows = [tuple(r) for r in reviews.describe_table(spark, str(tmp_path)).orderBy("position").collect()]
    assert rows == [("asin", 1, "string", 2), ("extra", 2, "int", 2)]
