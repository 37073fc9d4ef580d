from helpwise.operators.imputation import impute_by_group
from helpwise.sources.products import quarantined_lines, raw_prices, read_products

# Catalogue lines made up for the test: price forms, absent and null keys, bad lines, a repeated product.
LINES = [
    (0, '{"parent_asin": "P1", "title": "A", "store": null, "main_category": "Movies", "price": 12.5, "average_rating": 4.0, "rating_number": 3}'),
    (1, '{"parent_asin": "P2", "main_category": "Movies", "price": "$9.99", "average_rating": null}'),
    (2, '{"parent_asin": "P3", "title": "C", "main_category": null, "price": "$9.99 - $19.98"}'),
    (3, '{"parent_asin": "P4", "title": "D", "main_category": "Books", "price": "See options", "details": {"Run time": "1h", "Run Time": "2h"}, "images": [{"large": "x"}, {"large": "y"}]}'),
    (4, ''),
    (5, '{"parent_asin": "P5", "title": "trunc'),
    (6, '{"parent_asin": "P1", "title": "A2", "store": "S", "main_category": "Movies", "price": 14.0, "average_rating": 4.2, "rating_number": 5}'),
    (7, '{"parent_asin": "", "title": "no id"}'),
    (8, '[1, 2]'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "line_no long, line string")


def test_read_products(spark):
    got = {r["product_id"]: r for r in read_products(lines(spark)).collect()}
    assert set(got) == {"P1", "P2", "P3", "P4"}
    assert got["P1"]["product_title"] == "A2" and got["P1"]["price"] == 14.0 and got["P1"]["brand"] == "S"
    assert got["P2"]["product_title"] == "" and got["P2"]["brand"] == "" and got["P2"]["price"] == 9.99
    assert got["P2"]["average_rating"] is None
    assert got["P3"]["category"] is None and got["P3"]["price"] is None
    assert got["P4"]["price"] is None


def test_quarantine_counts_bad_lines(spark):
    assert sorted(r["line_no"] for r in quarantined_lines(lines(spark)).collect()) == [4, 5, 7, 8]


def test_raw_prices(spark):
    got = {r["line_no"]: (r["raw_price"], r["price"]) for r in raw_prices(lines(spark)).collect()}
    assert got[1] == ("$9.99", 9.99) and got[2][1] is None and got[0][1] == 12.5


def test_imputation_fills_everything_and_keeps_values(spark):
    p = read_products(lines(spark))
    out = {r["product_id"]: r for r in impute_by_group(p).collect()}
    assert out["P3"]["category"] == "Unknown" and out["P3"]["price_was_null"] == 1
    assert out["P1"]["price"] == 14.0 and out["P1"]["price_was_null"] == 0
    assert out["P2"]["average_rating"] == 4.2 and out["P2"]["rating_was_null"] == 1
    for r in out.values():
        assert all(v is not None for v in r.asDict().values())
