"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import decimal
import math
import os

import duckdb


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def normalised_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, tables_dir: str, con=None):
    """Return (ok, message) comparing rows order-insensitively with doubles to 9 digits."""
    con = con or duckdb_views(tables_dir)
    cols = spark_df.columns
    expected = con.execute(sql).fetchall()
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    e, g = normalised_rows(expected), normalised_rows(got)
    if len(e) != len(g):
        return False, f"row count {len(g)} != expected {len(e)}"
    for a, b in zip(g, e):
        if a != b:
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                    continue
                if x != y:
                    return False, f"first difference: {a} != {b}"
    return True, "ok"
