"""Join helpers.

Joins are written as plain equi-joins and left to adaptive execution: a side
whose shuffle output is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
is broadcast at run time (its size is measured, not guessed), and otherwise a
sort-merge join is used, with skewed partitions (a hot product or category)
split by the skew-join rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on `keys` where NULL matches NULL; the key columns appear once."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left", "inner", "left_outer"):
        return out.drop(*[f"_r_{k}" for k in keys])
    return out
