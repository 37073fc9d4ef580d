"""Seeded, partition-independent pseudo-random draws.

A draw is a pure function of the row's values and a seed, so reruns,
reordering and repartitioning never change it, and identical rows always
draw the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def uniform(cols: list[Column | str], seed: int, salt: str = "") -> Column:
    """A number in [0, 1) from a 64-bit hash of `cols`, `seed` and `salt`."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def bucket(cols: list[Column | str], seed: int, n: int, salt: str = "") -> Column:
    """An integer in [0, n) from the same hash."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols), F.lit(int(n))).cast("int")
