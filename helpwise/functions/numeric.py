"""Null- and zero-safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as a double; `default` when the denominator is zero or NULL."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def flag(cond: Column) -> Column:
    """1 where `cond` holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def epoch_ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds floored to whole seconds, as a timestamp (UTC session)."""
    return F.timestamp_seconds(F.floor(ms.cast("bigint") / F.lit(1000)))


def short_text(c: Column) -> Column:
    """A number as text in its shortest form: 5.0 -> '5.0', 12 -> '12'."""
    return c.cast("string")


def weighted_blend(weights: dict[str, float]) -> Column:
    """Weighted mean of score columns; the weights must sum to 1 within 0.001."""
    if abs(sum(weights.values()) - 1.0) > 0.001:
        raise ValueError("blend weights must sum to 1 within 0.001")
    first, *rest = [F.lit(weight) * F.col(name) for name, weight in weights.items()]
    return sum(rest, first)
