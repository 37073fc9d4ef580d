"""How far arriving rows differ from stored ones, column by column.

Both sides are counted into one table with a row for each distinct value of
each column.  A very common value is combined before the shuffle, and every
figure comes from these counts: the raw rows are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import running_sum


def value_counts_of_sides(base: DataFrame, arrivals: DataFrame, numbers: list[str], ids: list[str]) -> DataFrame:
    """(feature, number, id, base, arrival): rows of each side per value; NULL and NaN count as one missing value."""
    def entries(df: DataFrame, side: str) -> DataFrame:
        text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
        cells = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), number).alias("number"), text.alias("id")) for c in numbers]
        cells += [F.struct(F.lit(c).alias("feature"), number.alias("number"), F.col(c).cast("string").alias("id")) for c in ids]
        return df.select(F.inline(F.array(*cells))).select("*", *[F.lit(int(side == s)).alias(s) for s in ("base", "arrival")])

    rows = entries(base, "base").unionByName(entries(arrivals, "arrival"))
    return rows.groupBy("feature", "number", "id").agg(F.sum("base").alias("base"), F.sum("arrival").alias("arrival"))


def drift_figures(counts: DataFrame, numbers: list[str], ids: list[str]) -> DataFrame:
    """One row per column from the table of `value_counts_of_sides`, which is read several times and should be stored.

    ``max_gap`` is the largest difference between the two sides' shares of
    values at or below any value (the Kolmogorov-Smirnov distance).  A figure
    without the values that it needs is NULL.
    """
    present = F.col("number").isNotNull() | F.col("id").isNotNull()
    totals = counts.groupBy("feature").agg(*[f for side in ("base", "arrival") for f in (
        F.sum(side).alias(f"{side}_rows"),
        F.sum(F.when(present, F.col(side))).alias(f"{side}_present"),
        F.sum(F.col("number") * F.col(side)).alias(f"{side}_sum"))],
        F.sum(F.when(present & (F.col("base") == 0), F.col("arrival")).otherwise(0)).alias("unseen"))
    below = running_sum(counts.where("number is not null"), ["feature"], "number", ["base", "arrival"])
    share = {side: F.try_divide(F.col(f"cum_{side}").cast("double"), F.col(f"{side}_present")) for side in ("base", "arrival")}
    gaps = (below.select("feature", "cum_base", "cum_arrival").join(totals.select("feature", "base_present", "arrival_present"), "feature")
            .groupBy("feature").agg(F.max(F.abs(share["base"] - share["arrival"])).alias("max_gap")))
    names = counts.sparkSession.createDataFrame([(c,) for c in [*numbers, *ids]], "feature string")

    def percent(part, whole):
        return F.try_divide(100.0 * part, F.col(whole))

    def missing(side):
        return percent(F.col(f"{side}_rows") - F.coalesce(f"{side}_present", F.lit(0)), f"{side}_rows").alias(f"{side}_missing_pct")

    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", missing("base"), missing("arrival"), percent(F.col("unseen"), "arrival_present").alias("unseen_pct"),
        *[F.try_divide(F.col(f"{side}_sum"), F.col(f"{side}_present")).alias(f"{side}_mean") for side in ("base", "arrival")], "max_gap")
