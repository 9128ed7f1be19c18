"""Exact quantiles of any number of values, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantiles(df: DataFrame, groups: list[str], value: str, shares: dict[str, float], width: Column | float) -> DataFrame:
    """One row per group with the interpolated quantile of ``value`` for each named share.

    Values are counted, and the counts added up in two levels: over ranges of ``width``, of which a
    group has few, then over the values within a range. Null values don't count; a group without
    values gets no row. Groups may be null.
    """
    width = F.lit(width) if isinstance(width, float) else width
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col("_v") / width))
    ranges = counts.groupBy(*groups, "_range").agg(F.sum("_n").alias("_in_range"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *[F.col(c).alias(f"_g_{c}") for c in groups], F.col("_range").alias("_g_range"),
        F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"), F.sum("_in_range").over(whole).alias("_all"),
    )
    same = F.col("_range") == F.col("_g_range")
    for c in groups:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    within = Window.partitionBy(*groups, "_range").orderBy("_v")
    ranked = counts.join(ranges, same).withColumn("_last", F.col("_before") + F.sum("_n").over(within) - 1)
    found = []
    for name, share in shares.items():
        rank = (F.col("_all") - 1) * share
        at = lambda r: F.max(F.when(r.between(F.col("_last") - F.col("_n") + 1, F.col("_last")), F.col("_v")))
        low, high = at(F.floor(rank)), at(F.ceil(rank))
        found.append((low + (high - low) * (F.max(rank) - F.floor(F.max(rank)))).alias(name))
    return ranked.groupBy(*groups).agg(*found)
