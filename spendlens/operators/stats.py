"""Exact order statistics that stay distributed when one group is very large.

Spark's exact ``percentile`` keeps every distinct value of a group in one in-memory buffer.  Here
rows are first counted per (group, value) with a map-side combine, then a window over those
distinct values gives each value its rank range; sorting in a window spills to disk instead of
holding a hot group in memory.  Quantiles are linearly interpolated between the values at
positions floor(q * (n - 1)) and ceil(q * (n - 1)), as pandas and Spark's ``percentile`` do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value) as ``_count``."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], value: str,
                          probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles per group from (keys, value, _count) rows.

    Returns one row per group: keys, ``_n`` (rows in the group) and one column per entry of
    ``probs``.  For a decimal value the interpolation is exact decimal arithmetic, so a later
    half-to-even rounding sees true ties (the median of 29.42 and 75.79 is exactly 52.605).
    """
    by_value = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    ranked = (
        counts
        .withColumn("_end", F.sum("_count").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_start", F.col("_end") - F.col("_count"))
        .withColumn("_n", F.sum("_count").over(whole))
    )
    aggs = [F.first("_n").alias("_n")]
    for name, q in probs.items():
        pos = F.lit(Decimal(str(q))) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col(value))).alias(f"_{name}_hi"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for name, q in probs.items():
        pos = F.lit(Decimal(str(q))) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return picked.select(*keys, "_n", *out)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``."""
    return quantiles_from_counts(value_counts(df, keys, value), keys, value, probs)
