"""Exact quantiles of a numeric column without gathering it in one place.

Spark's exact ``percentile`` keeps every distinct value of the column in one
aggregation buffer; ``percentile_approx`` is bounded but approximate. This
finds the exact values at the needed ranks by histogram refinement: count the
rows per bucket over the current value range (an aggregate bounded by the
number of buckets), keep the bucket holding the wanted rank, and repeat inside
it until the candidate rows are few enough to collect. Each round is one scan;
a handful of rounds suffices even for very large tables, since every round
shrinks the candidates by about the number of buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value_at_rank(values: DataFrame, rank: int, buckets: int, max_collect: int) -> float:
    """The value at 0-based ``rank`` in ascending order of column ``v``."""
    condition: Column = F.lit(True)
    below = 0
    while True:
        part = values.filter(condition)
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        if stats.lo == stats.hi:
            return float(stats.lo)
        if stats.n <= max_collect:
            ordered = [r.v for r in part.orderBy("v").collect()]
            return float(ordered[rank - below])
        lo, hi = stats.lo, stats.hi
        bucket = F.least(
            F.floor((F.col("v") - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets)).cast("int"), F.lit(buckets - 1))
        counts = sorted((r.b, r.c) for r in part.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect())
        running = below
        for b, c in counts:
            if rank < running + c:
                break
            running += c
        below = running
        condition = condition & (bucket == F.lit(b))


def exact_quantile(df: DataFrame, column: str, q: float, buckets: int = 4096, max_collect: int = 50_000) -> float | None:
    """The ``q`` quantile of a column with linear interpolation between ranks.

    NULL and NaN values are left out; None when no value remains. ``df`` should
    be materialised (persisted or checkpointed): every round scans it.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return None
    position = q * (n - 1)
    lower = int(math.floor(position))
    upper = min(lower + 1, n - 1)
    low_value = _value_at_rank(values, lower, buckets, max_collect)
    if upper == lower or position == lower:
        return low_value
    high_value = _value_at_rank(values, upper, buckets, max_collect)
    return low_value + (position - lower) * (high_value - low_value)
