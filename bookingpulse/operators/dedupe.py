"""Deduplication of booking rows.

A booking is identified by its 14 business values; the feed's id and times are
not part of it. Spark's distinct treats NULL as equal to NULL and normalises
NaN and -0.0 in grouping keys, which is exactly row equality as the warehouse
defines it. The distinct is a hash aggregate over all 14 columns: the shuffle
is spread by a hash of the whole row, so a hot route or origin does not skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingpulse.schema import BUSINESS_COLUMNS


def distinct_bookings(attempts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of the business columns (B)."""
    return attempts.select(*(columns or BUSINESS_COLUMNS)).distinct()


def deduplicate(rows: DataFrame) -> DataFrame:
    """Drop fully equal rows over whatever columns ``rows`` has."""
    return rows.distinct()


def deduplication_counts(rows: DataFrame) -> DataFrame:
    """One row: rows before, after and removed by deduplication.

    Both counts come from one aggregate over the distinct keys, each with the
    number of copies it had, so the input is scanned once.
    """
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
