"""The five derived booking features.

Four are row-wise expressions. Route popularity is a grouped count joined back
on the route: the count table has one row per route, so the join is planned as
a broadcast when its measured size allows and as a shuffle join (with AQE's
skew handling for a hot route) otherwise. A window over the raw rows would
instead put the whole of a hot route into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingpulse.schema import BUSINESS_COLUMNS, FEATURED_COLUMNS


def last_minute_flag(lead: Column, days: int = 7) -> Column:
    """1 when the lead is at most ``days`` (negatives included); 0 otherwise and for NULL."""
    return F.when(lead <= F.lit(days), F.lit(1)).otherwise(F.lit(0))


def weekend_flag(day: Column) -> Column:
    """1 when the day is exactly Sat or Sun; 0 otherwise and for NULL."""
    return F.when(day.isin("Sat", "Sun"), F.lit(1)).otherwise(F.lit(0))


def total_extras(*extras: Column) -> Column:
    """Sum of the extras as stored; NULL when any is NULL."""
    total = extras[0]
    for c in extras[1:]:
        total = total + c
    return total.cast("int")


def long_haul_flag(duration: Column, hours: float = 8.0) -> Column:
    """1 when the duration is at least ``hours``; NULL and NaN give 0."""
    return F.when(~F.isnan(duration) & (duration >= F.lit(hours)), F.lit(1)).otherwise(F.lit(0))


def add_row_features(bookings: DataFrame) -> DataFrame:
    """Add the four row-wise features."""
    return bookings.withColumns({
        "is_last_minute_booking": last_minute_flag(F.col("purchase_lead")),
        "is_weekend_flight": weekend_flag(F.col("flight_day")),
        "total_extras_selected": total_extras(
            F.col("wants_extra_baggage"), F.col("wants_preferred_seat"), F.col("wants_in_flight_meals")),
    })


def route_counts(bookings: DataFrame) -> DataFrame:
    """Rows per route; NULL routes form one group."""
    return bookings.groupBy("route").agg(F.count(F.lit(1)).alias("route_popularity"))


def add_route_popularity(bookings: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Attach each row's route row count (NULL for a NULL route).

    The join is NULL-safe and the counts keep the NULL group, so Catalyst infers
    no ``route IS NOT NULL`` filter for the counting branch; both branches then
    start from the same deduplication and share its shuffle instead of running
    it twice.
    """
    counts = (counts if counts is not None else route_counts(bookings)).withColumnRenamed("route", "_route")
    joined = bookings.join(counts, bookings["route"].eqNullSafe(counts["_route"]), "left")
    return joined.select(*bookings.columns, F.when(F.col("route").isNotNull(), F.col("route_popularity"))
                         .alias("route_popularity"))


def engineer_features(bookings: DataFrame) -> DataFrame:
    """Apply all five features to deduplicated rows, in the warehouse column order."""
    featured = add_route_popularity(add_row_features(bookings.select(*BUSINESS_COLUMNS)))
    return featured.withColumn("is_long_haul", long_haul_flag(F.col("flight_duration"))).select(*FEATURED_COLUMNS)
