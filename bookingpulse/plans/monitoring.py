"""Monitoring views that combine several KPIs in one table.

The monitoring summary reads the bookings once: one ``GROUPING SETS``
aggregate produces the overall, channel, trip-type, last-minute and route
groups together, and the route groups are ranked afterwards (they are few).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingpulse.functions.numeric import ratio
from bookingpulse.operators.conversion import route_search
from bookingpulse.operators.features import last_minute_flag
from bookingpulse.schema import MIN_BOOKINGS


def monitoring_summary(bookings: DataFrame, k: int = 10, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """(section, segment, total_bookings, conversion_rate) for overall, channel,
    trip type, last-minute split and the k best and k worst routes."""
    staged = bookings.select(
        "sales_channel", "trip_type", "route", "booking_complete",
        last_minute_flag(F.col("purchase_lead")).cast("string").alias("last_minute"),
    )
    grouped = staged.groupingSets(
        [[], ["sales_channel"], ["trip_type"], ["last_minute"], ["route"]],
        "sales_channel", "trip_type", "last_minute", "route",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("bookings"),
        F.count("booking_complete").alias("outcomes"),
        F.coalesce(F.sum("booking_complete"), F.lit(0)).alias("completions"),
    )
    # grouping_id bits, highest first: sales_channel, trip_type, last_minute, route.
    section = (
        F.when(F.col("gid") == 15, F.lit("overall"))
        .when(F.col("gid") == 7, F.lit("channel"))
        .when(F.col("gid") == 11, F.lit("trip_type"))
        .when(F.col("gid") == 13, F.lit("last_minute"))
        .otherwise(F.lit("route"))
    )
    segment = (
        F.when(F.col("gid") == 7, F.col("sales_channel"))
        .when(F.col("gid") == 11, F.col("trip_type"))
        .when(F.col("gid") == 13, F.col("last_minute"))
        .when(F.col("gid") == 14, F.col("route"))
    )
    rows = grouped.select(
        section.alias("section"), segment.alias("segment"),
        F.col("bookings").cast("bigint").alias("total_bookings"),
        ratio("completions", "outcomes").alias("conversion_rate"),
    )
    candidates = rows.filter(
        (F.col("section") == "route") & F.col("segment").isNotNull() & (F.col("total_bookings") >= min_bookings))
    # One row per candidate route: ranking them is a small, bounded sort.
    order = Window.orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("segment").asc())
    ranked = candidates.withColumn("_rank", F.row_number().over(order)).withColumn(
        "_count", F.count(F.lit(1)).over(Window.partitionBy()))
    top = ranked.filter(F.col("_rank") <= k).withColumn("section", F.lit("top_routes"))
    bottom = ranked.filter(F.col("_rank") > F.col("_count") - k).withColumn("section", F.lit("bottom_routes"))
    columns = ["section", "segment", "total_bookings", "conversion_rate"]
    return (
        rows.filter(F.col("section") != "route").select(*columns)
        .unionByName(top.select(*columns))
        .unionByName(bottom.select(*columns))
    )


def route_intelligence_view(bookings: DataFrame, term: str = "", min_bookings: int = MIN_BOOKINGS,
                            k: int = 15) -> DataFrame:
    """Matching candidate routes ranked by rate: section 'all' for every one,
    'top' for the first k and 'bottom' for the last k."""
    matches = route_search(bookings, term, min_bookings)
    order = Window.orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("route").asc())
    ranked = matches.withColumn("rank", F.row_number().over(order).cast("int")).withColumn(
        "_count", F.count(F.lit(1)).over(Window.partitionBy()))
    columns = ["section", "rank", "route", "total_bookings", "conversion_rate"]
    every = ranked.withColumn("section", F.lit("all"))
    top = ranked.filter(F.col("rank") <= k).withColumn("section", F.lit("top"))
    bottom = ranked.filter(F.col("rank") > F.col("_count") - k).withColumn("section", F.lit("bottom"))
    return every.select(*columns).unionByName(top.select(*columns)).unionByName(bottom.select(*columns))
