"""Conversion KPIs: counts and rates per segment.

Every rate is the mean of the non-null outcomes of a segment. The core is one
small aggregate, :func:`conversion_cells`, keyed on (route, origin, channel);
route, origin, channel and overall figures roll up from its integer counts and
divide last, so no average is ever averaged. The aggregate runs as a partial
(map-side) hash aggregate, so a hot route or origin is pre-combined inside each
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingpulse.functions.numeric import ratio
from bookingpulse.operators.features import last_minute_flag
from bookingpulse.schema import MIN_BOOKINGS

OUTCOME = "booking_complete"


def _count_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("bookings"),
        F.count(OUTCOME).alias("outcomes"),
        F.coalesce(F.sum(OUTCOME), F.lit(0)).cast("bigint").alias("completions"),
    ]


def conversion_cells(bookings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bookings, non-null outcomes and completions per (route, origin, channel).

    NULL keys form their own cells. Summing any count over all cells gives the
    whole-table figure. ``by`` names columns, such as a period, to keep apart.
    """
    return bookings.groupBy(*by, "route", "booking_origin", "sales_channel").agg(*_count_aggs())


def roll_up(cells: DataFrame, dims: list[str]) -> DataFrame:
    """Sum cell counts to coarser dimensions."""
    return cells.groupBy(*dims).agg(
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("outcomes").cast("bigint").alias("outcomes"),
        F.sum("completions").cast("bigint").alias("completions"),
    )


def with_rate(counts: DataFrame, name: str = "conversion_rate") -> DataFrame:
    """Add completions / outcomes, NULL when there are no outcomes."""
    return counts.withColumn(name, ratio("completions", "outcomes"))


def overall_from_cells(cells: DataFrame) -> DataFrame:
    """One row: total bookings and the mean non-null outcome, from the cells."""
    return with_rate(cells.agg(
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.sum("outcomes"), F.lit(0)).cast("bigint").alias("outcomes"),
        F.coalesce(F.sum("completions"), F.lit(0)).cast("bigint").alias("completions"),
    )).select(F.col("bookings").alias("total_bookings"), "conversion_rate")


def route_rates_from_cells(cells: DataFrame, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """Candidate routes (non-null, at least ``min_bookings`` rows) with their rate, from the cells."""
    per_route = with_rate(roll_up(cells.filter(F.col("route").isNotNull()), ["route"]))
    return per_route.filter(F.col("bookings") >= F.lit(min_bookings)).select(
        "route", F.col("bookings").alias("total_bookings"), "conversion_rate")


def best_k(rates: DataFrame, k: int, key: str = "route") -> DataFrame:
    """The k best rates, ties by key."""
    return _best_first(rates, key).limit(k)


def worst_k(rates: DataFrame, k: int, key: str = "route") -> DataFrame:
    """The k worst rates, shown best first: a top-k in reversed order, then re-sorted."""
    worst = rates.orderBy(F.col("conversion_rate").asc_nulls_first(), F.col(key).desc()).limit(k)
    return _best_first(worst, key)


def conversion_by(bookings: DataFrame, dims: list[str]) -> DataFrame:
    """(dims..., total_bookings, conversion_rate) for any dimensions."""
    return with_rate(bookings.groupBy(*dims).agg(*_count_aggs())).select(
        *dims, F.col("bookings").alias("total_bookings"), "conversion_rate"
    )


def overall_conversion(bookings: DataFrame) -> DataFrame:
    """One row: total bookings and the mean non-null outcome."""
    return with_rate(bookings.agg(*_count_aggs())).select(
        F.col("bookings").alias("total_bookings"), "conversion_rate"
    )


def _best_first(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("conversion_rate").desc_nulls_last(), F.col(key).asc_nulls_last())


def conversion_by_channel(bookings: DataFrame) -> DataFrame:
    """Bookings and conversion per sales channel, best rate first."""
    return _best_first(conversion_by(bookings, ["sales_channel"]), "sales_channel")


def conversion_by_trip_type(bookings: DataFrame) -> DataFrame:
    """Bookings and conversion per trip type, best rate first."""
    return _best_first(conversion_by(bookings, ["trip_type"]), "trip_type")


def conversion_by_route(bookings: DataFrame, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """Bookings and conversion per route (NULL is a route here) with enough rows, best first."""
    rates = conversion_by(bookings, ["route"]).filter(F.col("total_bookings") >= F.lit(min_bookings))
    return _best_first(rates, "route")


def conversion_by_lead(bookings: DataFrame) -> DataFrame:
    """Bookings and conversion for last-minute (1) against planned (0) bookings."""
    flagged = bookings.withColumn("is_last_minute_booking", last_minute_flag(F.col("purchase_lead")))
    return conversion_by(flagged, ["is_last_minute_booking"])


def route_rates(bookings: DataFrame, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """Candidate routes: non-null routes with at least ``min_bookings`` rows, with their rate."""
    return conversion_by(bookings.filter(F.col("route").isNotNull()), ["route"]).filter(
        F.col("total_bookings") >= F.lit(min_bookings)
    )


def monitored_routes(bookings: DataFrame, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """Non-null routes with at least ``min_bookings`` rows over all origins."""
    return (
        bookings.filter(F.col("route").isNotNull())
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("total_bookings"))
        .filter(F.col("total_bookings") >= F.lit(min_bookings))
    )


def top_routes(bookings: DataFrame, k: int = 10, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """The k best-converting candidate routes, ties by route."""
    return best_k(route_rates(bookings, min_bookings), k)


def bottom_routes(bookings: DataFrame, k: int = 10, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """The k worst-converting candidate routes, shown best first."""
    return worst_k(route_rates(bookings, min_bookings), k)


def route_search(bookings: DataFrame, term: str = "", min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """Candidate routes whose code matches the upper-cased term as a regular expression."""
    rates = route_rates(bookings, min_bookings)
    if term:
        rates = rates.filter(F.col("route").rlike(term.upper()))
    return _best_first(rates, "route")
