"""What lost bookings cost and how fares bear on conversion.

Attempts and fare quotes are two large feeds that both repeat deliveries. Each is reduced
to one row per ``attempt_id`` by the shuffle that also joins them, so neither moves twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingpulse.functions.numeric import ratio
from bookingpulse.session import checkpointed


def priced_attempts(attempts: DataFrame, quotes: DataFrame, columns: list[str], price: str) -> DataFrame:
    """One row per attempt with a ``price`` above 0: its ``columns`` and ``price`` in cents.

    Copies of an attempt or of a quote are equal in all columns and count once.
    """
    once = attempts.groupBy("attempt_id").agg(*[F.first(c).alias(c) for c in columns])
    prices = quotes.where(F.col(price) > 0).groupBy("attempt_id").agg(F.max(price).alias("cents"))
    return once.join(prices, "attempt_id").select(*columns, "cents")


def lost_revenue(impact: DataFrame, attempts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Estimated lost bookings of each route as revenue, beside the revenue booked, largest loss first.

    Prices are those shown in the attempts of the route's dominant origin, completed or not.
    A route that beats its baseline has a negative loss; one without a price has none.
    Only attempts of the listed routes and origins reach the shuffle.
    """
    impact = checkpointed(impact.select("route", "origin", "estimated_lost_bookings", "is_significant"))
    cells = impact.select("route", F.col("origin").alias("booking_origin"))
    ours = attempts.join(cells, ["route", "booking_origin"], "left_semi")
    priced = priced_attempts(ours, quotes, ["route", "booking_origin", "booking_complete"], "total_price_cents")
    revenue = priced.groupBy("route").agg(
        (ratio(F.sum("cents"), F.count(F.lit(1))) / 100).alias("average_price"),
        (F.sum(F.when(F.col("booking_complete") == 1, F.col("cents"))) / 100).alias("booked_revenue"))
    return impact.join(revenue, "route", "left").select(
        "route", "origin", "estimated_lost_bookings", "is_significant", "average_price",
        (F.col("estimated_lost_bookings") * F.col("average_price")).alias("lost_revenue"),
        F.coalesce("booked_revenue", F.lit(0.0)).alias("booked_revenue"),
    ).orderBy(F.col("lost_revenue").desc_nulls_last(), F.col("route").asc())


def price_curve(attempts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Conversion by fare band, a band being a tenth of the route's mean fare.

    ``fare_pct`` 90 holds fares from 90% to under 100% of the mean fare shown on the same route.
    ``expected_rate`` is what the band's mix of routes alone would give. Fares are compared in whole
    cents, so bands are exact. Attempts are counted per route and fare before anything is
    joined, so a busy route is a few thousand rows by then.
    """
    known = attempts.where(F.col("route").isNotNull() & F.col("booking_complete").isNotNull())
    fares = checkpointed(priced_attempts(known, quotes, ["route", "booking_complete"], "passenger_fare_cents")
                         .groupBy("route", "cents").agg(F.count(F.lit(1)).alias("n"), F.sum("booking_complete").alias("k")))
    exact = "decimal(38,0)"
    routes = fares.groupBy("route").agg(
        F.sum("n").alias("route_n"), F.sum("k").alias("route_k"), F.sum(F.col("cents").cast(exact) * F.col("n")).cast(exact).alias("route_cents"))
    tenths = F.call_function("div", (10 * F.col("cents") * F.col("route_n")).cast(exact), F.col("route_cents"))
    return fares.join(routes, "route").groupBy((10 * tenths).cast("bigint").alias("fare_pct")).agg(
        F.sum("n").alias("attempts"), F.sum("k").alias("completions"),
        ratio(F.sum("k"), F.sum("n")).alias("conversion_rate"),
        (F.sum(F.col("n") * ratio("route_k", "route_n")) / F.sum("n")).alias("expected_rate")).orderBy("fare_pct")
