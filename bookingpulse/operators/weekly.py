"""Conversion by capture week: health trend and what drives each week's change.

Weeks run Monday to Sunday in UTC, by ``captured_at``; attempts without it belong to no
week. A week's bookings are its distinct business rows, so a booking made again in a
later week counts in both, and a delivery repeated within a week counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingpulse.functions.numeric import ratio, utc_week
from bookingpulse.operators.conversion import conversion_cells
from bookingpulse.operators.health import HEALTH_COLUMNS, impact_figures, score_parts
from bookingpulse.operators.significance import channel_rate, route_impact, significant_drops
from bookingpulse.schema import BUSINESS_COLUMNS, MIN_BOOKINGS
from bookingpulse.session import checkpointed

WEEK = "week_start"


def weekly_bookings(attempts: DataFrame) -> DataFrame:
    """Each week's distinct bookings: ``week_start`` (its Monday) and the business columns."""
    return attempts.where(F.col("captured_at").isNotNull()).select(utc_week("captured_at").alias(WEEK), *BUSINESS_COLUMNS).distinct()


def health_trend(attempts: DataFrame, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """Health score of each capture week on its own bookings, with the routes that drop.

    Monitored routes, dominant origins and baselines are the week's own. All weeks are
    tested in one pass over cells keyed by week. ``new_drops`` lists the routes whose
    conversion drops significantly this week but not in the calendar week before,
    ``lasting_drops`` those that drop in both. Ordered by week.
    """
    cells = checkpointed(conversion_cells(weekly_bookings(attempts), by=[WEEK]))
    impact = checkpointed(route_impact(cells, min_bookings, by=[WEEK]))
    weeks = cells.groupBy(WEEK).agg(
        ratio(F.sum("completions"), F.sum("outcomes")).alias("overall_rate"),
        (channel_rate("Internet") - channel_rate("Mobile")).alias("channel_gap"))
    figures = impact.groupBy(WEEK).agg(*[figure.alias(name) for name, figure in impact_figures().items()])

    drops = significant_drops(impact).select(WEEK, "route")
    before = drops.select(F.date_add(WEEK, 7).alias(WEEK), "route", F.lit(True).alias("before"))
    # a list holds at most the routes, so no week outgrows a task
    listed = drops.join(before, [WEEK, "route"], "left").groupBy(WEEK).agg(
        F.sort_array(F.collect_list(F.when(F.col("before").isNull(), F.col("route")))).alias("new_drops"),
        F.sort_array(F.collect_list(F.when(F.col("before"), F.col("route")))).alias("lasting_drops"))

    parts = weeks.join(figures, WEEK, "left").join(listed, WEEK, "left").fillna(0, ["monitored_routes", "flagged_routes"])
    none = F.array().cast("array<string>")
    return score_parts(parts).select(
        WEEK, *HEALTH_COLUMNS, *[F.coalesce(c, none).alias(c) for c in ("new_drops", "lasting_drops")]).orderBy(WEEK)


def change_drivers(attempts: DataFrame) -> DataFrame:
    """Each week's change in overall conversion, split by booking origin into mix and rate.

    A week is compared with the latest earlier week that has bookings. An origin's mix
    effect is what its changed share of bookings does to the overall rate, its rate effect
    what its own changed conversion does; over all origins they add up to the change. An
    origin without bookings in one of the weeks keeps its rate of the other. Bookings without
    an outcome are left out.
    """
    bookings = weekly_bookings(attempts).where(F.col("booking_complete").isNotNull())
    origins = checkpointed(bookings.groupBy(WEEK, "booking_origin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("booking_complete").alias("k")))
    totals = origins.groupBy(WEEK).agg(F.sum("n").alias("_n"), F.sum("k").alias("_k"))
    order = Window.orderBy(WEEK)  # one row a week
    weeks = totals.select(WEEK, F.lead(WEEK).over(order).alias("_next"), F.col("_n").alias("n1"), F.col("_k").alias("k1"),
                          F.lag("_n").over(order).alias("n0"), F.lag("_k").over(order).alias("k0"))
    # an origin's counts serve twice: in their own week and as the earlier ones of the next
    earlier = origins.join(weeks.select(WEEK, "_next"), WEEK).where(F.col("_next").isNotNull()).select(
        F.col("_next").alias(WEEK), "booking_origin", F.lit(0).alias("n"), F.lit(0).alias("k"),
        F.col("n").alias("before_n"), F.col("k").alias("before_k"))
    both = earlier.unionByName(origins.withColumns({"before_n": F.lit(0), "before_k": F.lit(0)})).groupBy(WEEK, "booking_origin").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n", "k", "before_n", "before_k")])
    compared = both.join(weeks.where("n0 is not null").drop("_next"), WEEK)
    rate, rate_before = ratio("k", "n"), ratio("before_k", "before_n")
    r1, r0 = F.coalesce(rate, rate_before), F.coalesce(rate_before, rate)
    s1, s0 = ratio("n", "n1"), ratio("before_n", "n0")
    overall = (ratio("k1", "n1") + ratio("k0", "n0")) / 2
    return compared.select(
        WEEK, "booking_origin", F.col("before_n").alias("previous_bookings"), F.col("n").alias("bookings"),
        ((s1 - s0) * ((r0 + r1) / 2 - overall)).alias("mix_effect"), ((r1 - r0) * (s0 + s1) / 2).alias("rate_effect"))
