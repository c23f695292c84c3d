"""Groups of bookings that abandon more often than anything broader around them explains.

A segment fixes one, two or three attributes. Leaving one of them out gives its parents;
a segment is reported when it converts significantly below even its worst parent, so a
weak route is not listed again for every day and channel on which it is sold.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingpulse.functions.binomial import binomial_two_sided_p
from bookingpulse.functions.numeric import ratio
from bookingpulse.operators.features import add_row_features
from bookingpulse.schema import MIN_BOOKINGS, SIGNIFICANCE_LEVEL
from bookingpulse.session import checkpointed

ATTRIBUTES = ["route", "booking_origin", "sales_channel", "trip_type", "flight_day", "is_last_minute_booking", "total_extras_selected"]


def segment_counts(bookings: DataFrame, depth: int = 3, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """``(segment, used, bookings, completions)`` of every segment of up to ``depth`` attributes with enough bookings.

    ``segment`` holds all attributes, null where it leaves them open; ``used`` names those it
    fixes. All bookings together are the segment that fixes none. Bookings are first counted
    by all attributes at once, so the combinations multiply counts and not bookings.
    """
    cells = add_row_features(bookings).groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n"), F.sum("booking_complete").alias("k"))
    chosen = [[F.col(a) for a in c] for size in range(depth + 1) for c in combinations(ATTRIBUTES, size)]
    counts = cells.groupingSets(chosen, *ATTRIBUTES).agg(
        F.sum("n").alias("bookings"), F.sum("k").alias("completions"), *[F.grouping(a).alias(f"{a}_open") for a in ATTRIBUTES])
    used = F.array_compact(F.array(*[F.when(F.col(f"{a}_open") == 0, F.lit(a)) for a in ATTRIBUTES]))
    # a missing value describes no group
    for a in ATTRIBUTES:
        counts = counts.where((F.col(f"{a}_open") == 1) | F.col(a).isNotNull())
    return counts.where(F.col("bookings") >= min_bookings).select(
        F.struct(*ATTRIBUTES).alias("segment"), used.alias("used"), "bookings", "completions")


def abandonment_hotspots(bookings: DataFrame, depth: int = 3, min_bookings: int = MIN_BOOKINGS,
                         alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Segments that convert significantly below each of their parents, most lost bookings first.

    ``baseline_rate`` is the lowest conversion among the parents. P-values are exact and
    judged against ``alpha`` divided by the number of segments with enough bookings.
    ``bookings`` are distinct ones with an outcome. A parent holds all bookings of its
    segments, so none that is needed falls short of ``min_bookings``.
    """
    counted = checkpointed(segment_counts(bookings, depth, min_bookings))
    segments = counted.where(F.size("used") > 0)
    tested = segments.agg(F.count(F.lit(1))).scalar()
    without = F.struct(*[F.when(F.col("left_out") != a, F.col(f"segment.{a}")).alias(a) for a in ATTRIBUTES])
    parents = counted.select(F.col("segment").alias("parent"), ratio("completions", "bookings").alias("rate"))
    baselines = (segments.select("segment", F.explode("used").alias("left_out")).withColumn("parent", without)
                 .join(parents, "parent").groupBy("segment").agg(F.min("rate").alias("baseline_rate")))
    below = segments.join(baselines, "segment").where(ratio("completions", "bookings") < F.col("baseline_rate"))
    found = below.withColumn("p_value", binomial_two_sided_p("completions", "bookings", "baseline_rate"))
    return found.where(F.col("p_value") * tested < alpha).select(
        "segment.*", "bookings", "completions", "baseline_rate",
        (F.col("bookings") * F.col("baseline_rate") - F.col("completions")).alias("lost_bookings"), "p_value",
    ).orderBy(F.col("lost_bookings").desc(), *ATTRIBUTES)
