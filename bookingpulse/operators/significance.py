"""Route significance, impact and root cause.

A route is tested against the conversion baseline of its main (dominant)
origin. Two populations are in use and both are kept:

* :func:`route_significance` tests the *whole route* (every origin) against
  that baseline;
* :func:`route_impact` and everything built on it (drops, incidents, health,
  the report) test only the route's *dominant-origin cell*.

The baseline of an origin covers all its bookings, including unmonitored
routes and the route under test. Every route is tested at once: the p-values
are a column expression over a table of segments, never a loop over routes.

Every function takes the conversion cells (``conversion.conversion_cells``:
rows, outcomes and completions per route, origin and channel), the small
aggregate all of these figures roll up from. Compute it once per job and share
it (for example with an eager ``checkpoint``): Catalyst pushes each branch's
filters below the aggregates, so branches that each start from the raw rows
would deduplicate the rows once per branch.

``by`` names further key columns of the cells, such as a capture week: each of
their values is then judged on its own cells alone, all of them in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingpulse.functions.binomial import binomial_two_sided_p
from bookingpulse.functions.numeric import percent_text, ratio, round_tenth, tenths
from bookingpulse.operators.conversion import overall_from_cells, roll_up, with_rate
from bookingpulse.schema import MIN_BOOKINGS, SIGNIFICANCE_LEVEL
from bookingpulse.session import spread

IMPACT_COLUMNS = [
    "route",
    "origin",
    "total_bookings",
    "actual_completions",
    "expected_completions",
    "estimated_lost_bookings",
    "observed_rate",
    "baseline_rate",
    "is_significant",
    "p_value",
    "severity",
]


def significant(p: Column, alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """p < alpha strictly; false when p is NULL."""
    return F.coalesce(p < F.lit(alpha), F.lit(False))


def impact_severity(lost: Column, n: Column) -> Column:
    """NONE when nothing is lost, else LOW / MEDIUM / HIGH by the lost share of n.

    Uses the unrounded loss and ignores significance; the share is 0 when n is 0.
    """
    share = F.coalesce(F.try_divide(lost, n.cast("double")), F.lit(0.0))
    return (
        F.when(lost.isNull(), F.lit(None))
        .when(lost <= 0, F.lit("NONE"))
        .when(share < 0.05, F.lit("LOW"))
        .when(share < 0.10, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def origin_pairs(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, outcomes and completions per (route, origin), NULL keys included."""
    return roll_up(cells, [*by, "route", "booking_origin"])


def _baselines(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean non-null outcome per non-null origin over all its rows, every route included."""
    per_origin = roll_up(pairs.filter(F.col("booking_origin").isNotNull()), [*by, "booking_origin"])
    return with_rate(per_origin, "baseline_rate").select(*by, "booking_origin", "baseline_rate")


def route_summary(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per non-null route, in one grouped aggregate: its totals and its dominant-origin cell.

    The dominant origin is the non-null origin with most rows, ties to the
    smallest; ``min`` over ``struct(-rows, origin, ...)`` picks it while the
    same pass sums the route's totals, so no second shuffle or window is needed.
    """
    candidate = F.when(
        F.col("booking_origin").isNotNull(),
        F.struct((-F.col("bookings")).alias("neg"), F.col("booking_origin").alias("origin"),
                 F.col("bookings").alias("n"), F.col("completions").alias("k")),
    )
    return pairs.filter(F.col("route").isNotNull()).groupBy(*by, "route").agg(
        F.sum("bookings").cast("bigint").alias("route_bookings"),
        F.sum("outcomes").cast("bigint").alias("route_outcomes"),
        F.sum("completions").cast("bigint").alias("route_completions"),
        F.min(candidate).alias("_dominant"),
    ).select(*by, "route", "route_bookings", "route_outcomes", "route_completions",
             F.col("_dominant.origin").alias("origin"), F.col("_dominant.n").alias("n"),
             F.col("_dominant.k").alias("k"))


def segment_binomial_test(cells: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Exact test of every (route, origin) cell against its origin's baseline."""
    all_pairs = origin_pairs(cells)
    pairs = all_pairs.filter(F.col("route").isNotNull() & F.col("booking_origin").isNotNull())
    tested = pairs.join(_baselines(all_pairs), "booking_origin").withColumn(
        "p_value", binomial_two_sided_p("completions", "bookings", "baseline_rate")
    )
    return tested.select(
        "route",
        "booking_origin",
        F.col("bookings").alias("n"),
        F.col("completions").alias("k"),
        "baseline_rate",
        "p_value",
        significant(F.col("p_value"), alpha).alias("is_significant"),
    )


def route_significance(cells: DataFrame, min_bookings: int = MIN_BOOKINGS,
                       alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Whole-route conversion of each monitored route against its dominant origin's baseline.

    total counts the route's rows with a non-null outcome. Lowest p-value first.
    """
    pairs = origin_pairs(cells)
    routes = route_summary(pairs).filter(F.col("route_bookings") >= F.lit(min_bookings))
    tested = (
        routes.withColumnRenamed("origin", "booking_origin")
        .join(_baselines(pairs), "booking_origin", "left")
        .withColumn("p_value", binomial_two_sided_p("route_completions", "route_outcomes", "baseline_rate"))
    )
    return tested.select(
        "route",
        "booking_origin",
        F.col("route_outcomes").alias("total"),
        F.col("route_completions").alias("completed"),
        "baseline_rate",
        "p_value",
        significant(F.col("p_value"), alpha).alias("is_significant_anomaly"),
    ).orderBy(F.col("p_value").asc_nulls_last(), F.col("route").asc())


def impact_of_cells(dominant_cells: DataFrame, alpha: float = SIGNIFICANCE_LEVEL, by: Sequence[str] = ()) -> DataFrame:
    """Impact columns for rows of (route, origin, n, k, baseline_rate)."""
    expected = F.col("n").cast("double") * F.col("baseline_rate")
    lost = expected - F.col("k").cast("double")
    tested = spread(dominant_cells).withColumn("_p", binomial_two_sided_p("k", "n", "baseline_rate"))
    return tested.select(
        *by,
        "route",
        "origin",
        F.col("n").alias("total_bookings"),
        F.col("k").alias("actual_completions"),
        round_tenth(expected).alias("expected_completions"),
        round_tenth(lost).alias("estimated_lost_bookings"),
        ratio("k", "n").alias("observed_rate"),
        "baseline_rate",
        significant(F.col("_p"), alpha).alias("is_significant"),
        F.col("_p").alias("p_value"),
        impact_severity(lost, F.col("n")).alias("severity"),
    )


def dominant_cells(cells: DataFrame, routes: DataFrame | None = None,
                   min_bookings: int | None = MIN_BOOKINGS, by: Sequence[str] = ()) -> DataFrame:
    """(route, origin, n, k, baseline_rate) of each route's dominant-origin cell.

    Routes are those with at least ``min_bookings`` rows, or exactly the
    ``routes`` given (a one-column DataFrame) when ``min_bookings`` is None.
    A route whose origins are all NULL has a NULL origin and baseline and no rows in its cell.
    """
    pairs = origin_pairs(cells, by)
    summary = route_summary(pairs, by)
    if routes is not None:
        summary = summary.join(routes.select("route").distinct(), "route", "left_semi")
    if min_bookings is not None:
        summary = summary.filter(F.col("route_bookings") >= F.lit(min_bookings))
    return summary.join(_baselines(pairs, by).withColumnRenamed("booking_origin", "origin"), [*by, "origin"], "left").select(
        *by, "route", "origin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("k", F.lit(0)).cast("bigint").alias("k"), "baseline_rate")


def route_impact(cells: DataFrame, min_bookings: int = MIN_BOOKINGS, alpha: float = SIGNIFICANCE_LEVEL,
                 by: Sequence[str] = ()) -> DataFrame:
    """Per monitored route: expected and actual completions of the dominant-origin cell,
    the lost bookings, the exact p-value and a severity."""
    return impact_of_cells(dominant_cells(cells, min_bookings=min_bookings, by=by), alpha, by)


def significant_drops(impact: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Impacts that are significant with a positive rounded loss, largest loss first."""
    return impact.filter(
        (F.col("p_value") < F.lit(alpha)) & (F.col("estimated_lost_bookings") > 0)
    ).orderBy(F.col("estimated_lost_bookings").desc(), F.col("route").asc())


def top_incidents(impact: DataFrame, k: int = 5, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """The k largest significant drops."""
    return significant_drops(impact, alpha).limit(k)


def impact_summary(cells: DataFrame, routes: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Route impact of the chosen routes (no minimum), largest loss first, with the
    signed total of rounded losses on every row, summed as exact tenths."""
    impact = impact_of_cells(dominant_cells(cells, routes=routes, min_bookings=None), alpha)
    total = impact.agg(F.coalesce(F.sum(tenths("estimated_lost_bookings")), F.lit(0)) / F.lit(10.0)).scalar()
    return impact.withColumn("total_lost_bookings", total).orderBy(
        F.col("estimated_lost_bookings").desc(), F.col("route").asc())


def adjust_bonferroni(impact: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Bonferroni-corrected p-values over the routes with a p-value."""
    m = impact.agg(F.count("p_value")).scalar()
    adjusted = F.least(F.lit(1.0), m.cast("double") * F.col("p_value"))
    return impact.select(
        "route",
        "origin",
        "p_value",
        adjusted.alias("adjusted_p_value"),
        significant(F.col("p_value"), alpha).alias("is_significant"),
        significant(adjusted, alpha).alias("is_significant_adjusted"),
    )


def route_root_cause(cells: DataFrame, min_bookings: int = MIN_BOOKINGS,
                     alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Per monitored route: cell rate against the platform rate and origin baseline,
    with a verdict and a sentence explaining it."""
    return root_cause_from_impact(route_impact(cells, min_bookings, alpha), overall_from_cells(cells), alpha)


def root_cause_from_impact(impact: DataFrame, overall: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Root-cause verdicts for rows of route impact, given the one-row overall conversion."""
    platform = overall.select("conversion_rate").scalar()
    verdict = (
        F.when((F.col("p_value") < F.lit(alpha)) & (F.col("observed_rate") < F.col("baseline_rate")),
               F.lit("route_specific_below"))
        .when(F.col("p_value") < F.lit(alpha), F.lit("route_specific_above"))
        .otherwise(F.lit("regional"))
    )
    explanation = F.concat_ws(
        "",
        F.lit("Route "), F.col("route"),
        F.lit(": its main origin "), F.coalesce(F.col("origin"), F.lit("(unknown)")),
        F.lit(" converts at "), F.coalesce(percent_text(F.col("observed_rate")), F.lit("n/a")),
        F.lit(" against an origin baseline of "), F.coalesce(percent_text(F.col("baseline_rate")), F.lit("n/a")),
        F.lit(" and a platform rate of "), F.coalesce(percent_text(F.col("platform_rate")), F.lit("n/a")),
        F.lit(". "),
        F.when(F.col("verdict") == "route_specific_below",
               F.lit("The shortfall is significant and specific to this route."))
        .when(F.col("verdict") == "route_specific_above",
              F.lit("The route converts significantly better than its origin."))
        .otherwise(F.lit("The difference is not significant; the rate reflects its origin market.")),
    )
    return (
        impact.withColumn("platform_rate", platform)
        .withColumn("verdict", verdict)
        .select("route", "origin", "observed_rate", "platform_rate", "baseline_rate", "p_value", "verdict",
                explanation.alias("explanation"))
    )


def channel_rate(channel: str) -> Column:
    """Aggregate over conversion cells: mean non-null outcome of one sales channel."""
    here = F.col("sales_channel") == F.lit(channel)
    return F.try_divide(F.sum(F.when(here, F.col("completions"))).cast("double"), F.sum(F.when(here, F.col("outcomes"))))


def channel_gap(cells: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Internet rate minus Mobile rate, and an exact test of Mobile's completions
    against the Internet rate. Channels match exactly; other spellings are neither."""
    mobile = F.col("sales_channel") == F.lit("Mobile")
    one = cells.agg(
        channel_rate("Internet").alias("internet_rate"),
        channel_rate("Mobile").alias("mobile_rate"),
        F.coalesce(F.sum(F.when(mobile, F.col("bookings"))), F.lit(0)).cast("bigint").alias("mobile_bookings"),
        F.coalesce(F.sum(F.when(mobile, F.col("completions"))), F.lit(0)).cast("bigint").alias("mobile_completions"),
    )
    p = binomial_two_sided_p("mobile_completions", "mobile_bookings", "internet_rate")
    return one.select(
        "internet_rate",
        "mobile_rate",
        "mobile_bookings",
        "mobile_completions",
        (F.col("internet_rate") - F.col("mobile_rate")).alias("gap"),
        p.alias("p_value"),
        (p < F.lit(alpha)).alias("is_significant"),
    )


def origin_significance(cells: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Each origin's conversion against the platform rate, with an exact two-sided test.

    The regional counterpart of the route tests: an origin whose market converts
    differently from the platform explains the routes where it dominates.
    n counts the origin's rows with a non-null outcome and k their completions;
    the platform rate is the mean non-null outcome over all rows. Most
    significant first.
    """
    platform = overall_from_cells(cells).select("conversion_rate").scalar()
    per_origin = roll_up(cells.filter(F.col("booking_origin").isNotNull()), ["booking_origin"]).withColumn(
        "platform_rate", platform)
    tested = per_origin.withColumn("p_value", binomial_two_sided_p("completions", "outcomes", "platform_rate"))
    return tested.select(
        "booking_origin",
        F.col("bookings").alias("total_bookings"),
        F.col("outcomes").alias("outcome_bookings"),
        "completions",
        ratio("completions", "outcomes").alias("conversion_rate"),
        "platform_rate",
        "p_value",
        significant(F.col("p_value"), alpha).alias("is_significant"),
    ).orderBy(F.col("p_value").asc_nulls_last(), F.col("booking_origin").asc())
