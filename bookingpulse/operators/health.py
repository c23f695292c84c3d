"""Composite booking health score and the recommended actions.

Four parts, each clamped to [0, 100]:

* conversion: overall rate against a target rate (0.15);
* anomaly: share of monitored routes *not* significant, either direction;
* impact: the signed net of rounded lost bookings over all monitored routes
  against a tolerable loss (200, an absolute count, so keep it a parameter);
* channel: the Internet-Mobile gap against a tolerable gap (0.10).

The score weights them 0.40 / 0.25 / 0.20 / 0.15, unrounded; status uses the
unrounded score. An undefined part makes the score and status NULL. All parts
are one-row aggregates over the shared route impact, attached as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingpulse.functions.numeric import clamp_percent, fixed_text, tenths
from bookingpulse.schema import SIGNIFICANCE_LEVEL

WEIGHTS = {"conversion": 0.40, "anomaly": 0.25, "impact": 0.20, "channel": 0.15}
TARGET_RATE = 0.15
MAX_TOLERABLE_LOSS = 200.0
MAX_TOLERABLE_GAP = 0.10
HEALTH_COLUMNS = ["overall_rate", "conversion_score", "monitored_routes", "flagged_routes", "anomaly_score",
                  "net_lost_bookings", "impact_score", "channel_gap", "channel_score", "health_score", "status"]


def health_status(score) -> F.Column:
    """HEALTHY >= 85, MONITOR >= 70, WARNING >= 50, else CRITICAL; NULL stays NULL."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= 85, F.lit("HEALTHY"))
        .when(score >= 70, F.lit("MONITOR"))
        .when(score >= 50, F.lit("WARNING"))
        .otherwise(F.lit("CRITICAL"))
    )


def health_score(overall: DataFrame, impact: DataFrame, gap: DataFrame,
                 alpha: float = SIGNIFICANCE_LEVEL, target_rate: float = TARGET_RATE,
                 max_tolerable_loss: float = MAX_TOLERABLE_LOSS,
                 max_tolerable_gap: float = MAX_TOLERABLE_GAP) -> DataFrame:
    """One row of parts, score and status.

    ``overall`` has ``conversion_rate``; ``impact`` is route impact over the
    monitored routes; ``gap`` has ``gap`` (Internet minus Mobile).
    """
    parts = overall.select(F.col("conversion_rate").alias("overall_rate")).withColumns({
        **{name: impact.agg(figure).scalar() for name, figure in impact_figures(alpha).items()},
        "channel_gap": gap.select("gap").scalar(),
    })
    return score_parts(parts, target_rate, max_tolerable_loss, max_tolerable_gap).select(*HEALTH_COLUMNS)


def impact_figures(alpha: float = SIGNIFICANCE_LEVEL) -> dict[str, Column]:
    """Aggregates over route impact that the score is made of."""
    return {
        "monitored_routes": F.count(F.lit(1)),
        "flagged_routes": F.count_if(F.col("p_value") < F.lit(alpha)),
        "_net": F.sum(tenths("estimated_lost_bookings")) / F.lit(10.0),
    }


def score_parts(parts: DataFrame, target_rate: float = TARGET_RATE, max_tolerable_loss: float = MAX_TOLERABLE_LOSS,
                max_tolerable_gap: float = MAX_TOLERABLE_GAP) -> DataFrame:
    """Add the part scores, the score and its status to rows of
    ``overall_rate``, ``channel_gap`` and the impact figures."""
    net = F.when(F.col("monitored_routes") > 0, F.coalesce(F.col("_net"), F.lit(0.0)))
    scored = parts.withColumns({
        "conversion_score": clamp_percent(F.col("overall_rate") / F.lit(target_rate) * F.lit(100.0)),
        "anomaly_score": F.when(
            F.col("monitored_routes") > 0,
            (F.lit(1.0) - F.col("flagged_routes") / F.col("monitored_routes")) * F.lit(100.0)),
        "net_lost_bookings": net,
    }).withColumns({
        "impact_score": clamp_percent((F.lit(1.0) - F.col("net_lost_bookings") / F.lit(max_tolerable_loss)) * 100.0),
        "channel_score": clamp_percent((F.lit(1.0) - F.col("channel_gap") / F.lit(max_tolerable_gap)) * 100.0),
    })
    score = (
        F.lit(WEIGHTS["conversion"]) * F.col("conversion_score")
        + F.lit(WEIGHTS["anomaly"]) * F.col("anomaly_score")
        + F.lit(WEIGHTS["impact"]) * F.col("impact_score")
        + F.lit(WEIGHTS["channel"]) * F.col("channel_score")
    )
    return scored.withColumn("health_score", score).withColumn("status", health_status(F.col("health_score")))


MOBILE_GAP_TRIGGER = 0.03


def recommendations(health: DataFrame, drops: DataFrame, gap_trigger: float = MOBILE_GAP_TRIGGER) -> DataFrame:
    """Ordered actions: escalate, review mobile, investigate the worst route, count drops.

    ``health`` is the one-row health score; ``drops`` the significant drops.
    Each action appears only when its condition holds; the drop count always.
    """
    worst = drops.orderBy(F.col("estimated_lost_bookings").desc(), F.col("route").asc()).limit(1)
    one = health.select("status", "channel_gap").withColumns({
        "_drops": drops.agg(F.count(F.lit(1))).scalar(),
        "_worst_route": worst.select("route").scalar(),
        "_worst_loss": worst.select("estimated_lost_bookings").scalar(),
    })
    escalate = F.struct(
        F.lit("escalate").alias("kind"), F.lit(None).cast("string").alias("route"),
        F.lit(None).cast("double").alias("figure"),
        F.concat(F.lit("Escalate: booking health is "), F.col("status"),
                 F.lit("; review conversion with the commercial team.")).alias("text"))
    mobile = F.struct(
        F.lit("mobile_review").alias("kind"), F.lit(None).cast("string").alias("route"),
        F.col("channel_gap").alias("figure"),
        F.concat(F.lit("Review the mobile booking flow: Mobile converts "),
                 fixed_text(F.col("channel_gap") * F.lit(100.0), 1),
                 F.lit(" points below Internet.")).alias("text"))
    worst_route = F.struct(
        F.lit("worst_route").alias("kind"), F.col("_worst_route").alias("route"),
        F.col("_worst_loss").alias("figure"),
        F.concat(F.lit("Investigate route "), F.col("_worst_route"), F.lit(", which lost an estimated "),
                 fixed_text(F.col("_worst_loss"), 1), F.lit(" bookings against its origin baseline.")).alias("text"))
    drop_count = F.struct(
        F.lit("drop_count").alias("kind"), F.lit(None).cast("string").alias("route"),
        F.col("_drops").cast("double").alias("figure"),
        F.concat(F.col("_drops").cast("string"),
                 F.lit(" monitored routes convert significantly below their origin baseline.")).alias("text"))
    actions = F.array_compact(F.array(
        F.when(F.col("status").isin("WARNING", "CRITICAL"), escalate),
        F.when(F.col("channel_gap") > F.lit(gap_trigger), mobile),
        F.when(F.col("_worst_route").isNotNull(), worst_route),
        drop_count,
    ))
    return one.select(F.posexplode(actions).alias("pos", "action")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        "action.kind", "action.route", "action.figure", "action.text")
