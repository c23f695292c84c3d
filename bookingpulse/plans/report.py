"""The executive report: eight sections of text built from shared aggregates.

Sections, in order: health, overall rate, channel gap, top routes, worst
routes, top drops, root cause of the worst drop, actions. The report is a
DataFrame of ``(section_no, section, line_no, text)``; only these few lines
reach the driver, when the report is saved as one timestamped text file.
Every section is computed from the conversion cells, the small per (route,
origin, channel) aggregate, which the caller computes once and shares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingpulse.functions.numeric import fixed_text, percent_text
from bookingpulse.operators.conversion import best_k, overall_from_cells, route_rates_from_cells, worst_k
from bookingpulse.operators.health import health_score, recommendations
from bookingpulse.operators.significance import channel_gap, root_cause_from_impact, route_impact, significant_drops
from bookingpulse.schema import MIN_BOOKINGS
from bookingpulse.session import checkpointed

SECTIONS = ["health", "overall", "channel_gap", "top_routes", "worst_routes", "top_drops", "root_cause", "actions"]


def _lines(section: str, df: DataFrame, text: Column, order: list[Column] | None = None,
           header: str | None = None) -> DataFrame:
    """Number the lines of one section; the rows are few (at most k per section)."""
    w = Window.orderBy(*(order or [F.lit(1)]))
    body = df.select(text.alias("text"), F.row_number().over(w).alias("line_no"))
    if header:
        title = df.sparkSession.createDataFrame([(0, header)], "line_no int, text string")
        body = title.unionByName(body.select(F.col("line_no").cast("int"), "text"))
    return body.select(F.lit(SECTIONS.index(section) + 1).alias("section_no"), F.lit(section).alias("section"),
                       F.col("line_no").cast("int").alias("line_no"), "text")


def _route_line(rank_col: str = "conversion_rate") -> Column:
    return F.concat(F.col("route"), F.lit(": "), F.coalesce(percent_text(F.col(rank_col)), F.lit("n/a")),
                    F.lit(" ("), F.col("total_bookings").cast("string"), F.lit(" bookings)"))


def executive_report(cells: DataFrame, k: int = 5, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """The eight report sections as numbered lines, from the conversion cells.

    The lines are materialised once (a few dozen rows), so saving and returning
    them do not compute the sections twice.
    """
    # The few small tables every section draws on, each computed once.
    impact = checkpointed(route_impact(cells, min_bookings))
    overall = checkpointed(overall_from_cells(cells))
    gap = checkpointed(channel_gap(cells))
    rates = route_rates_from_cells(cells, min_bookings)
    health = checkpointed(health_score(overall, impact, gap))
    drops = significant_drops(impact)

    health_text = F.concat(
        F.lit("Health score "), F.coalesce(fixed_text(F.col("health_score"), 1), F.lit("n/a")),
        F.lit(" ("), F.coalesce(F.col("status"), F.lit("undefined")), F.lit("); conversion "),
        F.coalesce(fixed_text(F.col("conversion_score"), 1), F.lit("n/a")), F.lit(", anomaly "),
        F.coalesce(fixed_text(F.col("anomaly_score"), 1), F.lit("n/a")), F.lit(", impact "),
        F.coalesce(fixed_text(F.col("impact_score"), 1), F.lit("n/a")), F.lit(", channel "),
        F.coalesce(fixed_text(F.col("channel_score"), 1), F.lit("n/a")), F.lit("; "),
        F.col("flagged_routes").cast("string"), F.lit("/"), F.col("monitored_routes").cast("string"),
        F.lit(" monitored routes flagged.")
    )
    overall_text = F.concat(F.lit("Overall conversion "), F.coalesce(percent_text(F.col("conversion_rate")),
                                                                     F.lit("n/a")),
                            F.lit(" over "), F.col("total_bookings").cast("string"), F.lit(" bookings."))
    gap_text = F.concat(
        F.lit("Internet "), F.coalesce(percent_text(F.col("internet_rate")), F.lit("n/a")),
        F.lit(" against Mobile "), F.coalesce(percent_text(F.col("mobile_rate")), F.lit("n/a")),
        F.lit(" ("), F.col("mobile_bookings").cast("string"), F.lit(" Mobile bookings); gap "),
        F.coalesce(fixed_text(F.col("gap") * F.lit(100.0), 1), F.lit("n/a")), F.lit(" points, p = "),
        F.coalesce(F.format_string("%.2e", F.col("p_value")), F.lit("n/a")), F.lit("."))
    drop_text = F.concat(
        F.col("route"), F.lit(" ("), F.col("origin"), F.lit("): "),
        fixed_text(F.col("estimated_lost_bookings"), 1), F.lit(" bookings lost, "),
        F.col("severity"), F.lit(", p = "), F.format_string("%.2e", F.col("p_value")))
    worst_route = drops.limit(1).select("route")
    cause = root_cause_from_impact(impact.join(worst_route, "route", "left_semi"), overall)
    actions = recommendations(health, drops)

    rate_desc = [F.col("conversion_rate").desc_nulls_last(), F.col("route").asc()]
    parts = [
        _lines("health", health, health_text),
        _lines("overall", overall, overall_text),
        _lines("channel_gap", gap, gap_text),
        _lines("top_routes", best_k(rates, k), _route_line(), rate_desc),
        _lines("worst_routes", worst_k(rates, k), _route_line(), rate_desc),
        _lines("top_drops", drops.limit(k), drop_text,
               [F.col("estimated_lost_bookings").desc(), F.col("route").asc()]),
        _lines("root_cause", cause, F.col("explanation")),
        _lines("actions", actions, F.concat(F.col("position").cast("string"), F.lit(". "), F.col("text")),
               [F.col("position")]),
    ]
    return checkpointed(reduce(DataFrame.unionByName, parts))


def report_text(report: DataFrame) -> str:
    """The report as one text, sections titled. Collects only the report's lines."""
    lines = report.orderBy("section_no", "line_no").collect()
    out, current = [], None
    for row in lines:
        if row.section != current:
            if current is not None:
                out.append("")
            out.append(row.section.replace("_", " ").upper())
            current = row.section
        out.append(row.text)
    return "\n".join(out) + "\n"


def save_report(report: DataFrame, folder: str, stamp: str) -> str:
    """Write the report as ``executive_report_<stamp>.txt`` under ``folder``; return its path."""
    path = f"{folder.rstrip('/')}/executive_report_{stamp}.txt"
    text = report_text(report)
    spark = report.sparkSession
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path
