"""Route impact, significance, health and incidents on a hand-sized bookings table.

Each line below expands into ``rows`` bookings of which ``completed`` have
outcome 1. The expected figures were worked out by hand from the definitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bookingpulse.operators import conversion, health, incidents, significance
from bookingpulse.schema import BUSINESS_SCHEMA, INCIDENT_SCHEMA

# route, origin, channel, rows, completed (made-up codes)
LINES = [
    ("AAABBB", "X", "Internet", 100, 0),
    ("AAABBB", "Y", "Internet", 20, 10),
    ("CCCDDD", "X", "Internet", 100, 30),
    ("EEEFFF", "Y", "Mobile", 30, 3),
    ("EEEFFF", "Z'land", "Mobile", 30, 0),
    ("GGGHHH", "Y", "Internet", 49, 7),
    ("IIIJJJ", "Z'land", "Mobile", 50, 0),
]


@pytest.fixture(scope="module")
def hand_bookings(spark):
    rows = []
    for route, origin, channel, n, done in LINES:
        for i in range(n):
            rows.append((1, channel, "RoundTrip", 10 + i, 5, 12, "Mon", route, origin, 0, 0, 0, 5.0,
                         1 if i < done else 0))
    return spark.createDataFrame(rows, BUSINESS_SCHEMA).cache()


@pytest.fixture(scope="module")
def hand_cells(hand_bookings):
    return conversion.conversion_cells(hand_bookings).cache()


def _by_route(df):
    return {r.route: r for r in df.collect()}


def test_route_impact(hand_cells):
    impact = _by_route(significance.route_impact(hand_cells))
    assert sorted(impact) == ["AAABBB", "CCCDDD", "EEEFFF", "IIIJJJ"]
    a, c, e, i = impact["AAABBB"], impact["CCCDDD"], impact["EEEFFF"], impact["IIIJJJ"]
    assert (a.origin, a.total_bookings, a.actual_completions) == ("X", 100, 0)
    assert (a.expected_completions, a.estimated_lost_bookings, a.severity) == (15.0, 15.0, "HIGH")
    assert a.p_value == pytest.approx(1.437439784e-07, rel=1e-9)
    assert (c.estimated_lost_bookings, c.severity, c.is_significant) == (-15.0, "NONE", True)
    assert c.p_value == pytest.approx(0.0001205971773, rel=1e-9)
    # An origin tie on EEEFFF goes to the smaller code point, Y.
    assert (e.origin, e.expected_completions, e.estimated_lost_bookings, e.severity) == ("Y", 6.1, 3.1, "HIGH")
    assert e.p_value == pytest.approx(0.2523283306, rel=1e-9)
    # A zero baseline puts all probability on zero completions.
    assert (i.origin, i.expected_completions, i.estimated_lost_bookings, i.p_value, i.severity) == (
        "Z'land", 0.0, 0.0, 1.0, "NONE")


def test_whole_route_significance(hand_cells):
    rows = _by_route(significance.route_significance(hand_cells))
    assert (rows["AAABBB"].total, rows["AAABBB"].completed) == (120, 10)
    assert rows["AAABBB"].p_value == pytest.approx(0.04030057167, rel=1e-9)
    assert rows["EEEFFF"].p_value == pytest.approx(0.001838591717, rel=1e-9)
    assert rows["EEEFFF"].is_significant_anomaly and not significance.route_impact(
        hand_cells).filter(F.col("route") == "EEEFFF").first().is_significant


def test_channel_gap(hand_cells):
    gap = significance.channel_gap(hand_cells).first()
    assert gap.internet_rate == pytest.approx(47 / 269)
    assert gap.mobile_rate == pytest.approx(3 / 110)
    assert gap.gap == pytest.approx(0.147448, abs=1e-6)
    assert gap.p_value == pytest.approx(3.374547157e-06, rel=1e-9)


def test_health_and_recommendations(hand_cells):
    impact = significance.route_impact(hand_cells)
    score = health.health_score(conversion.overall_from_cells(hand_cells), impact,
                                significance.channel_gap(hand_cells))
    h = score.first()
    assert round(h.conversion_score, 1) == 88.0
    assert h.anomaly_score == 50.0
    assert h.net_lost_bookings == pytest.approx(3.1)
    assert h.impact_score == pytest.approx(98.45)
    assert h.channel_score == 0.0
    assert round(h.health_score, 1) == 67.4 and h.status == "WARNING"
    recs = health.recommendations(score, significance.significant_drops(impact)).collect()
    assert [r.kind for r in recs] == ["escalate", "mobile_review", "worst_route", "drop_count"]
    assert (recs[2].route, recs[2].figure, recs[3].figure) == ("AAABBB", 15.0, 1.0)


def test_health_status_bounds(spark):
    df = spark.createDataFrame([(85.0,), (84.96,), (70.0,), (50.0,), (49.9,), (None,)], "s double")
    got = [r.status for r in df.select(health.health_status(F.col("s")).alias("status")).collect()]
    assert got == ["HEALTHY", "MONITOR", "MONITOR", "WARNING", "CRITICAL", None]


def test_severity_bounds(spark):
    df = spark.createDataFrame([(0.0, 100), (4.9, 100), (5.0, 100), (10.0, 100), (1.0, 0)], "lost double, n long")
    got = [r.s for r in df.select(significance.impact_severity(F.col("lost"), F.col("n")).alias("s")).collect()]
    assert got == ["NONE", "LOW", "MEDIUM", "HIGH", "LOW"]


def test_empty_inputs(spark):
    empty = conversion.conversion_cells(spark.createDataFrame([], BUSINESS_SCHEMA))
    impact = significance.route_impact(empty)
    h = health.health_score(conversion.overall_from_cells(empty), impact, significance.channel_gap(empty)).first()
    assert h.health_score is None and h.status is None
    assert h.monitored_routes == 0


def test_incident_log_is_insert_only(spark, hand_cells, tmp_path):
    log_path = str(tmp_path / "incidents")
    seed = spark.createDataFrame(
        [(7, "2026-01-01 10:00", "CCCDDD", "X", "old", 0.3, 0.15, 0.01, -15.0, "NONE", "Resolved", None)],
        INCIDENT_SCHEMA)
    incidents.ensure_log(spark, log_path, seed)
    impact = significance.route_impact(hand_cells)
    added, rows = incidents.log_incidents(spark, impact, log_path)
    assert added == 1
    row = rows.first()
    assert (row.id, row.route, row.status, row.notes, row.severity) == (8, "AAABBB", "New", "", "HIGH")
    again, _ = incidents.log_incidents(spark, impact, log_path)
    assert again == 0
    assert spark.read.parquet(log_path).count() == 2


def test_root_cause_verdicts(hand_cells):
    verdicts = {r.route: r for r in significance.route_root_cause(hand_cells).collect()}
    assert verdicts["AAABBB"].verdict == "route_specific_below"
    assert verdicts["CCCDDD"].verdict == "route_specific_above"
    assert verdicts["EEEFFF"].verdict == "regional"
    assert verdicts["IIIJJJ"].verdict == "regional"
    assert verdicts["AAABBB"].platform_rate == pytest.approx(50 / 379)
    assert all(r.route in r.explanation for r in verdicts.values())


def test_executive_report_sections(hand_cells):
    from bookingpulse.plans.report import SECTIONS, executive_report, report_text

    lines = executive_report(hand_cells)
    sections = [r.section for r in lines.select("section", "section_no").distinct().orderBy("section_no").collect()]
    assert sections == SECTIONS
    text = report_text(lines)
    assert "67.4 (WARNING)" in text and "AAABBB" in text


def test_report_shows_a_route_without_outcomes(spark):
    """A monitored route none of whose 60 made-up bookings has an outcome is listed without a rate."""
    from bookingpulse.plans.report import executive_report, report_text

    cells = spark.createDataFrame(
        [("AAABBB", "Here", "Internet", 100, 100, 20), ("NONEEE", "Here", "Mobile", 60, 0, 0)],
        "route string, booking_origin string, sales_channel string, bookings long, outcomes long, completions long")
    text = report_text(executive_report(cells))
    assert "NONEEE: n/a (60 bookings)" in text and "AAABBB: 20.00% (100 bookings)" in text


def test_exact_tests_run_on_all_cores(spark):
    cells = spark.range(800).selectExpr("concat('R', id) AS route", "'A' AS origin", "100L AS n", "10L AS k", "0.2D AS baseline_rate")
    impact = significance.impact_of_cells(cells.coalesce(1))
    held = impact.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == spark.sparkContext.defaultParallelism and sum(r["count"] for r in held) == 800
