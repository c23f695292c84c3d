"""Weekly health and change drivers, fares, and the backtest, on hand-worked rows and against single weeks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookingpulse import jobs
from bookingpulse.functions.numeric import utc_week
from bookingpulse.operators import fares, weekly
from bookingpulse.schema import ATTEMPT_SCHEMA, BUSINESS_COLUMNS
from bookingpulse.sources.tables import read_attempts

MONDAY = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
DEFAULTS = dict.fromkeys(BUSINESS_COLUMNS) | {"num_passengers": 1, "sales_channel": "Internet", "route": "AAABBB", "booking_origin": "Here",
                                              "flight_duration": 5.0, "booking_complete": 0}


def attempts_of(spark, *groups):
    """Made-up attempts: each group is (days after the first Monday, rows, completed, changed columns)."""
    rows = []
    for day, n, completed, changed in groups:
        for i in range(n):
            values = DEFAULTS | {"purchase_lead": len(rows), "booking_complete": int(i < completed)} | changed
            at = None if day is None else MONDAY + dt.timedelta(days=day)
            rows.append((len(rows), at, MONDAY, *[values[c] for c in BUSINESS_COLUMNS]))
    return spark.createDataFrame(rows, ATTEMPT_SCHEMA)


def test_weeks_start_on_monday_in_utc(spark):
    times = ["2026-03-01 23:59:59", "2026-03-02 00:00:00", "2026-03-08 23:59:59", "2025-12-31 12:00:00", "1969-12-31 12:00:00"]
    rows = spark.createDataFrame([(t + "+00:00",) for t in times], "t string").select(utc_week(F.col("t").cast("timestamp")).cast("string"))
    assert [r[0] for r in rows.collect()] == ["2026-02-23", "2026-03-02", "2026-03-02", "2025-12-29", "1969-12-29"]


def test_each_week_is_judged_alone(spark, odd_dir, tmp_path):
    attempts = read_attempts(spark, odd_dir)
    trend = {r.week_start: r for r in jobs.route_health_trend(spark, odd_dir, min_bookings=20).collect()}
    weeks = [r[0] for r in attempts.where("captured_at is not null").select(utc_week("captured_at")).distinct().collect()]
    assert sorted(trend) == sorted(weeks)
    before = set()
    for i, week in enumerate(sorted(weeks)[3:6]):
        folder = str(tmp_path / str(week))
        attempts.where(utc_week("captured_at") == F.lit(week)).write.parquet(f"{folder}/booking_attempts.parquet")
        alone = jobs.health_score(spark, folder, min_bookings=20).first().asDict()
        for name, value in alone.items():
            assert trend[week][name] == (pytest.approx(value) if isinstance(value, float) else value), (week, name)
        drops = {r.route for r in jobs.significant_drops(spark, folder, min_bookings=20).collect()}
        if i:
            assert trend[week].new_drops == sorted(drops - before) and trend[week].lasting_drops == sorted(drops & before)
        before = drops


def test_new_and_lasting_drops(spark):
    slow = {"route": "SLOWWW"}
    # the route drops in weeks 0, 1 and 3; the empty week between makes it new again
    groups = [(d, n, k, c) for d in (0, 7, 21) for n, k, c in ((60, 0, slow), (200, 100, {}))]
    rows = weekly.health_trend(attempts_of(spark, *groups, (None, 80, 0, slow))).collect()
    assert [(r.new_drops, r.lasting_drops) for r in rows] == [(["SLOWWW"], []), ([], ["SLOWWW"]), (["SLOWWW"], [])]
    assert [(r.monitored_routes, r.flagged_routes, r.overall_rate) for r in rows] == [(2, 2, 100 / 260)] * 3
    assert weekly.health_trend(attempts_of(spark)).count() == 0


def test_change_splits_into_mix_and_rate(spark):
    there = {"booking_origin": "There"}
    rows = weekly.change_drivers(attempts_of(
        spark, (0, 10, 5, {}), (0, 10, 1, there), (14, 30, 15, {}), (14, 10, 2, there), (14, 10, 0, {"booking_origin": None}))).collect()
    found = {r.booking_origin: r for r in rows}
    assert {(r.week_start.isoformat(), r.booking_origin, r.previous_bookings, r.bookings) for r in rows} == {
        ("2026-03-16", "Here", 10, 30), ("2026-03-16", "There", 10, 10), ("2026-03-16", None, 0, 10)}
    # overall 0.3 and 0.34; Here goes from 1/2 to 3/5 of the bookings, There from 1/2 to 1/5 and from 10% to 20%
    assert found["Here"].mix_effect == pytest.approx(0.1 * (0.5 - 0.32)) and found["Here"].rate_effect == 0
    assert found["There"].mix_effect == pytest.approx(-0.3 * (0.15 - 0.32))
    assert found["There"].rate_effect == pytest.approx(0.1 * 0.35)
    assert sum(r.mix_effect + r.rate_effect for r in rows) == pytest.approx(0.04)


def quotes_of(spark, rows):
    return spark.createDataFrame(rows, "attempt_id long, passenger_fare_cents long, total_price_cents long")


def test_fare_bands_are_exact(spark):
    attempts = attempts_of(spark, (0, 4, 1, {}), (0, 2, 2, {"route": "OTHERR"}), (0, 1, 1, {"route": None}), (0, 1, 0, {"booking_complete": None}))
    # mean fares 100 and 30; ids 4 and 5 have the same fare, 7 has no outcome, 99 no attempt
    quotes = [(0, 90, 1), (1, 89, 1), (2, 110, 1), (3, 111, 1), (4, 30, 1), (5, 30, 1), (6, 5, 1), (7, 500, 1), (99, 7, 1), (0, 90, 1)]
    expected = [(80, 1, 0, 0.0, 0.25), (90, 1, 1, 1.0, 0.25), (100, 2, 2, 1.0, 1.0), (110, 2, 0, 0.0, 0.25)]
    for times in (1, 7):
        scaled = quotes_of(spark, [(i, fare * times, None) for i, fare, _ in quotes] + [(3, None, None)])
        assert [tuple(r) for r in fares.price_curve(attempts.union(attempts.where("attempt_id < 3")), scaled).collect()] == expected


def test_lost_revenue_counts_copies_once(spark):
    attempts = attempts_of(spark, (0, 3, 1, {}), (0, 1, 1, {"booking_origin": "Other"}), (0, 1, 1, {"route": "FREEEE"}))
    quotes = quotes_of(spark, [(0, 1, 1000), (1, 1, 2000), (2, 1, 0), (3, 1, 90000), (4, 1, None), (9, 1, 700), (1, 1, 2000)])
    impact = spark.createDataFrame([("AAABBB", "Here", 2.5, True), ("FREEEE", "Here", 9.0, False), ("NOWHER", None, -1.0, False)],
                                   "route string, origin string, estimated_lost_bookings double, is_significant boolean")
    rows = fares.lost_revenue(impact, attempts.union(attempts), quotes).collect()
    assert [tuple(r) for r in rows] == [("AAABBB", "Here", 2.5, True, 15.0, 37.5, 10.0), ("FREEEE", "Here", 9.0, False, None, None, 0.0),
                                        ("NOWHER", None, -1.0, False, None, None, 0.0)]
