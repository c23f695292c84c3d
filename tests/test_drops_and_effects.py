"""Abandonment segments, joint conversion effects, the daily incident monitor and stored models, on made-up bookings."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from bookingpulse.operators import segments
from bookingpulse.operators.conversion import conversion_cells
from bookingpulse.operators.significance import route_impact, significant_drops
from bookingpulse.schema import ATTEMPT_SCHEMA, BUSINESS_COLUMNS
from bookingpulse.streaming import incident_monitor


@pytest.fixture(scope="module")
def attempts(spark):
    """Three routes over 12 days; route BBB stops converting from the fifth day. Some values are missing, some deliveries repeat."""
    random.seed(4)
    rows = []
    for i in range(2400):
        day, route = i * 12 // 2400, random.choice(["AAA", "AAA", "BBB", "CCC", None])
        rate = 0.05 if route == "BBB" and day >= 4 else 0.4
        at = datetime.datetime(2026, 3, 1 + day, 12, tzinfo=datetime.timezone.utc)
        rows.append((i, at, at, 1, random.choice(["Internet", "Mobile"]), "OneWay", i, 3, 7, random.choice(["Mon", "Sat"]), route,
                     random.choice(["X", "Y", None]), random.choice([0, 1, None]), 0, 0, 5.0, int(random.random() < rate)))
    return spark.createDataFrame(rows + rows[:300], ATTEMPT_SCHEMA).cache()


def _p_value(k, n, q):
    pmf = [math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(q) + (n - i) * math.log(1 - q)) for i in range(n + 1)]
    return min(1.0, sum(p for p in pmf if p <= pmf[k] * (1 + 1e-7)))


def test_segments_equal_a_search_of_all_combinations(attempts):
    bookings = attempts.select(*BUSINESS_COLUMNS).distinct()
    counts = defaultdict(lambda: [0, 0])
    for b in bookings.collect():
        extras = None if b.wants_extra_baggage is None else b.wants_extra_baggage
        values = [b.route, b.booking_origin, b.sales_channel, b.trip_type, b.flight_day, int(b.purchase_lead <= 7), extras]
        given = [(i, v) for i, v in enumerate(values) if v is not None]
        for size in range(4):
            for segment in combinations(given, size):
                counts[segment][0] += 1
                counts[segment][1] += b.booking_complete
    large = {s: c for s, c in counts.items() if c[0] >= 50}
    expected = {}
    for s, (n, k) in large.items():
        base = min((large[p][1] / large[p][0] for p in combinations(s, len(s) - 1)), default=0) if s else 0
        if k / n < base and _p_value(k, n, base) * (len(large) - 1) < 0.05:
            expected[s] = (n, k, pytest.approx(base), pytest.approx(n * base - k))
    found = {tuple((i, r[a]) for i, a in enumerate(segments.ATTRIBUTES) if r[a] is not None):
             (r.bookings, r.completions, r.baseline_rate, r.lost_bookings) for r in segments.abandonment_hotspots(bookings).collect()}
    assert ((0, "BBB"),) in found
    assert found == expected
    assert segments.abandonment_hotspots(bookings.limit(0)).count() == 0


def test_monitor_logs_a_drop_on_its_first_day_and_resumes(attempts, tmp_path, monkeypatch):
    whole = incident_monitor.monitor_feed(attempts, str(tmp_path / "whole")).orderBy("id").collect()
    monkeypatch.setattr(incident_monitor, "DAYS_A_BATCH", 5)
    incident_monitor.monitor_feed(attempts, str(tmp_path / "parts"), stop_after=1)
    assert incident_monitor.monitor_feed(attempts, str(tmp_path / "parts")).orderBy("id").collect() == whole

    logged, expected = set(), []
    for day in range(1, 13):
        known = attempts.where(F.col("received_at") < F.lit(f"2026-03-{day + 1:02d}").cast("timestamp")).select(*BUSINESS_COLUMNS).distinct()
        for r in sorted(significant_drops(route_impact(conversion_cells(known))).collect(), key=lambda r: r.route):
            if r.route not in logged:
                logged.add(r.route)
                expected.append((len(logged), f"2026-03-{day:02d} 23:59", r.route, r.estimated_lost_bookings))
    assert [(r.id, r.detected_at, r.route, r.estimated_lost_bookings) for r in whole] == expected
    assert "BBB" in logged
