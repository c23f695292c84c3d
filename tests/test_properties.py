"""Properties that hold whatever the data: idempotence and independence from partitioning."""

from __future__ import annotations

from bookingpulse import jobs
from bookingpulse.operators import conversion, significance
from bookingpulse.operators.dedupe import distinct_bookings
from bookingpulse.sources.tables import read_attempts


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_deduplication_is_idempotent(spark, odd_dir):
    once = distinct_bookings(read_attempts(spark, odd_dir)).cache()
    assert _same(distinct_bookings(once), once)


def test_route_impact_ignores_partitioning(spark, odd_dir):
    rows = jobs.bookings(spark, odd_dir).cache()
    plain = significance.route_impact(conversion.conversion_cells(rows))
    shuffled = significance.route_impact(conversion.conversion_cells(rows.repartition(13, "booking_origin")))
    assert _same(plain, shuffled)


def test_features_ignore_partitioning(spark, small_dir):
    rows = jobs.bookings(spark, small_dir).cache()
    plain = jobs.features.engineer_features(rows)
    shuffled = jobs.features.engineer_features(rows.repartition(5))
    assert _same(plain, shuffled)
