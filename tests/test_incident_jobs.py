"""Incident jobs leave the given log untouched and add nothing on a rerun."""

from __future__ import annotations

from bookingpulse import jobs
from bookingpulse.sources.tables import read_incident_log


def test_log_incidents_job_uses_a_copy(spark, small_dir, tmp_path):
    before = read_incident_log(spark, small_dir).count()
    log_path = str(tmp_path / "log")
    added = jobs.log_incidents(spark, small_dir, log_path=log_path, min_bookings=10)
    n_added = added.count()
    assert read_incident_log(spark, small_dir).count() == before
    assert spark.read.parquet(log_path).count() == before + n_added
    again = jobs.log_incidents(spark, small_dir, log_path=log_path, min_bookings=10)
    assert again.count() == 0
    ids = [r.id for r in added.collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_reconciliation_keeps_every_log_row(spark, small_dir):
    rows = jobs.incident_reconciliation(spark, small_dir)
    assert rows.count() == read_incident_log(spark, small_dir).count()
    assert rows.filter("closing_candidate AND still_significant_drop").count() == 0
