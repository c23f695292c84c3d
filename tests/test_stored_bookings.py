"""Jobs on a loaded warehouse, text that holds line breaks, and encoding and splits of unusual tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bookingpulse import jobs
from bookingpulse.schema import FEATURED_SCHEMA
from bookingpulse.sources import warehouse


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    jobs.load_bookings_warehouse(spark, odd_dir, folder)
    return folder


@pytest.mark.parametrize("job", [
    jobs.monitoring_summary, jobs.route_impact, jobs.conversion_by_lead, jobs.featurize_bookings, jobs.stratified_split])
def test_stored_bookings_give_the_same_rows(spark, odd_dir, loaded, job):
    raw, stored = job(spark, odd_dir), job(spark, odd_dir, warehouse_dir=loaded)
    assert sorted(map(str, raw.collect())) == sorted(map(str, stored.collect()))


def test_stored_bookings_are_not_shuffled_for_features(spark, odd_dir, loaded):
    plan = jobs.featurize_bookings(spark, odd_dir, warehouse_dir=loaded)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_csv_keeps_line_breaks_and_backslashes(spark, tmp_path):
    texts = ["two\nlines", "a\r\nb", "\\n is no break", "ends in \\", "\\\\\n\\", '"quoted",\n', "", None, " padded "]
    rows = spark.createDataFrame([(t,) for t in texts], "booking_origin string").select(*[
        F.col(f.name) if f.name == "booking_origin" else F.lit(None).cast(f.dataType).alias(f.name) for f in FEATURED_SCHEMA])
    warehouse.write_csv_stage(rows, str(tmp_path / "stage"))
    found = [r.booking_origin for r in warehouse.read_csv_stage(spark, str(tmp_path / "stage")).collect()]
    assert sorted(found, key=str) == sorted(texts, key=str)
