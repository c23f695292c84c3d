"""Streams and incremental refresh survive a stop and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bookingpulse import jobs
from bookingpulse.functions.numeric import utc_date
from bookingpulse.sources.tables import read_attempts
from bookingpulse.streaming import refresh
from bookingpulse.streaming.attempts import (
    daily_conversion, finish_daily, ingest_attempts, read_ingested, run_daily_conversion)
from bookingpulse.streaming.refresh import refresh_bookings


def _split_feed(spark, small_dir, folder):
    """Write the feed as two files, the second holding the later half of arrivals."""
    attempts = read_attempts(spark, small_dir)
    cut = attempts.select(F.percentile_approx("received_at", 0.5).alias("t")).first().t
    attempts.filter(F.col("received_at") <= F.lit(cut)).coalesce(1).write.parquet(f"{folder}/part1")
    attempts.filter(F.col("received_at") > F.lit(cut)).coalesce(1).write.parquet(f"{folder}/part2")
    return attempts


def test_attempt_stream_restart(spark, small_dir, tmp_path):
    source = tmp_path / "feed"
    attempts = _split_feed(spark, small_dir, str(tmp_path / "stage"))
    source.mkdir()
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    # First run sees only the first file; the restart on the same checkpoint sees both.
    for part in ("part1", "part2"):
        for i, f in enumerate(sorted((tmp_path / "stage" / part).glob("*.parquet"))):
            f.rename(source / f"{part}-{i}.parquet")
        ingest_attempts(spark, str(source), table, checkpoint)
    result = read_ingested(spark, table)
    expected = attempts.dropDuplicates(["attempt_id"])
    assert result.count() == expected.count() == attempts.select("attempt_id").distinct().count()
    assert result.exceptAll(expected.select(*result.columns)).count() == 0


def test_daily_stream_matches_batch(spark, small_dir, tmp_path):
    table = str(tmp_path / "daily")
    run_daily_conversion(spark, f"{small_dir}/booking_attempts.parquet", table, str(tmp_path / "cp"))
    batch = finish_daily(daily_conversion(read_attempts(spark, small_dir).dropDuplicates(["attempt_id"])))
    got = spark.read.parquet(table)
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_incremental_refresh_resumes(spark, small_dir, tmp_path):
    attempts = read_attempts(spark, small_dir)
    state = str(tmp_path / "refresh")
    first = refresh_bookings(spark, attempts, state, stop_after=5)
    days = sorted(str(r.d) for r in attempts.select(utc_date("received_at").alias("d")).distinct().collect())
    partial = jobs.features.engineer_features(
        jobs.distinct_bookings(attempts.filter(utc_date("received_at") <= F.lit(days[4]).cast("date"))))
    assert first.count() == partial.count()
    assert first.exceptAll(partial).count() == 0
    final = refresh_bookings(spark, attempts, state)
    full = jobs.featurize_bookings(spark, small_dir)
    assert final.count() == full.count()
    assert final.exceptAll(full).count() == 0
    again = refresh_bookings(spark, attempts, state)
    assert again.count() == full.count()


def test_daily_stream_restart(spark, small_dir, tmp_path):
    source = tmp_path / "feed"
    source.mkdir()
    attempts = _split_feed(spark, small_dir, str(tmp_path / "stage"))
    table, checkpoint = str(tmp_path / "daily"), str(tmp_path / "cp")
    for part in ("part1", "part2"):
        for i, f in enumerate(sorted((tmp_path / "stage" / part).glob("*.parquet"))):
            f.rename(source / f"{part}-{i}.parquet")
        run_daily_conversion(spark, str(source), table, checkpoint)
    batch = finish_daily(daily_conversion(attempts.dropDuplicates(["attempt_id"])))
    got = spark.read.parquet(table)
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_streams_keep_attempts_of_files_in_any_order(spark, small_dir, tmp_path):
    """Six files, newest arrivals first, one file a batch: the same tables as from one batch."""
    attempts = read_attempts(spark, small_dir)
    source = tmp_path / "feed"
    source.mkdir()
    parts = attempts.withColumn("part", F.pmod(F.dayofmonth("received_at"), F.lit(6)))
    for i in range(5, -1, -1):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        next((tmp_path / f"stage{i}").glob("*.parquet")).rename(source / f"file{i}.parquet")
    ingest_attempts(spark, str(source), str(tmp_path / "table"), str(tmp_path / "cp"), max_files_per_trigger=1)
    once = parts.where("part is not null").drop("part").dropDuplicates(["attempt_id"])
    found = read_ingested(spark, str(tmp_path / "table"))
    assert found.count() == once.count() and found.exceptAll(once).count() == 0
    run_daily_conversion(spark, str(source), str(tmp_path / "daily"), str(tmp_path / "cp2"), max_files_per_trigger=1)
    expected = finish_daily(daily_conversion(once))
    daily = spark.read.parquet(str(tmp_path / "daily"))
    assert daily.count() == expected.count() and daily.exceptAll(expected).count() == 0


def test_refresh_adds_rows_of_a_date_that_was_still_arriving(spark, small_dir, tmp_path):
    attempts = read_attempts(spark, small_dir)
    noon = attempts.select(F.percentile_approx("received_at", 0.5).alias("t")).first().t
    refresh_bookings(spark, attempts.filter(F.col("received_at") <= F.lit(noon)), str(tmp_path / "state"))
    final = refresh_bookings(spark, attempts, str(tmp_path / "state"))
    full = jobs.featurize_bookings(spark, small_dir)
    assert final.count() == full.count() and final.exceptAll(full).count() == 0


def test_refresh_after_a_stop_between_two_markers(spark, small_dir, tmp_path, monkeypatch):
    """The stopped run wrote a row for the third date; by the restart it has also arrived for the second."""
    attempts = read_attempts(spark, small_dir)
    days = sorted(str(r.d) for r in attempts.select(utc_date("received_at").alias("d")).distinct().collect())[:3]
    first = attempts.where(utc_date("received_at").isin([F.lit(d).cast("date") for d in days])).where("purchase_lead is not null")
    row = first.where(utc_date("received_at") == F.lit(days[2]).cast("date")).limit(1)
    earlier = first.where(utc_date("received_at") < F.lit(days[2]).cast("date")).unionByName(row)
    marked = []

    def stop_at_the_third(spark, state, batch, mark=refresh._mark_committed):
        if len(marked) == 2:
            raise InterruptedError
        marked.append(batch)
        mark(spark, state, batch)

    monkeypatch.setattr(refresh, "_mark_committed", stop_at_the_third)
    with pytest.raises(InterruptedError):
        refresh_bookings(spark, earlier, str(tmp_path / "state"))
    monkeypatch.undo()
    late = row.withColumn("received_at", F.lit(f"{days[1]} 12:00:00+00:00").cast("timestamp"))
    final = refresh_bookings(spark, earlier.unionByName(late), str(tmp_path / "state"))
    full = jobs.features.engineer_features(jobs.distinct_bookings(earlier))
    assert final.count() == full.count() and final.exceptAll(full).count() == 0


def test_stream_writes_few_files_a_date(spark, small_dir, tmp_path):
    source = tmp_path / "feed"
    read_attempts(spark, small_dir).repartition(16).write.parquet(str(source))
    ingest_attempts(spark, str(source), str(tmp_path / "table"), str(tmp_path / "cp"))
    dates = list((tmp_path / "table" / "batch=0").glob("arrived=*"))
    assert len(dates) > 100 and all(len(list(d.glob("*.parquet"))) == 1 for d in dates)
