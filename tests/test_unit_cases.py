"""Unit cases for deduplication and the four row-wise features."""

from __future__ import annotations

from pyspark.sql import functions as F

from bookingpulse.operators.dedupe import deduplicate, deduplication_counts
from bookingpulse.operators.features import last_minute_flag, long_haul_flag, total_extras, weekend_flag


def test_deduplicate_counts(spark):
    one_copy = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z")], "a bigint, b string")
    none = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "a bigint, b string")
    empty = spark.createDataFrame([], "a bigint, b string")
    assert deduplicate(one_copy).count() == 3
    assert deduplicate(none).count() == 3
    assert deduplicate(empty).count() == 0
    counts = deduplication_counts(one_copy).collect()[0]
    assert (counts.rows_before, counts.rows_after, counts.rows_removed) == (4, 3, 1)


def test_deduplicate_nulls_and_nan_equal(spark):
    rows = spark.createDataFrame(
        [(None, float("nan")), (None, float("nan")), (1, 2.0)], "a int, b double")
    assert deduplicate(rows).count() == 2


def test_last_minute(spark):
    df = spark.createDataFrame([(3,), (7,), (8,), (100,), (-2,), (None,)], "purchase_lead int")
    got = [r.f for r in df.select(last_minute_flag(F.col("purchase_lead")).alias("f")).collect()]
    assert got == [1, 1, 0, 0, 1, 0]


def test_weekend(spark):
    df = spark.createDataFrame([("Mon",), ("Sat",), ("Sun",), ("Wed",), ("sat",), (None,)], "flight_day string")
    got = [r.f for r in df.select(weekend_flag(F.col("flight_day")).alias("f")).collect()]
    assert got == [0, 1, 1, 0, 0, 0]


def test_total_extras(spark):
    df = spark.createDataFrame([(1, 1, 0), (0, 1, 0), (1, 0, 1), (1, None, 1)], "a int, b int, c int")
    got = [r.t for r in df.select(total_extras(F.col("a"), F.col("b"), F.col("c")).alias("t")).collect()]
    assert got == [2, 1, 2, None]


def test_long_haul(spark):
    df = spark.createDataFrame([(4.5,), (7.9,), (8.0,), (12.0,), (float("nan"),), (None,)], "flight_duration double")
    got = [r.f for r in df.select(long_haul_flag(F.col("flight_duration")).alias("f")).collect()]
    assert got == [0, 0, 1, 1, 0, 0]


def test_issue_total_and_first_rows(spark):
    from bookingpulse.operators.quality import first_rows, issue_total, validation_report
    from bookingpulse.schema import BUSINESS_SCHEMA

    # Made-up rows: one negative lead, one off-list channel, one repeated row.
    good = (1, "Internet", "RoundTrip", 10, 5, 12, "Mon", "ABCDEF", "X", 0, 1, 0, 5.0, 1)
    rows = [good, good, (1, "mobile", "RoundTrip", -3, 5, 12, "Mon", "ABCDEF", "X", 0, 1, 0, 5.0, 0)]
    df = spark.createDataFrame(rows, BUSINESS_SCHEMA)
    report = validation_report(df)
    statuses = {r.check: r.status for r in report.collect()}
    assert statuses == {"negative_values": "FAILED", "invalid_categories": "FAILED", "duplicates": "FAILED",
                        "invalid_binary_columns": "PASSED"}
    assert issue_total(report).first().total_issues == 3
    assert first_rows(df, 2).count() == 2


def test_first_rows_follow_the_files(spark, tmp_path):
    from bookingpulse.operators.quality import FILE_ORDER, first_rows

    for name, start in (("b", 10), ("a", 0)):
        spark.range(start, start + 3).coalesce(1).write.parquet(str(tmp_path / name))
    rows = spark.read.parquet(str(tmp_path / "b"), str(tmp_path / "a"))
    assert [r["id"] for r in first_rows(rows, 5, FILE_ORDER).collect()] == [0, 1, 2, 10, 11]
