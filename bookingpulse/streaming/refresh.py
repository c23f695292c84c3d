"""Incremental refresh of the bookings table, one arrival date at a time.

Attempts are applied in batches by UTC date of ``received_at``, oldest first.
A batch adds only business rows the table does not hold yet (NULL and NaN
equal to themselves), stored as the batch's own partition; a marker file then
records the batch as committed, and readers only see committed partitions. The
last committed date may still have been arriving, so each run reads it again and
adds what is new as a further batch of that date. Older dates are not read
again: the work grows with the new data, not with the history. A batch is named by
its date and the run that wrote it, ``2024-05-01.3f9c2a71``. So what a stopped run wrote
and did not commit stays invisible for good, and a restart computes it anew: none is
applied twice or skipped.

Route popularity depends on all rows of a route, so it is not frozen into the
stored rows: the table is read as the stored rows joined with a grouped count
per route, which is current for every route after every batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookingpulse.functions.numeric import utc_date
from bookingpulse.operators.features import add_row_features, long_haul_flag, route_counts
from bookingpulse.schema import BUSINESS_COLUMNS, BUSINESS_SCHEMA, FEATURED_COLUMNS, FEATURED_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, state_dir: str) -> set[str]:
    """Names of the committed batches, from the marker files."""
    path, fs = _fs(spark, f"{state_dir}/committed")
    if not fs.exists(path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(path)}


def _mark_committed(spark: SparkSession, state_dir: str, batch: str) -> None:
    path, fs = _fs(spark, f"{state_dir}/committed/{batch}")
    fs.create(path, True).close()


def stored_rows(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Business rows of the committed batches (uncommitted partitions stay invisible)."""
    done = sorted(committed_batches(spark, state_dir))
    path, fs = _fs(spark, f"{state_dir}/rows")
    if not done or not fs.exists(path):
        return None
    schema = T.StructType([*BUSINESS_SCHEMA.fields, T.StructField("batch", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{state_dir}/rows")
    return rows.filter(F.col("batch").cast("string").isin(*done))


def new_rows_by_batch(attempts: DataFrame, stored: DataFrame | None, since: str | None) -> DataFrame:
    """Business rows first seen on or after ``since``, each tagged with the date it first arrived.

    Only attempts received from the last committed date on are read. A row already
    stored is dropped by a NULL-safe anti-join on all 14 columns.
    """
    received = utc_date("received_at")
    recent = attempts if since is None else attempts.filter(received >= F.lit(since).cast("date"))
    first_seen = recent.groupBy(*BUSINESS_COLUMNS).agg(F.min(received).alias("batch_date"))
    if stored is None:
        return first_seen
    known = stored.select(*BUSINESS_COLUMNS)
    condition = [first_seen[c].eqNullSafe(known[c]) for c in BUSINESS_COLUMNS]
    return first_seen.join(known, condition, "left_anti")


def bookings_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """The bookings table as of the last committed batch, with all five features."""
    rows = stored_rows(spark, state_dir)
    if rows is None:
        return spark.createDataFrame([], FEATURED_SCHEMA)
    base = add_row_features(rows.select(*BUSINESS_COLUMNS))
    featured = base.join(route_counts(rows), "route", "left").withColumn(
        "is_long_haul", long_haul_flag(F.col("flight_duration")))
    return featured.select(*FEATURED_COLUMNS)


def refresh_bookings(spark: SparkSession, attempts: DataFrame, state_dir: str,
                     stop_after: int | None = None) -> DataFrame:
    """Apply every arrival date from the last committed one on, in date order.

    The new rows of all pending dates are computed in one pass and written as
    one partition per date; each date is then committed in order by its marker.
    A stop before a date's marker leaves that date (and later ones) invisible,
    and the next run computes them anew under names of its own.
    ``stop_after`` commits at most that many dates in this run.
    """
    done = committed_batches(spark, state_dir)
    last = max(done)[:10] if done else None
    run = uuid.uuid4().hex[:8]
    received = utc_date("received_at")
    pending_filter = attempts if last is None else attempts.filter(received >= F.lit(last).cast("date"))
    pending = sorted(str(r.d) for r in pending_filter.select(received.alias("d")).distinct().collect()
                     if r.d is not None)
    if stop_after is not None:
        pending = pending[:stop_after]
    if pending:
        fresh = new_rows_by_batch(attempts, stored_rows(spark, state_dir), last).filter(
            F.col("batch_date") <= F.lit(pending[-1]).cast("date"))
        fresh = fresh.withColumn("batch", F.concat_ws(".", "batch_date", F.lit(run))).drop("batch_date")
        fresh.hint("rebalance", "batch").write.mode("append").partitionBy("batch").parquet(f"{state_dir}/rows")
        for day in pending:
            _mark_committed(spark, state_dir, f"{day}.{run}")
    return bookings_view(spark, state_dir)
