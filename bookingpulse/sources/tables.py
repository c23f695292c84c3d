"""Readers for the input tables.

Every reader takes the folder holding the tables (or a table path) as an
argument and declares nothing it does not need, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.schema import BUSINESS_COLUMNS, INCIDENT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """booking_attempts: one row per delivery of a booking attempt (17 columns)."""
    return spark.read.parquet(table_path(data_dir, "booking_attempts"))


def read_business_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 business columns of every delivery, repeats included."""
    return read_attempts(spark, data_dir).select(*BUSINESS_COLUMNS)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """booking_extract_lines: raw CSV extract lines as bytes."""
    return spark.read.parquet(table_path(data_dir, "booking_extract_lines"))


def read_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """fare_quotes: the prices shown in booking attempts, in cents."""
    return spark.read.parquet(table_path(data_dir, "fare_quotes"))


def read_incident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """incident_log: the 12-column incident log."""
    return spark.read.parquet(table_path(data_dir, "incident_log")).select(*INCIDENT_COLUMNS)


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """route_watchlist: named route lists kept for drill-downs and reviews."""
    return spark.read.parquet(table_path(data_dir, "route_watchlist"))


def watchlist_routes(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct route codes of one list, exactly as typed."""
    return (
        watchlist.filter(F.col("list_name") == F.lit(list_name))
        .select("route")
        .where(F.col("route").isNotNull())
        .distinct()
    )
