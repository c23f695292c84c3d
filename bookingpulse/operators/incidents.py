"""The incident log: an insert-only table keyed on route.

New incidents are the significant drops of monitored routes not yet in the
log, whatever the status of the existing row. Ids continue from the largest id
in the log, numbered by route. Appending is an anti-join plus an append, so a
second run on the same inputs adds nothing. The new rows are counted and
materialised *before* the append: after the append the anti-join would see its
own rows and come out empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingpulse.operators.significance import significant_drops
from bookingpulse.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA, SIGNIFICANCE_LEVEL

ISSUE_TYPE = "Low conversion vs origin baseline"


def new_incidents(impact: DataFrame, existing_log: DataFrame, detected_at=None,
                  alpha: float = SIGNIFICANCE_LEVEL, issue_type: str = ISSUE_TYPE,
                  order: Sequence[str] = ("route",)) -> DataFrame:
    """Incident rows for significant drops whose route is not yet logged.

    ``detected_at`` is a timestamp column (default: now), written as local
    ``yyyy-MM-dd HH:mm`` text in the session time zone. New ids follow ``order``.
    """
    detected_at = F.current_timestamp() if detected_at is None else detected_at
    candidates = significant_drops(impact, alpha).join(
        existing_log.select("route").where(F.col("route").isNotNull()).distinct(), "route", "left_anti")
    max_id = existing_log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    # The candidates are significant drops among monitored routes: at most one row
    # per route, so numbering them in one window is bounded by the route count.
    numbered = candidates.withColumns({"_max_id": max_id, "_rank": F.row_number().over(Window.orderBy(*order))})
    return numbered.select(
        (F.col("_max_id") + F.col("_rank")).cast("bigint").alias("id"),
        F.date_format(detected_at, "yyyy-MM-dd HH:mm").alias("detected_at"),
        "route",
        "origin",
        F.lit(issue_type).alias("issue_type"),
        "observed_rate",
        "baseline_rate",
        "p_value",
        "estimated_lost_bookings",
        "severity",
        F.lit("New").alias("status"),
        F.lit("").alias("notes"),
    )


def ensure_log(spark: SparkSession, log_path: str, seed: DataFrame | None = None) -> None:
    """Create the incident log at ``log_path`` if absent, from ``seed`` rows or empty."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(log_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return
    rows = seed.select(*INCIDENT_COLUMNS) if seed is not None else spark.createDataFrame([], INCIDENT_SCHEMA)
    rows.write.mode("errorifexists").parquet(log_path)


def log_incidents(spark: SparkSession, impact: DataFrame, log_path: str, detected_at=None,
                  alpha: float = SIGNIFICANCE_LEVEL) -> tuple[int, DataFrame]:
    """Append new incidents to the Parquet log at ``log_path``.

    Returns the number added and the added rows (read back from a staging copy
    written before the append). One writer at a time.
    """
    existing = spark.read.parquet(log_path)
    fresh = new_incidents(impact, existing, detected_at, alpha)
    # A staging folder of its own per run, so rows returned by an earlier run stay readable.
    staging = f"{log_path.rstrip('/')}_pending/{uuid.uuid4().hex}"
    fresh.write.mode("overwrite").parquet(staging)
    added = spark.read.parquet(staging)
    count = added.count()
    if count:
        added.write.mode("append").parquet(log_path)
    return count, added


def incident_timeline(log: DataFrame, limit: int | None = None) -> DataFrame:
    """The log by estimated lost bookings, largest first (NULL last), ties by id."""
    ordered = log.orderBy(F.col("estimated_lost_bookings").desc_nulls_last(), F.col("id").asc())
    return ordered.limit(limit) if limit is not None else ordered


def incident_kpis(log: DataFrame) -> DataFrame:
    """One row: incidents, HIGH-severity incidents and summed estimated lost bookings."""
    return log.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("severity") == F.lit("HIGH")).alias("high_severity"),
        F.coalesce(F.sum("estimated_lost_bookings"), F.lit(0.0)).cast("double").alias("total_lost_bookings"),
    )


def incident_facets(log: DataFrame) -> DataFrame:
    """Distinct severities and statuses, exactly as stored, NULL included."""
    entries = F.array(
        F.struct(F.lit("severity").alias("facet"), F.col("severity").alias("value")),
        F.struct(F.lit("status").alias("facet"), F.col("status").alias("value")),
    )
    return log.select(F.inline(entries)).distinct()


def _in_set(column: str, values) -> F.Column:
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    plain = [v for v in values if v is not None]
    test = F.col(column).isin(*plain) if plain else F.lit(False)
    if any(v is None for v in values):
        test = test | F.col(column).isNull()
    return F.coalesce(test, F.lit(False))


def filter_incidents(log: DataFrame, severities=None, statuses=None) -> DataFrame:
    """Rows whose severity and status are both in the chosen sets.

    None means every value present (NULL included); an empty set selects nothing.
    """
    return log.filter(_in_set("severity", severities) & _in_set("status", statuses))


def export_incidents(log: DataFrame, path: str, severities=None, statuses=None) -> DataFrame:
    """Write the filtered log as one CSV file with header, largest loss first, and return its rows."""
    rows = incident_timeline(filter_incidents(log, severities, statuses)).select(*INCIDENT_COLUMNS)
    (rows.coalesce(1).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("nullValue", None)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return rows


CLOSED_STATUSES = ["resolved", "dismissed"]


def reconcile_incidents(log: DataFrame, current_impact: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Each logged incident beside its route's current impact.

    ``current_impact`` is route impact for the logged routes (no minimum rows).
    An incident is a closing candidate when it is still open (its status is
    not resolved or dismissed, in any letter case) and its route no longer
    shows a significant drop: no bookings, p at or above ``alpha``, or no
    positive rounded loss.
    """
    still_dropping = F.coalesce(
        (F.col("current_p_value") < F.lit(alpha)) & (F.col("current_estimated_lost_bookings") > 0), F.lit(False))
    is_open = F.coalesce(~F.lower(F.trim(F.col("status"))).isin(*CLOSED_STATUSES), F.lit(True))
    current = current_impact.select(
        "route",
        F.col("total_bookings").alias("current_total_bookings"),
        F.col("estimated_lost_bookings").alias("current_estimated_lost_bookings"),
        F.col("p_value").alias("current_p_value"),
    )
    return log.join(current, "route", "left").select(
        "id", "route", "status",
        F.col("estimated_lost_bookings").alias("logged_estimated_lost_bookings"),
        "current_total_bookings", "current_estimated_lost_bookings", "current_p_value",
        still_dropping.alias("still_significant_drop"),
        (is_open & ~still_dropping).alias("closing_candidate"),
    )
