"""Profiling and validation of raw booking rows.

Validation only reports; cleaning never consults it. Each check is one
aggregate pass over the raw rows: counts by ``count_if`` in one ``agg``, and
off-list values by unpivoting the few checked columns, filtering and grouping
(with map-side partial aggregation, so a frequent value costs no shuffle). The
full report runs three of its checks in one such pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingpulse.schema import BINARY_COLUMNS, CATEGORY_ALLOWED, NON_NEGATIVE_COLUMNS


def _is_missing(df: DataFrame, column: str):
    c = F.col(column)
    dtype = dict(df.dtypes)[column]
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile(rows: DataFrame) -> DataFrame:
    """One row per column in table order: type name, missing values (NULL, or NaN
    for floating columns), row count and the mean non-null outcome."""
    columns = rows.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_missing(rows, c)).alias(f"_m{i}") for i, c in enumerate(columns)]
    outcome = "booking_complete" if "booking_complete" in columns else None
    aggs.append(F.avg(F.col(outcome).cast("double")).alias("_mean") if outcome
                else F.lit(None).cast("double").alias("_mean"))
    one = rows.agg(*aggs)
    types = dict(rows.dtypes)
    entries = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(columns)
    ])
    return (
        one.select(F.inline(entries), F.col("_rows").alias("row_count"), F.col("_mean").alias("booking_complete_mean"))
        .orderBy("pos")
        .select("column_name", "data_type", "missing", "row_count", "booking_complete_mean")
    )


#: The order of rows in a table read from files: by file name, then by place in the file.
FILE_ORDER = ("_metadata.file_path", "_metadata.row_index")


def first_rows(rows: DataFrame, n: int = 5, order: Sequence[str] = ()) -> DataFrame:
    """The first n rows by ``order``; without it, as Spark reads them."""
    return (rows.orderBy(*order) if order else rows).limit(n)


def negative_value_counts(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows below 0 per column, zero counts included. NULL and NaN are not negative."""
    columns = columns or NON_NEGATIVE_COLUMNS
    one = rows.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("negative_count")) for c in columns])
    return one.select(F.inline(entries))


def _off_list(rows: DataFrame, allowed: dict[str, list], value_type: str) -> DataFrame:
    """(column_name, value, n_rows) for every value outside its column's allow-list, NULL included."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"),
                 (F.col(c).isNull() | ~F.col(c).isin(*vals)).alias("bad"))
        for c, vals in allowed.items()
    ])
    return (
        rows.select(F.inline(entries))
        .filter("bad")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def invalid_category_values(rows: DataFrame, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Off-list values of the categorical columns, exact comparison, with row counts."""
    return _off_list(rows, allowed or CATEGORY_ALLOWED, "string")


def invalid_binary_values(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Values other than 0 and 1 (NULL included) in the 0/1 columns, with row counts."""
    return _off_list(rows, {c: [0, 1] for c in (columns or BINARY_COLUMNS)}, "int")


def duplicate_row_count(rows: DataFrame) -> DataFrame:
    """Surplus copies of fully equal rows: rows minus distinct rows (NULL and NaN equal)."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"))


VALIDATION_CHECKS = ["negative_values", "invalid_categories", "duplicates", "invalid_binary_columns"]


def validation_report(rows: DataFrame) -> DataFrame:
    """Findings of the four raw-data checks, FAILED per finding, one PASSED row per clean check.

    Columns: check, column_name, value (text), n_rows, status. Negative values,
    off-list categories and non-binary flags come from one unpivoted pass over
    the rows; repeated rows need the distinct rows and take a second pass.
    """
    def entry(check, column, value, bad):
        return F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                        value.cast("string").alias("value"), bad.alias("bad"))

    entries = [entry("negative_values", c, F.lit(None), F.coalesce(F.col(c) < 0, F.lit(False)))
               for c in NON_NEGATIVE_COLUMNS]
    entries += [entry("invalid_categories", c, F.col(c), F.col(c).isNull() | ~F.col(c).isin(*allowed))
                for c, allowed in CATEGORY_ALLOWED.items()]
    entries += [entry("invalid_binary_columns", c, F.col(c), F.col(c).isNull() | ~F.col(c).isin(0, 1))
                for c in BINARY_COLUMNS]
    single_pass = (
        rows.select(F.inline(F.array(*entries)))
        .filter("bad")
        .groupBy("check", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    duplicates = duplicate_row_count(rows).filter(F.col("surplus_rows") > 0).select(
        F.lit("duplicates").alias("check"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("value"), F.col("surplus_rows").alias("n_rows"))
    findings = single_pass.unionByName(duplicates).withColumn("status", F.lit("FAILED"))
    checks = rows.sparkSession.createDataFrame([(c,) for c in VALIDATION_CHECKS], "check string")
    passed = checks.join(findings.select("check").distinct(), "check", "left_anti").select(
        "check", F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("bigint").alias("n_rows"), F.lit("PASSED").alias("status"))
    return findings.unionByName(passed)


def issue_total(report: DataFrame) -> DataFrame:
    """One row: the number of issues, one per failing column plus one for duplicates."""
    failing = report.filter(F.col("status") == "FAILED")
    return failing.agg(
        F.count_distinct(F.col("check"), F.coalesce(F.col("column_name"), F.lit(""))).alias("total_issues")
    )
