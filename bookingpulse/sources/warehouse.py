"""The bookings warehouse: CSV staging and the Parquet fact table.

``load_bookings`` is the end-to-end load: validate the raw rows (a report on
the side that removes nothing), deduplicate, derive the features, create the
``bookings`` and ``incidents`` tables when absent, replace ``bookings`` in
full and verify the stored row count against the rows written. Tables are Parquet folders under a warehouse folder given by the
caller; nothing is partitioned by route, whose skew would make uneven files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.operators.dedupe import distinct_bookings
from bookingpulse.operators.features import engineer_features
from bookingpulse.operators.quality import validation_report
from bookingpulse.schema import BUSINESS_COLUMNS, FEATURED_SCHEMA, INCIDENT_SCHEMA


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def table_location(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}"


def create_tables(spark: SparkSession, warehouse_dir: str) -> None:
    """Create empty ``bookings`` and ``incidents`` tables when they do not exist."""
    for name, schema in (("bookings", FEATURED_SCHEMA), ("incidents", INCIDENT_SCHEMA)):
        path = table_location(warehouse_dir, name)
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def _on_one_line(text: Column) -> Column:
    """Line breaks as ``\\n`` and ``\\r``, backslashes doubled."""
    for found, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(found), F.lit(written))
    return text


def _with_line_breaks(text: Column) -> Column:
    """The text that ``_on_one_line`` was given."""
    def restored(piece: Column) -> Column:
        return F.replace(F.replace(piece, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restored), "\\")


def write_csv_stage(rows: DataFrame, path: str) -> None:
    """Write rows as a UTF-8 CSV folder with a header, replacing an earlier one.

    Text is quoted whenever needed and spaces are kept, so text with commas,
    quotes, accents and padding reads back unchanged; NULL is an empty field
    and empty text a quoted empty field. Line breaks are written as ``\\n`` and
    ``\\r`` and backslashes doubled, so each row is one line and large files can
    be read in parts.
    """
    text = {name: _on_one_line(F.col(name)) for name, kind in rows.dtypes if kind == "string"}
    (rows.withColumns(text).write.mode("overwrite")
     .option("header", True)
     .option("encoding", "UTF-8")
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("nanValue", "NaN")
     .csv(path))


# Read-side stand-in for a quoted empty field: Spark maps both an empty field and a
# quoted empty field to the null token, so quoted empties are read as this marker first.
_EMPTY_MARKER = "\u0000"


def read_csv_stage(spark: SparkSession, path: str, schema=FEATURED_SCHEMA) -> DataFrame:
    """Read a CSV staging folder back with a declared schema (no inference).

    An unquoted empty field is NULL and a quoted empty field is empty text.
    """
    raw = (spark.read.schema(schema)
           .option("header", True)
           .option("encoding", "UTF-8")
           .option("escape", '"')
           .option("mode", "FAILFAST")
           .option("nanValue", "NaN")
           .option("nullValue", "")
           .option("emptyValue", _EMPTY_MARKER)
           .csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(_with_line_breaks(F.col(f.name))).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields
    ])


def load_bookings(spark: SparkSession, attempts: DataFrame, warehouse_dir: str) -> DataFrame:
    """Validate, deduplicate, featurise and replace the bookings table; verify and return it."""
    raw = attempts.select(*BUSINESS_COLUMNS)
    validation_report(raw).write.mode("overwrite").parquet(table_location(warehouse_dir, "validation_report"))
    create_tables(spark, warehouse_dir)

    # Persisted while written, so the expected count afterwards reads the cached
    # rows instead of deduplicating the raw rows a second time.
    featured = engineer_features(distinct_bookings(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    path = table_location(warehouse_dir, "bookings")
    featured.write.mode("overwrite").parquet(path)
    expected = featured.count()
    featured.unpersist()
    stored = spark.read.parquet(path)
    actual = stored.count()
    if actual != expected:
        raise RuntimeError(f"bookings load stored {actual} rows, expected {expected}")
    return stored


def read_bookings_table(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Scan the stored bookings table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_location(warehouse_dir, "bookings"))


def verify_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row: the number of rows stored in the bookings table."""
    return spark.read.parquet(table_location(warehouse_dir, "bookings")).agg(
        F.count(F.lit(1)).alias("row_count"))
