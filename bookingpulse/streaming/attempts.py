"""Structured Streaming jobs over the booking-attempt feed.

A re-delivered copy repeats every value of the first copy, ``received_at``
included, and may come in any later file. Files themselves may come in any order.
So no watermark is used, which would drop first deliveries behind it. Each
micro-batch keeps what the table does not hold yet, looking only at the arrival
dates that occur in the batch, and is written as a partition of its own. A batch
that is replayed after a stop overwrites its partition, so the table neither
loses nor repeats an attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookingpulse.functions.numeric import ratio, utc_date
from bookingpulse.schema import ATTEMPT_SCHEMA

LATE_AFTER_HOURS = 48


def read_attempt_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the attempt files at ``source`` (a folder, a file or a file pattern), oldest first."""
    reader = spark.readStream.schema(ATTEMPT_SCHEMA).option("latestFirst", False)
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        # A single file is read as a one-file pattern: the file source treats a
        # plain path as the partition root, which must be a folder.
        source = f"{source[:-1]}[{source[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


_STORED = T.StructType([*ATTEMPT_SCHEMA.fields, T.StructField("batch", T.LongType()), T.StructField("arrived", T.StringType())])


def _stored_attempts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The attempts that ``ingest_attempts`` has stored."""
    return _stored_attempts(spark, table_path).select(*ATTEMPT_SCHEMA.names)


def ingest_attempts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = 1000,
                    after_batch: Callable[[DataFrame, int], None] | None = None):
    """Add each attempt of the feed once to the Parquet table at ``table_path``.

    Runs until the source is drained (``availableNow``) and returns the finished
    query. ``after_batch`` gets the attempts that a batch has added, and its number.
    """
    arrived = F.coalesce(utc_date("received_at").cast("string"), F.lit("unknown"))

    def write(batch: DataFrame, number: int) -> None:
        fresh = batch.dropDuplicates(["attempt_id", "received_at"]).withColumn("arrived", arrived)
        days = [r["arrived"] for r in batch.select(arrived.alias("arrived")).distinct().collect()]
        if number:
            known = _stored_attempts(spark, table_path).where(
                (F.col("batch") < number) & F.col("arrived").isin(days)).select("attempt_id", "received_at").alias("known")
            same = [F.col(f"fresh.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("attempt_id", "received_at")]
            fresh = fresh.alias("fresh").join(known, same, "left_anti")
        # a date's rows go to as many tasks, and so files, as it has input partitions on average
        files = -(-batch.rdd.getNumPartitions() // max(1, len(days)))
        dealt = fresh.repartition("arrived", F.pmod(F.xxhash64("attempt_id"), F.lit(files)))
        dealt.write.mode("overwrite").partitionBy("arrived").parquet(f"{table_path}/batch={number}")
        if after_batch:
            after_batch(_stored_attempts(spark, table_path).where(F.col("batch") == number), number)

    query = (
        read_attempt_stream(spark, source, max_files_per_trigger).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def late_flag(received_at: str = "received_at", captured_at: str = "captured_at",
              hours: int = LATE_AFTER_HOURS):
    """True when the attempt arrived more than ``hours`` after capture."""
    gap = F.unix_micros(F.col(received_at)) - F.unix_micros(F.col(captured_at))
    return gap > F.lit(hours * 3_600_000_000)


def daily_conversion(attempts: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per UTC capture date and channel: on-time attempts, completions, rate and late attempts.

    Works on a batch or a stream of attempts that are already one per attempt_id.
    """
    on_time = ~late_flag(hours=hours)
    return (
        attempts.filter(F.col("captured_at").isNotNull())
        .groupBy(utc_date("captured_at").alias("capture_date"), "sales_channel")
        .agg(
            F.count_if(on_time).alias("attempts"),
            F.coalesce(F.sum(F.when(on_time, F.col("booking_complete"))), F.lit(0)).cast("bigint")
            .alias("completions"),
            F.count(F.when(on_time, F.col("booking_complete"))).alias("_outcomes"),
            F.count_if(~on_time).alias("late_attempts"),
        )
    )


def finish_daily(counts: DataFrame) -> DataFrame:
    """Add up the counts of all batches."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("attempts", "completions", "_outcomes", "late_attempts")]
    return counts.groupBy("capture_date", "sales_channel").agg(*sums).select(
        "capture_date", "sales_channel", "attempts", "completions", ratio("completions", "_outcomes").alias("conversion_rate"),
        "late_attempts")


def run_daily_conversion(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = 1000):
    """Maintain the daily conversion table at ``table_path`` from the attempt stream.

    The attempts themselves and the counts of each batch are kept beside the
    checkpoint; the small table is their sum, written anew after each run.
    """
    counts = f"{checkpoint}-counts"

    def count(added: DataFrame, number: int) -> None:
        daily_conversion(added).coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch={number}")

    query = ingest_attempts(spark, source, f"{checkpoint}-attempts", checkpoint, max_files_per_trigger, count)
    finish_daily(spark.read.parquet(counts)).write.mode("overwrite").parquet(table_path)
    return query
