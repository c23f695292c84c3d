"""Delivery quality of the booking-attempt feed, per arrival date.

Copies of an attempt are identical, ``received_at`` included, so all copies
of an attempt fall on the same arrival date and distinct attempts can be
counted per date with one grouped aggregate over (date, attempt) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingpulse.functions.numeric import utc_date
from bookingpulse.streaming.attempts import LATE_AFTER_HOURS, late_flag


def delivery_quality(attempts: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per UTC arrival date: deliveries, new attempts, redeliveries and late arrivals."""
    per_attempt = attempts.groupBy(utc_date("received_at").alias("received_date"), "attempt_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.coalesce(late_flag(hours=hours), F.lit(False)).cast("int")).alias("_late"),
    )
    return per_attempt.groupBy("received_date").agg(
        F.sum("_copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("new_attempts"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redeliveries"),
        F.sum("_late").cast("bigint").alias("late_arrivals"),
    )
