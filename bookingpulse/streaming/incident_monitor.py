"""Follows the booking feed by arrival date and logs each conversion drop on the day it first shows.

Nights are worked off in batches: the drops of all dates of a batch are found in one pass
over small counts, and the batch's incidents are appended to the stored log as one folder.
A folder counts once Spark has marked it complete, so a run that stops on the way leaves
nothing behind that a later one sees, and the next run goes on after the last finished date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingpulse.functions.binomial import binomial_log_pmf
from bookingpulse.functions.numeric import utc_date
from bookingpulse.operators.conversion import conversion_cells, roll_up
from bookingpulse.operators.incidents import new_incidents
from bookingpulse.operators.significance import dominant_cells, impact_of_cells, significant_drops
from bookingpulse.schema import BUSINESS_COLUMNS, INCIDENT_COLUMNS, INCIDENT_SCHEMA, MIN_BOOKINGS, SIGNIFICANCE_LEVEL
from bookingpulse.session import checkpointed, spread

DAY = "day"
#: The counts of a route are repeated for each date of a batch, which this bounds.
DAYS_A_BATCH = 32


def finished_batches(attempts: DataFrame, state_dir: str) -> list[str]:
    """Folders of the finished batches, named by their last date."""
    spark = attempts.sparkSession
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/through-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found)


def stored_log(attempts: DataFrame, state_dir: str) -> DataFrame:
    """The incidents of the finished batches."""
    spark, batches = attempts.sparkSession, finished_batches(attempts, state_dir)
    if not batches:
        return spark.createDataFrame([], INCIDENT_SCHEMA)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(*[f"{state_dir}/{b}" for b in batches])


def _may_be_significant(alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """False for most cells whose exact test, which costs far more, can't find a drop.

    Below the most likely outcome, fewer completions are less likely still, so the
    probabilities of ``k`` and the next few below it are all part of the p-value.
    """
    nearest = sum(F.exp(binomial_log_pmf(F.col("k") - i, F.col("n"), F.col("baseline_rate"))) for i in range(8))
    return (F.col("k") < F.col("n") * F.col("baseline_rate")) & ((F.col("baseline_rate") >= 1) | (nearest < alpha))


def first_drops(arrivals: DataFrame, days: DataFrame, logged: DataFrame, min_bookings: int = MIN_BOOKINGS) -> DataFrame:
    """Route impact on the first of ``days`` on which a route drops significantly, given the bookings that each day added.

    Routes among ``logged`` are left out: most drops last, and testing them anew each day would change nothing.
    """
    # a booking counts on the day it arrived and on all later ones
    so_far = roll_up(arrivals.join(F.broadcast(days), F.col("arrived") <= F.col(DAY)), [DAY, "route", "booking_origin"])
    # stored between the steps, or each filter would run the tests once more, before the rows are dealt to all cores
    cells = checkpointed(spread(dominant_cells(checkpointed(so_far), min_bookings=min_bookings, by=[DAY])))
    likely = checkpointed(cells.join(logged.select("route"), "route", "left_anti").where(_may_be_significant()))
    drops = significant_drops(checkpointed(impact_of_cells(likely, by=[DAY])))
    first = drops.groupBy("route").agg(F.min(DAY).alias(DAY))
    return drops.join(first, ["route", DAY])


def monitor_feed(attempts: DataFrame, state_dir: str, min_bookings: int = MIN_BOOKINGS, stop_after: int | None = None) -> DataFrame:
    """Log the drops of every date since the last finished one; return the whole log.

    A date's drops are those among all distinct bookings received up to its end (UTC). A
    route is logged once, with the figures of the day it first dropped, whatever arrives
    later. ``stop_after`` works off at most that many batches in this run.
    """
    seen = attempts.groupBy(*BUSINESS_COLUMNS).agg(F.min(utc_date("received_at")).alias("arrived")).where("arrived is not null")
    arrivals = checkpointed(conversion_cells(seen, by=["arrived"]))
    done = finished_batches(attempts, state_dir)
    received = attempts.select(utc_date("received_at").alias(DAY)).where(F.col(DAY).isNotNull()).distinct()
    if done:
        received = received.where(F.col(DAY) > F.lit(done[-1][len("through-"):][:10]).cast("date"))
    pending = [row[DAY] for row in received.orderBy(DAY).collect()]
    batches = [pending[i: i + DAYS_A_BATCH] for i in range(0, len(pending), DAYS_A_BATCH)]
    for batch in batches[:stop_after]:
        log = stored_log(attempts, state_dir)
        days = attempts.sparkSession.createDataFrame([(day,) for day in batch], f"{DAY} date")
        drops = checkpointed(first_drops(arrivals, days, log, min_bookings))
        evening = F.to_timestamp(F.concat(F.col(DAY).cast("string"), F.lit(" 23:59")))
        new_incidents(drops, log, evening, order=(DAY, "route")).select(*INCIDENT_COLUMNS).write.parquet(
            f"{state_dir}/through-{batch[-1]}.{uuid.uuid4().hex[:8]}")
    return stored_log(attempts, state_dir)
