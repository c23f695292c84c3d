"""Helpers on DataFrames that the corpus operators share."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from bookingpulse.session import checkpoint_root, shuffles_removed
from bookingpulse.session import written as written  # the operators write their steps with it
from bookingpulse.sources.tables import table_path

#: Words are what lies between spaces, tabs and line ends (a Java pattern).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def arrow_function(kind: str) -> Callable:
    """As ``arrow_udf``, for modules that are imported before a session exists."""
    def wrap(function: Callable) -> Callable[..., Column]:
        @functools.wraps(function)
        def call(*columns: Column | str) -> Column:
            return arrow_udf(function, kind)(*columns)

        return call

    return wrap


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a DataFrame keeps the setting it was made under


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns that also tells which of them are null."""
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])


def rows_once(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``row_hash`` is among ``chosen``, with its columns; rows equal in all columns come once.

    ``chosen`` is a stored table with ``_row``, the hash, and ``_rows``, how many rows
    of ``df`` have it. Only rows that come more than once are grouped.
    """
    hashed = df.withColumn("_row", row_hash(df))
    single = hashed.join(chosen.where("_rows = 1"), "_row")
    return single.unionByName(hashed.join(chosen.where("_rows > 1"), "_row").dropDuplicates(["_row"])).drop("_row", "_rows")


def lookup(values: Sequence[float], kind: str, index: Column) -> Column:
    """``values[index]`` for a short driver-side list; it enters the plan as one constant."""
    constant = F.from_json(F.lit(json.dumps(list(values))), F.lit(f"array<{kind}>"))
    return F.get(constant, index)


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, rows_a_part: int = 2000) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in hash order of ``order``.

    A key may hold any share of the rows: they are ranked in parts of about
    ``rows_a_part`` rows, and each part starts where the parts before it end.
    ``df`` is read three times, so it should be a stored table. Keys are not null.
    """
    parts = max(1, df.count() // rows_a_part)
    df = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = df.groupBy(*keys, "_part").agg(F.count("*").alias("_rows")).select(
        *keys, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(*keys, "_part").orderBy("_hash", *order)
    return (df.withColumn("_rank", F.row_number().over(within) - 1)
            .join(first, [*keys, "_part"])
            .withColumn(name, F.col("_first") + F.col("_rank"))
            .drop("_hash", "_part", "_first", "_rank"))


def hash_filter(keys: DataFrame, bits: int = 24) -> np.ndarray:
    """A bit for each possible remainder of a hash, set for the remainders that occur.

    ``keys`` has one long column of hashes. The filter has ``2**bits`` bits
    (2 MB by default) whatever the number of keys. More keys let more strangers
    pass, so an exact join follows; no key is ever missed.
    """
    slot = F.pmod(F.col(keys.columns[0]), F.lit(1 << bits)) + 1
    pages = (keys.groupBy(F.bitmap_bucket_number(slot).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    found = np.zeros(1 << bits >> 3, dtype=np.uint8)
    for row in pages:
        page = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
        at = (row["page"] - 1) * len(page)
        found[at: at + len(page)] = page[: len(found) - at]
    return found


def may_contain(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flags of the hashes that ``hash_filter`` may have seen."""
    slot = keys.astype(np.uint64) & np.uint64(len(found) * 8 - 1)
    return (found[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
