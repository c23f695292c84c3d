"""Shards by consistent hashing with bounded loads.

Texts and shards lie on a ring of hashes, each shard at many places. A text
belongs to the next shard clockwise; when that shard is full it goes on to the
next one with room. All shards get nearly the same number of bytes, equal texts
stay together as far as there is room, and when a shard is added or its limit
changes, only texts near the changed places move.

The ring is cut into a fixed number of cells. Spark sums the bytes of each cell;
a cell that holds more than its share, because one text has many copies, is cut
further by document id. The driver places the cells, whose number is the
same for any number of shards, and Spark looks every document's cell up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import lookup, numbered, read_table, stored

PLACES_A_SHARD = 64
#: Cells of the ring; with hundreds for each shard, shards fill evenly.
CELLS = 16_384


def ring(shards: int, places: int = PLACES_A_SHARD) -> list[tuple[float, int]]:
    """Where the shards lie on a ring of length 1, in order."""
    def at(shard: int, place: int) -> float:
        return int.from_bytes(hashlib.sha256(f"{shard}:{place}".encode()).digest()[:8], "big") / 2 ** 64

    return sorted((at(s, p), s) for s in range(shards) for p in range(places))


def place_cells(cells: list[tuple[float, int]], shards: int, slack: float) -> list[int]:
    """The shard of each cell ``(position, bytes)``: the first one clockwise with room for it.

    A shard has room up to ``1 + slack`` times the mean. Large cells go first, so
    that small ones fill what they leave. A cell too large for every shard goes
    to the emptiest.
    """
    around = ring(shards)
    positions = [p for p, _ in around]
    limit = (1 + slack) * sum(b for _, b in cells) / shards
    load, chosen = [0] * shards, [0] * len(cells)
    for i in sorted(range(len(cells)), key=lambda i: (-cells[i][1], cells[i][0])):
        position, size = cells[i]
        start = bisect_left(positions, position)
        tried: set[int] = set()
        for step in range(len(around)):
            shard = around[(start + step) % len(around)][1]
            if load[shard] + size <= limit:
                break
            tried.add(shard)
            if len(tried) == shards:
                shard = min(range(shards), key=load.__getitem__)
                break
        load[shard] += size
        chosen[i] = shard
    return chosen


def sharded(sized: DataFrame, shards: int, slack: float = 0.0005, cells: int = CELLS) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, from 0 without gaps).

    ``sized`` is a stored table with ``size`` (bytes), ``key`` (a hash of the text)
    and ``tie`` (a hash that tells copies of a text apart). Rows that agree in
    both stay together. Keep ``cells`` when shards are added: another number of cells
    gives every key another place on the ring.
    """
    cell = F.pmod("key", F.lit(cells)).cast("int")
    weight = {r["cell"]: r["bytes"] for r in sized.groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes")).collect()}
    share = max(1.0, sum(weight.values()) / cells)
    pieces = [max(1, min(cells, round(weight.get(c, 0) / share / 2))) for c in range(cells)]
    first = [0]
    for n in pieces:
        first.append(first[-1] + n)
    piece = lookup(first, "int", cell) + F.pmod("tie", lookup(pieces, "int", cell)).cast("int")
    sized = sized.withColumn("piece", piece)
    found = {r["piece"]: r["bytes"] for r in sized.groupBy("piece").agg(F.sum("size").alias("bytes")).collect()}
    where = [c / cells for c, n in enumerate(pieces) for _ in range(n)]
    chosen = place_cells([(where[p], found.get(p, 0)) for p in range(first[-1])], shards, slack)
    placed = stored(sized.withColumn("shard", lookup(chosen, "int", F.col("piece"))).drop("piece"))
    return numbered(placed, ["shard"], ["key", "tie"], "slot")


def sharded_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, without its text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    sized = stored(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("text").alias("key"), F.xxhash64("doc_id", "text", F.lit(1)).alias("tie")))
    return sharded(sized, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return sharded_documents(read_table(spark, data_dir, "documents"))
