"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest ``GRAM``-word hashes of its sliding
windows of ``SPAN`` words. Two texts that share ``SPAN`` consecutive words share
that whole window, hence its fingerprint, so no such passage is missed. Each
fingerprint carries the hashes of the ``SPAN``-word windows around it; where
fingerprints meet, these say which windows really agree, and overlapping
windows join into the full shared passage.

An item of fewer than ``SPAN`` words is looked for as a whole: it has no window
to winnow, so documents also offer their n-grams of just those lengths.

Documents first drop fingerprints that no benchmark text can have, by a hash
filter of fixed size, so only likely hits are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import arrow_function, hash_filter, may_contain, read_table, stored
from bookingpulse.llm.words import ALPHANUMERIC, TextBlock, ngrams, text_blocks

SPAN = 10
GRAM = 5
AROUND = SPAN - GRAM + 1  # windows that contain one given n-gram

#: ``at`` is the first word of the n-gram, ``size`` its words, ``around`` the windows that start at ``at - AROUND + 1`` to ``at``.
PRINTS = "array<struct<hash:long,at:int,size:int,around:array<long>>>"


def _winnowed(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and surrounding windows of each fingerprint of the texts with ``SPAN`` words or more."""
    gram, at = ngrams(block, GRAM, whole_short=False)
    window, begin = ngrams(block, SPAN, whole_short=False)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, AROUND), np.uint64)
    by_word = np.full(len(block.word) + SPAN, np.iinfo(np.uint64).max, dtype=np.uint64)
    by_word[at] = gram
    # the rightmost of equal minima, so that equal windows choose alike wherever they stand
    choices = np.stack([by_word[begin + j] for j in range(AROUND - 1, -1, -1)])
    chosen = np.unique(begin + AROUND - 1 - np.argmin(choices, axis=0))
    windows = np.zeros(len(block.word) + SPAN, dtype=np.uint64)
    windows[begin] = window
    start = chosen[:, None] - np.arange(AROUND - 1, -1, -1)[None, :]
    same_text = start >= np.repeat(block.first[:-1], block.counts)[chosen][:, None]
    return by_word[chosen], chosen, np.where(same_text, windows[np.maximum(start, 0)], np.uint64(0))


def _prints(block: TextBlock, sizes: list[int], found: np.ndarray | None) -> list[list[dict]]:
    """The fingerprints of each text in the block that pass the filter."""
    out: list[list[dict]] = [[] for _ in range(len(block.first) - 1)]
    text = block.text_of_word
    sets = [(SPAN, *_winnowed(block))]
    for size in sizes:
        gram, at = ngrams(block, size, whole_short=False)
        sets.append((size, gram + np.uint64(size), at, None))
    for size, gram, at, around in sets:
        if found is not None:
            keep = np.flatnonzero(may_contain(found, gram))
            gram, at, around = gram[keep], at[keep], None if around is None else around[keep]
        for i, (h, a) in enumerate(zip(gram.view(np.int64).tolist(), at.tolist())):
            t = int(text[a])
            out[t].append({"hash": h, "at": a - int(block.first[t]), "size": size,
                           "around": [] if around is None else around[i].view(np.int64).tolist()})
    return out


def fingerprints(text: str, sizes: list[int], found=None) -> Column:
    """``struct<n_words, prints>`` of each whole text.

    ``sizes`` are the lengths of short items to offer n-grams for; ``found`` is
    the broadcast hash filter, if any.
    """
    @arrow_function(f"struct<n_words:long,prints:{PRINTS}>")
    def of(texts: pa.Array) -> pa.Array:
        words, prints = [], []
        for block in text_blocks(texts, ALPHANUMERIC, lower=True):
            words += block.counts.tolist()
            prints += _prints(block, sizes, None if found is None else found.value)
        around = pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("size", pa.int32()),
                            ("around", pa.list_(pa.int64()))])
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(prints, pa.list_(around))],
                                          names=["n_words", "prints"])

    return of(text)


def _merged(windows: Column) -> Column:
    """Ascending windows joined where they touch or overlap."""
    def add(done: Column, window: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], window["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(window))
                .when(window["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(window))))

    return F.aggregate(windows, F.expr("cast(array() as array<struct<start:int,end:int>>)"), add)


def text_key() -> Column:
    """128 bits that stand for a text, so that equal texts are looked up once."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"))


def shared_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark: one row for each document, without its text.

    Adds ``text_key``, ``n_words``, ``passages`` (array of ``{start, end}`` in
    words, disjoint, ascending) and ``item_ids`` (the items found, sorted as
    strings). A null text has no words. Items without an id mark passages but
    are not listed. A document that shares nothing has empty arrays.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    lengths = items.select(fingerprints("text", [])["n_words"].alias("n")).where(f"n between 1 and {SPAN - 1}")
    sizes = sorted(r["n"] for r in lengths.distinct().collect())
    own = stored(items.select("item_id", fingerprints("text", sizes).alias("f"))
                 .select("item_id", "f.n_words", F.explode("f.prints").alias("p")).select("item_id", "n_words", "p.*")
                 .where(f"size = {SPAN} or size = n_words").drop("n_words", "at").withColumnRenamed("around", "theirs"))
    found = documents.sparkSession.sparkContext.broadcast(hash_filter(own.select("hash")))
    rest = [c for c in documents.columns if c != "text"]
    printed = stored(documents.select(*rest, text_key().alias("text_key"), fingerprints("text", sizes, found).alias("_f"))
                     .select(*rest, "text_key", "_f.n_words", F.col("_f.prints").alias("_prints")))
    met = (printed.select("text_key", F.explode("_prints").alias("p")).select("text_key", "p.*").distinct()
           .join(own, ["hash", "size"]))
    agreeing = F.filter(F.sequence(F.lit(0), F.lit(AROUND - 1)),
                        lambda j: (F.get("around", j) != 0) & (F.get("around", j) == F.get("theirs", j)))
    starts = F.when(F.col("size") < SPAN, F.array("at")).otherwise(
        F.transform(agreeing, lambda j: F.col("at") - (AROUND - 1) + j))
    window = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    hits = (met.select("text_key", "item_id", "size", F.explode(starts).alias("start")).groupBy("text_key")
            .agg(_merged(F.sort_array(F.collect_set(window))).alias("passages"),
                 F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (printed.drop("_prints").join(hits, "text_key", "left")
            .withColumn("passages", F.coalesce("passages", F.array()))
            .withColumn("item_ids", F.coalesce("item_ids", F.array())))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, unchanged."""
    hit = shared_passages(documents.select("text"), benchmark).where(F.size("passages") > 0)
    key = text_key()
    return documents.join(hit.select(F.col("text_key").alias("_key")).distinct(), key == F.col("_key"), "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and in which items."""
    found = shared_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                            read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "passages")
