"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join on the lines' own words: each line is the set of its
words, ordered from rare to frequent, and only a prefix of the rarest is matched, so
lines that share none of them never meet. Equal sets are one row from the start. Where
many lines of a size share a word of the prefix, each is first compared with a few of
them, which settles repeated boilerplate in a few comparisons a line. What is left
meets every line with a common prefix word. Length, position and a bitmap of the words
discard pairs before their sets are compared; none of the three discards a pair that
reaches the threshold.

Sets are told apart by a 64-bit key; the words of two lines are compared by 32 bits of
their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import hash_filter, may_contain, read_table, written
from bookingpulse.llm.ngram_join import set_key
from bookingpulse.llm.words import TextBlock, text_blocks

#: Words are counted by so many bits of their hash, which bounds the table of counts.
COUNT_BITS = 20
#: Where many lines of one size share a prefix word, each is first compared with so many of them.
HEADS = 8
#: The filters of lines to compare have 2 ** 27 bits (16 MB), enough for tens of millions of lines.
FILTER_BITS = 27


def _frequency_classes(documents: DataFrame) -> np.ndarray:
    """How often the words of each hash slot occur, in 256 classes; words that a task meets once or twice count as absent.

    The classes only order the words, so any error costs time and never a match.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            slots = [(block.word & np.uint64(len(total) - 1)).astype(np.uint32) for block in text_blocks(batch.column(0), lower=True)]
            total += np.bincount(np.concatenate([np.zeros(0, np.uint32), *slots]), minlength=len(total))
        slot = np.flatnonzero(total > 2)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], names=["slot", "n"])

    rows = documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(1 << COUNT_BITS, dtype=np.uint64)
    found[rows["slot"].to_numpy()] = np.minimum(255, 6 * np.log2(rows["n"].to_numpy()))
    return found


def _line_sets(block: TextBlock, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each line with a word: its text, its number there and the bounds of its distinct words, rarest first; and those words."""
    text, breaks = block.text_of_word, np.append(0, np.cumsum(block.data == 10))
    line = breaks[block.start] - breaks[block.offsets[text]]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    owner = np.cumsum(new) - 1
    # one number to sort by: the line, then the class of the word, then its hash
    often = classes[(block.word & np.uint64(len(classes) - 1)).astype(np.int64)]
    order = np.argsort((owner.astype(np.uint64) << np.uint64(44)) | (often << np.uint64(36)) | (block.word >> np.uint64(28)))
    word, owner = block.word[order], owner[order]
    once = np.ones(len(word), dtype=bool)
    once[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
    return text[new], line[new], np.searchsorted(owner[once], np.arange(new.sum() + 1)), word[once]


def _short_lists(word: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((word >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def _sketched(documents: DataFrame, classes: Broadcast, percent: int) -> DataFrame:
    """``(doc_id, row, line, key, n, bits, prefix)`` of each line with a word: its set's key, size, bitmap and rarest words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), lower=True):
                text, line, bounds, word = _line_sets(block, classes.value)
                if not len(text):
                    continue
                n, text = np.diff(bounds), pa.array(text + block.rows.start)
                # each word flips a bit: unlike set bits, flipped ones still differ between long lines
                bits = np.bitwise_xor.reduceat(np.uint64(1) << (word & np.uint64(63)), bounds[:-1])
                prefix = n - -(-n * percent // 100) + 1
                starts = np.append(0, np.cumsum(prefix))
                index = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], prefix)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(text), batch.column("row").take(text), pa.array(line, pa.int32()), pa.array(set_key(word, bounds)),
                     pa.array(n, pa.int32()), pa.array(bits.view(np.int64)), _short_lists(word[index], starts)],
                    names=["doc_id", "row", "line", "key", "n", "bits", "prefix"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sketch, f"doc_id {kind}, row long, line int, key long, n int, bits long, prefix array<int>")


def _may_match(percent: int) -> Column:
    """Whether lines ``q`` and ``m`` that share a prefix word can still reach the threshold."""
    both = F.col("q.n") + F.col("m.n")
    # a word that only one line has flips one bit, so no more bits differ than words
    apart = F.bit_count(F.col("q.bits").bitwiseXOR(F.col("m.bits")))
    # the first shared word and all that may follow it on both sides
    rest = F.least(F.col("q.n") - F.col("q.at"), F.col("m.n") - F.col("m.at"))
    return ((100 * F.least("q.n", "m.n") >= percent * F.greatest("q.n", "m.n"))
            & ((100 + percent) * rest >= percent * both) & ((100 + percent) * (both - apart) >= 2 * percent * both))


def _wanted_lines(texts: pa.Array, row: np.ndarray, spots: np.ndarray) -> pa.Array:
    """The lines of the texts whose spot the filter may have seen."""
    lines = pc.split_pattern(texts, "\n")
    text = pc.list_parent_indices(lines).to_numpy()
    number = np.arange(len(text)) - np.searchsorted(text, text)
    return lines.flatten().filter(pa.array(may_contain(spots, row[text] ^ number)))


def _matched(pairs: DataFrame, first: DataFrame, documents: DataFrame, classes: Broadcast, percent: int) -> DataFrame:
    """The pairs ``(key, other)`` whose sets reach the threshold, each once.

    ``first`` has the place where each set occurs first. Only the lines there are split into words again.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    pairs = written(pairs.select("q.key", F.col("m.key").alias("other")).distinct(), "line-pairs")
    seen = broadcast(hash_filter(pairs.select("key").union(pairs.select("other")), FILTER_BITS))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(seen.value, batch.column("key").to_numpy()))).select(["spot"])

    spot = F.col("place.row").bitwiseXOR(F.col("place.line").cast("long"))
    spots = broadcast(hash_filter(first.select("key", spot.alias("spot")).mapInArrow(chosen, "spot long"), FILTER_BITS))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(_wanted_lines(batch.column("text"), batch.column("row").to_numpy(), spots.value), lower=True):
                _, _, bounds, word = _line_sets(block, classes.value)
                yield pa.RecordBatch.from_arrays([pa.array(set_key(word, bounds)), _short_lists(word, bounds)], names=["key", "words"])

    found = documents.select("row", "text").mapInArrow(sets, "key long, words array<int>")
    found = written(found.groupBy("key").agg(F.first("words").alias("words")), "line-words")
    both = F.size(F.array_intersect("words", "_words"))
    return (pairs.join(found, "key").join(found.select(F.col("key").alias("other"), F.col("words").alias("_words")), "other")
            .where((100 + percent) * both >= percent * (F.size("words") + F.size("_words"))).select("key", "other"))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``(row, line)`` of each line that an earlier one matches; ``row`` is a hash of the document's columns.

    Lines match if their sets of words have a Jaccard similarity of ``percent`` / 100
    or more; case does not count. Earlier means a smaller ``doc_id`` (null last), then
    a smaller line number. Lines without words are never listed.
    """
    documents = documents.select("doc_id", F.xxhash64(*documents.columns).alias("row"), "text")
    classes = documents.sparkSession.sparkContext.broadcast(_frequency_classes(documents))
    lines = written(_sketched(documents, classes, percent), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "line")
    first = written(lines.groupBy("key").agg(F.min(place).alias("place"), *[F.first(c).alias(c) for c in ("n", "bits", "prefix")]), "line-sets")

    # Near copies of a line have the last word of the prefix in common, or the one before it.
    last = first.select("key", "n", "bits", "place", F.explode(F.slice("prefix", -F.least(F.size("prefix"), F.lit(2)), 2)).alias("word"), F.lit(0).alias("at"))
    heads = last.groupBy("word", "n", F.pmod("key", F.lit(HEADS)).alias("part")).agg(
        F.min(F.struct("place", "key", "bits")).alias("h"), F.count("*").alias("lines"))
    heads = heads.where(F.col("lines") > 2).select("word", "n", "h.*", F.lit(0).alias("at"))
    tried = last.alias("q").join(heads.alias("m"), (F.col("q.word") == F.col("m.word")) & (F.col("q.n") == F.col("m.n")))
    settled = written(_matched(tried.where(_may_match(percent) & (F.col("m.place") < F.col("q.place"))), first, documents, classes, percent)
                      .select("key").distinct(), "settled-lines")

    members = first.join(settled.withColumn("settled", F.lit(True)), "key", "left").select(
        "key", "n", "bits", F.col("settled").isNull().alias("open"), F.posexplode("prefix").alias("at", "word"))
    # Each pair with an open line once. Both tests name both sides, so that the sides share one shuffle of all members.
    same = F.col("q.open") == F.col("m.open")
    once = (F.col("q.open") | F.col("m.open")) & F.when(same, F.col("q.key") > F.col("m.key")).otherwise(F.col("q.open"))
    pairs = members.alias("q").join(members.alias("m"), (F.col("q.word") == F.col("m.word")) & _may_match(percent) & once)
    places = first.select("key", "place")
    later = (_matched(pairs, first, documents, classes, percent).join(places, "key")
             .join(places.select(F.col("key").alias("other"), F.col("place").alias("_place")), "other")
             .select(F.when(F.col("place") > F.col("_place"), F.col("key")).otherwise(F.col("other")).alias("key")))
    later = settled.union(later).distinct().withColumn("later", F.lit(True))
    repeats = lines.select("key", place.alias("place")).join(first.select("key", F.col("place").alias("_first")), "key").join(later, "key", "left")
    return repeats.where("later or place > _first").select("place.row", "place.line")


def without_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without the lines that repeat an earlier one; adds ``n_removed``.

    A null text stays null; a document may end up empty. Of rows equal in all
    columns the lines count as one document's, so equal rows stay equal.
    """
    removed = repeated_lines(documents, percent).distinct().groupBy("row").agg(F.collect_list("line").alias("_lines"))
    removed = written(removed, "removed-lines")  # frees the shuffles of all lines before the texts are shuffled
    text = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    return (documents.withColumn("row", F.xxhash64(*documents.columns)).join(removed, "row", "left")
            .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(text))
            .withColumn("n_removed", F.greatest(F.size("_lines"), F.lit(0)).cast("long")).drop("row", "_lines"))


def document_lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus matches."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
