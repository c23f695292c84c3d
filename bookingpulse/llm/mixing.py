"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that meet
it, entropy balancing picks those closest to one copy each; they have the form
``min(cap, exp(tilt * size))`` with one tilt for each source. The tilts solve a
convex dual problem: Newton steps over sums that Spark groups by source, from
one row for each source and document size. Rates are then rounded to whole
copies so that the rounding errors of neighbouring sizes cancel out.

The driver holds one row for each source, the unit that weights are given for.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingpulse.llm.frames import WORD_PATTERN, lookup, numbered, read_table, row_hash, rows_once, stored

#: A tilt beyond any document's reach: every document takes the cap.
ALL = 1e12


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def shared_out(sizes: Sequence[int], weights: Sequence[float], budget: float, cap: float) -> list[float]:
    """Split ``budget`` by weight; no share exceeds ``cap`` times its size, and the excess goes to the others by weight."""
    shares = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= cap * sizes[i]]
        for i in full or open_:
            shares[i] = cap * sizes[i] if full else unit * weights[i]
            budget -= shares[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return shares


def _balance(groups: DataFrame, totals: list[int], counts: list[int], targets: list[float], cap: int) -> list[float]:
    """The tilt of each source at which its expected words meet the target, by Newton's method with bisection as a guard."""
    mean = [t / max(1, n) or 1.0 for t, n in zip(totals, counts)]
    low, high = [-60.0] * len(totals), [60.0] * len(totals)
    tilt = [0.0] * len(totals)
    free = {i for i, t in enumerate(targets) if 0 < t < cap * totals[i] * (1 - 1e-9)}
    scaled = F.col("size") / lookup(mean, "double", F.col("source_no"))
    for _ in range(60):
        if not free:
            break
        rate = F.exp(scaled * lookup(tilt, "double", F.col("source_no")))
        words = F.col("documents") * F.col("size") * F.least(rate, F.lit(float(cap)))
        slope = F.when(rate < cap, words * scaled).otherwise(0.0)
        for row in groups.groupBy("source_no").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect():
            i = row["source_no"]
            if i not in free:
                continue
            excess = row["words"] - targets[i]
            if abs(excess) <= 1e-6 * targets[i] or high[i] - low[i] < 1e-12:
                free.discard(i)
                continue
            low[i], high[i] = (low[i], tilt[i]) if excess > 0 else (tilt[i], high[i])
            step = tilt[i] - excess / row["slope"] if row["slope"] else math.inf
            tilt[i] = step if low[i] < step < high[i] else (low[i] + high[i]) / 2
    return [-ALL if t <= 0 else ALL if t >= cap * totals[i] * (1 - 1e-9) else tilt[i] / mean[i]
            for i, t in enumerate(targets)]


def _whole_copies(groups: DataFrame, tilts: list[float], targets: list[float], cap: int) -> DataFrame:
    """Add ``copies``: how many the documents of each source and size get together.

    Sizes are rounded in turn, largest first, each carrying on the error so far.
    What is then missing or too much in words, less than one large document, is
    evened out by single copies of a fitting size.
    """
    rate = F.least(F.exp(F.col("size") * lookup(tilts, "double", F.col("source_no"))), F.lit(float(cap)))
    so_far = Window.partitionBy("source_no").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.when(F.col("size") == 0, 1.0).otherwise(rate) * F.col("documents")
    upto = F.floor(F.sum(wanted).over(so_far) + 0.5)
    groups = (groups.withColumn("upto", upto)
              .withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(Window.partitionBy("source_no").orderBy(F.desc("size"))), F.lit(0)))
              .withColumn("copies", F.greatest(F.lit(0), F.least("copies", cap * F.col("documents")))).drop("upto"))
    groups = stored(groups)
    for _ in range(6):
        words = {r["source_no"]: r["words"] for r in groups.groupBy("source_no").agg(F.sum(F.col("copies") * F.col("size")).alias("words")).collect()}
        missing = [t - words.get(i, 0) for i, t in enumerate(targets)]
        if all(abs(m) <= 0.001 * t for m, t in zip(missing, targets)):
            break
        gap = lookup([float(m) for m in missing], "double", F.col("source_no"))
        room = F.when(gap > 0, F.col("copies") < cap * F.col("documents")).otherwise(F.col("copies") > 0)
        chosen = groups.where(room & (F.abs(F.abs(gap) - F.col("size")) < F.abs(gap))).groupBy("source_no").agg(
            F.min_by("size", F.struct(F.abs(F.abs(gap) - F.col("size")), "size")).alias("size")).collect()
        if not chosen:
            break
        sizes = [-1] * len(targets)
        for row in chosen:
            sizes[row["source_no"]] = row["size"]
        groups = groups.withColumn("copies", F.col("copies") + F.when(
            F.col("size") == lookup(sizes, "long", F.col("source_no")), F.signum(gap).cast("long")).otherwise(0))
    return groups


def balanced_copies(sized: DataFrame, weights: Callable[[int], float], total: float, cap: int = 2) -> DataFrame:
    """How many copies of each document a mix takes.

    ``sized`` is a stored table with ``source`` and ``size`` (words). Sources in
    code-point order, null last, have the weights ``weights(0)``, ``weights(1)``, ...
    and share ``total`` times all words; none gets more than ``cap`` times its own
    words and no document more than ``cap`` copies. Documents of one source and
    size are told apart by a hash of their columns, so a rerun takes the same
    ones. Documents without words get one copy, which weighs nothing.
    Adds ``source_size``, ``target`` and ``copies``.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).orderBy(
        F.asc_nulls_last("source")).collect()
    totals, counts = [r["words"] for r in found], [r["documents"] for r in found]
    targets = shared_out(totals, [weights(i) for i in range(len(found))], total * sum(totals), cap)
    known = json.dumps([r["source"] for r in found if r["source"] is not None])
    names = F.array_position(F.from_json(F.lit(known), F.lit("array<string>")), F.col("source"))
    sized = stored(sized.withColumn("source_no", F.coalesce(names.cast("int") - 1, F.lit(len(found) - 1))))
    groups = stored(sized.groupBy("source_no", "size").agg(F.count("*").alias("documents")))
    tilts = _balance(groups, totals, counts, targets, cap)
    groups = _whole_copies(groups, tilts, targets, cap)
    ranked = numbered(sized, ["source_no", "size"], [c for c in sized.columns if c not in ("source_no", "size")], "rank")
    own = F.floor(F.col("copies") / F.col("documents")) + (F.col("rank") < F.col("copies") % F.col("documents")).cast("long")
    return (ranked.join(groups, ["source_no", "size"])
            .withColumn("source_size", lookup(totals, "long", F.col("source_no")))
            .withColumn("target", lookup(targets, "double", F.col("source_no")))
            .withColumn("copies", own).drop("rank", "documents", "source_no"))


def weights_in_turn(index: int) -> float:
    """Weights 3, 1 and 2, repeating."""
    return (3.0, 1.0, 2.0)[index % 3]


def mixed(documents: DataFrame, weights: Callable[[int], float] = weights_in_turn, total: float = 1.5, cap: int = 2) -> DataFrame:
    """The mix itself: documents repeated as often as it takes them, those it leaves out gone.

    Rows equal in all columns come as often as the mix takes all of them together.
    """
    sized = stored(documents.select("source", word_count("text").alias("size"), row_hash(documents).alias("_row")))
    copies = stored(balanced_copies(sized, weights, total, cap).groupBy("_row").agg(
        F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0"))
    return (rows_once(documents, copies).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes from each document; sources share one and a half times all words, by weight."""
    documents = read_table(spark, data_dir, "documents")
    sized = stored(documents.select("doc_id", "source", word_count("text").alias("size")))
    return balanced_copies(sized, weights_in_turn, total=1.5).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
