"""Near-duplicate documents by an exact Jaccard join on word n-grams.

1. Every text becomes its set of word n-grams; equal sets are one node from here on.
2. A pair that reaches the threshold shares one of the rarest n-grams of either
   side (prefix filter). Only n-grams that more than one document holds can do
   so. Rarity is counted on a fixed share of all possible n-grams, which comes
   first in the order; n-grams outside it complete the prefixes of the few texts
   that need them.
3. Texts that share a prefix n-gram, directly or through others, form a
   candidate family. Each member is compared with the family's first member.
4. Members that this does not settle search the whole family by T-occurrence:
   the short inverted lists are merged and counted, the long ones only probed
   for texts that can still reach the required overlap (DivideSkip). A family
   of any size is cut into blocks, so no task holds more than two of them.
5. Links become components.

Families of near copies are settled by step 3 in one comparison each, so a
group that holds a third of the corpus costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.components import connected_components
from bookingpulse.llm.frames import arrow_function, hash_filter, may_contain, read_table, row_hash, rows_once, stored
from bookingpulse.llm.words import mix, ngrams, text_blocks

#: About so many n-grams (8 bytes each) make a block of a family's search.
BLOCK_GRAMS = 1_000_000


def counted_below(percent: int) -> int:
    """N-grams whose hash is below this have their frequency counted: enough of them to choose rare prefixes from."""
    return min(2 ** 64 - 1, int(1.4 * (100 - percent) / 100 * 2 ** 64))


def word_sets(texts: pa.Array, size: int):
    """For each block of texts: the sorted distinct n-grams, and the bounds of each text's own."""
    for block in text_blocks(texts, lower=True):
        gram, at = ngrams(block, size)
        text = block.text_of_word[at]
        order = np.lexsort((gram, text))
        gram, text = gram[order], text[order]
        new = np.ones(len(gram), dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
        gram, text = gram[new], text[new]
        yield gram, np.searchsorted(text, np.arange(len(block.first)))


def set_key(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set; two of ten billion different sets may meet by chance."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(gram), dtype=np.uint64)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def value_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def ngram_sketch(text: str, size: int, percent: int) -> Column:
    """``struct<n_grams, key, prefix, counted>`` of each whole text.

    ``prefix`` is how many n-grams the prefix filter needs; ``counted`` holds
    those that come first in the order, so many at least.
    """
    limit = np.uint64(counted_below(percent))

    @arrow_function("struct<n_grams:long,key:long,prefix:int,counted:array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for gram, bounds in word_sets(texts, size):
            n = np.diff(bounds)
            prefix = n - -(-n * percent // 100) + (n > 0)
            low = np.add.reduceat(np.append(gram < limit, False).astype(np.int64), bounds[:-1]) * (n > 0) if len(n) else n
            take = np.maximum(prefix, low)  # sets ascend, so the counted n-grams come first
            starts = np.concatenate(([0], np.cumsum(take)))
            index = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], take)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(set_key(gram, bounds)), pa.array(prefix, pa.int32()),
                 value_lists(gram[index], starts)], names=["n_grams", "key", "prefix", "counted"]))
        return pa.chunked_array(parts, type=_SKETCH).combine_chunks() if parts else pa.array([], _SKETCH)

    return of(text)


_SKETCH = pa.struct([("n_grams", pa.int64()), ("key", pa.int64()), ("prefix", pa.int32()), ("counted", pa.list_(pa.int64()))])


def _occurring(lists: str, keys: DataFrame) -> Column:
    """The lists without most of the values that are not among ``keys``."""
    seen = keys.sparkSession.sparkContext.broadcast(hash_filter(keys))

    @arrow_function("array<long>")
    def of(values: pa.Array) -> pa.Array:
        flat, ends = values.flatten().to_numpy(), np.cumsum(pc.list_value_length(values).to_numpy())
        keep = may_contain(seen.value, flat)
        return value_lists(flat[keep], np.append(0, np.append(0, np.cumsum(keep))[ends]))

    return of(lists)


def candidate_families(sketched: DataFrame, percent: int) -> DataFrame:
    """``(node, root)``: sets that share a prefix n-gram, directly or through others."""
    # an unshared n-gram takes up a place in the prefix and leads nowhere
    held = sketched.where("n_grams > 0").select("key", (F.col("prefix") - F.size("counted")).alias("slack"), "counted")
    shared = stored(held.select(F.explode("counted").alias("gram")).groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1"))
    # most n-grams occur once; the filter drops nearly all of them before the join
    held = held.select("key", "slack", F.explode(_occurring("counted", shared.select("gram"))).alias("gram"))
    # counted n-grams first, the rarest of them first; flipping the sign bit orders hashes as unsigned numbers
    outside = F.col("gram").bitwiseXOR(F.lit(-2 ** 63)) >= F.lit(counted_below(percent) - 2 ** 63)
    place = F.struct(outside.alias("outside"), F.when(outside, 0).otherwise(F.col("texts")).alias("texts"), "gram")
    prefixes = (held.join(shared, "gram").groupBy("key", "slack")
                .agg(F.sort_array(F.collect_set(place)).alias("grams"))
                .where(F.size("grams") + F.col("slack") > 0)
                .select("key", F.explode(F.slice("grams", F.lit(1), F.size("grams") + F.col("slack"))).alias("place")))
    postings = stored(prefixes.select("key", "place.gram"))
    first = postings.groupBy("gram").agg(F.min("key").alias("b"))
    return connected_components(postings.join(first, "gram").select(F.col("key").alias("a"), "b"))


@arrow_function("boolean")
def _linked(ours: pa.Array, theirs: pa.Array, percent: pa.Array) -> pa.Array:
    """Whether two sorted sets reach the threshold."""
    out = []
    for a, b, p in zip(ours, theirs, percent.to_pylist()):
        a, b = a.values.to_numpy(), b.values.to_numpy()
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * both >= p * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


class InvertedLists:
    """The n-grams of some sets, each with the ascending positions of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[order], owner[order]

    def search(self, query: np.ndarray, percent: int, skip: int = -1) -> np.ndarray:
        """Positions of the sets other than ``skip`` that reach ``percent`` Jaccard similarity with the query."""
        low, high = np.searchsorted(self.grams, query, "left"), np.searchsorted(self.grams, query, "right")
        needed = -(-len(query) * percent // 100)  # a set that reaches the threshold shares at least so many
        order = np.argsort(high - low, kind="stable")
        low, size = low[order], (high - low)[order]
        n_long = min(needed - 1, int(needed / (np.log(max(1, size[-1])) + 1)))
        short = len(query) - n_long
        starts = np.cumsum(size[:short]) - size[:short]
        merged = self.owner[np.arange(size[:short].sum()) + np.repeat(low[:short] - starts, size[:short])]
        overlap = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero(overlap >= needed - n_long)
        found = found[found != skip]
        overlap = overlap[found]
        for left in range(n_long - 1, -1, -1):
            if not len(found):
                break
            inverted = self.owner[low[-1 - left]: low[-1 - left] + size[-1 - left]]
            if len(inverted):
                at = np.minimum(np.searchsorted(inverted, found), len(inverted) - 1)
                overlap = overlap + (inverted[at] == found)
            alive = overlap >= needed - left
            found, overlap = found[alive], overlap[alive]
        return found[100 * overlap >= percent * (len(query) + self.sizes[found] - overlap)]


def _connecting_links(table: pa.Table, percent: int) -> pa.Table:
    """Links of a block of queries to a block of members, enough to connect whatever is linked."""
    keys, is_query = table["key"].to_numpy(), table["is_query"].to_numpy()
    sets = [s.values.to_numpy() for s in table["grams"].combine_chunks()]
    member = np.flatnonzero(~is_query)
    if not len(member):  # few long texts can leave a block empty
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    lists, position = InvertedLists([sets[i] for i in member]), {k: i for i, k in enumerate(keys[member].tolist())}
    different, node = np.unique(keys, return_inverse=True)
    group, links = np.arange(len(different)), []
    for q in np.flatnonzero(is_query):
        for hit in member[lists.search(sets[q], percent, position.get(int(keys[q]), -1))]:
            if group[node[hit]] != group[node[q]]:
                links.append((keys[q], keys[hit]))
                group[group == group[node[hit]]] = group[node[q]]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def compared_with_first(members: DataFrame, place: str, percent: int) -> DataFrame:
    """Add ``first_key``, the member of the family with the lowest ``place``, and ``settled``: it is that one or linked with it."""
    members = stored(members)  # read three times below
    first = members.groupBy("root").agg(F.min(F.struct(F.col(place).alias("_place"), "key")).alias("_f")).select("root", F.col("_f.key").alias("first_key"))
    first = members.join(first, "root").where("key = first_key").select("root", "first_key", F.col("grams").alias("_grams"))
    return stored(members.join(first, "root").withColumn(
        "settled", (F.col("key") == F.col("first_key")) | _linked("grams", "_grams", F.lit(percent))).drop("_grams"))


def search_families(tried: DataFrame, search: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``search`` for the unsettled members of each family against all its members, a pair of blocks at a time."""
    n = F.size("grams").cast("long")
    sizes = tried.groupBy("root").agg(F.count("*").alias("members"), F.sum(n).alias("all"), F.sum(F.when(~F.col("settled"), n)).alias("open"))
    # in a family of two the only pair has been compared
    sizes = sizes.where("open > 0 and members > 2").select(
        "root", F.ceil(F.col("all") / BLOCK_GRAMS).cast("int").alias("blocks"),
        F.ceil(F.col("open") / BLOCK_GRAMS).cast("int").alias("query_blocks"))
    searched = tried.join(sizes, "root")
    columns = [c for c in tried.columns if c != "settled"] + ["blocks", "query_blocks"]
    own, every = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))
    indexed = searched.select(*columns, F.lit(False).alias("is_query"), own.alias("block"), every.alias("query_block"))
    own, every = F.pmod(F.xxhash64("key"), F.col("query_blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = searched.where("not settled").select(*columns, F.lit(True).alias("is_query"), every.alias("block"), own.alias("query_block"))
    # Rows lie where their family does. One pair of blocks is searched there; a large family's pairs are dealt out anew,
    # by a key of their own, since grouping by the family and more would leave them all in its task.
    both = indexed.unionByName(queries)
    several = (F.col("blocks") > 1) | (F.col("query_blocks") > 1)
    spread = both.where(several).groupBy(F.struct("root", "block", "query_block")).applyInArrow(search, schema)
    return both.where(~several).groupBy("root").applyInArrow(search, schema).unionByName(spread)


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all members of a family that the threshold connects."""
    tried = compared_with_first(members, "key", percent)
    found = search_families(tried, lambda table: _connecting_links(table, percent), "a long, b long")
    return tried.where("settled").select(F.col("key").alias("a"), F.col("first_key").alias("b")).unionByName(found)


def whole_sets(documents: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """``(key, grams)``: the whole sets of the texts whose key is among ``keys``, and of a few others; a set may come more than once."""
    seen = documents.sparkSession.sparkContext.broadcast(hash_filter(keys))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # a task hands on each set once, however many copies it reads
        for batch in batches:
            for gram, bounds in word_sets(batch.column(0), size):
                keys, n = set_key(gram, bounds), np.diff(bounds)
                new = may_contain(seen.value, keys.view(np.uint64)) & (n > 0)
                for i in np.flatnonzero(new):
                    new[i] = keys[i] not in sent
                    sent.add(keys[i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new]), value_lists(gram[np.repeat(new, n)], np.append(0, np.cumsum(n[new])))], names=["key", "grams"])

    return documents.select("text").mapInArrow(likely, "key long, grams array<long>")


def family_sets(documents: DataFrame, families: DataFrame, size: int) -> DataFrame:
    """``(root, key, grams)``: the whole set of each text in a family, one row for equal sets."""
    families = stored(families.select(F.col("node").alias("key"), "root").union(families.select("root", "root").distinct()))
    sets = whole_sets(documents, families.select("key"), size)
    return sets.join(families, "key").groupBy("root", "key").agg(F.first("grams").alias("grams"))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's columns but the text, with ``n_grams``, ``key`` and ``component``.

    Documents of one component are linked by pairs whose sets of ``size``-word
    n-grams have a Jaccard similarity of ``percent`` / 100 or more. ``key`` stands
    for the set; ``component`` is null for documents without words, which are
    linked with nothing. A text of fewer words is one n-gram.
    """
    rest = [c for c in documents.columns if c != "text"]
    sketched = stored(documents.select(*rest, ngram_sketch("text", size, percent).alias("_s")).select(*rest, "_s.*"))
    sets = family_sets(documents, candidate_families(sketched, percent), size)
    linked = connected_components(_family_links(sets, percent))
    return (sketched.drop("prefix", "counted").join(linked.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("component", F.when(F.col("n_grams") > 0, F.coalesce("root", "key"))).drop("root"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document at 85% similarity of 4-word n-grams, named by its smallest id."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), size=4, percent=85)
    found = stored(found)
    smallest = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, and every document without words; columns unchanged.

    The smallest id stays, and of several rows with it the first by a hash of all
    columns. Rows equal in all columns are one document and come once.
    """
    found = stored(near_duplicates(documents.select("doc_id", "text", row_hash(documents).alias("_row")), size, percent))
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = found.where("component is not null").groupBy("component").agg(F.min(best).alias("best")).select("best._row")
    kept = kept.union(found.where("component is null").select("_row")).distinct()
    rows = found.groupBy("_row").agg(F.count("*").alias("_rows"))
    return rows_once(documents, stored(kept.join(rows, "_row"))).select(*documents.columns)
