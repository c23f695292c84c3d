"""Compression of embeddings to a few bytes: product quantisation with exact whole-number k-means.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest of 256 codebook entries. Entries start as the parts of the first vectors and
move to the mean of their members for some rounds.

Most parts stay with their entry from one round to the next, so distances are kept,
not measured again. Each part keeps its ``b`` closest entries with a lower bound of the
distance to each, in order, and one outer bound for all other entries. When the
entries move, the bounds shrink by how far. Only entries whose bound no longer rules
them out are measured, in whole numbers, so ties are exact; only a part whose outer
bound fails is compared with the whole codebook. After each round ``b`` follows how deep
the parts had to look.

The bounds travel with the vectors in a table written once a round. The driver sees sums
and counts of each entry, never vectors beyond the first ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import read_table, written
from bookingpulse.llm.vectors import lists, matrix, usable, whole

#: Squared distance beyond all others, and its root.
FAR, FAR_ROOT = 1 << 62, 1 << 31
#: Rows compared with the whole codebook at a time.
BLOCK_ROWS = 2048
#: The list of closest entries serves this share of the parts without a full search.
SERVED = 0.9


def _root(squares: np.ndarray) -> np.ndarray:
    """The whole part of each square root."""
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return root - (root * root > squares)


def _squares(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts to all entries."""
    small = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)) ** 2 * 4 * parts.shape[1] < 1 << 52
    kind = np.float64 if small else np.int64  # doubles of this size are exact and multiply faster
    x, c = parts.astype(kind), book.astype(kind)
    return ((x * x).sum(1)[:, None] + (c * c).sum(1) - 2 * (x @ c.T)).astype(np.int64)


def full_search(parts: np.ndarray, book: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry first, then the others of the ``b`` closest; their bounds and the outer one; the least squares.

    ``near`` is padded with ``len(book)``, which stands for no entry.
    """
    near, low = np.full((len(parts), b), len(book)), np.full((len(parts), b + 1), FAR_ROOT)
    least = np.zeros(len(parts), dtype=np.int64)
    take = min(b, len(book))
    for at in range(0, len(parts), BLOCK_ROWS):
        rows = slice(at, at + BLOCK_ROWS)
        squares = np.column_stack([_squares(parts[rows], book), np.full(len(parts[rows]), FAR)])
        best = squares.argmin(1)[:, None]  # the first of equals
        least[rows] = np.take_along_axis(squares, best, 1)[:, 0]
        np.put_along_axis(squares, best, -1, 1)
        closest = np.argpartition(squares, take, 1)[:, : take + 1]
        found = np.take_along_axis(squares, closest, 1)
        order = found.argsort(1)
        found = np.take_along_axis(found, order, 1)
        found[:, 0] = least[rows]
        near[rows, :take] = np.take_along_axis(closest, order, 1)[:, :take]
        low[rows, :take], low[rows, b] = _root(found[:, :take]), _root(found[:, take])
    return near, low, least


def bounded_search(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray,
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``full_search``, from the lists and bounds before the entries ``moved``; also how deep each part had to look."""
    b = near.shape[1]
    book_, moved_ = np.vstack([book, np.zeros_like(book[:1])]), np.append(moved, 0)
    low = low - np.column_stack([moved_[near], np.full(len(near), moved.max(initial=0))])
    squares = np.full(near.shape, FAR)
    squares[:, 0] = ((parts - book_[near[:, 0]]) ** 2).sum(1)
    open_ = (low[:, 1:b] <= 0) | (low[:, 1:b] ** 2 <= squares[:, :1])
    row, place = np.nonzero(open_ & (near[:, 1:] < len(book)))
    squares[row, place + 1] = ((parts[row] - book_[near[row, place + 1]]) ** 2).sum(1)
    measured = squares < FAR
    low[:, :b] = np.where(measured, _root(squares), low[:, :b])
    least = squares.min(1)
    best = np.where(squares == least[:, None], near, len(book)).min(1)
    depth = 1 + np.where(measured, np.arange(b), 0).max(1)
    # the nearest goes first, the others by their bounds
    order = np.where(near == best[:, None], -1, low[:, :b]).argsort(1, kind="stable")
    near, low[:, :b] = np.take_along_axis(near, order, 1), np.take_along_axis(low[:, :b], order, 1)
    unsure = np.flatnonzero((low[:, b] <= 0) | (low[:, b] ** 2 <= least))
    near[unsure], low[unsure], least[unsure] = full_search(parts[unsure], book, b)
    depth[unsure] = b + 1
    return near, low, least, depth


def resized(near: np.ndarray, low: np.ndarray, b: int, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists cut or padded to ``b`` entries; what is cut falls under the outer bound."""
    old = near.shape[1]
    if b < old:
        return near[:, :b].copy(), np.column_stack([low[:, :b], low[:, b:].min(1)])
    more = b - old
    return (np.pad(near, ((0, 0), (0, more)), constant_values=entries),
            np.column_stack([low[:, :old], np.full((len(low), more), FAR_ROOT), low[:, old]]))


def _assigned(rows: DataFrame, books: np.ndarray, before: np.ndarray | None, sizes: Sequence[int], last: Sequence[int],
              scale: int) -> DataFrame:
    """One round over all vectors: their nearest entries, lists and bounds. Lists had ``last`` entries and now have ``sizes``."""
    parts, _, width = books.shape
    moved = None if before is None else np.array([_root(((a - b) ** 2).sum(1)) + 1 for a, b in zip(books, before)])
    if moved is not None:
        moved[(books == before).all(2)] = 0

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], parts * width)
            x = whole(x, scale) if moved is None else x.astype(np.int64)
            found = []
            if moved is not None:
                near_, low_ = matrix(batch["near"], sum(last)), matrix(batch["low"], sum(last) + parts)
            for p in range(parts):
                part = x[:, p * width: (p + 1) * width]
                if moved is None:
                    found.append((*full_search(part, books[p], sizes[p]), np.full(len(part), sizes[p] - 1)))
                    continue
                at = sum(last[:p])
                near, low = resized(near_[:, at: at + last[p]].astype(np.int64), low_[:, at + p: at + p + last[p] + 1],
                                    sizes[p], len(books[p]))
                found.append(bounded_search(part, books[p], moved[p], near, low))
            near, low, least, depth = zip(*found)
            yield pa.RecordBatch.from_arrays([
                batch["row"], lists(x, pa.int32()), lists(np.hstack(near), pa.int32()), lists(np.hstack(low), pa.int64()),
                lists(np.column_stack([n[:, 0] for n in near]), pa.int32()), lists(np.column_stack(depth), pa.int32()),
                pa.array(sum(least))], names=["row", "x", "near", "low", "code", "depth", "error"])

    return rows.mapInArrow(assign, f"row {rows.schema['row'].dataType.simpleString()}, x array<int>, near array<int>, "
                                   "low array<bigint>, code array<int>, depth array<int>, error bigint")


def _totals(assigned: DataFrame, parts: int, entries: int, width: int) -> dict[tuple[int, str, int], tuple[int, list[int]]]:
    """Members and component sums of each ``(part, 'entry', index)``, and parts of each ``(part, 'depth', depth)``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((parts, entries, width), dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        depths = np.zeros((parts, entries + 4), dtype=np.int64)  # lists hold two entries at least, and one more means a full search
        for batch in batches:
            x, code, depth = (matrix(batch[c], n) for c, n in (("x", parts * width), ("code", parts), ("depth", parts)))
            for p in range(parts):
                np.add.at(total[p], code[:, p], x[:, p * width: (p + 1) * width])
                members[p] += np.bincount(code[:, p], minlength=entries)
                depths[p] += np.bincount(depth[:, p], minlength=entries + 4)
        for kind, counts in (("entry", members), ("depth", depths)):
            p, i = np.nonzero(counts)
            sums = total[p, i] if kind == "entry" else np.zeros((len(p), width), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(p), pa.array([kind] * len(p), pa.string()), pa.array(i), pa.array(counts[p, i]),
                                              lists(sums, pa.int64())], names=["part", "kind", "i", "n", "sums"])

    found = assigned.select("x", "code", "depth").mapInArrow(add, "part long, kind string, i long, n long, sums array<long>")
    found = found.groupBy("part", "kind", "i").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    return {(r["part"], r["kind"], r["i"]): (r["n"], r["sums"]) for r in found.collect()}  # parts x entries rows at most


def _list_size(depths: dict[int, int], b: int, entries: int) -> int:
    """How many closest entries to keep, given how many parts had to look how deep; beyond ``b`` means a full search."""
    seen, goal = 0, SERVED * sum(depths.values())
    for depth in sorted(depths):
        seen += depths[depth]
        if seen >= goal:
            return min(max(2, depth + 1) if depth <= b else 2 * b, max(2, entries // 4))
    return b


def vector_codes(vectors: DataFrame, vector: str = "embedding", order: str = "vec_id", keep: Sequence[str] = ("vec_id", "label"),
                 parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                 closest: int = 8) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as ``[part, entry, component]``.

    The rows have a struct ``row`` of the columns ``keep``, ``code`` (an entry index for each
    part) and ``error`` (squared distance to the coded vector, in units of ``1 / scale``).
    Components become whole numbers ``floor(scale * c)``, which saturate at 2**26. The first
    ``entries`` vectors by ``order`` (nulls last, ties by content) are the first codebook; equal
    distances go to the lower index, and an entry without members stays.

    Left out are null vectors, those with null or non-finite components, and those whose
    length is not the most frequent one. ``parts`` must divide that length. Rows that come
    repeatedly count repeatedly. No vectors give no rows and codebooks without entries.
    """
    kept, length = usable(vectors, vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    rows = kept.select(F.struct(*keep).alias("row"), F.col(vector).alias("x"), F.col(order).alias("_order"))
    seeds = rows.orderBy(F.col("_order").asc_nulls_last(), "x").limit(entries).select("x").collect() if length else []
    books = whole(np.array([r["x"] for r in seeds], dtype=np.float64).reshape(len(seeds), parts, width), scale).transpose(1, 0, 2)
    rows, before, last, sizes = rows.select("row", "x"), None, [], [max(2, min(closest, len(seeds)))] * parts
    if not seeds:
        return rows.select("row", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), books
    for _ in range(rounds):
        rows = written(_assigned(rows, books, before, sizes, last, scale), "vector-codes")
        totals, before = _totals(rows, parts, len(seeds), width), books
        books = books.copy()
        for (part, kind, i), (n, sums) in totals.items():
            if kind == "entry":
                books[part, i] = [s // n for s in sums]
        last = sizes
        sizes = [_list_size({i: n for (q, kind, i), (n, _) in totals.items() if q == p and kind == "depth"}, last[p], len(seeds))
                 for p in range(parts)]
    return _assigned(rows, books, before, sizes, last, scale).select("row", "code", "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every embedding, its error, and the error of all embeddings with its label."""
    coded, books = vector_codes(read_table(spark, data_dir, "embeddings"))
    digits = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    coded = written(coded.select("row.vec_id", "row.label", digits.alias("code"), "error"), "embedding-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
