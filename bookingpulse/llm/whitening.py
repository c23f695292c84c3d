"""Whitening of embeddings with an exact covariance.

Components become whole numbers, so the covariance can be exact at any number of rows and
in any order of adding. Cross-products are counted bit by bit: each component's distance
from the least one of its block is cut into bit planes, a plane packs one bit of 64 rows
into a word, and the number of rows with bit ``a`` of one component and bit ``b`` of another
is the number of ones in the planes' AND; it weighs ``2 ** (a + b)``. Sums over blocks are whole
numbers of any length. The covariance is centred in whole numbers too, and only then
becomes a matrix of doubles for the eigenvectors, whose size is that of one vector squared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import arrow_function, read_table, written
from bookingpulse.llm.vectors import lists, matrix, usable, whole

#: Components that vary less than this share of all variance are rounding, not directions.
NO_VARIANCE = 1e-13


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit planes of non-negative columns as words of 64 rows, and each plane's column and bit."""
    bits = [int(top).bit_length() for top in values.max(0)]
    column = np.repeat(np.arange(values.shape[1]), bits)
    bit = np.concatenate([np.arange(n) for n in bits]) if len(column) else column
    planes = np.zeros((len(column), -(-len(values) // 64) * 8), dtype=np.uint8)
    packed = np.packbits((values.T[column] >> bit[:, None]) & 1 == 1, axis=1)
    planes[:, : packed.shape[1]] = packed
    return planes.view(np.uint64), column, bit


def cross_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` as whole numbers of any length."""
    n, size = values.shape
    least = values.min(0)
    planes, column, bit = bit_planes(values - least)
    ones = np.zeros((len(planes), len(planes)), dtype=np.int64)
    for i, plane in enumerate(planes):
        ones[i, i:] = np.bitwise_count(plane & planes[i:]).sum(1, dtype=np.int64)
        ones[i:, i] = ones[i, i:]
    weight = np.array([1 << int(b) for b in bit], dtype=object)
    weighed = ones.astype(object) * weight[:, None] * weight
    total = np.zeros((size, size), dtype=object)
    if len(column):
        present, first = np.unique(column, return_index=True)
        total[np.ix_(present, present)] = np.add.reduceat(np.add.reduceat(weighed, first, 0), first, 1)
    low, rest = least.astype(object), (values - least).sum(0).astype(object)
    return total + np.outer(low, rest) + np.outer(rest, low) + n * np.outer(low, low)


def _moments(vectors: DataFrame, length: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, sums of components and of their products, all exact."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((length + 1, length), dtype=object), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"], length).astype(np.int64)
            n += len(x)
            total[0] += x.sum(0).astype(object)
            total[1:] += cross_products(x)
        i, j = np.nonzero(np.arange(-1, length)[:, None] <= np.arange(length))  # the products' upper half
        found = [Decimal(n), *(Decimal(int(v)) for v in total[i, j])] if n else []
        yield pa.RecordBatch.from_arrays([pa.array([-1, *i][: len(found)], pa.int64()), pa.array([-1, *j][: len(found)], pa.int64()),
                                          pa.array(found, pa.decimal128(38, 0))], names=["i", "j", "total"])

    sums = vectors.select("x").mapInArrow(add, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = {(r["i"], r["j"]): int(r["total"]) for r in sums.collect()}  # length squared rows at most
    products = [[found.get((min(i, j) + 1, max(i, j)), 0) for j in range(length)] for i in range(length)]
    return found.get((-1, -1), 0), [found.get((0, j), 0) for j in range(length)], products


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``n`` vectors with component ``sums``, and the eigenvectors of their covariance.

    ``vectors`` has a column for each eigenvector, by falling eigenvalue ``values``.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance; NaN if there is none."""
        total = self.values.sum()
        return self.values / total if total > 0 else np.full(len(self.values), np.nan)

    @property
    def varies(self) -> np.ndarray:
        return np.nan_to_num(self.explained) > NO_VARIANCE

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray, components: int) -> np.ndarray:
        """The first components of each row, of unit variance over the fitted vectors; NaN where nothing varies."""
        varies = self.varies[:components]
        scale = np.where(varies, np.sqrt(np.where(varies, self.values[:components], 1)), np.nan)
        return (self.centred(x) / self.n) @ self.vectors[:, :components] / scale


def fit_whitening(vectors: DataFrame, length: int) -> Whitening:
    """Fit on whole vectors ``x``, each row counting once."""
    n, sums, products = _moments(vectors, length)
    # whole numbers up to the last division, which Python rounds correctly at any length
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / (n * n) if n else 0.0 for j in range(length)] for i in range(length)])
    values, found = np.linalg.eigh(covariance.reshape(length, length))
    return Whitening(n, np.array(sums, dtype=np.int64), np.maximum(values[::-1], 0), found[:, ::-1])


def identity_error(vectors: DataFrame, fit: Whitening, components: int) -> float | None:
    """How far the whitened vectors' covariance is from the identity, at most; measured on ``vectors``."""
    size = int(fit.varies[:components].sum())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            w = fit.whiten(matrix(batch["x"], len(fit.sums)).astype(np.int64), size)
            total += np.vstack([w.sum(0), w.T @ w])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["i", "total"])

    if not size:
        return None
    sums = vectors.select("x").mapInArrow(add, "i long, total double").groupBy("i").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(size * (size + 1))
    for r in sums:
        found[r["i"]] = r["total"] / fit.n
    mean, products = found[:size], found[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def _whole_vectors(vector: str, length: int, scale: int, offset: int) -> Column:
    @arrow_function("array<int>")
    def of(vectors: pa.Array) -> pa.Array:
        return lists(whole(matrix(vectors, length), scale) + offset, pa.int32())

    return of(vector)


def whitened(vectors: DataFrame, vector: str = "embedding", keep: Sequence[str] = ("vec_id",), components: int = 16,
             scale: int = 64, offset: int = 1_000_000) -> tuple[DataFrame, Whitening | None, float | None]:
    """Whitened vectors, what was learned, and the largest error of their covariance.

    The rows have a struct ``row`` of the columns ``keep``, ``deviation`` (squared distance from
    the mean times ``n`` squared, null where it exceeds a long) and ``whitened``, an array of the first
    ``components``, null where the vectors do not vary.

    Components count as ``floor(scale * c) + offset``; equal vectors count once for what is
    learned. Left out are null vectors, those with null or non-finite components, and those
    whose length is not the most frequent one. No vectors give no rows and nothing learned.
    """
    kept, length = usable(vectors, vector)
    rows = kept.select(F.struct(*keep).alias("row"), vector)
    if not length:
        return rows.select("row", F.lit(None).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")).limit(0), None, None
    components = min(components, length)
    different = written(rows.select(_whole_vectors(vector, length, scale, offset).alias("x")).distinct(), "whitening")
    fit = fit_whitening(different, length)

    @arrow_function("struct<deviation:bigint,whitened:array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        x = whole(matrix(vectors, length), scale) + offset
        apart = fit.centred(x)
        fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        values = fit.whiten(x, components)
        flat = pa.array(values.reshape(-1), mask=np.isnan(values.reshape(-1)))
        return pa.StructArray.from_arrays(
            [pa.array((np.where(fits[:, None], apart, 0) ** 2).sum(1), mask=~fits),
             pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * components), flat)], ["deviation", "whitened"])

    return rows.select("row", project(vector).alias("w")).select("row", "w.*"), fit, identity_error(different, fit, components)


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each embedding and each of its first 16 whitened components."""
    rows, fit, error = whitened(read_table(spark, data_dir, "embeddings"))
    explained = [] if fit is None else [None if np.isnan(e) else float(e) for e in fit.explained]
    share = F.get(F.array(*[F.lit(e).cast("double") for e in explained]).cast("array<double>"), F.col("i"))
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(error).cast("double").alias("identity_error"))
