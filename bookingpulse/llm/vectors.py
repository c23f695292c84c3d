"""Embedding vectors as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole components saturate here, far outside any embedding, so that sums of squares fit 64 bits.
LIMIT = 1 << 26


def is_finite(vector: str) -> Column:
    """Whether the vector is there and all its components are finite numbers."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(good, F.lit(False))


def usable(vectors: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector is finite and as long as most are, and that length (0 for none)."""
    kept = vectors.where(is_finite(vector) & (F.size(vector) > 0))
    sizes = kept.groupBy(F.size(vector).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    length = common["size"] if common else 0
    return kept.where(F.size(vector) == length), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """A row for each vector; all have ``length`` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * component)``."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LIMIT, LIMIT).astype(np.int64)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a list array."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1), kind))
