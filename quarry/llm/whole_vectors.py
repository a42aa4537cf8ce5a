"""Embedding columns as matrices of whole numbers, on which sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Scaled components beyond this, 2**20 before scaling, count as this, so that sums of products fit 64 bits.
LARGEST = 1 << 28


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent number of components, the smaller one of two as frequent; 0 if there is no vector."""
    sizes = vectors.where(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("n")).count()
    row = sizes.orderBy(F.desc("count"), "n").first()
    return row["n"] if row else 0


def whole_rows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``length`` finite components, and ``floor(256 * x)`` of these rows' components."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False)
    x = column.filter(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(x).all(axis=1)
    usable[usable] = finite
    return usable, np.clip(np.floor(SCALE * x[finite]), -LARGEST, LARGEST).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    high = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if high < 1 << 53:  # doubles hold every partial sum
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T
