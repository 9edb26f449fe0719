"""Vectors of whole numbers: which rows count, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest sum of products that floating-point numbers add up exactly.
_EXACT = 2.0**53


def is_usable(vector: str) -> Column:
    """Whether a vector is there and holds only finite numbers; an empty one does."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, bad)


def whole_steps(vector: str, steps: int) -> Column:
    """Each component in whole steps of 1/``steps``, rounded down; components that are no finite numbers stay."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * steps).cast("double")))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as the rows of a matrix; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), width))
    ends = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), ends)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(ends) - ends, ends)] = vectors.flatten().to_numpy()
    return out


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number inner products of the rows of ``a`` and ``b``; beyond 2^63 they do not fit a long."""
    if np.sqrt((a**2).sum(axis=1).max(initial=0) * (b**2).sum(axis=1).max(initial=0)) < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)
