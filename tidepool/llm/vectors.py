"""Vectors as numpy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value

ship_by_value(__name__)


def is_complete(vector: Column) -> Column:
    """True for a vector with components that are all finite numbers."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(number) > 0) & finite, F.lit(False))


def matrices(ids: pa.Array, vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix of doubles) for each vector length that occurs."""
    keys, lengths = ids.to_numpy(zero_copy_only=False), pa.compute.list_value_length(vectors).to_numpy(
        zero_copy_only=False)
    values, found = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), []
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        found.append((keys[rows], values[starts[rows][:, None] + np.arange(n)]))
    return found
