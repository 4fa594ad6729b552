"""Vectors held in array columns, as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether the vector is there and none of its components is null, infinite or not a number."""
    broken = lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, broken)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` columns; shorter ones end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), dtype=values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
