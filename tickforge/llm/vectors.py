"""Vector columns: which vectors count, and how a batch of them becomes a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether the vector is there and none of its components is null, NaN or infinite."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & numbers, F.lit(False))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of doubles; shorter ones end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
