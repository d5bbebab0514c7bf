"""Helpers for tables with a column of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True if the vector is not null and holds neither nulls nor non-finite numbers."""
    number = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def as_matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector in its own number type; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), dtype=values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix
