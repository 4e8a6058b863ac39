"""Vectors with whole components, and their way into numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined components."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def fixed_point(vector: Column, scale: int) -> Column:
    """The largest whole numbers not above ``scale`` times each component, so that sums and
    products are exact and the same in any order."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A row per vector, with zeros at the end of those shorter than ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.asarray(vectors.value_lengths())
    values = np.asarray(vectors.flatten())
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    padded = np.zeros((len(sizes), width), dtype=values.dtype)
    padded[np.arange(width) < sizes[:, None]] = values
    return padded
