"""Whole-number vectors, so that distances and inner products are exact and every order of adding them agrees."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_vector(vector: Column, scale: int, dimensions: int) -> Column:
    """``floor(scale * x)`` of every component x, or null for a vector that can't take part.

    Such are null vectors, those of another length, and those with a null, non-finite or
    very large component. Very large means that the inner product of two such vectors
    could pass 2**53, beyond which a double no longer holds every whole number; for 64
    dimensions this is a scaled component above 11.8 million.
    """
    largest = isqrt(2**53 // dimensions) / scale
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < largest))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(vectors: pa.ListArray | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of 64-bit numbers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.int64)
