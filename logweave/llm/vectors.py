"""Embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sums of products of two vectors of up to 2,048 entries below this fit a 64-bit integer.
LIMIT = 1 << 26


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the entries of ``embedding`` times ``scale``, rounded down.

    Vectors that are null, or have an entry that is null, not finite or at least ``LIMIT`` after
    scaling, are left out.
    """
    scaled = F.transform("embedding", lambda c: c.cast("double") * scale)
    usable = vectors.where(F.forall("embedding", lambda c: F.abs(c.cast("double")) * scale < LIMIT))
    return usable.select(F.col("vec_id").cast("long"), F.transform(scaled, lambda c: F.floor(c).cast("int")).alias("x"))


def extent(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors and the length of the longest."""
    n, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    return n, width or 0


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of a column as rows of ``width`` entries; shorter ones are followed by zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows
