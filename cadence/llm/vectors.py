"""Embedding vectors in tables, as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more count as not finite; no embedding has them.
LIMIT = float(1 << 20)


def usable_vectors(rows: DataFrame, vector_col: str = "vector") -> tuple[DataFrame, int]:
    """Rows whose vector has only finite entries and the usual length, and that length.

    The usual length is that of most such vectors, the greater one in a tie;
    it is 0 if there is none.
    """
    def finite(entry):
        return entry.isNotNull() & (entry > -LIMIT) & (entry < LIMIT)

    kept = rows.where((F.size(vector_col) > 0) & F.forall(vector_col, finite))
    lengths = kept.groupBy(F.size(vector_col).alias("length")).agg(F.count("*").alias("held"))
    usual = lengths.agg(F.max(F.struct("held", "length"))["length"]).first()[0] or 0
    return kept.where(F.size(vector_col) == usual), usual


def whole_numbers(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    """Every entry times ``scale``, rounded down; one row per vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries.reshape(-1, length) * scale)


def repeated_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    bounds = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(matrix.ravel()))
