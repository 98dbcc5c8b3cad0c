"""Whitens embeddings: uncorrelated components of equal variance, largest first.

Entries are taken as whole numbers of a fixed step, so that the sums over all
vectors are exact and the same in any order.  Spark adds up one small matrix
per task; only sums as large as one vector, or its square, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.eigenvectors import refined_eigenvectors
from cadence.llm.vectors import repeated_lists, usable_vectors, whole_numbers

COLUMNS = "component int, n long, deviation long, whitened double, explained double, identity_error double"
#: Components with less than this part of the largest variance have none but rounding errors.
_NO_VARIANCE = 1e-14


def _sums(rows: DataFrame, entries, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors there are, their sum, and the sum of their products with themselves.

    ``entries`` turns a column of vectors into a matrix of ``width`` columns.
    """
    def added(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares, n = np.zeros(width), np.zeros((width, width)), 0
        for part in parts:
            own = entries(part.column(0))
            total, squares, n = total + own.sum(0), squares + own.T @ own, n + len(own)
        if n:
            sums = np.vstack([np.full(width, float(n)), total, squares])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 2)), repeated_lists(sums)], ["line", "sums"])

    lines = rows.select("vector").mapInArrow(added, "line long, sums array<double>")
    lines = lines.select("line", F.posexplode("sums").alias("at", "sum")).groupBy("line", "at").agg(F.sum("sum"))
    sums = np.zeros((width + 2, width))
    for line, at, value in lines.collect():
        sums[line, at] = value
    return int(sums[0, 0]), sums[1], sums[2:]


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8,
           scale: int = 1024) -> DataFrame:
    """One row per usable vector and component: id, component, n, deviation, whitened, explained, identity_error.

    An entry c counts as the whole number x = floor(scale * c); a number added
    to all x would change nothing.  ``n`` vectors are usable.  ``deviation`` is
    the exact sum of (n * x - sum of x) ** 2 over the entries, null if it
    exceeds a long.  ``whitened`` is the vector's place on the component in
    standard deviations, null on a component without variance, and
    ``explained`` the component's part of all variance.  ``identity_error``
    compares the covariance of the whitened values, taken from the values
    themselves, with the identity.

    Vectors that are null or empty, hold a null or an entry that isn't finite,
    or have another length than most, have no rows.  Repeated rows count and
    return by themselves.  Other columns are ignored, whatever their names.
    """
    components, scale = int(components), int(scale)
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    rows, length = usable_vectors(rows)
    schema = f"id {id_type}, {COLUMNS}"
    if not length:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    n, total, _ = _sums(rows, lambda vectors: whole_numbers(vectors, length, scale), length)
    total = [int(value) for value in total]
    centre = np.array([(2 * value + n) // (2 * n) for value in total], np.int64)
    rest = np.array([value - n * int(middle) for value, middle in zip(total, centre)], np.int64)

    def centred(vectors: pa.Array) -> np.ndarray:
        return whole_numbers(vectors, length, scale) - centre

    _, _, squares = _sums(rows, centred, length)
    covariance = squares / n - np.outer(rest / n, rest / n)
    values, axes = refined_eigenvectors(covariance)
    kept = min(components, length)
    varied = values[:kept] > _NO_VARIANCE * max(values[0], 1)
    weights = axes[:, :kept] / np.sqrt(np.where(varied, values[:kept], 1))
    explained = np.clip(values[:kept], 0, None) / (np.trace(covariance) or 1)

    def white(vectors: pa.Array) -> np.ndarray:
        return (centred(vectors) - rest / n) @ weights

    _, mean, squares = _sums(rows, white, kept)
    errors = np.abs(squares / n - np.outer(mean / n, mean / n) - np.eye(kept))[np.ix_(varied, varied)]
    error = float(errors.max()) if errors.size else None

    def whitened(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            own = centred(part.column(1)).astype(np.int64)
            exact = zip((own * own).sum(1).tolist(), (own * rest).sum(1).tolist())
            squared_rest = sum(int(r) ** 2 for r in rest)
            deviations = [n * n * a - 2 * n * b + squared_rest for a, b in exact]
            deviations = pa.array([d if d < 1 << 63 else None for d in deviations], pa.int64())
            lines = np.repeat(np.arange(len(own)), kept)
            rows_out = len(lines)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(lines)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(own))),
                pa.array(np.full(rows_out, n)),
                deviations.take(pa.array(lines)),
                pa.array(white(part.column(1)).ravel(), mask=np.tile(~varied, len(own))),
                pa.array(np.tile(explained, len(own))),
                pa.array([error] * rows_out, pa.float64()),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whitened, schema).withColumnRenamed("id", id_col)
