"""General relational steps the load jobs share: required-column filters,
renaming projections, sorts with a tie-break, ordered previews, batch unions
and whole-row distincts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_required(df: DataFrame, cols) -> DataFrame:
    """Rows whose named columns are all set (not null)."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def project_rename(df: DataFrame, mapping: dict) -> DataFrame:
    """Pick columns and rename them: ``{new_name: source column or Column}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])


def sort_rows(df: DataFrame, keys, tie_break=()) -> DataFrame:
    """Total order: ``keys`` (Columns or names, e.g. ``F.desc('n')``) followed
    by ``tie_break`` columns ascending, so equal keys still sort the same way
    on every run."""
    order = [F.col(k) if isinstance(k, str) else k for k in keys] + [F.col(c).asc() for c in tie_break]
    return df.orderBy(*order)


def preview_rows(df: DataFrame, key, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``: a deterministic preview.  Spark plans
    ``orderBy().limit()`` as a top-k that keeps ``n`` rows per partition, never
    a full sort."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys).limit(n)


def union_batches(frames) -> DataFrame:
    """Concatenate batches with the same columns, by name, keeping repeats."""
    frames = list(frames)
    if not frames:
        raise ValueError("no batches to union")
    return reduce(DataFrame.unionByName, frames)


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    """Rows equal on all of ``cols`` (default every column) collapse to one."""
    return (df.select(*cols) if cols else df).distinct()


def distinct_wide_rows(df: DataFrame) -> DataFrame:
    """Distinct rows of a table that is wide and seldom repeats a row.

    ``distinct`` first collects the distinct rows of each input split, which here
    are nearly all of its rows: memory that grows with the split, or spills, and
    saves no shuffling.  Dealt out by their hash beforehand, rows are only
    compared in the partitions of the shuffle.
    """
    return df.repartition(*df.columns).distinct()
