"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has an edge: (id, component).

    ``edges`` has two long columns, a and b.  Each pass hangs every id and its
    larger neighbours on its smallest neighbour, then the smaller neighbours
    too, until each component is a star around its smallest id.  All steps are
    partial aggregates and joins, the number of passes grows with the
    logarithm of the component size, and nothing but a checksum reaches the
    driver.
    """
    flat = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    flat = stored(flat.distinct(), "edges")
    before, now = None, _state(flat)
    while now != before:
        both = flat.unionByName(flat.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        flat = stored(small.where("a <> b").distinct(), "edges")
        before, now = now, _state(flat)
    return flat.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        flat.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
