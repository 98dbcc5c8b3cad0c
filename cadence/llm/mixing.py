"""Mixes sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  A source gives all documents whose hash is
below its threshold.  The threshold is found from histograms: sizes are summed
per source and range of hashes, the range in which the running sum passes the
source's budget is kept, and only that range is summed again, in finer steps,
until it holds a single hash.  A source's histogram has the same number of
ranges at any corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored

_HASH_BITS, _STEP_BITS = 63, 9
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target): what each source of a (source, source_size) table should give.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what that leaves over goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    sized = sizes.select("source", "source_size",
                         F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"))
    sized = sized.withColumn("limit", F.col("source_size") * float(most))
    # Sources reach their limits in this order as the amount per unit of weight rises.
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * float(share)
              - F.coalesce(F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)))
    return sized.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, whole, last): complete copies, and the last hash that gives one copy more."""
    state = targets.where("source_size > 0").select(
        "source", F.floor(F.col("target") / F.col("source_size")).cast("long").alias("whole"),
        (F.col("target") % F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("range")).where("left > 0")
    found = None
    for shift in range(_HASH_BITS - _STEP_BITS, -1, -_STEP_BITS):
        of = state.withColumnRenamed("source", "of")
        inside = sized.join(of, sized["source"].eqNullSafe(of["of"])
                            & (F.shiftrightunsigned("hash", shift + _STEP_BITS) == of["range"]))
        ranges = inside.groupBy("source", F.shiftrightunsigned("hash", shift).alias("next")).agg(
            F.sum("size").alias("sum"), F.min("hash").alias("low"), F.max("hash").alias("high"),
            F.first("whole").alias("whole"), F.first("left").alias("left"))
        before = F.coalesce(F.sum("sum").over(
            Window.partitionBy("source").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        passed = ranges.withColumn("left", F.col("left") - before).where("left >= 0 and left < sum")
        passed = stored(passed, "ranges")
        # Of a single hash, whichever of taking and leaving it comes nearer to the target.
        done = passed.where("low = high").select(
            "source", "whole", F.when(F.col("left") * 2 >= F.col("sum"), F.col("low")).otherwise(F.col("low") - 1).alias("last"))
        found = done if found is None else found.unionByName(done)
        state = passed.where("low < high").select("source", "whole", "left", F.col("next").alias("range"))
        if state.isEmpty():
            break
    return found


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row: id, size, source_size, target, copies, taken.

    A row's size is its number of words, none for a null text; ``taken`` is
    ``copies`` times the size.  Null sources form a source of their own.  Rows
    that repeat an id, or have none, share a hash and are taken or left
    together.  A source without words has target 0 and copies 0.  Reruns agree.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 1).alias("hash")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    last = _thresholds(sized, targets)
    plan = targets.join(last.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("from_source"), "source_size", "target",
        F.coalesce("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))), F.lit(0)).alias("whole"),
        F.coalesce("last", F.lit(-1)).alias("last"))
    copies = (F.col("whole") + (F.col("hash") <= F.col("last")).cast("long")).alias("copies")
    return sized.join(plan, sized["source"].eqNullSafe(plan["from_source"])).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies).withColumn(
        "taken", F.col("copies") * F.col("size"))
