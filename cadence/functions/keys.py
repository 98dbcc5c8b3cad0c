"""Keys: the MD5 songplay key and dense surrogate ids.

Dense ids (1..N in a stated order) are computed without a global window,
which would run in a single task.  Rows are range-partitioned on the order
columns and sorted within partitions; ``monotonically_increasing_id`` then
holds the partition index in its upper bits and the row's position in the
lower 33 bits.  The tagged rows are checkpointed so that the tags cannot
change if a partition is recomputed, a small table of per-partition counts
gives each partition its offset, and the offsets are broadcast back.  The
offsets table has one row per partition, a bound that does not grow with the
data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import by_range, stable

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def songplay_md5(session_id, start_second) -> Column:
    """Lower-case hex MD5 of the session id's decimal text directly followed by
    the whole-second start time as 'yyyy-MM-dd HH:mm:ss'; null if either is null.

    ``start_second`` is a whole-second ``timestamp_ntz``; it is written by a
    plain string cast, which never consults the session time zone
    (``date_format`` would, and shifts wall-clock times that fall in a
    daylight-saving gap).
    """
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    t = F.col(start_second) if isinstance(start_second, str) else start_second
    return F.md5(F.concat(sid.cast("string"), t.cast("timestamp_ntz").cast("string")))


def dense_ids(df: DataFrame, id_col: str, order_by=None, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering all rows ``start, start+1, ...`` densely.

    With ``order_by`` (column names or Columns) the numbering follows that
    order; rows tied on every order column take their ids in any order.
    Without it the ids are dense in no particular order and the rows are not
    shuffled.  To continue after stored ids, pass the stored maximum plus one
    as ``start``.
    """
    if order_by:
        order = [F.col(c) if isinstance(c, str) else c for c in order_by]
        df = by_range(df, order, partitions).sortWithinPartitions(*order)
    tagged = stable(df.withColumn("_cadence_tag", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_cadence_tag"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_cadence_part")).agg(F.count(F.lit(1)).alias("_cadence_n"))
    upto = Window.orderBy("_cadence_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_cadence_part",
        F.coalesce(F.sum("_cadence_n").over(upto), F.lit(0)).alias("_cadence_offset"),
    )
    out = tagged.join(F.broadcast(offsets), part == F.col("_cadence_part"))
    out = out.withColumn(
        id_col,
        (F.lit(int(start)) + F.col("_cadence_offset") + F.col("_cadence_tag").bitwiseAND(F.lit(_LOW_MASK))).cast("long"),
    )
    return out.drop("_cadence_tag", "_cadence_part", "_cadence_offset")
