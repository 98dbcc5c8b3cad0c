"""Order-dependent merges on key-unique tables.

Spark rows have no order, so every merge takes an explicit total order.
"First per key" and "last per key" are ``min`` / ``max`` over a struct whose
leading fields are the order columns: the aggregate is computed partially on
the map side, so a key holding a large share of the rows is reduced to one
row per input partition before the shuffle instead of being gathered into a
single task.  ``dropDuplicates(key)`` is never used, since it keeps an
arbitrary row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(cols):
    return [cols] if isinstance(cols, str) else list(cols)


def _pick(df: DataFrame, key, order, values, agg) -> DataFrame:
    key, order, values = _names(key), _names(order), _names(values)
    values = [v for v in values if v not in key]
    fields = order + [v for v in values if v not in order]
    packed = agg(F.struct(*[F.col(c) for c in fields])).alias("_pick")
    out = df.groupBy(*key).agg(packed)
    return out.select(*key, *[F.col(f"_pick.{c}").alias(c) for c in values])


def first_per_key(df: DataFrame, key, order, values) -> DataFrame:
    """One row per key with ``values`` from the row first in ``order``
    (ties go to the smallest values)."""
    return _pick(df, key, order, values, F.min)


def last_per_key(df: DataFrame, key, order, values) -> DataFrame:
    """One row per key with ``values`` from the row last in ``order``
    (ties go to the greatest values)."""
    return _pick(df, key, order, values, F.max)


def insert_ignore(stored: DataFrame, batch: DataFrame, key, order) -> DataFrame:
    """Insert-or-ignore: stored rows never change; each key not stored takes
    the batch row first in ``order``.  Loading the same batch again is a no-op."""
    key = _names(key)
    cols = stored.columns
    first = first_per_key(batch, key, order, [c for c in cols if c not in key])
    new = first.join(stored.select(*key), key, "left_anti")
    return stored.unionByName(new.select(*cols))


def upsert_columns(stored: DataFrame, batch_first: DataFrame, batch_last: DataFrame,
                   key, keep, update) -> DataFrame:
    """Upsert that updates only some columns.

    ``batch_first`` holds per key the columns kept from the first-seen row
    (``keep``), ``batch_last`` the columns taken from the latest row
    (``update``).  Stored keys keep their ``keep`` columns and take ``update``
    from the batch when it has the key; new keys take both from the batch.
    """
    key, keep, update = _names(key), _names(keep), _names(update)
    b = batch_first.select(*key, *[F.col(c).alias(f"_b_{c}") for c in keep]).join(
        batch_last.select(*key, *[F.col(c).alias(f"_u_{c}") for c in update])
        .withColumn("_updated", F.lit(True)),
        key, "full",
    )
    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in keep + update]).withColumn("_stored", F.lit(True))
    both = s.join(b, key, "full")
    stored_row = F.col("_stored").isNotNull()
    cols = [F.col(k) for k in key]
    for c in keep:
        cols.append(F.when(stored_row, F.col(f"_s_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
    for c in update:
        has_update = F.col("_updated").isNotNull() | ~stored_row
        cols.append(F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    return both.select(*cols)


def upsert_rows(stored: DataFrame | None, batch: DataFrame, key, order) -> DataFrame:
    """Last-write-wins upsert of whole rows: one row per key, the row last in
    ``order`` across the stored table and the batch.  Stored rows rank before
    batch rows of the same order values."""
    key, order = _names(key), _names(order)
    values = [c for c in batch.columns if c not in key and c not in order]
    rows = batch.withColumn("_batch", F.lit(1))
    if stored is not None:
        rows = stored.withColumn("_batch", F.lit(0)).unionByName(rows)
    return last_per_key(rows, key, order + ["_batch"], order + values).select(*key, *values, *order)
