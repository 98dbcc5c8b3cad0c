"""Writers and load modes.

* ``write_parquet``: refuse an existing target;
* ``write_partitioned``: overwrite a Hive-style partitioned layout;
* ``write_clustered``: each cluster key in one file, rows sorted within files;
* ``write_csv_quoted``: header plus every present field quoted;
* ``load_fact_append``, ``load_dimension``, ``reset_tables``: load modes on a
  :class:`~cadence.sinks.store.TableStore`.

Partitioned and clustered writes range-partition on the layout columns
followed by a tie-break column, so a large partition value (a busy month) is
spread over several tasks instead of one, and each task writes few files.
``write_partitioned_in_place`` leaves rows in the tasks that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import by_range
from cadence.sinks.store import TableStore

LOAD_MODES = ("truncate", "append")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write to a new location; fails if the target exists, leaving it intact."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols, order_cols=(), tasks: int | None = None,
                      replace_all: bool = True) -> None:
    """Overwrite ``path`` with ``df`` partitioned into ``col=value`` folders.

    With ``replace_all`` off, partitions that ``df`` has no rows for stay.

    Rows are range-partitioned on the partition columns plus ``order_cols``
    and sorted within tasks, so each task writes a few contiguous partition
    folders, large partition values are split over tasks, and files are
    clustered by the order columns for min/max skipping.
    """
    keys = list(partition_cols) + list(order_cols)
    laid = by_range(df, keys, tasks).sortWithinPartitions(*keys)
    mode = "static" if replace_all else "dynamic"
    laid.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partition_cols).parquet(path)


def write_partitioned_in_place(df: DataFrame, path: str, partition_cols, open_folders: int = 8) -> None:
    """Overwrite ``path`` with ``df`` partitioned into ``col=value`` folders, without moving or sorting rows.

    For results many times as large as what they are joined from: each task
    writes the rows that it makes, and keeps up to ``open_folders`` files open at
    once.  Only the rows of a task that meets more folders are sorted.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key, None)
    conf.set(key, open_folders)
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def write_clustered(df: DataFrame, path: str, cluster_cols, sort_cols, tasks: int | None = None,
                    mode: str = "errorifexists") -> None:
    """Write so that all rows of one cluster key are in one file and every
    file is sorted by (cluster columns, sort columns).

    Range partitioning never splits one key value across tasks, and each task
    writes one file (no record cap), so a key's rows stay together; the file
    footers' min/max statistics then let a key lookup skip other files.
    """
    keys = list(cluster_cols)
    order = keys + list(sort_cols)
    laid = by_range(df, keys, tasks).sortWithinPartitions(*order)
    laid.write.mode(mode).option("maxRecordsPerFile", 0).parquet(path)


def _quoted(c: str):
    text = F.col(c).cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def csv_quoted_lines(df: DataFrame) -> DataFrame:
    """Each row as one CSV line (column ``value``): present fields in double
    quotes with inner quotes doubled, nulls as empty unquoted fields."""
    return df.select(F.concat_ws(",", *[_quoted(c) for c in df.columns]).alias("value"))


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV files, each starting with a quoted header line.

    Lines are built with column expressions.  The header goes before the
    first row of each task, whose number within the task is 0.  Each task
    writes one file (no record cap), so every file has its header.
    """
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)

    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = csv_quoted_lines(df).select(F.when(first, F.concat(F.lit(header + "\n"), "value")).otherwise(F.col("value")).alias("value"))
    lines.write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def load_fact_append(store: TableStore, table: str, df: DataFrame) -> None:
    """Append a query result, its columns bound by position to the table's."""
    store.append(table, store.bind(table, df))


def load_dimension(store: TableStore, table: str, df: DataFrame, mode: str = "truncate") -> None:
    """'truncate' replaces the table's rows with ``df``; 'append' adds them.

    Any other mode raises before anything is written.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; use one of {LOAD_MODES}")
    bound = store.bind(table, df)
    if mode == "truncate":
        store.replace(table, bound)
    else:
        store.append(table, bound)


def reset_tables(store: TableStore, schemas: dict) -> None:
    """Drop and recreate each named table, empty, with its schema."""
    for name, schema in schemas.items():
        store.create(name, schema)
