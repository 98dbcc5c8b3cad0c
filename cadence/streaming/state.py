"""Batch-versioned tables written from ``foreachBatch``.

A micro-batch may be replayed after a failure, with the same id and the same
files.  Every output of batch ``n`` therefore goes to a location named by
``n`` and is overwritten on replay, and every input a batch reads from
earlier batches is restricted to batch ids below ``n``, so a replay never
sees its own partial output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.sinks.writers import write_partitioned

_DAY = "event_date"


class BatchTables:
    """Tables under ``root`` whose rows are written per batch.

    * snapshot tables hold one full version per batch (``<name>/batch=<n>``);
      the state before batch ``n`` is the newest committed version below ``n``;
    * log tables hold one slice per batch (``<name>/batch_id=<n>/...``) and
      are read as the union of slices below ``n``;
    * a compacted base (``<name>_base/upto=<m>``) holds the merged slices of
      batches up to ``m``, so readers of a merged table take the newest base
      and only the slices after it;
    * log tables partitioned by ``event_date`` are compacted day by day: only
      days with new slices are rewritten, and a snapshot (``<name>_days``)
      lists the folder of every day, so all days switch at once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, p):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _numbered(self, folder: str, prefix: str) -> list[int]:
        """The numbers of a folder's ``<prefix><number>`` folders, written or not."""
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(self._path(folder)) if st.isDirectory()]
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())

    def _done(self, path: str) -> bool:
        return self._fs(path).exists(self._path(f"{path}/_SUCCESS"))

    def _newest(self, folder: str, prefix: str, upto: int | None = None) -> int | None:
        """The greatest committed number, at most ``upto``."""
        for n in reversed(self._numbered(folder, prefix)):
            if (upto is None or n <= upto) and self._done(f"{folder}/{prefix}{n}"):
                return n
        return None

    # snapshots
    def write_snapshot(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def snapshot_before(self, name: str, batch_id: int | None = None) -> DataFrame | None:
        newest = self._newest(f"{self.root}/{name}", "batch=", None if batch_id is None else batch_id - 1)
        return None if newest is None else self.spark.read.parquet(f"{self.root}/{name}/batch={newest}")

    # logs
    def write_slice(self, name: str, batch_id: int, df: DataFrame, partition_cols=()) -> None:
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_cols:
            w = w.partitionBy(*partition_cols)
        w.parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def read_slice(self, name: str, batch_id: int, schema) -> DataFrame:
        """One batch's slice, read with the schema it was written with (an
        empty slice has no data file to infer a schema from)."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def slices(self, name: str, after: int = -1, upto: int | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed slices of the batches after ``after``, up to ``upto``; None without any rows to infer a schema from."""
        folder = f"{self.root}/{name}"
        paths = [f"{folder}/batch_id={n}" for n in self._numbered(folder, "batch_id=") if n > after and (upto is None or n <= upto)]
        paths = [path for path in paths if self._done(path)]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.option("basePath", folder).parquet(*paths).drop("batch_id")
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None  # every one of these slices was empty

    def last_batch(self, name: str) -> int | None:
        return self._newest(f"{self.root}/{name}", "batch_id=")

    # compaction
    def write_base(self, name: str, upto: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}_base/upto={upto}")

    def base_upto(self, name: str, upto: int | None = None) -> int:
        """The last batch of the newest base, or -1."""
        newest = self._newest(f"{self.root}/{name}_base", "upto=", upto)
        return -1 if newest is None else newest

    def merged_parts(self, name: str, upto: int | None = None) -> list[DataFrame]:
        """The newest base of ``name`` (if any) and the slices after it, up to
        batch ``upto`` when given."""
        after = self.base_upto(name, upto)
        base = [] if after < 0 else [self.spark.read.parquet(f"{self.root}/{name}_base/upto={after}")]
        slices = self.slices(name, after, upto)
        return base if slices is None else [*base, slices]

    def _days(self, name: str, upto: int | None) -> tuple[int, dict]:
        """The last compacted batch, or -1, and the folder of every compacted day."""
        newest = self._newest(f"{self.root}/{name}_days", "batch=", upto)
        if newest is None:
            return -1, {}
        rows = self.spark.read.parquet(f"{self.root}/{name}_days/batch={newest}").collect()
        return newest, {r[_DAY]: r.path for r in rows}

    def read_days(self, name: str, schema: T.StructType, upto: int | None = None, days: list | None = None) -> DataFrame:
        """A table of slices by ``event_date``, up to batch ``upto``: all of it, or only some days."""
        after, folders = self._days(name, upto)
        found = self.spark.createDataFrame([], schema)
        paths = [path for day, path in folders.items() if days is None or day in days]
        if paths:
            base = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}_compacted").parquet(*paths)
            found = base.select(*schema.fieldNames())
        slices = self.slices(name, after, upto, schema)
        if slices is None:
            return found
        if days is not None:
            slices = slices.where(F.col(_DAY).isin(days))
        return found.unionByName(slices) if paths else slices.select(*schema.fieldNames())

    def compact_days(self, name: str, schema: T.StructType, upto: int) -> None:
        """Merge the slices up to batch ``upto`` into one folder for each of their days."""
        after, folders = self._days(name, upto)
        slices = self.slices(name, after, upto, schema)
        if slices is None:
            return
        days = [r[0] for r in slices.select(_DAY).distinct().collect()]
        folder = f"{self.root}/{name}_compacted/upto={upto}"
        write_partitioned(self.read_days(name, schema, upto, days), folder, [_DAY])
        folders |= {day: f"{folder}/{_DAY}={day}" for day in days}
        listed = self.spark.createDataFrame(sorted(folders.items()), f"{_DAY} date, path string")
        self.write_snapshot(f"{name}_days", upto, listed.coalesce(1))
