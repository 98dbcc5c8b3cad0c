"""Keep the session lookup table current as daily CSV files stream in.

Each micro-batch's CSV rows get their line numbers, are cut to the play
extract and reduced to the last write per (session, item) within the batch;
that slice is written under the batch id (overwritten on replay).  The table
is the last write per key over all slices, ordered by (csv_file, line_no):
merge-on-read, so a batch costs in proportion to its own size rather than
to the table's, and a replayed or late file can never make an older row win
over a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.merge import last_per_key
from cadence.plans import serving
from cadence.schemas import CSV_SCHEMA
from cadence.sources.files import number_lines, relative_path
from cadence.streaming.state import BatchTables

KEY = ["session_id", "item_in_session"]
VALUES = ["artist", "song", "length"]


def csv_stream(spark: SparkSession, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Event CSV files arriving under ``root`` as a stream of text rows, with
    each row's file and split start (line numbers are added per batch)."""
    reader = (
        spark.readStream.schema(CSV_SCHEMA).option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv").option("header", "true").option("escape", '"').option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.csv(root)
    return rows.select(
        "*", relative_path(spark, root).alias("csv_file"), F.col("_metadata.file_block_start").alias("_block")
    )


class SessionTableStream:
    """Streaming upsert of CSV plays into the session lookup table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = BatchTables(spark, f"{root}/tables")
        self.checkpoint = f"{root}/checkpoint"

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        rows = serving.session_rows(serving.extract_with_position(number_lines(batch)))
        latest = last_per_key(rows, KEY, serving.WRITE_ORDER, serving.WRITE_ORDER + VALUES)
        self.tables.write_slice("plays_by_session", batch_id, latest)

    def run(self, stream: DataFrame) -> None:
        query = (
            stream.writeStream.foreachBatch(self.fold)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def _latest(self, upto: int | None = None) -> DataFrame | None:
        parts = self.tables.merged_parts("plays_by_session", upto)
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return last_per_key(rows, KEY, serving.WRITE_ORDER, serving.WRITE_ORDER + VALUES)

    def compact(self) -> None:
        """Fold every committed batch into a base (run between stream runs)."""
        upto = self.tables.last_batch("plays_by_session")
        if upto is not None:
            self.tables.write_base("plays_by_session", upto, self._latest(upto))

    def table(self) -> DataFrame:
        """The current table: the last write per key over every batch."""
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], "session_id int, item_in_session int, artist string, "
                                                  "song string, length decimal(18,5)")
        return latest.select(*KEY, *VALUES)
