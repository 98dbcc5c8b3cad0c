"""Access to the input tables of a data folder.

A data folder holds one Parquet dataset per input table, named
``<table>.parquet``: ``song_records`` (one row per song metadata file),
``event_log`` (one row per JSON log line, with its ``log_file``),
``event_csv`` (one row per CSV data line, with ``csv_file`` and ``line_no``),
``user_snapshot`` and ``song_snapshot`` (stored tables before a load) and
``check_specs`` (data-quality checks).
"""

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("song_records", "event_log", "event_csv", "user_snapshot", "song_snapshot", "check_specs")


class InputTables:
    """Reads the input tables of one data folder, each at most once per object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    @property
    def song_records(self) -> DataFrame:
        return self.table("song_records")

    @property
    def event_log(self) -> DataFrame:
        return self.table("event_log")

    @property
    def event_csv(self) -> DataFrame:
        return self.table("event_csv")

    @property
    def user_snapshot(self) -> DataFrame:
        return self.table("user_snapshot")

    @property
    def song_snapshot(self) -> DataFrame:
        return self.table("song_snapshot")

    @property
    def check_specs(self) -> DataFrame:
        return self.table("check_specs")
