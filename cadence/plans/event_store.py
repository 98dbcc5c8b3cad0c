"""All raw log events once each, as Parquet partitioned by the UTC date of the event.

A line sent again in a later file is the same event, and a line that arrives
late goes to the day it happened.  Loading files rewrites only the dates that
they touch, and the store ends the same in whatever order and however often
they are loaded.  The rewritten dates are published together: a load that stops
midway changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.time import epoch_ms_to_timestamp
from cadence.operators.clean import PLAY_PAGE
from cadence.schemas import LOG_COLUMNS, LOG_SCHEMA
from cadence.sinks.published import PublishedTables
from cadence.sinks.writers import write_partitioned

TABLE = "events"
# ``on_time``: some file that held the event is dated its day or earlier, or has no date.
STORE_SCHEMA = T.StructType([
    *LOG_SCHEMA.fields, T.StructField("on_time", T.BooleanType()), T.StructField("event_date", T.DateType())])


def _dated(events: DataFrame) -> DataFrame:
    file_date = F.try_to_date(F.regexp_extract("log_file", r"(\d{4}-\d\d-\d\d)[^/]*$", 1))
    day = epoch_ms_to_timestamp("ts").cast("date")
    return events.select(*LOG_COLUMNS, F.coalesce(file_date <= day, F.lit(True)).alias("on_time"), day.alias("event_date"))


def _day_folder(date) -> str:
    return f"event_date={date or '__HIVE_DEFAULT_PARTITION__'}"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Every event of the store."""
    return PublishedTables(spark, path).read(TABLE, STORE_SCHEMA)


def add_events(events: DataFrame, path: str) -> None:
    """Merge log lines (18 raw fields and ``log_file``) into the store at ``path``, created if missing.

    The dates of the lines, a few for a day's files, come to the driver so
    that only their partitions are read and replaced.
    """
    store = PublishedTables(events.sparkSession, path)
    new = _dated(events)
    days = [_day_folder(row.event_date) for row in new.select("event_date").distinct().collect()]
    merged = store.read(TABLE, STORE_SCHEMA, days).unionByName(new).groupBy(*LOG_COLUMNS, "event_date").agg(
        F.max("on_time").alias("on_time"))
    folder = store.new_folder(TABLE)
    write_partitioned(merged, folder, ["event_date"], ["ts"])
    store.publish({TABLE: {day: f"{folder}/{day}" for day in days}})


def events_by_day(stored: DataFrame) -> DataFrame:
    """Events, plays and late events (found only in files of later days) per date."""
    return stored.groupBy("event_date").agg(
        F.count("*").alias("events"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.count_if(~F.col("on_time")).alias("late_events"))
