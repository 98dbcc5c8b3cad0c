"""Counting operators: table row counts and the per-file arrival manifest."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import epoch_ms_to_timestamp
from cadence.operators.clean import PLAY_PAGE


def table_counts(tables: dict) -> DataFrame:
    """One row per named table: ``rows`` (repeats counted) and ``plays``
    (rows with page 'NextSong' for tables with a ``page`` column, else null).

    Each table is reduced to a single row by a global aggregate computed
    partially per partition; only those one-row results are unioned.
    """
    parts = []
    for name, df in tables.items():
        plays = F.count_if(F.col("page") == PLAY_PAGE) if "page" in df.columns else F.lit(None).cast("long")
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), plays.alias("plays")))
    return reduce(DataFrame.unionByName, parts)


def file_manifest(events: DataFrame) -> DataFrame:
    """Per ``log_file``: lines, plays, first and last event time and the
    number of late lines, whose event falls on a UTC date before the date in
    the file name."""
    file_date = F.to_date(F.regexp_extract("log_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1))
    rows = events.select(
        "log_file", "page", "ts",
        (F.to_date(epoch_ms_to_timestamp("ts")) < file_date).alias("_late"),
    )
    return rows.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count_if("_late").alias("late_lines"),
    ).select(
        "log_file", "lines", "plays",
        epoch_ms_to_timestamp("_first").alias("first_event"),
        epoch_ms_to_timestamp("_last").alias("last_event"),
        "late_lines",
    )
