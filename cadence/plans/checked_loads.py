"""Loads event log files into the keyed star, each checked before readers see it.

A load is one log file.  All new files are built in one pass, into folders that
no reader knows.  The checks run on what was written, load by load, and then the
songplays, users and time rows of every load that passed are published at the
same moment as the check report of all loads.  Loads in the report are done:
running the job again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.keys import dense_ids
from cadence.functions.parse import user_id_int
from cadence.functions.time import calendar_columns, epoch_ms_to_timestamp
from cadence.operators.clean import filter_plays
from cadence.plans.keyed import PLAY_ORDER, keyed_facts
from cadence.plans.loads import KEYED_SCHEMAS
from cadence.plans.quality import REPORT_SCHEMA, run_checks_by_load
from cadence.schemas import LOG_COLUMNS, SONGPLAYS_COLUMNS, USERS_COLUMNS
from cadence.session import stable
from cadence.sinks.published import PublishedTables
from cadence.sinks.writers import write_partitioned

LOAD_REPORT = T.StructType([T.StructField("log_file", T.StringType()), T.StructField("songplays", T.LongType()), *REPORT_SCHEMA])
#: Columns of the published tables; ``first`` and ``last`` let users of several loads be merged.
SCHEMAS = {name: KEYED_SCHEMAS[name] for name in ("songplays", "users", "time")}
_PLAY = [T.StructField("ts", T.LongType()), T.StructField("sessionId", T.IntegerType()), T.StructField("itemInSession", T.IntegerType())]
SCHEMAS["users"] = T.StructType([
    *SCHEMAS["users"],
    T.StructField("first", T.StructType(_PLAY + [T.StructField(c, T.StringType()) for c in ("firstName", "lastName", "gender")])),
    T.StructField("last", T.StructType([*_PLAY, T.StructField("level", T.StringType())])),
])


def first_file_plays(events: DataFrame) -> DataFrame:
    """Clean plays once each, with the smallest ``log_file`` that holds the line."""
    plays = filter_plays(events).na.drop("any", subset=LOG_COLUMNS)
    return plays.groupBy(*LOG_COLUMNS).agg(F.min("log_file").alias("log_file"))


def _with_names(users: DataFrame) -> DataFrame:
    return users.select("*", F.col("first.firstName").alias("first_name"), F.col("first.lastName").alias("last_name"),
                        "first.gender", "last.level")


def _tables(plays: DataFrame, songs: DataFrame, artists: DataFrame, top: int) -> dict[str, DataFrame]:
    """The rows that the plays add to each table, with the ``load_id`` of the play."""
    facts = keyed_facts(plays, songs, artists, keep=["load_id"])
    facts = dense_ids(facts, "songplay_id", ["load_id", "start_time", "session_id", "item_in_session"], top + 1)
    users = plays.groupBy("load_id", user_id_int("userId").alias("user_id")).agg(
        F.min(F.struct(*PLAY_ORDER, "firstName", "lastName", "gender")).alias("first"),
        F.max(F.struct(*PLAY_ORDER, "level")).alias("last"))
    time = plays.select("load_id", epoch_ms_to_timestamp("ts").alias("start_time"))
    return {
        "songplays": facts.select("load_id", *SONGPLAYS_COLUMNS),
        "users": _with_names(users).select("load_id", *USERS_COLUMNS, "first", "last"),
        "time": time.select("load_id", "start_time", *calendar_columns("start_time", "mon0")),
    }


def load_checked_files(plays: DataFrame, log_files: DataFrame, songs: DataFrame, artists: DataFrame, checks: list[dict],
                       tables: PublishedTables) -> DataFrame:
    """Load the files named in ``log_files`` that have not been loaded; returns :func:`load_outcomes`.

    ``plays`` are clean plays with the ``log_file`` whose load they belong to.
    Plays without a user id count as one user.  A load fails if any check fails,
    those on ``songs`` and ``artists`` included; later loads go on.
    """
    spark = plays.sparkSession
    done = tables.read("load_report", LOAD_REPORT).select("log_file")
    # One short name per file reaches the driver, as its folders are published one by one.
    names = [r.log_file for r in log_files.select("log_file").distinct().join(done, "log_file", "left_anti").collect()]
    if not names:
        return load_outcomes(tables)
    files = dict(enumerate(sorted(names)))
    load_ids = spark.createDataFrame(list(files.items()), "load_id int, log_file string")
    new = stable(plays.join(load_ids, "log_file").drop("log_file"))

    top = tables.read("songplays", SCHEMAS["songplays"]).agg(F.max("songplay_id")).first()[0] or 0
    folders, written = {}, {}
    for name, rows in _tables(new, songs, artists, top).items():
        folders[name] = tables.new_folder(name)
        write_partitioned(rows, folders[name], ["load_id"])
        written[name] = spark.read.schema(rows.schema).parquet(folders[name])
    reports = run_checks_by_load(written, {"songs": songs, "artists": artists}, checks, "load_id", list(files))
    counted = {r.load_id: r["count"] for r in written["songplays"].groupBy("load_id").count().collect()}

    rows = [(files[load], counted.get(load, 0), *row) for load, report in reports.items()
            for row in report or [(None,) * len(REPORT_SCHEMA)]]
    report_folder = tables.new_folder("load_report")
    spark.createDataFrame(rows, LOAD_REPORT).write.parquet(report_folder)
    passed = [load for load, report in reports.items() if all(row[-1] for row in report)]
    filled = {name: {r.load_id for r in written[name].select("load_id").distinct().collect()} for name in written}
    changes = {name: {files[load]: f"{folders[name]}/load_id={load}" for load in passed if load in filled[name]} for name in written}
    tables.publish({**changes, "load_report": {report_folder: report_folder}})
    return load_outcomes(tables)


def load_outcomes(tables: PublishedTables) -> DataFrame:
    """One row per load so far: log_file, songplays, failed_checks, published."""
    report = tables.read("load_report", LOAD_REPORT)
    failed = F.count_if(~F.col("passed"))
    return report.groupBy("log_file").agg(F.max("songplays").alias("songplays"), failed.alias("failed_checks"),
                                          (failed == 0).alias("published"))


def read_star(tables: PublishedTables) -> dict[str, DataFrame]:
    """songplays, users and time of all published loads; a user of several loads is one row, as in a single load."""
    star = {name: tables.read(name, schema) for name, schema in SCHEMAS.items()}
    users = star["users"].groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return {**star, "users": _with_names(users).select(*USERS_COLUMNS)}
