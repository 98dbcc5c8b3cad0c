"""Fold arriving event log files into the keyed star as a stream.

Each micro-batch of log lines is cleaned and then:

* deduplicated against every clean play already folded in.  Exact repeats
  share their event date, so the history is partitioned by event date and
  the anti-join reads only the dates present in the batch;
* appended to ``time`` and ``songplays`` (ids continue after the largest id
  so far);
* reduced to a users slice by event time, not arrival: per user the
  first-seen names and the latest level are ``min`` / ``max`` over ordered
  structs, an associative merge, so the order in which files arrive and any
  replay leave the result unchanged.  Stored users rank first for names and,
  at an equal time, last for level (the stored level wins unless a play is
  later than ``last_seen``);
* counted into a per-user song-count slice.

Every output of a batch is a slice of that batch's own size; the users
table and the song counts are merged from the slices (and the stored users)
when read, so no batch rewrites state that grows with the user base.

Every few batches the earlier slices are compacted: users and song counts
into one base, plays, time and songplays day by day, so that the files that a
batch reads don't grow with the number of batches before it.

Outputs of batch ``n`` are written under ``n`` and overwritten on replay;
progress lives in the stream's checkpoint, so a restart resumes after the
last committed batch and each file is processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.parse import user_id_int
from cadence.functions.time import epoch_ms_to_timestamp
from cadence.operators.clean import clean_plays
from cadence.operators.matching import song_catalogue
from cadence.plans.keyed import catalogue_facts, keyed_time, number_songplays
from cadence.plans.loads import KEYED_SCHEMAS
from cadence.schemas import LOG_COLUMNS, LOG_SCHEMA
from cadence.session import stable
from cadence.sources.files import relative_path
from cadence.streaming.state import BatchTables

USERS_STATE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first", T.StructType([
        T.StructField("src", T.IntegerType()), T.StructField("t", T.TimestampNTZType()),
        T.StructField("sid", T.IntegerType()), T.StructField("item", T.IntegerType()),
        T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
    ])),
    T.StructField("last", T.StructType([
        T.StructField("t", T.TimestampNTZType()), T.StructField("src", T.IntegerType()),
        T.StructField("sid", T.IntegerType()), T.StructField("item", T.IntegerType()),
        T.StructField("level", T.StringType()),
    ])),
    T.StructField("last_seen", T.TimestampNTZType()),
])


def stored_users_state(stored: DataFrame) -> DataFrame:
    """Users state from a stored users table (user_id, names, gender, level,
    last_seen): stored names rank before any play; the stored level ranks
    after plays at the same instant."""
    return stored.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.struct(
            F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("t"),
            F.lit(None).cast("int").alias("sid"), F.lit(None).cast("int").alias("item"),
            "first_name", "last_name", "gender",
        ).alias("first"),
        F.struct(
            F.col("last_seen").cast("timestamp_ntz").alias("t"), F.lit(1).alias("src"),
            F.lit(None).cast("int").alias("sid"), F.lit(None).cast("int").alias("item"), "level",
        ).alias("last"),
        F.col("last_seen").cast("timestamp_ntz").alias("last_seen"),
    )


def plays_users_state(clean: DataFrame) -> DataFrame:
    """Users state of a set of clean plays."""
    rows = clean.select(
        user_id_int("userId").cast("long").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("t"), F.col("sessionId").alias("sid"),
        F.col("itemInSession").alias("item"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
    ).filter(F.col("user_id").isNotNull())
    return rows.select(
        "user_id",
        F.struct(F.lit(1).alias("src"), "t", "sid", "item", "first_name", "last_name", "gender").alias("first"),
        F.struct("t", F.lit(0).alias("src"), "sid", "item", "level").alias("last"),
        F.col("t").alias("last_seen"),
    )


def merge_users_state(*states: DataFrame) -> DataFrame:
    """Associative merge of users states: one row per user."""
    rows = states[0]
    for s in states[1:]:
        rows = rows.unionByName(s)
    return rows.groupBy("user_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("last_seen").alias("last_seen")
    )


def users_table(state: DataFrame) -> DataFrame:
    """The users table of a users state."""
    return state.select(
        "user_id", "first.first_name", "first.last_name", "first.gender", "last.level", "last_seen"
    )


def log_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """JSON-lines log files arriving under ``root``, read as a stream with the
    declared schema, each line with its file's relative path."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.json")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.json(root)
    return lines.select(relative_path(spark, root).alias("log_file"), *LOG_COLUMNS)


#: Tables that are kept by event date.
_DATE = T.StructField("event_date", T.DateType())
DATED = {
    "plays": T.StructType([*(f for f in LOG_SCHEMA if f.name in LOG_COLUMNS), _DATE]),
    "time": T.StructType([*KEYED_SCHEMAS["time"], _DATE]),
    "songplays": T.StructType([*KEYED_SCHEMAS["songplays"], _DATE]),
}


class KeyedStarStream:
    """State and outputs of the streaming keyed load under ``root``.

    After ``compact_every`` batches the next one starts with a compaction.
    """

    def __init__(self, spark: SparkSession, root: str, songs: DataFrame, artists: DataFrame,
                 stored_users: DataFrame | None = None, compact_every: int = 16):
        self.spark = spark
        self.compact_every = compact_every
        self.tables = BatchTables(spark, f"{root}/tables")
        self.checkpoint = f"{root}/checkpoint"
        # The catalogue is fixed for the stream: materialise it once rather
        # than re-deriving it in every micro-batch.
        self.catalogue = stable(song_catalogue(songs, artists))
        self.stored_users = stored_users

    def _new_plays(self, clean: DataFrame, batch_id: int) -> DataFrame:
        """Clean plays of the batch not folded in before.  Only the history
        partitions of the batch's event dates are read: a repeat has the same
        ts, hence the same date.  The dates of one batch are a short list."""
        dated = clean.withColumn("event_date", F.to_date(epoch_ms_to_timestamp("ts")))
        dates = [r[0] for r in dated.select("event_date").distinct().collect()]
        history = self.tables.read_days("plays", DATED["plays"], batch_id - 1, dates)
        return dated.join(history, LOG_COLUMNS + ["event_date"], "left_anti")

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of raw log lines into the star."""
        if batch_id - 1 - self.tables.base_upto("users", batch_id - 1) >= self.compact_every:
            self._compact(batch_id - 1)
        # Read twice below, for its dates and for its new plays: parse the files once.
        clean = stable(clean_plays(batch))
        new = self._new_plays(clean, batch_id)
        self.tables.write_slice("plays", batch_id, new, ["event_date"])
        # Read slices back with the schema they were written with: a batch
        # may have no new plays, and an empty slice has no file to infer from.
        new = self.tables.read_slice("plays", batch_id, new.schema).select(*LOG_COLUMNS)

        day = F.to_date("start_time").alias("event_date")
        self.tables.write_slice("time", batch_id, keyed_time(new).select("*", day), ["event_date"])
        progress = self.tables.snapshot_before("progress", batch_id)
        top = progress.first()["max_songplay_id"] if progress is not None else 0
        facts = number_songplays(catalogue_facts(new, self.catalogue), (top or 0) + 1).select("*", day)
        self.tables.write_slice("songplays", batch_id, facts, ["event_date"])
        written = self.tables.read_slice("songplays", batch_id, facts.schema)
        new_top = written.agg(F.max("songplay_id")).first()[0]
        self.tables.write_snapshot(
            "progress", batch_id,
            self.spark.createDataFrame([(batch_id, new_top if new_top is not None else top)],
                                       "batch_id long, max_songplay_id long"))

        self.tables.write_slice("users", batch_id, merge_users_state(plays_users_state(new)))
        counts = written.groupBy("user_id").agg(F.count("song_id").alias("count_songs"))
        self.tables.write_slice("song_counts", batch_id, counts)

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop (resumable)."""
        query = (
            stream.writeStream.foreachBatch(self.fold)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def _users_state(self) -> DataFrame:
        parts = self.tables.merged_parts("users")
        if self.stored_users is not None:
            parts.append(stored_users_state(self.stored_users))
        if not parts:
            return self.spark.createDataFrame([], USERS_STATE)
        return merge_users_state(*parts)

    def _song_counts(self, upto: int | None = None) -> DataFrame:
        parts = self.tables.merged_parts("song_counts", upto)
        if not parts:
            return self.spark.createDataFrame([], "user_id long, count_songs long")
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows.groupBy("user_id").agg(F.sum("count_songs").alias("count_songs"))

    def compact(self) -> None:
        """Compact all batches but the last, which may be replayed.  Run it between stream runs, if at all."""
        last = self.tables.last_batch("song_counts")
        if last:
            self._compact(last - 1)

    def _compact(self, upto: int) -> None:
        for name, schema in DATED.items():
            self.tables.compact_days(name, schema, upto)
        self.tables.write_base("song_counts", upto, self._song_counts(upto))
        # The users' base is written last: the others are complete wherever it is.
        users = self.tables.merged_parts("users", upto)
        self.tables.write_base("users", upto, merge_users_state(*users or [self.spark.createDataFrame([], USERS_STATE)]))

    def users(self) -> DataFrame:
        """The users table: stored users merged with every batch's slice."""
        return users_table(self._users_state())

    def songs_per_user(self) -> DataFrame:
        """Songplays per user over all batches, most active first."""
        counts = self._song_counts().select(F.col("user_id").cast("int").alias("user_id"), "count_songs")
        names = self.users().select(F.col("user_id").cast("int").alias("user_id"), "first_name", "last_name")
        out = counts.join(names, "user_id", "left")
        return out.select("user_id", "first_name", "last_name", "count_songs").orderBy(
            F.desc("count_songs"), "user_id")

    def table(self, name: str) -> DataFrame:
        """``plays``, ``time`` or ``songplays`` of all batches."""
        return self.tables.read_days(name, DATED[name]).drop("event_date")
