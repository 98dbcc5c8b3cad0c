"""Load jobs over the input tables: merges into stored tables, load modes and
writers.  Each run writes under a fresh folder of the shared work root and
returns what it wrote, read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators import merge
from cadence.operators.clean import clean_plays, complete_plays, event_extract
from cadence.plans import backfill, profiles, serving
from cadence.plans.keyed import keyed_artists, keyed_songplays, keyed_time, song_rows, user_first_seen, user_last_seen
from cadence.session import work_dir
from cadence.sinks import writers
from cadence.sinks.store import TableStore
from cadence.schemas import EXTRACT_COLUMNS, SONGS_COLUMNS, TIME_COLUMNS
from cadence.sources.files import read_quoted_csv
from cadence.tables import InputTables

# The refresh fact table as the load target names its columns.
FACT_TARGET = T.StructType([
    T.StructField("playid", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("userid", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("songid", T.StringType()),
    T.StructField("artistid", T.StringType()),
    T.StructField("sessionid", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

USERS_TARGET = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])


def merge_songs(stored: DataFrame, song_records: DataFrame) -> DataFrame:
    """Insert-or-ignore of song records into stored songs, first file wins."""
    batch = song_rows(song_records)
    return merge.insert_ignore(stored.select(*SONGS_COLUMNS), batch, "song_id", ["file_path"])


def merge_users(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Users from clean plays merged into stored users: stored names kept,
    level from the latest clean play; new users complete from the batch."""
    clean = complete_plays(events)
    first = user_first_seen(clean).withColumn("user_id", F.col("user_id").cast("long"))
    last = user_last_seen(clean).withColumn("user_id", F.col("user_id").cast("long"))
    return merge.upsert_columns(
        stored.select("user_id", "first_name", "last_name", "gender", "level"),
        first, last, "user_id", ["first_name", "last_name", "gender"], ["level"],
    )


def insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Stored songs plus new songs from the records; written to a new version
    of the table, which the table then switches to."""
    t = InputTables(spark, folder)
    store = TableStore(spark, work_dir(spark, "insert_ignore"))
    store.replace("songs", merge_songs(t.song_snapshot, t.song_records))
    return store.read("songs")


def upsert_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users merged with clean plays: names kept, level updated; written then read back."""
    t = InputTables(spark, folder)
    store = TableStore(spark, work_dir(spark, "upsert_columns"))
    store.replace("users", merge_users(t.user_snapshot, t.event_log))
    return store.read("users")


def write_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write user_snapshot to a new path, then show a second write is refused
    and leaves the first intact."""
    users = InputTables(spark, folder).user_snapshot
    path = work_dir(spark, "write_parquet") + "/users"
    writers.write_parquet(users, path)
    try:
        writers.write_parquet(users, path)
    except Exception as e:
        if "already exists" not in str(e).lower() and "PATH_ALREADY_EXISTS" not in str(e):
            raise
    else:
        raise RuntimeError(f"a second write to {path} was not refused")
    return spark.read.parquet(path)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """keyed_time written twice, overwriting, partitioned by year and month."""
    time = keyed_time(clean_plays(InputTables(spark, folder).event_log))
    path = work_dir(spark, "write_partitioned") + "/time"
    for _ in range(2):
        writers.write_partitioned(time, path, ["year", "month"], ["start_time"])
    return spark.read.schema(time.schema).parquet(path).select(*TIME_COLUMNS)


def write_csv_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """The event extract written as fully quoted CSV and read back as text."""
    extract = event_extract(InputTables(spark, folder).event_csv)
    path = work_dir(spark, "write_csv_quoted") + "/extract"
    writers.write_csv_quoted(extract, path)
    return read_quoted_csv(spark, path, EXTRACT_COLUMNS)


def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The user-session playlist table written clustered by (user, session)."""
    extract = serving.extract_with_position(InputTables(spark, folder).event_csv)
    table = serving.plays_by_user_session(extract)
    path = work_dir(spark, "write_clustered") + "/plays_by_user_session"
    writers.write_clustered(table, path, ["user_id", "session_id"], ["item_in_session"])
    return spark.read.parquet(path)


def load_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """refresh_songplays appended twice to an empty fact table whose column
    names differ; columns bind by position."""
    t = InputTables(spark, folder)
    store = TableStore(spark, work_dir(spark, "load_fact_append"))
    writers.reset_tables(store, {"songplays": FACT_TARGET})
    facts = profiles.refresh_songplays(t.song_records, t.event_log)
    for _ in range(2):
        writers.load_fact_append(store, "songplays", facts)
    return store.read("songplays")


def load_dimension(spark: SparkSession, folder: str, mode: str = "truncate") -> DataFrame:
    """refresh_users loaded into a users table holding the stored users, by
    'truncate' (replace) or 'append'."""
    t = InputTables(spark, folder)
    store = TableStore(spark, work_dir(spark, "load_dimension"))
    stored = t.user_snapshot.select(
        F.col("user_id").cast("int").alias("user_id"), "first_name", "last_name", "gender", "level"
    )
    store.replace("users", stored)
    writers.load_dimension(store, "users", profiles.refresh_users(t.event_log), mode)
    return store.read("users")


def backfill_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays stored late: a load against the stored songs dropped them, and
    the song records have since brought their songs."""
    t = InputTables(spark, folder)
    store = TableStore(spark, work_dir(spark, "backfill_songplays"))
    clean, artists = clean_plays(t.event_log), keyed_artists(t.song_records)
    store.replace("songplays", keyed_songplays(clean, t.song_snapshot, artists))
    store.replace("songs", merge_songs(t.song_snapshot, t.song_records))
    return backfill.backfill_songplays(store, clean, t.song_snapshot, store.read("songs"), artists)
