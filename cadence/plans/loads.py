"""End-to-end load jobs, from raw files to stored tables.

* keyed: song files, then log files, merged into the stored songs and users
  tables; artists merged; time and songplays appended;
* query-first: daily CSVs to a quoted play extract and three lookup tables;
* warehouse: two staging loads, then five appends built by set-based selects;
* lake: five Parquet datasets, three of them partitioned;
* refresh: reset, restage, fact append, four truncate-and-loads, quality gate.

Each returns a small report DataFrame of what it wrote.  In the keyed and
lake loads the scanned song records and the cleaned plays are materialised
once in the shared checkpoint folder and every table is built from them, so
the files are parsed, and the plays deduplicated, once per job; the warehouse
and refresh loads share their inputs through the staging tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.keys import songplay_md5
from cadence.functions.time import calendar_columns, epoch_ms_to_second
from cadence.operators import merge
from cadence.operators.clean import PLAY_PAGE, clean_plays, filter_plays
from cadence.plans import keyed, profiles, quality, serving, song_store
from cadence.schemas import (
    ARTISTS_COLUMNS, EXTRACT_COLUMNS, SONGPLAYS_COLUMNS, SONGS_COLUMNS, USERS_COLUMNS,
)
from cadence.session import stable
from cadence.sinks import writers
from cadence.sinks.published import PublishedTables
from cadence.sinks.small_partitions import read_small_partitions, write_small_partitions
from cadence.sinks.store import TableStore
from cadence.sources import files, staging

COUNT_SCHEMA = "table_name string, rows bigint"


def _counts(spark: SparkSession, frames: dict) -> DataFrame:
    return spark.createDataFrame([(n, df.count()) for n, df in frames.items()], COUNT_SCHEMA)


def _conform(df: DataFrame, like: T.StructType) -> DataFrame:
    """Cast ``df``'s columns by name to the stored table's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.fields])


# keyed -----------------------------------------------------------------------

KEYED_SCHEMAS = {
    "songs": T.StructType([
        T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DecimalType(18, 5)),
    ]),
    "artists": T.StructType([
        T.StructField("artist_id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "users": T.StructType([
        T.StructField("user_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]),
    "time": T.StructType([T.StructField("start_time", T.TimestampNTZType())] + [
        T.StructField(c, T.IntegerType()) for c in ("hour", "day", "week", "month", "year", "weekday")
    ]),
    "songplays": T.StructType([
        T.StructField("songplay_id", T.LongType()), T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()), T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]),
}


def _stored(store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    if not store.exists(name):
        store.create(name, schema)
    return store.read(name)


def load_keyed_star(spark: SparkSession, song_root: str, log_root: str, store: TableStore,
                    song_store_path: str | None = None) -> DataFrame:
    """Load song files, then log files, into the keyed star held in ``store``.

    songs and artists: insert-or-ignore (stored rows never change, first file
    wins); users: stored names kept, level from the latest clean play; time
    and songplays: appended (a reload appends again).  Songplays are matched
    against the merged songs and artists tables, so a stored song counts as it
    is stored, also if no file has it, and numbered after the stored maximum id.
    With ``song_store_path``, song files are packed there, and later loads open
    only new and changed ones (see :mod:`cadence.plans.song_store`).
    """
    if song_store_path:
        song_store.add_songs(spark, song_root, song_store_path)
        records = stable(song_store.read_songs(spark, song_store_path))
    else:
        records = stable(files.scan_song_json(spark, song_root))
    clean = stable(clean_plays(files.scan_log_json(spark, log_root)))

    songs = _stored(store, "songs", KEYED_SCHEMAS["songs"])
    store.replace("songs", _conform(merge.insert_ignore(
        songs, keyed.song_rows(records), "song_id", ["file_path"]), KEYED_SCHEMAS["songs"]))
    artists = _stored(store, "artists", KEYED_SCHEMAS["artists"])
    store.replace("artists", _conform(merge.insert_ignore(
        artists, keyed.artist_rows(records), "artist_id", ["file_path"]), KEYED_SCHEMAS["artists"]))

    users = _stored(store, "users", KEYED_SCHEMAS["users"])
    first = keyed.user_first_seen(clean)
    last = keyed.user_last_seen(clean)
    merged = merge.upsert_columns(users, first, last, "user_id", ["first_name", "last_name", "gender"], ["level"])
    store.replace("users", _conform(merged, KEYED_SCHEMAS["users"]))

    _stored(store, "time", KEYED_SCHEMAS["time"])
    store.append("time", _conform(keyed.keyed_time(clean), KEYED_SCHEMAS["time"]))

    stored_facts = _stored(store, "songplays", KEYED_SCHEMAS["songplays"])
    top = stored_facts.agg(F.max("songplay_id")).first()[0] or 0
    facts = keyed.keyed_songplays(clean, store.read("songs"), store.read("artists"), top + 1)
    store.append("songplays", _conform(facts, KEYED_SCHEMAS["songplays"]))
    return _counts(spark, {n: store.read(n) for n in KEYED_SCHEMAS})


# query-first -------------------------------------------------------------------

#: The question that each lookup table is made for.
LOOKUPS = {
    "plays_by_session": serving.lookup_session_item,
    "plays_by_user_session": serving.lookup_user_session,
    "listeners_by_song": serving.lookup_song_listeners,
}


def answer_lookups(spark: SparkSession, out_root: str, keys: dict[str, tuple]) -> dict[str, DataFrame]:
    """The answers of stored lookup tables, by table name, each for its key:
    (session_id, item_in_session), (user_id, session_id) or (title,)."""
    return {name: LOOKUPS[name](spark.read.parquet(f"{out_root}/{name}"), *key) for name, key in keys.items()}


def load_query_first(spark: SparkSession, csv_root: str, out_root: str,
                     lookups: dict[str, tuple] | None = None) -> DataFrame:
    """Daily event CSVs to the quoted play extract and the three lookup tables.

    Each table is written clustered by its partition key and sorted by its
    clustering key, so a lookup reads one file's row groups.  The answers for
    the keys in ``lookups`` (see :func:`answer_lookups`) are stored under
    ``answers/`` beside the tables.
    """
    rows = files.scan_event_csv(spark, csv_root)
    extract = serving.extract_with_position(rows)
    writers.write_csv_quoted(extract.drop(*serving.WRITE_ORDER), f"{out_root}/event_extract")
    tables = {
        "plays_by_session": (serving.plays_by_session(extract), ["session_id"], ["item_in_session"]),
        "plays_by_user_session": (serving.plays_by_user_session(extract), ["user_id", "session_id"],
                                  ["item_in_session"]),
        "listeners_by_song": (serving.listeners_by_song(extract), ["song"], ["user_id"]),
    }
    for name, (df, cluster, order) in tables.items():
        writers.write_clustered(df, f"{out_root}/{name}", cluster, order)
    for name, answer in answer_lookups(spark, out_root, lookups or {}).items():
        writers.write_parquet(answer, f"{out_root}/answers/{name}")
    written = {"event_extract": files.read_quoted_csv(spark, f"{out_root}/event_extract", EXTRACT_COLUMNS)}
    written.update({n: spark.read.parquet(f"{out_root}/{n}") for n in tables})
    return _counts(spark, written)


# warehouse ---------------------------------------------------------------------

def warehouse_from_staging(songs: DataFrame, events: DataFrame) -> dict:
    """The warehouse star from the two staging tables, by set-based selects."""
    w_songs = songs.filter(
        F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull()
    ).select(*SONGS_COLUMNS).distinct()
    named = songs.filter(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()
    heard = events.select(F.col("artist").alias("name"), "location").distinct()
    w_artists = named.join(heard, "name").select(*ARTISTS_COLUMNS)
    w_users = events.filter(F.col("user_id").isNotNull()).select(*USERS_COLUMNS).distinct()
    w_time = events.select(F.col("ts").alias("start_time")).filter(F.col("start_time").isNotNull()).distinct()
    w_time = w_time.select("start_time", *calendar_columns("start_time", "sun0"))
    w_facts = profiles.numbered_pairs(songs, events.withColumnRenamed("ts", "start_time")).select(*SONGPLAYS_COLUMNS)
    return {"songs": w_songs, "artists": w_artists, "users": w_users, "time": w_time, "songplays": w_facts}


#: Stores whole numbers as differences: ids in a row then take next to no space, in a fact
#: that holds every event once for each song of its artist.
COMPACT_NUMBERS = {"parquet.writer.version": "PARQUET_2_0"}


def load_warehouse_star(spark: SparkSession, song_root: str, log_root: str, store: TableStore) -> DataFrame:
    """Stage song JSON by field name and event JSON by ordered paths, then
    append the five warehouse tables built from staging."""
    store.append("staging_songs", staging.stage_json_auto(spark, song_root, staging.STAGING_SONGS_WAREHOUSE))
    store.append("staging_events", staging.stage_json_paths(spark, log_root))
    star = warehouse_from_staging(store.read("staging_songs"), store.read("staging_events"))
    for name, df in star.items():
        store.append(name, df, **COMPACT_NUMBERS)
    names = ["staging_songs", "staging_events", "songs", "artists", "users", "time", "songplays"]
    return _counts(spark, {n: store.read(n) for n in names})


# lake ----------------------------------------------------------------------------

#: Partition columns of the lake's datasets, and the order within; None leaves rows as they are made.
LAKE_LAYOUT = {
    "songs": (["year", "artist_id"], ["song_id"]),
    "time": (["year", "month"], ["start_time"]),
    "songplays": (["year", "month"], None),
}


def write_lake_dataset(name: str, df: DataFrame, path: str) -> None:
    """Write ``df`` as the lake's dataset ``name``.

    Songplays, which hold each play once per song of its artist, are written
    where they are paired.  Songs get a folder for each year and artist, so
    nearly one for each song.
    """
    if name not in LAKE_LAYOUT:
        return writers.write_parquet(df, path)
    parts, order = LAKE_LAYOUT[name]
    if name == "songs":
        return write_small_partitions(df, path, parts, order)
    if order is None:
        return writers.write_partitioned_in_place(df, path, parts)
    return writers.write_partitioned(df, path, parts, order)


def read_lake_dataset(spark: SparkSession, name: str, schema: T.StructType, path: str) -> DataFrame:
    """The rows that :func:`write_lake_dataset` wrote; the schema is given, as a dataset without rows has no files."""
    if name == "songs":
        return read_small_partitions(spark, path, schema, LAKE_LAYOUT[name][0])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_lake_star(spark: SparkSession, song_root: str, log_root: str, out_root: str) -> DataFrame:
    """Five Parquet datasets under ``out_root``: songs partitioned by year and
    artist, time and songplays by year and month (overwriting), artists and
    users unpartitioned (refusing an existing target).  Write errors raise."""
    records = stable(files.scan_song_json(spark, song_root))
    events = stable(filter_plays(files.scan_log_json(spark, log_root)))
    songs = files.scan_json_projected(spark, song_root, SONGS_COLUMNS)
    built = {
        "songs": songs,
        "artists": profiles.lake_artists(records),
        "users": profiles.lake_users(events),
        "time": profiles.lake_time(events),
        "songplays": profiles.lake_songplays(records, events),
    }
    for name, df in built.items():
        write_lake_dataset(name, df, f"{out_root}/{name}")
    return _counts(spark, {n: read_lake_dataset(spark, n, df.schema, f"{out_root}/{n}") for n, df in built.items()})


# refresh -------------------------------------------------------------------------

REFRESH_TABLES = {
    "staging_songs": staging.STAGING_SONGS,
    "staging_events": staging.STAGING_EVENTS_REFRESH,
    "songplays": T.StructType([
        T.StructField("songplay_id", T.StringType()), T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()), T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]),
    "songs": T.StructType([
        T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DecimalType(18, 0)),
    ]),
    "artists": T.StructType([
        T.StructField("artist_id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()), T.StructField("latitude", T.DecimalType(18, 0)),
        T.StructField("longitude", T.DecimalType(18, 0)),
    ]),
    "users": KEYED_SCHEMAS["users"],
    "time": T.StructType([
        T.StructField("start_time", T.TimestampNTZType()), T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("week", T.IntegerType()),
        T.StructField("month", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
    ]),
}


def refresh_from_staging(songs: DataFrame, events: DataFrame) -> dict:
    """The refresh star from staging: the fact and four dimensions."""
    plays = events.filter(F.col("page") == PLAY_PAGE)
    catalogue = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_duration"), "song_id", "artist_id",
    )
    paired = plays.join(
        catalogue,
        (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
        & (F.col("length") == F.col("_duration")),
    )
    start = epoch_ms_to_second("ts")
    facts = paired.select(
        songplay_md5(F.col("session_id"), start).alias("songplay_id"), start.alias("start_time"),
        "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
    )
    dims = {
        "songs": songs.select(*SONGS_COLUMNS).distinct(),
        "artists": songs.select(
            "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        ).distinct(),
        "users": plays.select(*USERS_COLUMNS).distinct(),
    }
    return facts, dims


PUBLISHED = ("songplays", "songs", "artists", "users", "time")


def load_refresh_star(spark: SparkSession, song_root: str, log_root: str, store: TableStore,
                      checks: list[dict]) -> DataFrame:
    """Reset every table, empty and reload staging, append the fact,
    truncate-and-load the dimensions, then run the checks in order.

    All of this happens in tables of the load's own.  Readers, who use
    :func:`read_refresh_star`, see the five tables once every check has passed,
    all at the same moment, and the previous load until then.  The check report
    is written to the store before the gate decides; the job raises
    :class:`~cadence.plans.quality.QualityCheckError` when a check failed or
    named an unknown rule.
    """
    published = PublishedTables(spark, store.root)
    own = TableStore(spark, published.new_folder("refresh_loads"))
    writers.reset_tables(own, REFRESH_TABLES)
    own.replace("staging_songs", staging.stage_json_auto(spark, song_root, staging.STAGING_SONGS))
    own.replace("staging_events", staging.stage_json_paths(
        spark, log_root, target=staging.STAGING_EVENTS_REFRESH, timeformat=None))
    facts, dims = refresh_from_staging(own.read("staging_songs"), own.read("staging_events"))
    writers.load_fact_append(own, "songplays", facts)
    for name, df in dims.items():
        writers.load_dimension(own, name, df, "truncate")
    writers.load_dimension(own, "time", profiles.refresh_time(own.read("songplays")), "truncate")
    report = quality.run_checks(spark, {n: own.read(n) for n in PUBLISHED}, checks)
    store.replace("quality_report", report)
    stored = store.read("quality_report")
    quality.gate(stored)
    published.publish({f"refresh_{n}": {"all": own.current(n)} for n in PUBLISHED})
    return stored.select("check_id", "target_table", "observed", "passed").orderBy("check_id")


def read_refresh_star(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """The five tables of the last refresh load that passed its checks; empty before the first."""
    published = PublishedTables(spark, store.root)
    return {n: published.read(f"refresh_{n}", REFRESH_TABLES[n]) for n in PUBLISHED}
