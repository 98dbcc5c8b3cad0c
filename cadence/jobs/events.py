"""Jobs over raw events: filters, cleaning, typing, matching and keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.keys import dense_ids, songplay_md5
from cadence.functions.parse import round_whole
from cadence.functions.time import calendar_columns, epoch_ms_to_second, epoch_ms_to_timestamp, weekday
from cadence.operators import aggregate, clean, matching
from cadence.plans import analytics
from cadence.plans.keyed import keyed_artists as build_keyed_artists
from cadence.plans.keyed import keyed_songs as build_keyed_songs
from cadence.session import work_dir
from cadence.tables import INPUT_TABLES, InputTables

def _match_columns():
    return [
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "ts", "song_id", "artist_id",
    ]


def filter_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Song-play events (page 'NextSong'), every column, repeats kept."""
    return clean.filter_plays(InputTables(spark, folder).event_log)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Clean plays: distinct play rows over the 18 raw fields with none null."""
    return clean.clean_plays(InputTables(spark, folder).event_log)


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event log with exactly repeated rows removed."""
    return clean.distinct_events(InputTables(spark, folder).event_log)


def event_extract(spark: SparkSession, folder: str) -> DataFrame:
    """CSV plays with an artist, cut to the eleven lookup-table columns."""
    return clean.event_extract(InputTables(spark, folder).event_csv)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """CSV rows with typed snake_case columns and a count of unparsable fields."""
    return clean.conform_types(InputTables(spark, folder).event_csv)


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """CSV rows holding a value that does not parse, with the failing fields.

    They are stored in a table of their own, beside the rows that load.
    """
    rows, quarantine = clean.quarantine_split(InputTables(spark, folder).event_csv)
    root = work_dir(spark, "events")
    rows.write.parquet(f"{root}/loaded")
    quarantine.write.parquet(f"{root}/quarantine")
    return spark.read.schema(quarantine.schema).parquet(f"{root}/quarantine")


def match_song_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Each play resolved to at most one song by title, artist and 5-decimal duration."""
    t = InputTables(spark, folder)
    cat = matching.song_catalogue(build_keyed_songs(t.song_records), build_keyed_artists(t.song_records))
    return matching.match_song_exact(clean.filter_plays(t.event_log), cat).select(*_match_columns())


def match_song_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Each play paired with every song record of the same artist name."""
    t = InputTables(spark, folder)
    return matching.match_song_by_artist(clean.filter_plays(t.event_log), t.song_records).select(*_match_columns())


def match_song_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Each play paired with every record matching title, artist and whole-second duration."""
    t = InputTables(spark, folder)
    return matching.match_song_rounded(clean.filter_plays(t.event_log), t.song_records).select(*_match_columns())


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean plays without an exact song match, with the reason."""
    t = InputTables(spark, folder)
    cat = matching.song_catalogue(build_keyed_songs(t.song_records), build_keyed_artists(t.song_records))
    out = matching.unmatched_reasons(clean.clean_plays(t.event_log), cat)
    return out.select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "ts", "song", "artist", "length", "reason",
    )


def epoch_ms_to_timestamp_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time as a UTC timestamp, to the millisecond and to the second."""
    ts = InputTables(spark, folder).event_log.select("ts").distinct()
    return ts.select("ts", epoch_ms_to_timestamp("ts").alias("start_time"), epoch_ms_to_second("ts").alias("start_second"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each distinct event time under the three weekday numberings."""
    ts = InputTables(spark, folder).event_log.select("ts").distinct()
    t = ts.select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))
    parts = [c for c in calendar_columns("start_time", "mon0")][:-1]
    return t.select(
        "ts", *parts,
        weekday("start_time", "mon0").alias("weekday_mon0"),
        weekday("start_time", "sun0").alias("weekday_sun0"),
        weekday("start_time", "sun1").alias("weekday_sun1"),
    )


def hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """The MD5 songplay key of each distinct (session, time) of the plays."""
    plays = clean.filter_plays(InputTables(spark, folder).event_log)
    keys = plays.select(F.col("sessionId").alias("session_id"), "ts").distinct()
    return keys.select("session_id", "ts", songplay_md5("session_id", epoch_ms_to_second("ts")).alias("songplay_key"))


def surrogate_key(spark: SparkSession, folder: str, stored_max: int = 0) -> DataFrame:
    """Dense event ids in time order over the distinct events, after ``stored_max``."""
    rows = clean.distinct_events(InputTables(spark, folder).event_log).select(
        "log_file", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts",
    )
    numbered = dense_ids(rows, "event_id", ["ts", "session_id", "item_in_session", "log_file"], stored_max + 1)
    return numbered.select("event_id", "log_file", "session_id", "item_in_session", "ts")


def round_to_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Song durations and artist coordinates rounded to whole numbers per record."""
    songs = InputTables(spark, folder).song_records
    return songs.select(
        "file_path", round_whole("duration").alias("duration"),
        round_whole("artist_latitude").alias("artist_latitude"),
        round_whole("artist_longitude").alias("artist_longitude"),
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row and play counts of every input table."""
    t = InputTables(spark, folder)
    return aggregate.table_counts({name: t.table(name) for name in INPUT_TABLES})


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, plays, first and last event and late lines."""
    return aggregate.file_manifest(InputTables(spark, folder).event_log)


def approx_listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per (song, artist) of the plays."""
    return analytics.approx_listeners(clean.filter_plays(InputTables(spark, folder).event_log))
