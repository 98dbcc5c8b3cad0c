"""The warehouse, lake and refresh variants of the star.

They model the same input differently and intentionally give different
answers:

* warehouse: set-based ``SELECT DISTINCT`` over staging, no page filter,
  songs paired by artist name alone, the artist's location taken from the
  listener, ids 0..N-1;
* lake: no deduplication at all, user ids kept as text, weekday Sunday = 1,
  songs paired by artist name alone;
* refresh: plays matched on whole-second durations, second-precision times,
  an MD5 songplay id that repeats when a play matches two records.

Scale-0 decimal columns round halves away from zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.keys import dense_ids, songplay_md5
from cadence.functions.parse import round_whole, user_id_int
from cadence.functions.time import calendar_columns, epoch_ms_to_second, epoch_ms_to_timestamp
from cadence.operators.clean import filter_plays
from cadence.operators.matching import match_song_by_artist, match_song_rounded
from cadence.operators.relational import distinct_rows, filter_required, project_rename
from cadence.plans.keyed import time_rows
from cadence.schemas import ARTISTS_COLUMNS, SONGPLAYS_COLUMNS, SONGS_COLUMNS, USERS_COLUMNS
from cadence.session import stable

def _song_rows_whole(song_records: DataFrame) -> DataFrame:
    return song_records.select(
        "song_id", "title", "artist_id", "year", round_whole("duration").alias("duration")
    )


def _user_rows(events: DataFrame) -> DataFrame:
    return events.select(
        user_id_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level",
    )


# warehouse ------------------------------------------------------------------

def warehouse_songs(song_records: DataFrame) -> DataFrame:
    """Distinct songs with id, title and duration set; duration rounded."""
    rows = filter_required(song_records, ["song_id", "title", "duration"])
    return distinct_rows(_song_rows_whole(rows))


def warehouse_artists(song_records: DataFrame, events: DataFrame) -> DataFrame:
    """Played artists with the listener's location and rounded coordinates.

    The records are reduced to distinct (artist, coordinates) rows and the
    events to distinct (artist, location) pairs before the join, so the join
    multiplies only distinct values, never raw plays, and repeats no row.
    """
    artists = filter_required(song_records, ["artist_id", "artist_name"]).select(
        "artist_id", F.col("artist_name").alias("name"),
        round_whole("artist_latitude").alias("latitude"), round_whole("artist_longitude").alias("longitude"),
    ).distinct()
    heard = events.select(F.col("artist").alias("name"), "location").distinct()
    return artists.join(heard, "name").select(*ARTISTS_COLUMNS)


def warehouse_users(events: DataFrame) -> DataFrame:
    """Distinct user rows over all events with a user id."""
    return _user_rows(events).filter(F.col("user_id").isNotNull()).distinct()


def warehouse_time(events: DataFrame) -> DataFrame:
    """Calendar parts of every distinct event time, Sunday = 0."""
    ts = events.select("ts").filter(F.col("ts").isNotNull()).distinct()
    return time_rows(ts, "sun0")


def _typed_events(events: DataFrame, user_id: Column | None = None) -> DataFrame:
    return events.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        (user_id_int("userId") if user_id is None else user_id).alias("user_id"),
        "level", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "artist",
    )


def warehouse_facts(song_records: DataFrame, events: DataFrame) -> DataFrame:
    """Raw events paired with every song of the same artist name (see
    :func:`pair_by_artist`); no ids."""
    return pair_by_artist(song_records, _typed_events(events))


def warehouse_fact_keys(song_records: DataFrame, events: DataFrame, key: list[str]) -> DataFrame:
    """Distinct ``key`` columns of :func:`warehouse_facts`, without a shuffle of the pairs."""
    return pair_by_artist(song_records, _typed_events(events), key)


def _listed_songs(song_records: DataFrame, columns=("song_id", "artist_id")) -> DataFrame:
    """Distinct rows of the artist name and ``columns``; ``_names`` is the number of
    artist names that the same ``columns`` are listed under."""
    songs = song_records.filter(F.col("artist_name").isNotNull()).select(
        F.col("artist_name").alias("artist"), *columns
    ).distinct()
    return songs.withColumn("_names", F.count(F.lit(1)).over(Window.partitionBy(*columns)))


_EVENT_COLUMNS = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]


def _heard_events(events: DataFrame, columns=tuple(_EVENT_COLUMNS)) -> DataFrame:
    """Distinct ``columns`` and artist of typed events with an artist, a user id and a time."""
    return events.na.drop(subset=["artist", "user_id", "start_time"]).select(*columns, "artist").distinct()


_PAIR_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def pair_by_artist(song_records: DataFrame, events: DataFrame, columns=tuple(_PAIR_COLUMNS)) -> DataFrame:
    """Distinct ``columns`` (start_time, user, level, song, artist, session,
    location, agent, or some of them) of typed events paired with every song of
    the same artist name, for events with a user id and a time.

    Both sides are made distinct before the fan-out, events on their output
    fields plus the artist name, songs on theirs plus the name.  A
    pair can then repeat only through a song listed under two artist names,
    so only the pairs of such songs (a set bounded by the catalogue) go
    through a final distinct; every other pair is already unique.
    """
    heard = _heard_events(events, [c for c in columns if c in _EVENT_COLUMNS])
    listed = _listed_songs(song_records, [c for c in columns if c not in _EVENT_COLUMNS])
    pairs = heard.join(listed, "artist").drop("artist")
    single = pairs.filter(F.col("_names") == 1).select(*columns)
    shared = pairs.filter(F.col("_names") > 1).select(*columns).distinct()
    return single.unionByName(shared)


def numbered_pairs(song_records: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of :func:`pair_by_artist` with ``songplay_id`` 0..N-1 in no particular order.

    Pairs are many times as many as events, so events are numbered and stored,
    not pairs: an event whose artist has n songs takes n ids in a row, and each
    song its place among them.  Events are numbered in order of n, so that the
    first id of an event follows from its number and from how many events there
    are of each smaller n, a table with one row per n.  Only the pairs of songs
    listed under several names, which can repeat, are numbered one by one.
    """
    alike = Window.partitionBy("artist", F.col("_names") == 1).orderBy("song_id", "artist_id")
    songs = stable(_listed_songs(song_records).withColumn("_place", F.row_number().over(alike) - 1))
    sizes = songs.groupBy("artist").agg(F.count_if(F.col("_names") == 1).alias("_n"))
    numbered = dense_ids(_heard_events(events).join(sizes, "artist"), "_event",
                         ["_n", "start_time", "session_id", "user_id"], start=0)

    smaller = Window.orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    first = stable(numbered.groupBy("_n").agg(F.count(F.lit(1)).alias("_events")).select(
        "_n", (F.col("_n") * F.col("_events")).alias("_pairs"),
        F.coalesce(F.sum("_events").over(smaller), F.lit(0)).alias("_first_event"),
        F.coalesce(F.sum(F.col("_n") * F.col("_events")).over(smaller), F.lit(0)).alias("_first_id"),
    ))
    total = first.agg(F.sum("_pairs")).first()[0] or 0
    start = F.col("_first_id") + (F.col("_event") - F.col("_first_event")) * F.col("_n")
    single = numbered.join(F.broadcast(first), "_n").withColumn("_start", start).join(
        songs.filter(F.col("_names") == 1), "artist",
    ).select((F.col("_start") + F.col("_place")).alias("songplay_id"), *_PAIR_COLUMNS)
    shared = numbered.join(songs.filter(F.col("_names") > 1), "artist").select(*_PAIR_COLUMNS).distinct()
    return single.unionByName(dense_ids(shared, "songplay_id", start=total).select(*single.columns))


def warehouse_songplays(song_records: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct events paired with every song of the same artist name, with a
    user id; ids 0..N-1 in no particular order."""
    return numbered_pairs(song_records, _typed_events(events)).select(*SONGPLAYS_COLUMNS)


# lake -----------------------------------------------------------------------

def lake_songs(song_records: DataFrame) -> DataFrame:
    """One row per song record, no deduplication."""
    return song_records.select(*SONGS_COLUMNS)


def lake_artists(song_records: DataFrame) -> DataFrame:
    """Artist fields of every song record."""
    return project_rename(song_records, {
        "artist_id": "artist_id", "name": "artist_name", "location": "artist_location",
        "latitude": "artist_latitude", "longitude": "artist_longitude",
    })


def lake_users(events: DataFrame) -> DataFrame:
    """User fields of every play, user id kept as text."""
    return filter_plays(events).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level",
    )


def lake_time(events: DataFrame) -> DataFrame:
    """Calendar parts of every play, Sunday = 1."""
    return time_rows(filter_plays(events), "sun1")


def lake_songplays(song_records: DataFrame, events: DataFrame) -> DataFrame:
    """Plays with a user id paired with every record of the same artist name,
    each with a unique id, plus year and month for partitioning."""
    plays = filter_plays(events).filter(F.col("userId").isNotNull())
    paired = match_song_by_artist(plays, song_records)
    start = epoch_ms_to_timestamp("ts")
    return paired.select(
        F.monotonically_increasing_id().alias("songplay_id"),
        start.alias("start_time"),
        F.year(start).alias("year"), F.month(start).alias("month"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )


def lake_fact_keys(song_records: DataFrame, events: DataFrame, key: list[str]) -> DataFrame:
    """Distinct ``key`` columns of :func:`lake_songplays` with a time, without a shuffle of the pairs."""
    plays = _typed_events(filter_plays(events), F.col("userId"))
    return pair_by_artist(song_records, plays, key)


# refresh --------------------------------------------------------------------

def refresh_songs(song_records: DataFrame) -> DataFrame:
    """Distinct songs, duration rounded, no null filter."""
    return _song_rows_whole(song_records).distinct()


def refresh_artists(song_records: DataFrame) -> DataFrame:
    """Distinct artist rows with the artist's own location; coordinates rounded."""
    return song_records.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        round_whole("artist_latitude").alias("latitude"), round_whole("artist_longitude").alias("longitude"),
    ).distinct()


def refresh_users(events: DataFrame) -> DataFrame:
    """Distinct user rows from plays."""
    return _user_rows(filter_plays(events)).distinct().select(*USERS_COLUMNS)


def refresh_songplays(song_records: DataFrame, events: DataFrame) -> DataFrame:
    """Plays matched on rounded duration; second-precision start time and an
    MD5 id of session and start time."""
    paired = match_song_rounded(filter_plays(events), song_records)
    start = epoch_ms_to_second("ts")
    return paired.select(
        songplay_md5(F.col("sessionId"), start).alias("songplay_id"),
        start.alias("start_time"),
        user_id_int("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )


def refresh_time(songplays: DataFrame) -> DataFrame:
    """One row per fact row's start time, Sunday = 0; month and weekday as text."""
    hour, day, week, _, year, _ = calendar_columns("start_time", "sun0")
    return songplays.select(
        "start_time", hour, day, week,
        F.month("start_time").cast("string").alias("month"), year,
        (F.dayofweek("start_time") - 1).cast("string").alias("weekday"),
    )
