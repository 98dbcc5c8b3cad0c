"""The keyed star: key-unique dimensions and an exactly matched fact.

* songs, artists: first record per id, by file path;
* users: from clean plays, names as first seen and level as last seen, by
  (ts, sessionId, itemInSession);
* time: calendar parts of every clean play (not deduplicated), Monday = 0;
* songplays: clean plays with an exact song match, ids 1..N by
  (start_time, session_id, item_in_session).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.keys import dense_ids
from cadence.functions.parse import user_id_int
from cadence.functions.time import calendar_columns, epoch_ms_to_timestamp
from cadence.operators.clean import clean_plays, complete_plays
from cadence.operators.matching import match_song_exact, song_catalogue
from cadence.operators.merge import first_per_key, last_per_key
from cadence.schemas import ARTISTS_COLUMNS, DURATION, SONGPLAYS_COLUMNS, SONGS_COLUMNS

PLAY_ORDER = ["ts", "sessionId", "itemInSession"]


def song_rows(song_records: DataFrame) -> DataFrame:
    """Song records as songs-table rows (duration as decimal(18,5)), with file_path."""
    return song_records.select(
        "file_path", "song_id", "title", "artist_id", "year",
        F.col("duration").try_cast(DURATION).alias("duration"),
    )


def artist_rows(song_records: DataFrame) -> DataFrame:
    """Song records as artists-table rows, with file_path."""
    return song_records.select(
        "file_path", "artist_id",
        F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )


def keyed_songs(song_records: DataFrame) -> DataFrame:
    """One row per song_id from its record with the smallest file_path."""
    rows = song_rows(song_records)
    return first_per_key(rows, "song_id", ["file_path"], SONGS_COLUMNS).select(*SONGS_COLUMNS)


def keyed_artists(song_records: DataFrame) -> DataFrame:
    """One row per artist_id from its record with the smallest file_path."""
    rows = artist_rows(song_records)
    return first_per_key(rows, "artist_id", ["file_path"], ARTISTS_COLUMNS).select(*ARTISTS_COLUMNS)


def _user_plays(clean: DataFrame) -> DataFrame:
    return clean.withColumn("user_id", user_id_int("userId")).filter(F.col("user_id").isNotNull())


def user_first_seen(clean: DataFrame) -> DataFrame:
    """Per user: names and gender of the earliest clean play (ties: smallest)."""
    rows = _user_plays(clean).select(
        "user_id", *PLAY_ORDER,
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender",
    )
    return first_per_key(rows, "user_id", PLAY_ORDER, ["first_name", "last_name", "gender"])


def user_last_seen(clean: DataFrame, with_time: bool = False) -> DataFrame:
    """Per user: level of the latest clean play (ties: greatest level text).

    With ``with_time`` it also returns the latest play's order columns.
    """
    rows = _user_plays(clean).select("user_id", *PLAY_ORDER, "level")
    values = PLAY_ORDER + ["level"] if with_time else ["level"]
    return last_per_key(rows, "user_id", PLAY_ORDER, values)


def keyed_users(clean: DataFrame) -> DataFrame:
    """One row per user in clean plays: first-seen names, last-seen level.

    Both ends come from one aggregate over the plays (one scan, one shuffle).
    """
    rows = _user_plays(clean)
    first = F.min(F.struct(*PLAY_ORDER, "firstName", "lastName", "gender")).alias("_first")
    last = F.max(F.struct(*PLAY_ORDER, "level")).alias("_last")
    return rows.groupBy("user_id").agg(first, last).select(
        "user_id", F.col("_first.firstName").alias("first_name"), F.col("_first.lastName").alias("last_name"),
        F.col("_first.gender").alias("gender"), F.col("_last.level").alias("level"),
    )


def time_rows(plays: DataFrame, convention: str) -> DataFrame:
    """start_time and calendar parts of each play row (no deduplication)."""
    t = epoch_ms_to_timestamp("ts").alias("start_time")
    with_t = plays.select(t)
    return with_t.select("start_time", *calendar_columns("start_time", convention))


def keyed_time(clean: DataFrame) -> DataFrame:
    """Calendar parts of every clean play, Monday = 0; repeated instants repeat."""
    return time_rows(clean, "mon0")


def keyed_facts(clean: DataFrame, songs: DataFrame, artists: DataFrame, keep=()) -> DataFrame:
    """Clean plays resolved to exactly one song, before ids are assigned
    (with ``item_in_session``, which orders the ids, and the columns in ``keep``)."""
    return catalogue_facts(clean, song_catalogue(songs, artists), keep)


def catalogue_facts(clean: DataFrame, catalogue: DataFrame, keep=()) -> DataFrame:
    """:func:`keyed_facts` with a catalogue from :func:`~cadence.operators.matching.song_catalogue`."""
    return match_song_exact(clean, catalogue).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_int("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    )


def keyed_songplays(clean: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 1) -> DataFrame:
    """Clean plays resolved to exactly one song; ids ``start..`` in play order."""
    return number_songplays(keyed_facts(clean, songs, artists), start)


def number_songplays(facts: DataFrame, start: int = 1) -> DataFrame:
    """The songplays of :func:`keyed_facts`, with ids ``start..`` in play order."""
    numbered = dense_ids(facts, "songplay_id", ["start_time", "session_id", "item_in_session"], start)
    return numbered.select(*SONGPLAYS_COLUMNS)


class KeyedStar:
    """The five keyed tables over one set of inputs, built lazily and shared."""

    def __init__(self, song_records: DataFrame, events: DataFrame):
        self.song_records = song_records
        self.events = events
        self._cache = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def clean(self) -> DataFrame:
        return self._get("clean", lambda: clean_plays(self.events))

    @property
    def songs(self) -> DataFrame:
        return self._get("songs", lambda: keyed_songs(self.song_records))

    @property
    def artists(self) -> DataFrame:
        return self._get("artists", lambda: keyed_artists(self.song_records))

    @property
    def users(self) -> DataFrame:
        return self._get("users", lambda: keyed_users(complete_plays(self.events)))

    @property
    def time(self) -> DataFrame:
        return self._get("time", lambda: keyed_time(self.clean))

    @property
    def facts(self) -> DataFrame:
        """The songplays fact without ids, for answers that do not need them."""
        return self._get("facts", lambda: keyed_facts(self.clean, self.songs, self.artists))

    @property
    def songplays(self) -> DataFrame:
        return self._get("songplays", lambda: keyed_songplays(self.clean, self.songs, self.artists))

    def tables(self, numbered: bool = True) -> dict:
        """The tables by name; numbering the fact costs a checkpoint, and without it the fact has no ids."""
        return {
            "songs": self.songs, "artists": self.artists, "users": self.users,
            "time": self.time, "songplays": self.songplays if numbered else self.facts,
        }
