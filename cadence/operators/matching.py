"""Resolving plays to songs.

A play names its song by title, artist name and length.  Three rules are in
use:

* exact: title, artist name and duration equal at five decimals, at most one
  song per play (the lowest song id), against the song and artist dimensions;
* by artist: artist name alone, so a play pairs with every record of that
  artist (a deliberate fan-out);
* rounded: title, artist name and duration equal after rounding both to whole
  seconds, keeping every matching record.

All are equi-joins that Spark plans as broadcast or sort-merge joins by the
measured size of the catalogue side; a hot song or artist on the play side is
split by adaptive skew-join handling rather than landing in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.parse import round_whole
from cadence.schemas import DURATION


def song_catalogue(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per (title, name, duration) of songs joined to their artists,
    holding the lowest song_id and its artist_id."""
    cat = songs.select("song_id", "title", "artist_id", "duration").join(
        artists.select("artist_id", "name"), "artist_id"
    )
    best = F.min(F.struct("song_id", "artist_id")).alias("_best")
    return cat.groupBy("title", "name", "duration").agg(best).select(
        "title", "name", "duration", "_best.song_id", "_best.artist_id"
    )


def match_song_exact(plays: DataFrame, catalogue: DataFrame, how: str = "inner") -> DataFrame:
    """Plays with their exact match: adds ``song_id`` and ``artist_id``;
    unmatched plays are dropped, or kept with nulls if ``how`` is 'left'.
    ``catalogue`` is from :func:`song_catalogue`."""
    c = catalogue.select(
        F.col("title").alias("_title"), F.col("name").alias("_name"),
        F.col("duration").alias("_duration"), "song_id", "artist_id",
    )
    cond = (
        (F.col("song") == F.col("_title"))
        & (F.col("artist") == F.col("_name"))
        & (F.col("length").try_cast(DURATION) == F.col("_duration"))
    )
    return plays.join(c, cond, how).drop("_title", "_name", "_duration")


def match_song_by_artist(plays: DataFrame, records: DataFrame, how: str = "inner") -> DataFrame:
    """Each play paired with every song record whose artist_name equals its artist."""
    r = records.select(F.col("artist_name").alias("_artist_name"), "song_id", "artist_id")
    return plays.join(r, F.col("artist") == F.col("_artist_name"), how).drop("_artist_name")


def match_song_rounded(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Each play paired with every record of equal title and artist name whose
    duration equals the play's length after rounding both to whole seconds."""
    r = records.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
        round_whole("duration").alias("_whole"), "song_id", "artist_id",
    )
    cond = (
        (F.col("song") == F.col("_title"))
        & (F.col("artist") == F.col("_artist_name"))
        & (round_whole("length") == F.col("_whole"))
    )
    return plays.join(r, cond, "inner").drop("_title", "_artist_name", "_whole")


def unmatched_plays(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays without an exact match in ``catalogue``, which is from :func:`song_catalogue`."""
    exact = catalogue.select(
        F.col("title").alias("song"), F.col("name").alias("artist"), F.col("duration").alias("_len")
    )
    keyed = plays.withColumn("_len", F.col("length").try_cast(DURATION))
    return keyed.join(exact, ["song", "artist", "_len"], "left_anti").drop("_len")


def unmatched_reasons(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays without an exact match, with ``reason``: 'duration_differs' when the
    catalogue has the title and artist name at another duration, else
    'title_artist_unknown'."""
    names = catalogue.select(F.col("title").alias("song"), F.col("name").alias("artist")).distinct()
    known = names.withColumn("_known", F.lit(True))
    out = unmatched_plays(plays, catalogue).join(known, ["song", "artist"], "left")
    reason = F.when(F.col("_known"), F.lit("duration_differs")).otherwise(F.lit("title_artist_unknown"))
    return out.withColumn("reason", reason).drop("_known")
