"""Songs that the catalogue holds under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def canonical_songs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(song_id, canonical_song_id, copies) for every song.

    Songs are the same if title, artist name and whole seconds agree; case,
    spaces at the ends and the way accents are encoded don't count.  The
    smallest id stands for all.  Nulls agree with nulls.
    """
    names = artists.select("artist_id", "name")
    same = F.struct(
        F.trim(F.lower(_composed("title"))).alias("title"), F.trim(F.lower(_composed("name"))).alias("name"),
        F.round("duration").alias("seconds"),
    )
    keyed = songs.join(names, "artist_id", "left").select("song_id", same.alias("same"))
    groups = keyed.groupBy("same").agg(F.min("song_id").alias("canonical_song_id"), F.count("*").alias("copies"))
    return keyed.join(groups, "same").select("song_id", "canonical_song_id", "copies")
