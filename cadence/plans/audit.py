"""Looks at a load afterwards: where every line went, and what the tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.clean import PLAY_PAGE
from cadence.operators.matching import match_song_exact
from cadence.operators.relational import preview_rows, union_batches
from cadence.schemas import LOG_COLUMNS

#: What identifies a row of each table of the keyed star.
STAR_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id",
             "time": "start_time"}


def reconcile_star_load(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per log file, its lines by what became of them in the keyed star.

    A line counts under the first of these that holds: another page than a
    play, a null field, a repeat of a line that another file or line stands
    for (the smallest file name has it), no matching song; else it is loaded.
    ``catalogue`` is from :func:`cadence.operators.matching.song_catalogue`.
    """
    is_play = F.col("page").eqNullSafe(PLAY_PAGE)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LOG_COLUMNS])
    files = events.groupBy("log_file").agg(
        F.count("*").alias("lines"), F.count_if(~is_play).alias("other_pages"),
        F.count_if(is_play & ~complete).alias("incomplete"))
    plays = events.where(is_play & complete).groupBy(*LOG_COLUMNS).agg(F.min("log_file").alias("log_file"))
    kept = plays.groupBy("log_file").agg(F.count("*").alias("kept"))
    loaded = match_song_exact(plays, catalogue).groupBy("log_file").agg(F.count("*").alias("loaded"))
    joined = files.join(kept, "log_file", "left").join(loaded, "log_file", "left").fillna(0, ["kept", "loaded"])
    return joined.select(
        "log_file", "lines", "other_pages", "incomplete",
        (F.col("lines") - F.col("other_pages") - F.col("incomplete") - F.col("kept")).alias("repeated"),
        (F.col("kept") - F.col("loaded")).alias("unmatched"), "loaded")


def preview_tables(tables: dict[str, DataFrame], keys: dict[str, str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each table by its key: table_name, position, key_value, row_text.

    Rows without a key come last.  ``row_text`` is the row as JSON, nulls included.
    """
    previews = []
    for name, df in tables.items():
        key = F.col(keys[name])
        text = F.date_format(key, "yyyy-MM-dd HH:mm:ss.SSS") if "timestamp" in dict(df.dtypes)[keys[name]] else key.cast("string")
        first = preview_rows(df, [key.asc_nulls_last()], n)
        position = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(key.asc_nulls_last()))
        previews.append(first.select(
            F.lit(name).alias("table_name"), position.alias("position"), text.alias("key_value"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_text")))
    return union_batches(previews)
