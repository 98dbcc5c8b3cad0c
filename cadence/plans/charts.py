"""Weekly charts, payouts to artists, and how many plays run at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import epoch_ms_to_timestamp
from cadence.schemas import DURATION

_HOUR = 3_600_000
_LONGEST = 86_400


def week_of(day: Column) -> Column:
    """The Monday of a day's week."""
    return F.date_sub(day, F.weekday(day))


def weekly_song_chart(songplays: DataFrame, songs: DataFrame, artists: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most played songs of each week: week, position, song_id,
    title, artist_name, plays, last_week, peak, weeks_on_chart.

    Weeks begin on Monday, UTC; ties go to the smaller song_id.  Spark drops
    songs beyond the chart before it shuffles them, and the columns about
    earlier weeks are worked out on the charts alone.
    """
    plays = songplays.groupBy(week_of(F.to_date("start_time")).alias("week"), "song_id").agg(F.count("*").alias("plays"))
    order = Window.partitionBy("week").orderBy(F.desc("plays"), "song_id")
    chart = plays.withColumn("position", F.row_number().over(order)).where(F.col("position") <= size)
    by_song = Window.partitionBy("song_id").orderBy("week")
    so_far = by_song.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    was_last_week = F.lag("week").over(by_song) == F.date_sub("week", 7)
    chart = chart.select(
        "*", F.when(was_last_week, F.lag("position").over(by_song)).alias("last_week"),
        F.min("position").over(so_far).alias("peak"), F.count("*").over(so_far).cast("int").alias("weeks_on_chart"))
    named = chart.join(songs.select("song_id", "title", "artist_id"), "song_id", "left").join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
    return named.select("week", "position", "song_id", "title", "artist_name", "plays", "last_week", "peak", "weeks_on_chart")


def artist_payouts(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Each artist's part of a month's subscriptions: month, artist_id, pooled_share, listener_share.

    ``pooled_share`` splits all money by all seconds listened; ``listener_share``
    splits each paying listener's equal part by that listener's own seconds.
    Counted are plays at level 'paid' by a known user of songs with a duration.
    """
    paid = songplays.where("level = 'paid' and user_id is not null").select(
        F.trunc(F.to_date("start_time"), "month").alias("month"), "user_id", "artist_id", "song_id")
    heard = paid.join(songs.where("duration > 0").select("song_id", "duration"), "song_id")
    heard = heard.groupBy("month", "user_id", "artist_id").agg(F.sum("duration").cast("double").alias("seconds"))
    users = heard.groupBy("month", "user_id").agg(F.sum("seconds").alias("user_seconds"))
    months = users.groupBy("month").agg(F.sum("user_seconds").alias("month_seconds"), F.count("*").alias("users"))
    artists = heard.join(users, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("seconds").alias("seconds"), F.sum(F.col("seconds") / F.col("user_seconds")).alias("parts"))
    return artists.join(months, "month").select(
        "month", "artist_id", (F.col("seconds") / F.col("month_seconds")).alias("pooled_share"),
        (F.col("parts") / F.col("users")).alias("listener_share"))


def peak_concurrent_plays(clean: DataFrame) -> DataFrame:
    """The most plays that run at one moment of each UTC hour, and the first such moment: hour, peak, peak_at.

    A play runs from its start until its length later, exclusive.  Lengths of
    more than a day, or none, don't count.  Starts and ends are added up per
    millisecond before they are put in order, so an hour has a bounded number
    of rows however many plays it holds.
    """
    length = F.col("length").try_cast(DURATION)
    plays = clean.select("ts", length.alias("length")).where((F.col("length") > 0) & (F.col("length") <= _LONGEST))
    # In hundredths of a millisecond, which hold all five decimals.
    end = F.col("ts") * 100 + (F.col("length") * 100_000).cast("long")
    plays = plays.select("ts", end.alias("end")).withColumns({
        "first": F.floor(F.col("ts") / _HOUR), "last": F.floor((F.col("end") - 1) / (100 * _HOUR))})
    hours = plays.select("ts", F.ceil(F.col("end") / 100).alias("gone"), F.explode(F.sequence("first", "last")).alias("hour"))
    start, stop = F.greatest("ts", F.col("hour") * _HOUR), F.col("gone")
    changes = hours.select("hour", F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(stop.alias("at"), F.lit(-1).alias("change")))))
    changes = changes.where(F.col("at") < (F.col("hour") + 1) * _HOUR).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peaks = changes.select("hour", "at", running.alias("running")).groupBy("hour").agg(
        F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("top"))
    return peaks.select(epoch_ms_to_timestamp(F.col("hour") * _HOUR).alias("hour"), F.col("top.running").alias("peak"),
                        epoch_ms_to_timestamp(-F.col("top.before")).alias("peak_at"))
