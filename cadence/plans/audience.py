"""What listeners do over time and within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.parse import user_id_int
from cadence.functions.time import epoch_ms_to_timestamp
from cadence.plans.charts import week_of


def weekly_retention(plays: DataFrame) -> DataFrame:
    """Listeners per cohort and week after their first play.

    Weeks begin on Monday, UTC.  A user's plays are reduced to their distinct
    weeks before anything is joined or counted, so busy users cost no more
    than others.  Plays without a numeric user id are left out.
    """
    weeks = plays.select(
        user_id_int("userId").alias("user_id"),
        F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))).alias("week"),
    ).where("user_id is not null").distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = weeks.join(first, "user_id").groupBy("cohort_week", later).agg(F.count("*").alias("listeners"))
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_later", "listeners", "cohort_size")


def songs_played_together(songplays: DataFrame, top: int = 10, block: int = 1000) -> DataFrame:
    """For every song the ``top`` songs that share most sessions with it.

    A session is a user and a session id, and counts once for two songs.  Ties
    go to the smaller song id.  Pairs are counted in one direction with a
    partial aggregate, then turned round.  The songs of a long session are
    dealt into blocks, and every two blocks meet as a group of their own, so
    that many tasks share its pairs.
    """
    heard = songplays.where("song_id is not null").select(
        F.struct("user_id", "session_id").alias("session"), "song_id").distinct()
    long = heard.groupBy("session").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = heard.join(long, "session", "left").select(
        "session", "song_id", F.coalesce("blocks", F.lit(1)).alias("blocks")).withColumn(
        "block", F.pmod(F.xxhash64("song_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = dealt.select("session", "song_id", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    # Two songs of the same block meet only where the block meets itself.
    pairs = met.alias("a").join(met.alias("b"), F.expr(
        "a.session = b.session and a.first = b.first and a.second = b.second and a.song_id < b.song_id"
        " and (a.block <> b.block or a.first = a.second)"))
    counts = pairs.groupBy(F.col("a.song_id").alias("low"), F.col("b.song_id").alias("high")).agg(
        F.count("*").alias("sessions"))
    both = F.explode(F.array(
        F.struct(F.col("low").alias("song_id"), F.col("high").alias("other_song_id")),
        F.struct(F.col("high").alias("song_id"), F.col("low").alias("other_song_id")))).alias("pair")
    best = Window.partitionBy("song_id").orderBy(F.desc("sessions"), "other_song_id")
    ranked = counts.select(both, "sessions").select("pair.*", "sessions").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("song_id", "rank", "other_song_id", "sessions")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Free listeners per week, how many opened the upgrade page, and how many then upgraded: week, free_users, opened, submitted.

    An upgrade counts up to seven days after the page was opened, also in the
    next week.  Within a week it is enough to compare the first opening with
    the last upgrade, and between two weeks the last opening with the first
    upgrade, so every listener comes down to one row per week.
    """
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    opened = F.when((F.col("page") == "Upgrade") & (F.col("level") == "free"), F.col("ts"))
    upgraded = F.when(F.col("page") == "Submit Upgrade", F.col("ts"))
    weeks = events.where("userId <> ''").groupBy("userId", week_of(day).alias("week")).agg(
        F.bool_or(F.col("level") == "free").alias("free"), F.min(opened).alias("first_open"), F.max(opened).alias("last_open"),
        F.min(upgraded).alias("first_upgrade"), F.max(upgraded).alias("last_upgrade"))
    after = weeks.where("first_upgrade is not null").select(
        "userId", F.date_sub("week", 7).alias("week"), F.col("first_upgrade").alias("next_upgrade"))
    submitted = (F.col("first_open") <= F.col("last_upgrade")) | (F.col("last_open") + 7 * 86_400_000 >= F.col("next_upgrade"))
    return weeks.where("free").join(after, ["userId", "week"], "left").groupBy("week").agg(
        F.count("*").alias("free_users"), F.count("first_open").alias("opened"), F.count_if(submitted).alias("submitted"))
