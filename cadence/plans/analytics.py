"""Listening analytics over the keyed star, whose dimensions have unique ids.

Per-group "top" answers (the top song per artist and weekday, a user's
favourite artist) are ``min`` over a struct of (negated count, tie-break),
an aggregate Spark computes partially before the shuffle, so a user or
artist with a large share of the plays never gathers into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.parse import user_id_int
from cadence.functions.time import epoch_ms_to_timestamp, weekday
from cadence.operators.matching import match_song_exact
from cadence.operators.relational import sort_rows
from cadence.plans.keyed import PLAY_ORDER
from cadence.session import by_range, stable



STAR_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "first_name", "last_name",
    "title", "duration", "artist_name", "hour", "weekday",
]


def star_join(songplays: DataFrame, users: DataFrame, songs: DataFrame,
              artists: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Each songplay with its user, song, artist and time attributes.

    ``time`` repeats instants, so it is reduced to one row per start_time
    before the join and never multiplies facts; the reduction hashes on
    start_time, which the join then reuses.  When ``time`` is None the time
    table is the star's own, a pure function of start_time built from the
    same plays as the fact, and hour and weekday (Monday = 0) are computed
    from start_time instead of shuffling the fact against it.  A songplay
    missing from any dimension is dropped.  Dimension joins are planned by
    measured size: small dimensions are broadcast, large ones shuffle.
    ``songplays`` may lack ``songplay_id`` when the ids are not needed.
    """
    u = users.select("user_id", "first_name", "last_name")
    s = songs.select("song_id", "title", "duration", F.col("artist_id").alias("_song_artist"))
    a = artists.select(F.col("artist_id").alias("_song_artist"), F.col("name").alias("artist_name"))
    ids = ["songplay_id"] if "songplay_id" in songplays.columns else []
    facts = songplays.select(*ids, "start_time", "user_id", "level", "song_id")
    joined = facts.join(u, "user_id").join(s, "song_id").join(a, "_song_artist")
    if time is None:
        joined = joined.select("*", F.hour("start_time").alias("hour"), weekday("start_time", "mon0").alias("weekday"))
    else:
        t = time.select("start_time", "hour", "weekday").dropDuplicates(["start_time"])
        joined = joined.join(t, "start_time")
    return joined.select(*[c for c in STAR_COLUMNS if c in ids or c != "songplay_id"])


def songs_per_user(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Songplays with a song id per user, most active listeners first."""
    counts = songplays.groupBy("user_id").agg(F.count("song_id").alias("count_songs"))
    names = users.select("user_id", "first_name", "last_name")
    out = counts.join(names, "user_id", "left").select("user_id", "first_name", "last_name", "count_songs")
    return sort_rows(out, [F.desc("count_songs")], ["user_id"])


def songs_per_listener(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """:func:`songs_per_user` of the star built from clean plays, in one pass over them.

    Names come from all of a user's plays, also those without a song, so each
    play is matched and then counted and looked at for names at once.
    """
    plays = match_song_exact(clean, catalogue, "left").withColumn("user_id", user_id_int("userId"))
    first = F.min(F.struct(*PLAY_ORDER, "firstName", "lastName", "gender"))
    users = plays.groupBy("user_id").agg(first.alias("first"), F.count("song_id").alias("count_songs")).where("count_songs > 0")
    known = F.col("user_id").isNotNull()
    out = users.select("user_id", F.when(known, F.col("first.firstName")).alias("first_name"),
                       F.when(known, F.col("first.lastName")).alias("last_name"), "count_songs")
    return sort_rows(out, [F.desc("count_songs")], ["user_id"])


def plays_by_song_weekday(joined: DataFrame) -> DataFrame:
    """Plays per (title, artist name, weekday) of a star join, most played first."""
    out = joined.groupBy(
        F.col("title").alias("song_title"), "artist_name", "weekday"
    ).agg(F.count(F.lit(1)).alias("count_plays"))
    return sort_rows(out, [F.desc("count_plays")], ["song_title", "artist_name", "weekday"])


def top_song_per_artist_weekday(counts: DataFrame) -> DataFrame:
    """For each (artist, weekday) the most played title; ties go to the
    smallest title in binary order."""
    best = F.min(F.struct((-F.col("count_plays")).alias("neg"), F.col("song_title"))).alias("_b")
    out = counts.groupBy("artist_name", "weekday").agg(best)
    return out.select(
        "artist_name", "weekday", F.col("_b.song_title").alias("song_title"),
        (-F.col("_b.neg")).alias("count_plays"),
    )


def _played_durations(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    return songplays.select("user_id", "song_id", "artist_id").join(
        songs.select("song_id", "duration"), "song_id"
    )


def total_listening_time(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Exact sum of played songs' durations per user, plus the overall total
    in a row with a null user_id."""
    d = _played_durations(songplays, songs)
    return d.rollup("user_id").agg(F.sum("duration").alias("seconds"))


def listening_time_user_artist(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and exact listening seconds per (user, artist)."""
    d = _played_durations(songplays, songs)
    return d.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("seconds")
    )


def favourite_artists(songplays: DataFrame) -> DataFrame:
    """Each user's most played artist; ties go to the smallest artist id."""
    per_pair = songplays.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    best = F.min(F.struct((-F.col("plays")).alias("neg"), F.col("artist_id"))).alias("_b")
    return per_pair.groupBy("user_id").agg(best).select(
        "user_id", F.col("_b.artist_id").alias("artist_id"), (-F.col("_b.neg")).alias("plays")
    )


def approx_listeners(plays: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per (song, artist) of plays with a user id.

    Uses mergeable HLL sketches (``hll_sketch_agg``), aggregated partially on
    the map side.  Small sets stay in the sketch's exact list mode, so pairs
    with few listeners are counted exactly; with ``lg_k=14`` the relative
    standard error of large counts is under 1%.
    """
    rows = plays.filter(F.col("userId") != "")
    sketch = F.hll_sketch_agg(F.col("userId"), lg_k)
    out = rows.groupBy("song", "artist").agg(F.hll_sketch_estimate(sketch).alias("listeners"))
    return out.select("song", "artist", F.col("listeners").cast("double").alias("listeners"))


def daily_listening(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day of the songplays: plays, distinct listeners and exact
    listening seconds.  The distinct count is planned as an aggregate on
    (day, user) first, so a busy day is reduced before it is counted."""
    d = facts.select(F.to_date("start_time").alias("day"), "user_id", "song_id").join(
        songs.select("song_id", "duration"), "song_id", "left")
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.sum("duration").cast("decimal(28,5)").alias("seconds"),
    )


def session_summary(clean: DataFrame) -> DataFrame:
    """Per (user, session) of the clean plays: plays, distinct (song, artist)
    pairs, first and last play time and the seconds listened (the plays'
    lengths, exact to five decimals)."""
    rows = clean.select(
        user_id_int("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        epoch_ms_to_timestamp("ts").alias("t"), "song", "artist",
        F.col("length").try_cast("decimal(18,5)").alias("length"),
    )
    return rows.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song", "artist").alias("distinct_songs"),
        F.min("t").alias("first_play"), F.max("t").alias("last_play"),
        F.sum("length").cast("decimal(28,5)").alias("listened_seconds"),
    )


def level_changes(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each user's subscription level transitions in event-time order: one row
    per clean play whose level differs from the user's previous clean play
    (ordered by ts, session, item, then level).

    A window per user would put a user holding a large share of the plays
    into one task.  Instead the plays are range-partitioned on (user, order),
    so a busy user spans several bounded partitions; the partition of each
    row is fixed by a checkpoint; the previous level is taken within
    (user, partition); and the first row of each (user, partition) takes the
    last level of the same user's nearest earlier partition, found in a small
    table with one row per (user, partition).
    """
    order = ["ts", "sessionId", "itemInSession", "level"]
    rows = clean.select(user_id_int("userId").alias("user_id"), *order).filter(F.col("user_id").isNotNull())
    ranged = by_range(rows, ["user_id", *order], partitions)
    tagged = stable(ranged.withColumn("_part", F.spark_partition_id()))

    within = Window.partitionBy("user_id", "_part").orderBy(*order)
    with_prev = tagged.withColumn("_prev", F.lag("level").over(within))

    ends = tagged.groupBy("user_id", "_part").agg(
        F.min(F.struct(*order)).alias("_first"), F.max(F.struct(*order)).alias("_last"))
    earlier = Window.partitionBy("user_id").orderBy("_part")
    carried = ends.select(
        "user_id", "_part", F.col("_first.ts").alias("ts"), F.col("_first.sessionId").alias("sessionId"),
        F.col("_first.itemInSession").alias("itemInSession"), F.col("_first.level").alias("level"),
        F.lag(F.col("_last.level")).over(earlier).alias("_carried"),
    )
    joined = with_prev.join(carried, ["user_id", "_part", *order], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    changes = joined.filter(prev.isNotNull() & (prev != F.col("level")))
    return changes.select(
        "user_id", epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        prev.alias("from_level"), F.col("level").alias("to_level"),
    )


def artist_reach(facts: DataFrame) -> DataFrame:
    """Per artist and week (weeks start on Monday): plays and distinct
    listeners.  The distinct count is planned as an aggregate on
    (artist, week, user) first, so a popular artist is reduced before it is
    counted."""
    rows = facts.select("artist_id", F.to_date(F.date_trunc("week", "start_time")).alias("week_start"), "user_id")
    return rows.groupBy("artist_id", "week_start").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
