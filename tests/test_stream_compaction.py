"""Compaction of the keyed stream's tables."""

import os

from cadence.operators.clean import clean_plays
from cadence.plans.keyed import KeyedStar, keyed_artists, keyed_songs
from cadence.streaming.keyed import DATED, KeyedStarStream
from tests.rows import events_df, play, song, songs_df

DAY = 86_400_000


def test_files_read_stay_level_and_nothing_is_lost_or_doubled(spark, scratch):
    records = songs_df(spark, [song()])
    job = KeyedStarStream(spark, os.path.join(scratch, "out"), keyed_songs(records), keyed_artists(records), compact_every=3)
    lines, read = [], []
    for n in range(11):
        # Each batch brings a play of its own, one of the batch before again, and every fourth an old day's.
        own = [play(DAY * 20_000 + n, level="paid" if n > 5 else "free"), *lines[-1:]]
        if n % 4 == 1:
            own.append(play(DAY * (20_001 + n), user=str(n)))
        job.fold(events_df(spark, own), n)
        if n in (4, 7):
            job.fold(events_df(spark, own), n)  # replayed after a failure
        lines += own
        read.append(len(job.tables.read_days("plays", DATED["plays"]).inputFiles()))
    assert max(read) <= 11 and read[-1] <= 8

    def check():
        batch = KeyedStar(records, events_df(spark, lines))
        assert sorted(map(tuple, job.table("time").collect())) == sorted(map(tuple, batch.time.collect()))
        plays = job.table("songplays").drop("songplay_id")
        assert sorted(map(tuple, plays.collect())) == sorted(map(tuple, batch.songplays.drop("songplay_id").collect()))
        assert job.table("songplays").select("songplay_id").distinct().count() == clean_plays(events_df(spark, lines)).count()
        assert {r.user_id: r.count_songs for r in job.songs_per_user().collect()} == {
            r.user_id: r["count"] for r in batch.songplays.groupBy("user_id").count().collect()}
        assert {r.user_id: r.level for r in job.users().collect()} == {r.user_id: r.level for r in batch.users.collect()}

    check()
    job.compact()
    days = {name: job.tables._days(name, None)[1] for name in DATED}
    check()
    job.fold(events_df(spark, [play(DAY * 20_000 + 99)]), 11)
    lines.append(play(DAY * 20_000 + 99))
    job.fold(events_df(spark, []), 12)
    job.compact()
    changed = {day for day, folder in job.tables._days("plays", None)[1].items() if days["plays"].get(day) != folder}
    assert len(changed) == 1
    check()


def test_batches_find_the_catalogue_ready_made(spark, scratch):
    records = songs_df(spark, [song(song_id="SO2"), song(song_id="SO1")])
    job = KeyedStarStream(spark, os.path.join(scratch, "out"), keyed_songs(records), keyed_artists(records))
    assert [(r.title, r.song_id) for r in job.catalogue.collect()] == [("Song One", "SO1")]
    plan = job.catalogue._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
