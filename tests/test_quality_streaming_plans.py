"""Quality gate failures, the approximate listener count against an exact
one, a small restartable stream, and plan properties."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from cadence.jobs import events, keyed, serving
from cadence.operators import clean
from cadence.plans import analytics
from cadence.plans.keyed import KeyedStar, keyed_artists, keyed_songs
from cadence.schemas import LOG_COLUMNS
from cadence.streaming.keyed import KeyedStarStream, log_stream
from tests.plans import shuffled_rows
from tests.rows import events_df, play, song, songs_df

TS = 1541106106796
SPECS = [
    {"check_id": 1, "target_table": "users", "target_column": None, "rule": "row_count_greater", "expected": 0},
    {"check_id": 2, "target_table": "songplays", "target_column": "song_id", "rule": "null_count_equal",
     "expected": 0},
    {"check_id": 3, "target_table": "songs", "target_column": None, "rule": "no_such_rule", "expected": 0},
    {"check_id": 4, "target_table": "nowhere", "target_column": None, "rule": "row_count_greater", "expected": 0},
]


def test_approx_listeners_close_to_exact(spark, medium):
    plays = clean.filter_plays(spark.read.parquet(os.path.join(medium, "event_log.parquet")))
    many = spark.range(0, 20000).select(
        F.lit("Hit").alias("song"), F.lit("Band").alias("artist"), F.col("id").cast("string").alias("userId"))
    rows = plays.select("song", "artist", "userId").unionByName(many)
    approx = analytics.approx_listeners(rows)
    exact = rows.filter(F.col("userId") != "").groupBy("song", "artist").agg(
        F.countDistinct("userId").alias("exact"))
    joined = approx.join(exact, ["song", "artist"], "full").collect()
    assert approx.count() == exact.count() == len(joined)
    for r in joined:
        if r.exact <= 100:
            assert r.listeners == r.exact
        else:
            assert abs(r.listeners - r.exact) <= 0.05 * r.exact


def test_stream_with_restart_equals_batch(spark, scratch):
    rows = [
        play(1541106106796, user="1", level="free"), play(1541106106796, user="1", level="free"),
        play(1541106206796, user="1", level="paid", item=1, log_file="log_data/2018/11/2018-11-02-events.json"),
        play(1541106306796, user="2", first="Bo", item=2, log_file="log_data/2018/11/2018-11-02-events.json"),
        play(1541106406796, user="2", first="Bo", song="Unknown", item=3,
             log_file="log_data/2018/11/2018-11-03-events.json"),
    ]
    songs = songs_df(spark, [song()])
    arrivals = os.path.join(scratch, "arrivals")
    job = KeyedStarStream(spark, os.path.join(scratch, "out"), keyed_songs(songs), keyed_artists(songs))
    by_file = {}
    for r in rows:
        by_file.setdefault(r["log_file"], []).append(json.dumps({c: r[c] for c in LOG_COLUMNS}))
    for name in sorted(by_file, reverse=True):
        path = os.path.join(arrivals, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(by_file[name]) + "\n")
        job.run(log_stream(spark, arrivals, files_per_batch=1))
    job.run(log_stream(spark, arrivals, files_per_batch=1))
    batch = KeyedStar(songs, events_df(spark, rows))
    want = analytics.songs_per_user(batch.facts, batch.users).collect()
    assert job.songs_per_user().collect() == want
    assert job.table("time").count() == batch.time.count() == 4
    assert job.table("songplays").count() == batch.songplays.count() == 3
    users = {r.user_id: r.level for r in job.users().collect()}
    assert users == {1: "paid", 2: "free"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    keyed.songs_per_user, keyed.plays_by_song_weekday, keyed.favourite_artists, events.match_song_exact,
     serving.plays_by_session,
])
def test_plans_have_no_python_udf_or_cartesian_product(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_songs_per_user_reads_the_event_log_once(spark, small):
    plan = keyed.songs_per_user(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "userAgent#" in line for line in plan.splitlines()) == 1


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(events.filter_plays(spark, small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    facts = keyed.keyed_star(spark, small).facts
    scan = [line for line in _plan(facts).splitlines() if "song_records" in line][0]
    assert "artist_location" not in scan and "num_songs" not in scan


def test_lookup_on_clustered_table_pushes_key_filters(spark, small, scratch):
    from cadence.plans import serving as plan
    from cadence.sinks import writers
    table = serving.plays_by_user_session(spark, small)
    path = os.path.join(scratch, "plays_by_user_session")
    writers.write_clustered(table, path, ["user_id", "session_id"], ["item_in_session"])
    key = table.select("user_id", "session_id").first()
    found = plan.lookup_user_session(spark.read.parquet(path), key.user_id, key.session_id)
    plan_text = _plan(found)
    assert "EqualTo(user_id," in plan_text and "EqualTo(session_id," in plan_text
    items = [r.item_in_session for r in found.collect()]
    assert items == sorted(items) and len(items) > 0


def test_session_stream_compaction_keeps_last_writes(spark, scratch):
    from cadence.plans import serving as plan
    from cadence.streaming.sessions import SessionTableStream, csv_stream
    from cadence.schemas import CSV_COLUMNS
    import csv as csvmod
    arrivals = os.path.join(scratch, "csv")
    job = SessionTableStream(spark, os.path.join(scratch, "sessions"))
    batches = [
        ("event_data/d1.csv", [("A", "s1", "1", "0"), ("A", "s2", "1", "1")]),
        ("event_data/d2.csv", [("B", "s3", "1", "0")]),
        ("event_data/d3.csv", [("C", "s4", "1", "1"), ("C", "s5", "2", "0")]),
    ]
    for n, (name, rows) in enumerate(batches):
        path = os.path.join(arrivals, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            w = csvmod.writer(f, lineterminator="\r\n")
            w.writerow(CSV_COLUMNS)
            for artist, song_title, session, item in rows:
                r = {c: "x" for c in CSV_COLUMNS}
                r.update(artist=artist, song=song_title, sessionId=session, itemInSession=item, length="1.5")
                w.writerow([r[c] for c in CSV_COLUMNS])
        job.run(csv_stream(spark, arrivals))
        if n == 1:
            job.compact()
    got = {(r.session_id, r.item_in_session): r.song for r in job.table().collect()}
    assert got == {(1, 0): "s3", (1, 1): "s4", (2, 0): "s5"}
    assert plan.WRITE_ORDER == ["csv_file", "line_no"]


@pytest.mark.parametrize("job", [keyed.keyed_songplays, keyed.star_join, events.surrogate_key,
                                 ])
def test_numbered_facts_use_no_window_over_fact_rows(spark, small, job):
    windows = [line for line in _plan(job(spark, small)).splitlines() if "Window [" in line]
    assert windows, "the offsets table is summed with a window"
    for line in windows:
        assert "_cadence_n" in line and "row_number" not in line


def test_stream_batch_without_new_plays(spark, scratch):
    songs = songs_df(spark, [song()])
    arrivals = os.path.join(scratch, "arrivals_empty")
    job = KeyedStarStream(spark, os.path.join(scratch, "out_empty"), keyed_songs(songs), keyed_artists(songs))
    first = [play(1541106106796)]
    only_home = [play(1541106206796, page="Home", artist=None, song=None, length=None)]
    repeat = [play(1541106106796)]
    for name, rows in (("a.json", first), ("b.json", only_home), ("c.json", repeat)):
        path = os.path.join(arrivals, name)
        os.makedirs(arrivals, exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(json.dumps({c: r[c] for c in LOG_COLUMNS}) for r in rows) + "\n")
        job.run(log_stream(spark, arrivals, files_per_batch=1))
    assert [tuple(r) for r in job.songs_per_user().collect()] == [(1, "Ann", "Lee", 1)]
    assert job.table("time").count() == 1


def test_session_stream_batch_without_plays(spark, scratch):
    from cadence.streaming.sessions import SessionTableStream, csv_stream
    from cadence.schemas import CSV_COLUMNS
    import csv as csvmod
    arrivals = os.path.join(scratch, "csv_no_plays")
    job = SessionTableStream(spark, os.path.join(scratch, "sessions_no_plays"))
    for name, artist in (("event_data/e1.csv", ""), ("event_data/e2.csv", "A")):
        path = os.path.join(arrivals, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            w = csvmod.writer(f, lineterminator="\r\n")
            w.writerow(CSV_COLUMNS)
            w.writerow([{"artist": artist, "sessionId": "1", "itemInSession": "0"}.get(c, "x") for c in CSV_COLUMNS])
        job.run(csv_stream(spark, arrivals))
    assert [(r.session_id, r.item_in_session, r.artist) for r in job.table().collect()] == [(1, 0, "A")]


@pytest.mark.parametrize("job", ["profile_comparison", "check_constraints"])
def test_reports_without_ids_number_no_fact(spark, small, job, monkeypatch):
    from cadence.jobs import quality as quality_jobs

    def refuse(df):
        raise AssertionError("checkpointed")
    monkeypatch.setattr("cadence.functions.keys.stable", refuse)
    assert getattr(quality_jobs, job)(spark, small).columns


def test_profile_comparison_counts_pairs_of_play_and_song_without_shuffling_them(spark, scratch):
    from cadence.jobs import quality as quality_jobs
    songs = [song(file_path=f"{i}.json", song_id=f"SO{i}", title=f"Song {i}") for i in range(400)]
    songs += [song(file_path=f"{name}.json", song_id="SOX", artist_name=name) for name in ("Artist 1", "Artist 2")]
    events = [play(TS + i, session=i) for i in range(50)] + [play(TS, session=0, level="paid"), play(TS, user="", session=60)]
    events += [play(TS, session=7, artist=name) for name in ("Artist 1", "Artist 2")]
    songs_df(spark, songs).write.parquet(f"{scratch}/song_records.parquet")
    events_df(spark, events).write.parquet(f"{scratch}/event_log.parquet")
    report = quality_jobs.profile_comparison(spark, scratch)
    found = {(r.profile, r.table_name): (r.rows, r.distinct_keys) for r in report.collect()}
    assert found["warehouse", "songplays"] == (51 * 400 + 1, 50 * 400 + 1)
    assert found["lake", "songplays"] == (52 * 400 + 2, 51 * 400 + 1)
    assert shuffled_rows(report) < 50 * 400
