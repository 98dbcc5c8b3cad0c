"""Cleaning, matching and merging on hand-written rows, including the cases
where the star variants differ."""

from decimal import Decimal

from pyspark.sql import functions as F

from cadence.functions.keys import dense_ids
from cadence.operators import clean, matching, merge
from cadence.plans import analytics, keyed, profiles
from tests.plans import shuffled_rows
from tests.rows import events_df, play, song, songs_df

TS = 1541106106796


def test_repeated_event_gives_one_keyed_fact_and_repeats_in_lake(spark):
    ev = events_df(spark, [play(TS), play(TS)])
    so = songs_df(spark, [song()])
    star = keyed.KeyedStar(so, ev)
    assert star.songplays.count() == 1
    assert profiles.lake_songplays(so, ev).count() == 2
    assert profiles.refresh_songplays(so, ev).count() == 2
    assert profiles.warehouse_songplays(so, ev).count() == 1


def test_same_title_artist_duration_twice(spark):
    so = songs_df(spark, [
        song(file_path="a/1.json", song_id="SO2"), song(file_path="a/2.json", song_id="SO1"),
    ])
    ev = events_df(spark, [play(TS)])
    star = keyed.KeyedStar(so, ev)
    assert [r.song_id for r in star.songplays.collect()] == ["SO1"]
    refresh = profiles.refresh_songplays(so, ev).collect()
    assert len(refresh) == 2 and refresh[0].songplay_id == refresh[1].songplay_id


def test_two_plays_at_one_instant_count_twice(spark):
    ev = events_df(spark, [play(TS, item=0), play(TS, item=1)])
    star = keyed.KeyedStar(songs_df(spark, [song()]), ev)
    assert star.time.count() == 2
    counts = analytics.plays_by_song_weekday(analytics.star_join(star.facts, star.users, star.songs, star.artists))
    assert counts.first().count_plays == 2
    with_time = analytics.star_join(star.songplays, star.users, star.songs, star.artists, star.time)
    assert with_time.count() == 2


def test_drop_incomplete_keeps_empty_strings_and_drops_nulls(spark):
    rows = [play(TS, location=""), play(TS + 1, agent=None), play(TS + 2, page="Home")]
    assert clean.clean_plays(events_df(spark, rows)).count() == 1


def test_users_first_names_last_level(spark):
    rows = [
        play(TS, first="Ann", level="free"), play(TS + 10, first="Anne", level="paid", item=1),
        play(TS + 20, user="2", first="Bo", level="free"),
    ]
    users = {r.user_id: r for r in keyed.keyed_users(clean.clean_plays(events_df(spark, rows))).collect()}
    assert users[1].first_name == "Ann" and users[1].level == "paid"
    assert users[2].first_name == "Bo"


def test_exact_match_needs_five_decimal_duration(spark):
    so = songs_df(spark, [song(duration=200.123456)])
    ev = events_df(spark, [play(TS, length=200.12346), play(TS + 1, length=200.1234)])
    star = keyed.KeyedStar(so, ev)
    cat = matching.song_catalogue(star.songs, star.artists)
    assert matching.match_song_exact(clean.filter_plays(ev), cat).count() == 1
    reasons = [r.reason for r in matching.unmatched_reasons(star.clean, cat).collect()]
    assert reasons == ["duration_differs"]


def test_rounded_match_and_artist_fan_out(spark):
    so = songs_df(spark, [song(song_id="SO1", duration=200.4), song(file_path="b.json", song_id="SO9",
                                                                      title="Other", duration=10.0)])
    ev = events_df(spark, [play(TS, length=199.6)])
    plays = clean.filter_plays(ev)
    assert matching.match_song_rounded(plays, so).count() == 1
    assert matching.match_song_by_artist(plays, so).count() == 2


def test_wide_rows_are_shuffled_before_they_are_compared(spark):
    events = events_df(spark, [play(TS), play(TS), play(TS, user=None), play(TS + 1), play(TS, page="Home")])
    for rows, count in ((clean.distinct_events(events), 4), (clean.clean_plays(events), 2)):
        assert rows.count() == count
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_warehouse_artists_are_distinct_without_comparing_what_the_join_makes(spark):
    so = songs_df(spark, [song(file_path=f"{i}.json", song_id=f"SO{i}", artist_id=f"AR{i}", lat=None) for i in range(200)] * 2)
    ev = events_df(spark, [play(TS, location=f"Town {i}") for i in range(50)] * 2 + [play(TS, location=None), play(TS, artist=None)])
    artists = profiles.warehouse_artists(so, ev)
    rows = [tuple(r) for r in artists.collect()]
    assert len(rows) == len(set(rows)) == 200 * 51
    assert shuffled_rows(artists) < 200 * 51


def test_warehouse_song_under_two_artist_names_is_not_repeated(spark):
    so = songs_df(spark, [song(), song(file_path="b.json", artist_name="Artist 1")])
    ev = events_df(spark, [play(TS), play(TS, artist="Artist 1")])
    facts = profiles.warehouse_facts(so, ev)
    assert facts.count() == facts.distinct().count() == 1


def test_warehouse_songplays_are_numbered_without_storing_every_pair(spark, monkeypatch):
    from cadence.functions import keys
    songs = [song(file_path=f"{i}.json", song_id=f"SO{i}") for i in range(40)]
    songs += [song(file_path="x.json", song_id="SOX", artist_name=name) for name in ("Artist 1", "Artist 2")]
    songs += [song(file_path="y.json", song_id="SOY", artist_name="Artist 2")]
    events = [play(TS + i) for i in range(30)]
    events += [play(TS + i, artist=name) for i in range(5) for name in ("Artist 1", "Artist 2")]
    so, ev = songs_df(spark, songs), events_df(spark, events)
    stored, keep = [], keys.stable
    monkeypatch.setattr(keys, "stable", lambda df: stored.append(df.count()) or keep(df))
    plays = profiles.warehouse_songplays(so, ev)
    rows = plays.collect()
    assert sorted(r.songplay_id for r in rows) == list(range(30 * 40 + 5 + 5))
    assert sorted(map(str, plays.drop("songplay_id").collect())) == sorted(
        map(str, profiles.warehouse_facts(so, ev).select(*plays.columns[1:]).collect()))
    assert max(stored) <= len(events)


def test_insert_ignore_is_idempotent_and_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("SO1", "Stored", "AR1", 0, Decimal("1.00000"))],
                                   "song_id string, title string, artist_id string, year int, duration decimal(18,5)")
    batch = keyed.song_rows(songs_df(spark, [song(), song(file_path="z.json", song_id="SO2"),
                                             song(file_path="0.json", song_id="SO2", title="First")]))
    once = merge.insert_ignore(stored, batch, "song_id", ["file_path"])
    twice = merge.insert_ignore(once, batch, "song_id", ["file_path"])
    got = {r.song_id: r.title for r in twice.collect()}
    assert got == {"SO1": "Stored", "SO2": "First"}
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_upsert_rows_last_write_wins_regardless_of_batches(spark):
    cols = "session_id int, item_in_session int, csv_file string, line_no int, song string"
    a = spark.createDataFrame([(1, 0, "f1", 2, "old"), (1, 1, "f1", 3, "keep")], cols)
    b = spark.createDataFrame([(1, 0, "f2", 2, "new")], cols)
    key, order = ["session_id", "item_in_session"], ["csv_file", "line_no"]
    forward = merge.upsert_rows(merge.upsert_rows(None, a, key, order), b, key, order)
    backward = merge.upsert_rows(merge.upsert_rows(None, b, key, order), a, key, order)
    for result in (forward, backward):
        assert {(r.item_in_session, r.song) for r in result.collect()} == {(0, "new"), (1, "keep")}


def test_dense_ids_equal_row_number_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7 % 5000).alias("b")).repartition(13)
    numbered = dense_ids(df, "n", ["a", "b"], start=11, partitions=7)
    rows = sorted((r.a, r.b, r.n) for r in numbered.collect())
    assert [n for _, _, n in rows] == list(range(11, 5011))


def test_dense_ids_without_order_are_dense_and_unique(spark):
    df = spark.range(0, 3000).repartition(9)
    ids = sorted(r.n for r in dense_ids(df, "n", start=0).collect())
    assert ids == list(range(3000))


def test_relational_helpers(spark):
    from cadence.operators import relational as R
    df = spark.createDataFrame([(1, "b", None), (2, "a", "x"), (2, "a", "x"), (3, None, "y")],
                               "n int, s string, t string")
    assert R.filter_required(df, ["s", "t"]).count() == 2
    assert R.project_rename(df, {"m": "n", "u": F.upper("s")}).columns == ["m", "u"]
    assert [r.n for r in R.sort_rows(df, [F.desc("n")], ["s"]).collect()] == [3, 2, 2, 1]
    assert [r.n for r in R.preview_rows(df, ["n", "s"], 2).collect()] == [1, 2]
    assert R.union_batches([df, df]).count() == 8
    assert R.distinct_rows(df).count() == 3 and R.distinct_rows(df, ["n"]).count() == 3


def test_level_changes_split_a_hot_user_across_partitions(spark):
    rows = []
    for i in range(400):
        level = "paid" if (i // 3) % 2 else "free"
        rows.append(play(TS + i * 1000, user="7", item=i, level=level, session=1 + i // 50))
    for i in range(30):
        rows.append(play(TS + i * 1000, user="8", item=i, level="paid" if i >= 20 else "free"))
    clean_ops = clean.clean_plays(events_df(spark, rows))
    got = sorted((r.user_id, r.item_in_session, r.from_level, r.to_level)
                 for r in analytics.level_changes(clean_ops, partitions=37).collect())
    want = []
    for user in ("7", "8"):
        mine = sorted((r for r in rows if r["userId"] == user), key=lambda r: (r["ts"], r["sessionId"], r["itemInSession"]))
        for a, b in zip(mine, mine[1:]):
            if a["level"] != b["level"]:
                want.append((int(user), b["itemInSession"], a["level"], b["level"]))
    assert got == sorted(want) and len(want) > 100


def test_dense_ids_over_created_rows_stay_within_the_partition_count(spark):
    from cadence.functions.keys import dense_ids
    rows = spark.createDataFrame([(i * 7919 % 20_000,) for i in range(20_000)], "v int")
    numbered = dense_ids(rows, "id", ["v"])
    assert numbered.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(r.id == r.v + 1 for r in numbered.collect()) and numbered.count() == 20_000
