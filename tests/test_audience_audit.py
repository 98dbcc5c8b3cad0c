"""Retention, songs heard together, duplicate songs and load audits against rows worked out by hand."""

from cadence.operators.clean import clean_plays
from cadence.operators.matching import song_catalogue
from cadence.plans import audience, audit, catalogue
from cadence.plans.keyed import KeyedStar, keyed_artists, keyed_songs
from tests.rows import events_df, play, song, songs_df

MONDAY = 1541376000000  # 2018-11-05 00:00 UTC
DAY = 86_400_000


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_weekly_retention(spark):
    events = events_df(spark, [
        play(MONDAY, user="1"), play(MONDAY, user="1"), play(MONDAY + 6 * DAY, user="1"), play(MONDAY + 14 * DAY, user="1"),
        play(MONDAY + DAY, user="2"), play(MONDAY - 1, user="3"), play(MONDAY, user="3"), play(MONDAY, user=""),
    ])
    got = audience.weekly_retention(clean_plays(events))
    assert [(str(week), *rest) for week, *rest in rows(got, "cohort_week", "weeks_later")] == [
        ("2018-10-29", 0, 1, 1), ("2018-10-29", 1, 1, 1), ("2018-11-05", 0, 2, 2), ("2018-11-05", 2, 1, 2)]


def test_songs_played_together(spark):
    heard = [(1, 1, "a"), (1, 1, "b"), (1, 1, "b"), (1, 1, "c"), (None, 1, "a"), (None, 1, "c"), (2, 1, "d"), (2, 2, "a")]
    plays = spark.createDataFrame(heard, "user_id int, session_id int, song_id string")
    got = audience.songs_played_together(plays)
    assert rows(got, "song_id", "rank") == [("a", 1, "c", 2), ("a", 2, "b", 1), ("b", 1, "a", 1), ("b", 2, "c", 1),
                                            ("c", 1, "a", 2), ("c", 2, "b", 1)]
    assert rows(audience.songs_played_together(plays, top=1), "song_id") == [
        ("a", 1, "c", 2), ("b", 1, "a", 1), ("c", 1, "a", 2)]


def test_long_sessions_are_dealt_in_blocks(spark):
    plays = spark.range(3000).selectExpr(
        "cast(null as int) as user_id", "cast(id % 7 as int) as session_id", "cast(id * id % 90 as string) as song_id")
    whole = rows(audience.songs_played_together(plays), "song_id", "rank")
    assert whole and rows(audience.songs_played_together(plays, block=4), "song_id", "rank") == whole


def test_canonical_songs(spark):
    records = songs_df(spark, [
        song("1", "SO3", title="Café", duration=200.4), song("2", "SO2", title=" café ", duration=199.5),
        song("3", "SO1", title="Cafe", duration=200.0), song("4", "SO4", title="Café", duration=200.5),
    ])
    got = catalogue.canonical_songs(keyed_songs(records), keyed_artists(records))
    assert rows(got, "song_id") == [("SO1", "SO1", 1), ("SO2", "SO2", 2), ("SO3", "SO2", 2), ("SO4", "SO4", 1)]


def test_every_line_is_accounted_for(spark):
    events = events_df(spark, [
        play(1, log_file="b"), play(1, log_file="a"), play(1, log_file="a"), play(2, log_file="b", song="Unknown"),
        play(3, log_file="b", page="Home"), play(4, log_file="b", agent=None), play(5, log_file="c", page="Home"),
    ])
    songs = songs_df(spark, [song()])
    got = audit.reconcile_star_load(events, song_catalogue(keyed_songs(songs), keyed_artists(songs)))
    assert rows(got, "log_file") == [("a", 2, 0, 0, 1, 0, 1), ("b", 4, 1, 1, 1, 1, 0), ("c", 1, 1, 0, 0, 0, 0)]


def test_preview_of_star_tables(spark):
    star = KeyedStar(songs_df(spark, [song()]), events_df(spark, [play(1000 * k, user=str(20 - k), item=k) for k in range(7)]))
    got = rows(audit.preview_tables(star.tables(), audit.STAR_KEYS), "table_name", "position")
    assert [r[:3] for r in got if r[0] == "users"] == [("users", k + 1, str(14 + k)) for k in range(5)]
    assert [r[2] for r in got if r[0] == "time"][1] == "1970-01-01 00:00:01.000"
    [(_, position, key, text)] = [r for r in got if r[0] == "songs"]
    assert (position, key) == (1, "SO1") and '"title":"Song One"' in text
