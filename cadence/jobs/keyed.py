"""Jobs over the keyed star and its analytics."""

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.clean import complete_plays
from cadence.operators.matching import song_catalogue
from cadence.plans import analytics, audience, audit, catalogue, charts, recommend, returning
from cadence.plans.keyed import KeyedStar, keyed_facts
from cadence.session import work_dir
from cadence.tables import InputTables


def keyed_star(spark: SparkSession, folder: str) -> KeyedStar:
    """The keyed star over the folder's song records and event log."""
    t = InputTables(spark, folder)
    return KeyedStar(t.song_records, t.event_log)


def keyed_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs dimension: one row per song id, first file wins."""
    return keyed_star(spark, folder).songs


def keyed_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension: one row per artist id, first file wins."""
    return keyed_star(spark, folder).artists


def keyed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users dimension: first-seen names, last-seen level, from clean plays."""
    return keyed_star(spark, folder).users


def keyed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every clean play, Monday = 0."""
    return keyed_star(spark, folder).time


def keyed_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean plays matched exactly to one song, numbered 1..N in play order."""
    return keyed_star(spark, folder).songplays


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised star.  The time table is the star's own, so its
    attributes come from start_time (see ``analytics.star_join``)."""
    s = keyed_star(spark, folder)
    return analytics.star_join(s.songplays, s.users, s.songs, s.artists)


def _plays_joined(spark: SparkSession, folder: str) -> DataFrame:
    s = keyed_star(spark, folder)
    return analytics.star_join(s.facts, s.users, s.songs, s.artists)


def songs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Songplays per user with names, most active listeners first."""
    s = keyed_star(spark, folder)
    return analytics.songs_per_listener(s.clean, song_catalogue(s.songs, s.artists))


def plays_by_song_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per (title, artist name, weekday), most played first."""
    return analytics.plays_by_song_weekday(_plays_joined(spark, folder))


def top_song_per_artist_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """The most played title per (artist, weekday); ties to the smallest title."""
    counts = analytics.plays_by_song_weekday(_plays_joined(spark, folder))
    return analytics.top_song_per_artist_weekday(counts)


def total_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Exact listening seconds per user, plus the overall total (null user)."""
    s = keyed_star(spark, folder)
    return analytics.total_listening_time(s.facts, s.songs)


def listening_time_user_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and exact listening seconds per (user, artist)."""
    s = keyed_star(spark, folder)
    return analytics.listening_time_user_artist(s.facts, s.songs)


def favourite_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most played artist; ties to the smallest artist id."""
    return analytics.favourite_artists(keyed_star(spark, folder).facts)


def daily_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and listening seconds per UTC day of the keyed star."""
    s = keyed_star(spark, folder)
    return analytics.daily_listening(s.facts, s.songs)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, distinct songs, span and seconds listened per user session."""
    return analytics.session_summary(keyed_star(spark, folder).clean)


def level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Free/paid transitions of each user over the clean plays, in event-time order."""
    return analytics.level_changes(keyed_star(spark, folder).clean)


def artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners per artist and week of the keyed star."""
    return analytics.artist_reach(keyed_star(spark, folder).facts)


def canonical_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Every song id with the one that stands for all copies of the song."""
    s = keyed_star(spark, folder)
    return catalogue.canonical_songs(s.songs, s.artists)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who came back, by the week of their first play and weeks since."""
    return audience.weekly_retention(complete_plays(keyed_star(spark, folder).events))


def songs_played_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every song the ten that share most listening sessions with it."""
    s = keyed_star(spark, folder)
    return audience.songs_played_together(keyed_facts(complete_plays(s.events), s.songs, s.artists))


def recommend_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Ten songs for every listener that they have not heard, by a model of all plays before the latest week."""
    return recommend.recommend_songs(keyed_star(spark, folder).facts, work_dir(spark, "recommendations"))


def reconcile_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file, how many lines the keyed star loaded or left out, and why."""
    s = keyed_star(spark, folder)
    return audit.reconcile_star_load(s.events, song_catalogue(s.songs, s.artists))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of every table of the keyed star."""
    return audit.preview_tables(keyed_star(spark, folder).tables(), audit.STAR_KEYS)


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most played songs of each week, with last week's position, peak and weeks on the chart."""
    s = keyed_star(spark, folder)
    return charts.weekly_song_chart(s.facts, s.songs, s.artists)


def artist_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's part of a month's subscriptions, by all seconds together and listener by listener."""
    s = keyed_star(spark, folder)
    return charts.artist_payouts(s.facts, s.songs)


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The most plays that ran at once in every hour, and when."""
    return charts.peak_concurrent_plays(keyed_star(spark, folder).clean)


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, free listeners, those who opened the upgrade page, and those who then upgraded."""
    return audience.upgrade_funnel(keyed_star(spark, folder).events)


def predict_returning_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each listener was to play anything in the latest week, judged by the weeks before."""
    return returning.predict_returning(keyed_star(spark, folder).clean, work_dir(spark, "returning"))
