"""Jobs building the query-first lookup tables and answering lookups.

Lookups take their key as parameters.  When called as plain jobs without
one, the session and user lookups answer for the busiest key in the table
(most rows, ties to the smallest key), found by an aggregate whose single
result row is all that reaches the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.merge import upsert_rows as merge_rows
from cadence.plans import serving
from cadence.tables import InputTables

DEFAULT_TITLE = "Paper Lanterns"


def _extract(spark, folder):
    return serving.extract_with_position(InputTables(spark, folder).event_csv)


def plays_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Session lookup table: (session, item) to artist, song, length; last write wins."""
    return serving.plays_by_session(_extract(spark, folder))


def plays_by_user_session(spark: SparkSession, folder: str) -> DataFrame:
    """User-session playlist table, keyed by (user, session, item); last write wins."""
    return serving.plays_by_user_session(_extract(spark, folder))


def listeners_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Song listeners table, keyed by (title, user); last write wins."""
    return serving.listeners_by_song(_extract(spark, folder))


def _busiest(table: DataFrame, group: list):
    """The ``group`` key with the most rows, ties to the smallest key."""
    counts = table.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min(F.struct((-F.col("_n")).alias("neg"), *group)).alias("b")).first()["b"]


def lookup_session_item(spark: SparkSession, folder: str, session_id: int | None = None,
                        item_in_session: int | None = None) -> DataFrame:
    """What was played at one position of one session (default: the busiest session's first item)."""
    table = plays_by_session(spark, folder)
    if session_id is None or item_in_session is None:
        b = _busiest(table, ["session_id"])
        session_id = b["session_id"]
        item_in_session = table.filter(F.col("session_id") == session_id).agg(F.min("item_in_session")).first()[0]
    return serving.lookup_session_item(table, session_id, item_in_session)


def lookup_user_session(spark: SparkSession, folder: str, user_id: int | None = None,
                        session_id: int | None = None) -> DataFrame:
    """One user's playlist for one session by item (default: the busiest user session)."""
    table = plays_by_user_session(spark, folder)
    if user_id is None or session_id is None:
        b = _busiest(table, ["user_id", "session_id"])
        user_id, session_id = b["user_id"], b["session_id"]
    return serving.lookup_user_session(table, user_id, session_id)


def lookup_song_listeners(spark: SparkSession, folder: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Everyone who listened to one title, by user id."""
    return serving.lookup_song_listeners(listeners_by_song(spark, folder), title)


def upsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows upserted file by file in csv_file order, line by line;
    the result after all batches equals one merge ordered by (file, line)."""
    rows = serving.session_rows(_extract(spark, folder))
    merged = merge_rows(None, rows, ["session_id", "item_in_session"], serving.WRITE_ORDER)
    return merged.select("session_id", "item_in_session", "artist", "song", "length")
