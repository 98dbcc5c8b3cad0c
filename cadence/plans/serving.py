"""Query-first tables: each serves one key lookup, last write wins.

Rows come from the CSV play extract with the file and line they came from;
(csv_file, line_no) orders the writes.  A row whose key fields are not whole
numbers cannot be stored under that key and is skipped by the table (it
stays in the extract).  The merge is a ``max`` over a struct led by
(csv_file, line_no), aggregated partially before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.parse import parse_decimal_text, parse_int_text
from cadence.operators.clean import event_extract
from cadence.operators.merge import last_per_key

WRITE_ORDER = ["csv_file", "line_no"]


def extract_with_position(csv_rows: DataFrame) -> DataFrame:
    """The play extract, each row with its csv_file and line_no."""
    return event_extract(csv_rows, keep=WRITE_ORDER)


def session_rows(extract: DataFrame) -> DataFrame:
    """Extract rows typed for the session table, keyed by (session, item)."""
    rows = extract.select(
        *WRITE_ORDER,
        parse_int_text("sessionId").alias("session_id"),
        parse_int_text("itemInSession").alias("item_in_session"),
        "artist", "song", parse_decimal_text("length").alias("length"),
    )
    return rows.filter(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())


def plays_by_session(extract: DataFrame) -> DataFrame:
    """(session_id, item_in_session) -> artist, song, length; last write wins."""
    key = ["session_id", "item_in_session"]
    return last_per_key(session_rows(extract), key, WRITE_ORDER, ["artist", "song", "length"])


def plays_by_user_session(extract: DataFrame) -> DataFrame:
    """(user_id, session_id, item_in_session) -> artist, song, names; last write wins."""
    rows = extract.select(
        *WRITE_ORDER,
        parse_int_text("userId").alias("user_id"),
        parse_int_text("sessionId").alias("session_id"),
        parse_int_text("itemInSession").alias("item_in_session"),
        "artist", "song",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
    ).filter(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull()
    )
    key = ["user_id", "session_id", "item_in_session"]
    return last_per_key(rows, key, WRITE_ORDER, ["artist", "song", "first_name", "last_name"])


def listeners_by_song(extract: DataFrame) -> DataFrame:
    """(song, user_id) -> names; repeat plays by one user collapse."""
    rows = extract.select(
        *WRITE_ORDER, "song", parse_int_text("userId").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
    ).filter(F.col("song").isNotNull() & F.col("user_id").isNotNull())
    return last_per_key(rows, ["song", "user_id"], WRITE_ORDER, ["first_name", "last_name"])


def lookup_session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """What was played at one position of one session: zero or one row."""
    return table.filter(
        (F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item_in_session))
    ).select("session_id", "item_in_session", "artist", "song", "length")


def lookup_user_session(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One user's playlist for one session, ordered by item."""
    rows = table.filter((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
    return rows.select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


def lookup_song_listeners(table: DataFrame, title: str) -> DataFrame:
    """Everyone who listened to one title (compared exactly), by user id."""
    rows = table.filter(F.col("song") == F.lit(title))
    return rows.select("user_id", "first_name", "last_name").orderBy("user_id")
