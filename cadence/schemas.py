"""Schemas of the raw inputs and of the star tables.

Raw field names keep their original spelling (``userId``, ``itemInSession``);
JSON field names are case-sensitive, so files are read with these names and
renamed to snake_case afterwards.
"""

from pyspark.sql import types as T

# The ten fields of a song metadata JSON file, in file order.
SONG_FIELDS = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
]
SONG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SONG_FIELDS])

# The eighteen fields of an event log line, in file order.
LOG_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
LOG_COLUMNS = [n for n, _ in LOG_FIELDS]
LOG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LOG_FIELDS])

# The event CSV carries the log's fields without userAgent, all as text.
CSV_COLUMNS = [n for n in LOG_COLUMNS if n != "userAgent"]
CSV_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in CSV_COLUMNS])

# Columns of the play extract the lookup tables are loaded from, in order.
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]

# Raw camelCase names and their snake_case equivalents.
SNAKE = {
    "firstName": "first_name",
    "lastName": "last_name",
    "itemInSession": "item_in_session",
    "sessionId": "session_id",
    "userAgent": "user_agent",
    "userId": "user_id",
}


def snake(name: str) -> str:
    """snake_case name of a raw field."""
    return SNAKE.get(name, name)


# Decimal types: song durations are exact to five places; scale-0 staging
# columns round to whole numbers.
DURATION = T.DecimalType(18, 5)
WHOLE = T.DecimalType(18, 0)

# Star tables of the keyed profile.
SONGPLAYS_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
USERS_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTISTS_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# Declared keys of the star tables (not enforced by Parquet; see quality).
STAR_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}
