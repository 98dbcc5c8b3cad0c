"""Expected results as SQL (DuckDB dialect) for the warehouse, lake and refresh star
variants, over views named after the input tables."""

USER_ID = "CASE WHEN regexp_full_match(userId, '-?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"


def _parts(t: str, weekday: str) -> str:
    return (
        f"CAST(hour({t}) AS INT) AS hour, CAST(day({t}) AS INT) AS day, CAST(weekofyear({t}) AS INT) AS week, "
        f"CAST(month({t}) AS INT) AS month, CAST(year({t}) AS INT) AS year, CAST({weekday} AS INT) AS weekday"
    )


WAREHOUSE_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_records WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
"""

WAREHOUSE_ARTISTS_SQL = """
SELECT DISTINCT s.artist_id, s.artist_name AS name, e.location,
       CAST(round(s.artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(s.artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_records s JOIN event_log e ON e.artist = s.artist_name
WHERE s.artist_id IS NOT NULL AND s.artist_name IS NOT NULL
"""

WAREHOUSE_USERS_SQL = f"""
SELECT DISTINCT {USER_ID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM event_log WHERE {USER_ID} IS NOT NULL
"""

WAREHOUSE_TIME_SQL = f"""
SELECT start_time, {_parts('start_time', 'dayofweek(start_time)')}
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM event_log WHERE ts IS NOT NULL)
"""

# Ids are 0..N-1 in no stated order; tests compare everything else and
# check the ids separately.
WAREHOUSE_SONGPLAYS_SQL = f"""
SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS songplay_id, * FROM (
  SELECT DISTINCT make_timestamp(e.ts * 1000) AS start_time, {USER_ID.replace('userId', 'e.userId')} AS user_id,
         e.level, s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM event_log e JOIN song_records s ON s.artist_name = e.artist
  WHERE {USER_ID.replace('userId', 'e.userId')} IS NOT NULL
)
"""

LAKE_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_records"

LAKE_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""

LAKE_USERS_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM event_log WHERE page = 'NextSong'
"""

LAKE_TIME_SQL = f"""
SELECT start_time, {_parts('start_time', 'dayofweek(start_time) + 1')}
FROM (SELECT make_timestamp(ts * 1000) AS start_time FROM event_log WHERE page = 'NextSong')
"""

# songplay_id values are open (unique only); tests leave them out.
LAKE_SONGPLAYS_SQL = """
SELECT CAST(row_number() OVER () AS BIGINT) AS songplay_id, make_timestamp(e.ts * 1000) AS start_time,
       CAST(year(make_timestamp(e.ts * 1000)) AS INT) AS year, CAST(month(make_timestamp(e.ts * 1000)) AS INT) AS month,
       e.userId AS user_id, e.level, s.song_id, s.artist_id, e.sessionId AS session_id, e.location,
       e.userAgent AS user_agent
FROM event_log e JOIN song_records s ON s.artist_name = e.artist
WHERE e.page = 'NextSong' AND e.userId IS NOT NULL
"""

REFRESH_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_records
"""

REFRESH_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_records
"""

REFRESH_USERS_SQL = f"""
SELECT DISTINCT {USER_ID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM event_log WHERE page = 'NextSong'
"""

REFRESH_SONGPLAYS_SQL = f"""
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(make_timestamp((e.ts - e.ts % 1000) * 1000), '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       make_timestamp((e.ts - e.ts % 1000) * 1000) AS start_time,
       {USER_ID.replace('userId', 'e.userId')} AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM event_log e JOIN song_records s
  ON s.title = e.song AND s.artist_name = e.artist AND round(s.duration) = round(e.length)
WHERE e.page = 'NextSong'
"""

REFRESH_TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({REFRESH_SONGPLAYS_SQL})
"""
