"""Expected results as SQL (DuckDB dialect) for the event-level jobs, over views
named after the input tables.  Tests compare the Spark results with these."""

from cadence.jobs.keyed_sql import KEYED_TABLES

RAW_FIELDS = (
    "artist, auth, firstName, gender, itemInSession, lastName, length, level, location, "
    "method, page, registration, sessionId, song, status, ts, userAgent, userId"
)

FILTER_PLAYS_SQL = "SELECT * FROM event_log WHERE page = 'NextSong'"

DROP_INCOMPLETE_SQL = KEYED_TABLES + f"SELECT {RAW_FIELDS} FROM clean"

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM event_log"

EVENT_EXTRACT_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv WHERE artist IS NOT NULL AND artist <> ''
"""

# Parsing of the CSV's numeric text: whole numbers, decimals, epoch numbers.
CSV_PARSED = r"""
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(itemInSession, '-?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) END AS p_item,
    CASE WHEN regexp_full_match(sessionId, '-?[0-9]+') THEN TRY_CAST(sessionId AS INTEGER) END AS p_session,
    CASE WHEN regexp_full_match(status, '-?[0-9]+') THEN TRY_CAST(status AS INTEGER) END AS p_status,
    CASE WHEN regexp_full_match(userId, '-?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS p_user,
    CASE WHEN regexp_full_match(length, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(length AS DECIMAL(18,5)) END AS p_length,
    CASE WHEN regexp_full_match(ts, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')
         THEN CAST(trunc(TRY_CAST(ts AS DOUBLE)) AS BIGINT) END AS p_ts,
    CASE WHEN regexp_full_match(registration, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')
         THEN CAST(trunc(TRY_CAST(registration AS DOUBLE)) AS BIGINT) END AS p_registration
  FROM event_csv
), f AS (
  SELECT *,
    (itemInSession IS NOT NULL AND p_item IS NULL) AS f_item,
    (sessionId IS NOT NULL AND p_session IS NULL) AS f_session,
    (status IS NOT NULL AND p_status IS NULL) AS f_status,
    (userId IS NOT NULL AND p_user IS NULL) AS f_user,
    (length IS NOT NULL AND p_length IS NULL) AS f_length,
    (ts IS NOT NULL AND p_ts IS NULL) AS f_ts,
    (registration IS NOT NULL AND p_registration IS NULL) AS f_registration
  FROM p
)
"""

CONFORM_TYPES_SQL = CSV_PARSED + """
SELECT csv_file, line_no, artist, auth, firstName AS first_name, gender, p_item AS item_in_session,
       lastName AS last_name, p_length AS length, level, location, method, page,
       p_registration AS registration, p_session AS session_id, song, p_status AS status,
       p_ts AS ts, p_user AS user_id,
       CAST(f_item::INT + f_session::INT + f_status::INT + f_user::INT + f_length::INT
            + f_ts::INT + f_registration::INT AS INTEGER) AS bad_fields
FROM f
"""

QUARANTINE_BAD_EVENTS_SQL = CSV_PARSED + """
SELECT csv_file, line_no,
  concat_ws(',', CASE WHEN f_item THEN 'itemInSession' END, CASE WHEN f_length THEN 'length' END,
            CASE WHEN f_registration THEN 'registration' END, CASE WHEN f_session THEN 'sessionId' END,
            CASE WHEN f_status THEN 'status' END, CASE WHEN f_ts THEN 'ts' END,
            CASE WHEN f_user THEN 'userId' END) AS reason,
  concat_ws(',', CASE WHEN f_item THEN itemInSession END, CASE WHEN f_length THEN length END,
            CASE WHEN f_registration THEN registration END, CASE WHEN f_session THEN sessionId END,
            CASE WHEN f_status THEN status END, CASE WHEN f_ts THEN ts END,
            CASE WHEN f_user THEN userId END) AS raw_values
FROM f WHERE f_item OR f_session OR f_status OR f_user OR f_length OR f_ts OR f_registration
"""

MATCH_SONG_EXACT_SQL = KEYED_TABLES + """
SELECT e.sessionId AS session_id, e.itemInSession AS item_in_session, e.ts, m.song_id, m.artist_id
FROM event_log e JOIN catalogue m
  ON e.song = m.title AND e.artist = m.name AND CAST(e.length AS DECIMAL(18,5)) = m.duration
WHERE e.page = 'NextSong'
"""

MATCH_SONG_BY_ARTIST_SQL = """
SELECT e.sessionId AS session_id, e.itemInSession AS item_in_session, e.ts, s.song_id, s.artist_id
FROM event_log e JOIN song_records s ON s.artist_name = e.artist
WHERE e.page = 'NextSong'
"""

MATCH_SONG_ROUNDED_SQL = """
SELECT e.sessionId AS session_id, e.itemInSession AS item_in_session, e.ts, s.song_id, s.artist_id
FROM event_log e JOIN song_records s
  ON s.title = e.song AND s.artist_name = e.artist AND round(s.duration) = round(e.length)
WHERE e.page = 'NextSong'
"""

UNMATCHED_PLAYS_SQL = KEYED_TABLES + """
SELECT c.sessionId AS session_id, c.itemInSession AS item_in_session, c.ts, c.song, c.artist, c.length,
  CASE WHEN EXISTS (SELECT 1 FROM catalogue m WHERE m.title = c.song AND m.name = c.artist)
       THEN 'duration_differs' ELSE 'title_artist_unknown' END AS reason
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM catalogue m
                  WHERE m.title = c.song AND m.name = c.artist AND m.duration = CAST(c.length AS DECIMAL(18,5)))
"""

EPOCH_MS_TO_TIMESTAMP_SQL = """
SELECT ts, make_timestamp(ts * 1000) AS start_time, make_timestamp((ts - ts % 1000) * 1000) AS start_second
FROM (SELECT DISTINCT ts FROM event_log)
"""

CALENDAR_PARTS_SQL = """
SELECT ts, CAST(hour(t) AS INT) AS hour, CAST(day(t) AS INT) AS day, CAST(weekofyear(t) AS INT) AS week,
       CAST(month(t) AS INT) AS month, CAST(year(t) AS INT) AS year,
       CAST(isodow(t) - 1 AS INT) AS weekday_mon0, CAST(dayofweek(t) AS INT) AS weekday_sun0,
       CAST(dayofweek(t) + 1 AS INT) AS weekday_sun1
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM event_log)
"""

HASH_KEY_SQL = """
SELECT sessionId AS session_id, ts,
       md5(CAST(sessionId AS VARCHAR) || strftime(make_timestamp((ts - ts % 1000) * 1000), '%Y-%m-%d %H:%M:%S'))
         AS songplay_key
FROM (SELECT DISTINCT sessionId, ts FROM event_log WHERE page = 'NextSong')
"""

SURROGATE_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, sessionId, itemInSession, log_file) AS BIGINT) AS event_id,
       log_file, sessionId AS session_id, itemInSession AS item_in_session, ts
FROM (SELECT DISTINCT * FROM event_log)
"""

ROUND_TO_SCALE_SQL = """
SELECT file_path, CAST(round(duration) AS DECIMAL(18,0)) AS duration,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude
FROM song_records
"""

TABLE_COUNTS_SQL = """
SELECT 'song_records' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS plays FROM song_records
UNION ALL SELECT 'event_log', count(*), count(*) FILTER (WHERE page = 'NextSong') FROM event_log
UNION ALL SELECT 'event_csv', count(*), count(*) FILTER (WHERE page = 'NextSong') FROM event_csv
UNION ALL SELECT 'user_snapshot', count(*), NULL FROM user_snapshot
UNION ALL SELECT 'song_snapshot', count(*), NULL FROM song_snapshot
UNION ALL SELECT 'check_specs', count(*), NULL FROM check_specs
"""

FILE_MANIFEST_SQL = """
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE)
                < CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE)) AS late_lines
FROM event_log GROUP BY log_file
"""
