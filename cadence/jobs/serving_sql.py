"""Expected results as SQL (DuckDB dialect) for the query-first tables, their lookups
and the last-write-wins upsert, over views named after the input tables."""

INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
DEC = r"CASE WHEN regexp_full_match({c}, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST({c} AS DECIMAL(18,5)) END"

EXTRACT = f"""
WITH x AS (
  SELECT csv_file, line_no, artist, song, firstName, lastName,
         {INT.format(c='sessionId')} AS session_id, {INT.format(c='itemInSession')} AS item_in_session,
         {INT.format(c='userId')} AS user_id, {DEC.format(c='length')} AS length
  FROM event_csv WHERE artist IS NOT NULL AND artist <> ''
)
"""

PLAYS_BY_SESSION_SQL = EXTRACT + """
SELECT session_id, item_in_session, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY csv_file DESC, line_no DESC) AS rn
  FROM x WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
) WHERE rn = 1
"""

UPSERT_ROWS_SQL = PLAYS_BY_SESSION_SQL

PLAYS_BY_USER_SESSION_SQL = EXTRACT + """
SELECT user_id, session_id, item_in_session, artist, song, firstName AS first_name, lastName AS last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
                               ORDER BY csv_file DESC, line_no DESC) AS rn
  FROM x WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
) WHERE rn = 1
"""

LISTENERS_BY_SONG_SQL = EXTRACT + """
SELECT song, user_id, firstName AS first_name, lastName AS last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY song, user_id ORDER BY csv_file DESC, line_no DESC) AS rn
  FROM x WHERE song IS NOT NULL AND user_id IS NOT NULL
) WHERE rn = 1
"""

# Lookups answer for the busiest key when no key is given: most rows, ties
# to the smallest key.
LOOKUP_SESSION_ITEM_SQL = f"""
WITH t AS ({PLAYS_BY_SESSION_SQL}),
s AS (SELECT session_id FROM t GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1),
i AS (SELECT min(item_in_session) AS item_in_session FROM t JOIN s USING (session_id))
SELECT t.session_id, t.item_in_session, t.artist, t.song, t.length
FROM t JOIN s USING (session_id) JOIN i USING (item_in_session)
"""

LOOKUP_USER_SESSION_SQL = f"""
WITH t AS ({PLAYS_BY_USER_SESSION_SQL}),
k AS (SELECT user_id, session_id FROM t GROUP BY user_id, session_id
      ORDER BY count(*) DESC, user_id, session_id LIMIT 1)
SELECT item_in_session, artist, song, first_name, last_name
FROM t JOIN k USING (user_id, session_id) ORDER BY item_in_session
"""

LOOKUP_SONG_LISTENERS_SQL = f"""
SELECT user_id, first_name, last_name FROM ({LISTENERS_BY_SONG_SQL})
WHERE song = 'Paper Lanterns' ORDER BY user_id
"""
