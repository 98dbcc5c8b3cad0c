"""Expected results as SQL (DuckDB dialect) stating what the keyed star and its
analytics return, over views named after the input tables.  Tests compare
the Spark results with these."""

# Clean plays, the keyed dimensions and the exact-match fact.
KEYED_TABLES = """
WITH plays AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
         location, method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM event_log WHERE page = 'NextSong'
), clean AS (
  SELECT * FROM plays
  WHERE artist IS NOT NULL AND auth IS NOT NULL AND firstName IS NOT NULL AND gender IS NOT NULL
    AND itemInSession IS NOT NULL AND lastName IS NOT NULL AND length IS NOT NULL AND level IS NOT NULL
    AND location IS NOT NULL AND method IS NOT NULL AND page IS NOT NULL AND registration IS NOT NULL
    AND sessionId IS NOT NULL AND song IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL
    AND userAgent IS NOT NULL AND userId IS NOT NULL
), clean_u AS (
  SELECT *, CASE WHEN regexp_full_match(userId, '-?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
         make_timestamp(ts * 1000) AS start_time
  FROM clean
), k_songs AS (
  SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_records
  ) WHERE rn = 1
), k_artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_records
  ) WHERE rn = 1
), k_users AS (
  SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level FROM (
    SELECT user_id, firstName AS first_name, lastName AS last_name, gender FROM (
      SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY ts, sessionId, itemInSession, firstName, lastName, gender) AS rn
      FROM clean_u WHERE user_id IS NOT NULL) WHERE rn = 1
  ) f JOIN (
    SELECT user_id, level FROM (
      SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC) AS rn
      FROM clean_u WHERE user_id IS NOT NULL) WHERE rn = 1
  ) l USING (user_id)
), k_time AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
         CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
         CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
  FROM clean_u
), catalogue AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM k_songs s JOIN k_artists a USING (artist_id)
  GROUP BY s.title, a.name, s.duration
), k_songplays AS (
  SELECT CAST(row_number() OVER (ORDER BY c.start_time, c.sessionId, c.itemInSession) AS BIGINT) AS songplay_id,
         c.start_time, c.user_id, c.level, m.song_id, m.artist_id, c.sessionId AS session_id,
         c.location, c.userAgent AS user_agent
  FROM clean_u c JOIN catalogue m
    ON c.song = m.title AND c.artist = m.name AND CAST(c.length AS DECIMAL(18,5)) = m.duration
)
"""

KEYED_SONGS_SQL = KEYED_TABLES + "SELECT * FROM k_songs"
KEYED_ARTISTS_SQL = KEYED_TABLES + "SELECT * FROM k_artists"
KEYED_USERS_SQL = KEYED_TABLES + "SELECT * FROM k_users"
KEYED_TIME_SQL = KEYED_TABLES + "SELECT * FROM k_time"
# Ids among plays tied on (start_time, session, item) may be swapped, so the
# comparison leaves songplay_id out of this one.
KEYED_SONGPLAYS_SQL = KEYED_TABLES + "SELECT * FROM k_songplays"

STAR_JOIN_SQL = KEYED_TABLES + """
, t AS (SELECT DISTINCT start_time, hour, weekday FROM k_time)
SELECT f.songplay_id, f.start_time, f.user_id, f.level, u.first_name, u.last_name,
       s.title, s.duration, a.name AS artist_name, t.hour, t.weekday
FROM k_songplays f JOIN k_users u USING (user_id) JOIN k_songs s USING (song_id)
     JOIN k_artists a ON a.artist_id = s.artist_id JOIN t USING (start_time)
"""

SONGS_PER_USER_SQL = KEYED_TABLES + """
SELECT f.user_id, u.first_name, u.last_name, count(f.song_id) AS count_songs
FROM k_songplays f LEFT JOIN k_users u USING (user_id)
GROUP BY f.user_id, u.first_name, u.last_name
ORDER BY count_songs DESC, f.user_id
"""

PLAYS_BY_SONG_WEEKDAY_SQL = KEYED_TABLES + """
, t AS (SELECT DISTINCT start_time, hour, weekday FROM k_time)
, j AS (
  SELECT s.title, a.name AS artist_name, t.weekday
  FROM k_songplays f JOIN k_users u USING (user_id) JOIN k_songs s USING (song_id)
       JOIN k_artists a ON a.artist_id = s.artist_id JOIN t USING (start_time)
)
SELECT title AS song_title, artist_name, weekday, count(*) AS count_plays
FROM j GROUP BY ALL
ORDER BY count_plays DESC, song_title, artist_name, weekday
"""

TOP_SONG_PER_ARTIST_WEEKDAY_SQL = """
SELECT artist_name, weekday, song_title, count_plays FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_name, weekday
                               ORDER BY count_plays DESC, song_title) AS rn
  FROM (""" + PLAYS_BY_SONG_WEEKDAY_SQL + """)
) WHERE rn = 1
"""

TOTAL_LISTENING_TIME_SQL = KEYED_TABLES + """
SELECT f.user_id, CAST(sum(s.duration) AS DECIMAL(28,5)) AS seconds
FROM k_songplays f JOIN k_songs s USING (song_id) GROUP BY ROLLUP (f.user_id)
"""

LISTENING_TIME_USER_ARTIST_SQL = KEYED_TABLES + """
SELECT f.user_id, f.artist_id, count(*) AS plays, CAST(sum(s.duration) AS DECIMAL(28,5)) AS seconds
FROM k_songplays f JOIN k_songs s USING (song_id) GROUP BY f.user_id, f.artist_id
"""

FAVOURITE_ARTISTS_SQL = KEYED_TABLES + """
SELECT user_id, artist_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS rn
  FROM (SELECT user_id, artist_id, count(*) AS plays FROM k_songplays GROUP BY ALL)
) WHERE rn = 1
"""

DAILY_LISTENING_SUMMARY_SQL = KEYED_TABLES + """
SELECT CAST(f.start_time AS DATE) AS day, count(*) AS plays, count(DISTINCT f.user_id) AS listeners,
       CAST(sum(s.duration) AS DECIMAL(28,5)) AS seconds
FROM k_songplays f LEFT JOIN k_songs s USING (song_id)
GROUP BY 1
"""

SESSION_SUMMARY_SQL = KEYED_TABLES + """
SELECT user_id, sessionId AS session_id, count(*) AS plays, count(DISTINCT (song, artist)) AS distinct_songs,
       min(start_time) AS first_play, max(start_time) AS last_play,
       CAST(sum(CAST(length AS DECIMAL(18,5))) AS DECIMAL(28,5)) AS listened_seconds
FROM clean_u GROUP BY user_id, sessionId
"""

LEVEL_CHANGES_SQL = KEYED_TABLES + """
SELECT user_id, start_time, session_id, item_in_session, from_level, to_level FROM (
  SELECT user_id, start_time, sessionId AS session_id, itemInSession AS item_in_session,
         lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level) AS from_level,
         level AS to_level
  FROM clean_u WHERE user_id IS NOT NULL
) WHERE from_level <> to_level
"""

ARTIST_REACH_SQL = KEYED_TABLES + """
SELECT artist_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM k_songplays GROUP BY 1, 2
"""

WEEKLY_SONG_CHART_SQL = KEYED_TABLES + """
, counted AS (
  SELECT CAST(date_trunc('week', start_time) AS DATE) AS week, song_id, count(*) AS plays FROM k_songplays GROUP BY 1, 2
), chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS INTEGER) AS position FROM counted
  QUALIFY position <= 100)
SELECT c.week, c.position, c.song_id, s.title, a.name AS artist_name, c.plays,
       (SELECT b.position FROM chart b WHERE b.song_id = c.song_id AND b.week = c.week - 7) AS last_week,
       (SELECT min(b.position) FROM chart b WHERE b.song_id = c.song_id AND b.week <= c.week) AS peak,
       (SELECT CAST(count(*) AS INTEGER) FROM chart b WHERE b.song_id = c.song_id AND b.week <= c.week) AS weeks_on_chart
FROM chart c JOIN k_songs s USING (song_id) JOIN k_artists a ON a.artist_id = s.artist_id
"""

ARTIST_PAYOUTS_SQL = KEYED_TABLES + """
, heard AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, f.artist_id, CAST(duration AS DOUBLE) AS seconds
  FROM k_songplays f JOIN k_songs s USING (song_id) WHERE level = 'paid' AND user_id IS NOT NULL AND duration > 0
), months AS (SELECT month, sum(seconds) AS seconds, count(DISTINCT user_id) AS users FROM heard GROUP BY 1
), own AS (SELECT *, seconds / sum(seconds) OVER (PARTITION BY month, user_id) AS part FROM heard)
SELECT month, artist_id, sum(own.seconds) / any_value(m.seconds) AS pooled_share, sum(part) / any_value(users) AS listener_share
FROM own JOIN months m USING (month) GROUP BY 1, 2
"""

# At each candidate moment, the start of an hour or of a play, all plays that run are counted.
PEAK_CONCURRENT_PLAYS_SQL = KEYED_TABLES + """
, runs AS (
  SELECT ts * 100 AS a, ts * 100 + CAST(CAST(length AS DECIMAL(18,5)) * 100000 AS BIGINT) AS b FROM clean
  WHERE CAST(length AS DECIMAL(18,5)) > 0 AND CAST(length AS DECIMAL(18,5)) <= 86400
), moments AS (
  SELECT DISTINCT a AS t FROM runs
  UNION SELECT DISTINCT h * 360000000 FROM (SELECT unnest(range(a // 360000000 + 1, (b - 1) // 360000000 + 1)) AS h FROM runs)
), counted AS (
  SELECT t, (SELECT count(*) FROM runs WHERE a <= t) - (SELECT count(*) FROM runs WHERE b <= t) AS running FROM moments)
SELECT make_timestamp(t // 360000000 * 3600000000) AS hour, max(running) AS peak,
       make_timestamp(CAST(arg_max(t, running * 1e15 - t // 100 % 3600000) AS BIGINT) * 10) AS peak_at
FROM counted GROUP BY t // 360000000
"""

UPGRADE_FUNNEL_SQL = """
WITH e AS (SELECT *, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM event_log WHERE userId <> ''),
opened AS (SELECT * FROM e WHERE page = 'Upgrade' AND level = 'free'),
submitted AS (
  SELECT DISTINCT o.week, o.userId FROM opened o JOIN e s ON s.userId = o.userId AND s.page = 'Submit Upgrade'
  AND s.ts - o.ts BETWEEN 0 AND 604800000)
SELECT week, count(DISTINCT userId) AS free_users,
       (SELECT count(DISTINCT userId) FROM opened o WHERE o.week = e.week) AS opened,
       (SELECT count(*) FROM submitted s WHERE s.week = e.week) AS submitted
FROM e WHERE level = 'free' GROUP BY week
"""
