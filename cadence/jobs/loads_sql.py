"""Expected results as SQL (DuckDB dialect) for the merge, load-mode and writer jobs,
over views named after the input tables."""

from cadence.jobs.events_sql import EVENT_EXTRACT_SQL
from cadence.jobs.profiles_sql import REFRESH_SONGPLAYS_SQL, REFRESH_USERS_SQL
from cadence.jobs.serving_sql import PLAYS_BY_USER_SESSION_SQL
from cadence.jobs.keyed_sql import KEYED_TABLES

INSERT_IGNORE_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_snapshot
UNION ALL
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_records
) WHERE rn = 1 AND song_id NOT IN (SELECT song_id FROM song_snapshot)
"""

UPSERT_COLUMNS_SQL = KEYED_TABLES + """
SELECT CAST(coalesce(s.user_id, u.user_id) AS BIGINT) AS user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.first_name ELSE u.first_name END AS first_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.last_name ELSE u.last_name END AS last_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE u.gender END AS gender,
       CASE WHEN u.user_id IS NOT NULL THEN u.level ELSE s.level END AS level
FROM user_snapshot s FULL JOIN k_users u ON s.user_id = u.user_id
"""

WRITE_PARQUET_SQL = "SELECT * FROM user_snapshot"

WRITE_PARTITIONED_SQL = KEYED_TABLES + "SELECT * FROM k_time"

WRITE_CSV_QUOTED_SQL = EVENT_EXTRACT_SQL

WRITE_CLUSTERED_SQL = PLAYS_BY_USER_SESSION_SQL

_FACT_AS_TARGET = f"""
SELECT songplay_id AS playid, start_time, user_id AS userid, level, song_id AS songid, artist_id AS artistid,
       session_id AS sessionid, location, user_agent
FROM ({REFRESH_SONGPLAYS_SQL})
"""
# Two appends of the same rows.
LOAD_FACT_APPEND_SQL = _FACT_AS_TARGET + " UNION ALL " + _FACT_AS_TARGET

LOAD_DIMENSION_SQL = REFRESH_USERS_SQL
