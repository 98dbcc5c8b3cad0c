"""Expected results as SQL (DuckDB dialect) for the quality jobs and the profile
comparison, over views named after the input tables."""

from cadence.jobs import profiles_sql as P
from cadence.jobs.events_sql import CSV_PARSED
from cadence.jobs.loads_sql import INSERT_IGNORE_SQL, UPSERT_COLUMNS_SQL
from cadence.jobs.serving_sql import PLAYS_BY_SESSION_SQL
from cadence.jobs.keyed_sql import KEYED_TABLES
from cadence.schemas import ARTISTS_COLUMNS, SONGPLAYS_COLUMNS, SONGS_COLUMNS, TIME_COLUMNS, USERS_COLUMNS

_KEYED_VIEWS = {
    "songplays": ("k_songplays", SONGPLAYS_COLUMNS),
    "users": ("k_users", USERS_COLUMNS),
    "songs": ("k_songs", SONGS_COLUMNS),
    "artists": ("k_artists", ARTISTS_COLUMNS),
    "time": ("k_time", TIME_COLUMNS),
}


def _metrics(views: dict) -> str:
    """Rows per table (column null) and nulls per column, as (t, c, v) rows."""
    parts = []
    for name, (view, cols) in views.items():
        parts.append(f"SELECT '{name}' AS t, NULL AS c, count(*) AS v FROM {view}")
        parts += [f"SELECT '{name}', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {view}" for c in cols]
    return "\nUNION ALL ".join(parts)


def _report(metrics: str) -> str:
    return f"""
, m AS ({metrics})
SELECT s.check_id, s.target_table, s.target_column, s.rule,
       CASE WHEN s.rule = 'row_count_greater' THEN r.v WHEN s.rule = 'null_count_equal' THEN n.v END AS observed,
       coalesce(CASE WHEN s.rule = 'row_count_greater' THEN r.v > s.expected
                     WHEN s.rule = 'null_count_equal' THEN n.v = s.expected END, false) AS passed
FROM check_specs s
LEFT JOIN m r ON r.t = s.target_table AND r.c IS NULL
LEFT JOIN m n ON n.t = s.target_table AND n.c = s.target_column
ORDER BY s.check_id
"""


QUALITY_GATE_SQL = KEYED_TABLES + _report(_metrics(_KEYED_VIEWS))


def _key_row(name: str, key: str, sql: str) -> str:
    return f"""
SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM ({sql}) WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
         AS repeated_keys,
       count(*) FILTER (WHERE {key} IS NOT NULL) - count(DISTINCT {key}) AS extra_rows
FROM ({sql})"""


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL ".join([
    _key_row("songs", "song_id", P.WAREHOUSE_SONGS_SQL),
    _key_row("artists", "artist_id", P.WAREHOUSE_ARTISTS_SQL),
    _key_row("users", "user_id", P.WAREHOUSE_USERS_SQL),
    _key_row("time", "start_time", P.WAREHOUSE_TIME_SQL),
    _key_row("songplays", "songplay_id", P.WAREHOUSE_SONGPLAYS_SQL),
])

_TYPES = [
    ("itemInSession", "int", "f_item"), ("sessionId", "int", "f_session"), ("status", "int", "f_status"),
    ("userId", "int", "f_user"), ("length", "decimal(18,5)", "f_length"), ("ts", "bigint", "f_ts"),
    ("registration", "bigint", "f_registration"),
]
CHECK_COLUMN_TYPES_SQL = CSV_PARSED + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS target_type, count({c}) AS present, count(*) FILTER (WHERE {f}) AS unparsable FROM f"
    for c, t, f in _TYPES
)

_CONSTRAINTS = [
    ("songplays", "k_songplays", "start_time", "not_null"),
    ("songplays", "k_songplays", "user_id", "not_null"),
    ("songplays", "k_songplays", "location", "max_length_100"),
    ("songplays", "k_songplays", "user_agent", "max_length_250"),
    ("songs", "k_songs", "title", "not_null"),
    ("songs", "k_songs", "title", "max_length_100"),
    ("songs", "k_songs", "duration", "not_null"),
    ("artists", "k_artists", "name", "not_null"),
    ("artists", "k_artists", "name", "max_length_100"),
    ("artists", "k_artists", "location", "max_length_100"),
    ("users", "k_users", "first_name", "max_length_100"),
    ("users", "k_users", "last_name", "max_length_100"),
]


def _violation(view: str, col: str, rule: str) -> str:
    if rule == "not_null":
        return f"count(*) FILTER (WHERE {col} IS NULL)"
    return f"count(*) FILTER (WHERE length({col}) > {int(rule.rsplit('_', 1)[1])})"


CHECK_CONSTRAINTS_SQL = KEYED_TABLES + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, {_violation(v, c, r)} AS violations FROM {v}"
    for t, v, c, r in _CONSTRAINTS
)

CHECK_RELOAD_IDEMPOTENT_SQL = f"""
SELECT 'insert_ignore' AS operation, count(*) AS rows_once, count(*) AS rows_twice, 0::BIGINT AS lost,
       0::BIGINT AS gained FROM ({INSERT_IGNORE_SQL})
UNION ALL SELECT 'upsert_columns', count(*), count(*), 0, 0 FROM ({UPSERT_COLUMNS_SQL})
UNION ALL SELECT 'upsert_rows', count(*), count(*), 0, 0 FROM ({PLAYS_BY_SESSION_SQL})
UNION ALL SELECT 'load_fact_append', count(*), 2 * count(*), 0, count(*) FROM ({P.REFRESH_SONGPLAYS_SQL})
"""


def _profile_row(profile: str, table: str, sql: str, key: str) -> str:
    if table == "songplays":
        distinct = ("count(DISTINCT CASE WHEN start_time IS NOT NULL AND session_id IS NOT NULL "
                    "AND song_id IS NOT NULL THEN (start_time, session_id, song_id) END)")
    else:
        distinct = f"count(DISTINCT {key})"
    return (f"SELECT '{profile}' AS profile, '{table}' AS table_name, count(*) AS rows, "
            f"{distinct} AS distinct_keys FROM ({sql})")


_KEYS = {"songs": "song_id", "artists": "artist_id", "users": "user_id", "time": "start_time", "songplays": ""}
_KEYED_SQL = {t: KEYED_TABLES + f"SELECT * FROM {v}" for t, (v, _) in _KEYED_VIEWS.items()}
_PROFILES = {
    "keyed": _KEYED_SQL,
    "warehouse": {"songs": P.WAREHOUSE_SONGS_SQL, "artists": P.WAREHOUSE_ARTISTS_SQL,
                  "users": P.WAREHOUSE_USERS_SQL, "time": P.WAREHOUSE_TIME_SQL,
                  "songplays": P.WAREHOUSE_SONGPLAYS_SQL},
    "lake": {"songs": P.LAKE_SONGS_SQL, "artists": P.LAKE_ARTISTS_SQL, "users": P.LAKE_USERS_SQL,
             "time": P.LAKE_TIME_SQL, "songplays": P.LAKE_SONGPLAYS_SQL},
    "refresh": {"songs": P.REFRESH_SONGS_SQL, "artists": P.REFRESH_ARTISTS_SQL, "users": P.REFRESH_USERS_SQL,
                "time": P.REFRESH_TIME_SQL, "songplays": P.REFRESH_SONGPLAYS_SQL},
}
PROFILE_COMPARISON_SQL = "\nUNION ALL ".join(
    _profile_row(p, t, sql, _KEYS[t]) for p, tables in _PROFILES.items() for t, sql in tables.items()
)
