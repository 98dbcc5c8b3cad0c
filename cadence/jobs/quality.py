"""Quality jobs: the gate over the keyed star, key, type and constraint
checks, the reload check, and the side-by-side profile comparison."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs import loads as load_jobs
from cadence.operators.clean import CSV_NUMERIC
from cadence.operators.merge import upsert_rows as merge_rows
from cadence.plans import profiles, quality, serving
from cadence.plans.keyed import KeyedStar
from cadence.schemas import STAR_KEYS
from cadence.session import work_dir
from cadence.sinks import writers
from cadence.sinks.store import TableStore
from cadence.tables import InputTables

# Load-time constraints of the keyed star's length-limited tables.
KEYED_CONSTRAINTS = [
    ("songplays", "start_time", "not_null"),
    ("songplays", "user_id", "not_null"),
    ("songplays", "location", "max_length_100"),
    ("songplays", "user_agent", "max_length_250"),
    ("songs", "title", "not_null"),
    ("songs", "title", "max_length_100"),
    ("songs", "duration", "not_null"),
    ("artists", "name", "not_null"),
    ("artists", "name", "max_length_100"),
    ("artists", "location", "max_length_100"),
    ("users", "first_name", "max_length_100"),
    ("users", "last_name", "max_length_100"),
]


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the configured checks against the keyed star, write the report,
    then fail if any check failed."""
    t = InputTables(spark, folder)
    star = KeyedStar(t.song_records, t.event_log)
    specs = [r.asDict() for r in t.check_specs.collect()]
    report = quality.run_checks(spark, star.tables(any(s["target_column"] == "songplay_id" for s in specs)), specs)
    path = work_dir(spark, "quality_gate") + "/report"
    report.write.parquet(path)
    stored = spark.read.parquet(path)
    quality.gate(stored)
    return stored.orderBy("check_id")


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated keys of each warehouse table."""
    t = InputTables(spark, folder)
    tables = {
        "songs": profiles.warehouse_songs(t.song_records),
        "artists": profiles.warehouse_artists(t.song_records, t.event_log),
        "users": profiles.warehouse_users(t.event_log),
        "time": profiles.warehouse_time(t.event_log),
        "songplays": profiles.warehouse_songplays(t.song_records, t.event_log),
    }
    return quality.key_report(tables, STAR_KEYS)


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Present and unparsable values of each numeric CSV column."""
    return quality.parse_report(InputTables(spark, folder).event_csv, CSV_NUMERIC)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null and length-limit violations of the keyed star."""
    t = InputTables(spark, folder)
    star = KeyedStar(t.song_records, t.event_log)
    return quality.constraint_report(KEYED_CONSTRAINTS, star.tables(any(c == "songplay_id" for _, c, _ in KEYED_CONSTRAINTS)))


def _reload(store: TableStore, name: str, step) -> tuple:
    """Apply ``step`` (stored table -> new table) twice through the store."""
    store.replace(name, step(store.read(name)))
    once = store.read(name)
    store.replace(name, step(once))
    return once, store.read(name)


def check_reload_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Load one batch twice through each merge and the append; report rows
    after each load and the multiset rows lost and gained."""
    t = InputTables(spark, folder)
    store = TableStore(spark, work_dir(spark, "reload_check"))
    results = []

    store.replace("songs", t.song_snapshot)
    once, twice = _reload(store, "songs", lambda s: load_jobs.merge_songs(s, t.song_records))
    results.append(("insert_ignore", *quality.multiset_change(once, twice)))

    store.replace("users", t.user_snapshot.select("user_id", "first_name", "last_name", "gender", "level"))
    once, twice = _reload(store, "users", lambda s: load_jobs.merge_users(s, t.event_log))
    results.append(("upsert_columns", *quality.multiset_change(once, twice)))

    rows = serving.session_rows(serving.extract_with_position(t.event_csv))
    key = ["session_id", "item_in_session"]
    store.replace("plays_by_session", merge_rows(None, rows, key, serving.WRITE_ORDER))
    once, twice = _reload(store, "plays_by_session", lambda s: merge_rows(s, rows, key, serving.WRITE_ORDER))
    results.append(("upsert_rows", *quality.multiset_change(once, twice)))

    writers.reset_tables(store, {"songplays": load_jobs.FACT_TARGET})
    facts = profiles.refresh_songplays(t.song_records, t.event_log)
    writers.load_fact_append(store, "songplays", facts)
    once = spark.read.parquet(store.replace("songplays_once", store.read("songplays")))
    writers.load_fact_append(store, "songplays", facts)
    results.append(("load_fact_append", *quality.multiset_change(once, store.read("songplays"))))

    schema = "operation string, rows_once bigint, rows_twice bigint, lost bigint, gained bigint"
    return spark.createDataFrame(results, schema)


def _key_count(df: DataFrame, key) -> DataFrame:
    if isinstance(key, str):
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_keys"))
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(present, F.struct(*key))).alias("distinct_keys"),
    )


def _fact_key_count(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Like :func:`_key_count`, for a fact whose distinct keys come as rows of their own."""
    present = keys.na.drop("any").agg(F.count(F.lit(1)).alias("distinct_keys"))
    return facts.agg(F.count(F.lit(1)).alias("rows")).crossJoin(present)


SONGPLAY_KEY = ["start_time", "session_id", "song_id"]


def profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and distinct keys of every star table under each profile.

    The warehouse and lake facts hold each play once per song of its artist.  Their
    rows are counted where they are paired, and so are their distinct keys.
    """
    t = InputTables(spark, folder)
    keyed = KeyedStar(t.song_records, t.event_log)
    r_facts = profiles.refresh_songplays(t.song_records, t.event_log)
    built = {
        "keyed": keyed.tables(numbered=False),
        "warehouse": {
            "songs": profiles.warehouse_songs(t.song_records),
            "artists": profiles.warehouse_artists(t.song_records, t.event_log),
            "users": profiles.warehouse_users(t.event_log),
            "time": profiles.warehouse_time(t.event_log),
            "songplays": profiles.warehouse_facts(t.song_records, t.event_log),
        },
        "lake": {
            "songs": profiles.lake_songs(t.song_records),
            "artists": profiles.lake_artists(t.song_records),
            "users": profiles.lake_users(t.event_log),
            "time": profiles.lake_time(t.event_log),
            "songplays": profiles.lake_songplays(t.song_records, t.event_log),
        },
        "refresh": {
            "songs": profiles.refresh_songs(t.song_records),
            "artists": profiles.refresh_artists(t.song_records),
            "users": profiles.refresh_users(t.event_log),
            "time": profiles.refresh_time(r_facts),
            "songplays": r_facts,
        },
    }
    paired_keys = {
        "warehouse": profiles.warehouse_fact_keys(t.song_records, t.event_log, SONGPLAY_KEY),
        "lake": profiles.lake_fact_keys(t.song_records, t.event_log, SONGPLAY_KEY),
    }
    parts = []
    for profile, tables in built.items():
        for name, df in tables.items():
            if name == "songplays" and profile in paired_keys:
                counted = _fact_key_count(df, paired_keys[profile])
            else:
                counted = _key_count(df, SONGPLAY_KEY if name == "songplays" else STAR_KEYS[name])
            parts.append(counted.select(
                F.lit(profile).alias("profile"), F.lit(name).alias("table_name"), "rows", "distinct_keys"))
    return reduce(DataFrame.unionByName, parts)
