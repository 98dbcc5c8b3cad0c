"""Sources and sinks through real files in a fresh folder.  Every text value
here is made up for the tests."""

import csv
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from cadence.plans import serving
from cadence.schemas import CSV_COLUMNS, EXTRACT_COLUMNS, LOG_COLUMNS
from cadence.sinks import writers
from cadence.sources import files
from tests.rows import csv_df, csv_row, play, song

AWKWARD = ' "Quoted", comma, edge spaces  café 東京 🎵 '


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture
def song_root(scratch):
    root = os.path.join(scratch, "songs")
    records = [
        song(file_path="song_data/A/B/C/TR1.json", title=AWKWARD, year=0, location=""),
        song(file_path="song_data/A/TR2.json", song_id="SO2", lat=None, lon=None, location=None,
             duration=246.5),
        song(file_path="song_data/X/Y/Z/TR3.json", song_id="SO3", duration=-90.5),
    ]
    for r in records:
        body = {k: r[k] for k in ["num_songs", "artist_id", "artist_latitude", "artist_longitude",
                                  "artist_location", "artist_name", "song_id", "title", "duration", "year"]}
        body["extra_field"] = "not in any target"
        _write(os.path.join(root, r["file_path"]), json.dumps(body, ensure_ascii=False))
    _write(os.path.join(root, "README.txt"), "not a song\n")
    return root, records


@pytest.fixture
def log_root(scratch):
    root = os.path.join(scratch, "logs")
    day1 = [play(1541106106796, song=AWKWARD), play(1541106106796, song=AWKWARD), play(1541106200000, user="")]
    day2 = [play(1541192600000, page="Home", artist=None, song=None, length=None)]
    for name, rows in (("log_data/2018/11/2018-11-01-events.json", day1),
                       ("log_data/2018/11/2018-11-02-events.json", day2)):
        lines = [json.dumps({c: r[c] for c in LOG_COLUMNS}, ensure_ascii=False) for r in rows]
        _write(os.path.join(root, name), "\n".join(lines) + "\n")
    return root


def test_scan_song_json_reads_every_json_file_at_any_depth(spark, song_root):
    root, records = song_root
    got = {r.file_path: r for r in files.scan_song_json(spark, root).collect()}
    assert sorted(got) == sorted(r["file_path"] for r in records)
    first = got["song_data/A/B/C/TR1.json"]
    assert first.title == AWKWARD and first.year == 0 and first.artist_location == ""
    assert got["song_data/A/TR2.json"].artist_location is None


def test_scan_log_json_keeps_repeats_and_raw_names(spark, log_root):
    df = files.scan_log_json(spark, log_root)
    assert df.count() == 4
    assert df.filter(F.col("userId") == "").count() == 1
    assert {r.log_file for r in df.collect()} == {
        "log_data/2018/11/2018-11-01-events.json", "log_data/2018/11/2018-11-02-events.json"}


def test_inferred_log_schema(spark, log_root):
    types = {r.column_name: r.spark_type for r in files.infer_json_schema(spark, log_root).collect()}
    assert types["ts"] == "bigint" and types["registration"] == "double" and types["userId"] == "string"
    assert len(types) == 18


def test_event_csv_round_trip_recovers_lines(spark, scratch):
    root = os.path.join(scratch, "csv")
    rows = []
    for name, n in (("event_data/2018-11-01-events.csv", 5), ("event_data/2018-11-02-events.csv", 3)):
        values = []
        for i in range(n):
            r = {c: f"v{i}" for c in CSV_COLUMNS}
            r["song"] = AWKWARD if i == 1 else f"song {i}"
            r["length"] = None if i == 2 else "1.5"
            values.append(r)
            rows.append((name, i + 2, r))
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, lineterminator="\r\n")
            w.writerow(CSV_COLUMNS)
            for r in values:
                w.writerow(["" if r[c] is None else r[c] for c in CSV_COLUMNS])
    got = {(r.csv_file, r.line_no): r for r in files.scan_event_csv(spark, root).collect()}
    assert len(got) == 8
    for name, line, r in rows:
        assert got[(name, line)].song == r["song"] and got[(name, line)].length == r["length"]


def test_quoted_csv_writes_nulls_unquoted_and_reads_back(spark, scratch):
    rows = [csv_row("f", 2, artist=AWKWARD, song='say "hi"', userId="1"), csv_row("f", 3, artist="x")]
    extract = serving.event_extract(csv_df(spark, rows))
    path = os.path.join(scratch, "extract")
    writers.write_csv_quoted(extract, path)
    text = "".join(open(os.path.join(path, p), encoding="utf-8").read()
                   for p in sorted(os.listdir(path)) if p.startswith("part-"))
    assert text.startswith('"artist","firstName"') or '"artist","firstName"' in text
    assert '"say ""hi"""' in text and ',,' in text
    back = files.read_quoted_csv(spark, path).select(*EXTRACT_COLUMNS)
    assert back.exceptAll(extract).count() == 0 and extract.exceptAll(back).count() == 0


def test_write_parquet_refuses_existing_target(spark, scratch):
    df = spark.range(3)
    path = os.path.join(scratch, "t")
    writers.write_parquet(df, path)
    with pytest.raises(Exception):
        writers.write_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_partitioned_layout_and_overwrite(spark, scratch):
    df = spark.range(0, 200).select(
        (F.col("id") % 3 + 2020).cast("int").alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"),
        F.col("id"))
    path = os.path.join(scratch, "p")
    writers.write_partitioned(df, path, ["year", "month"], ["id"], tasks=4)
    writers.write_partitioned(df, path, ["year", "month"], ["id"], tasks=4)
    back = spark.read.parquet(path)
    assert back.count() == 200
    per_file = back.select("year", "month", F.input_file_name().alias("f")).distinct()
    assert per_file.groupBy("f").count().filter("count > 1").count() == 0


def test_clustered_layout_keeps_a_key_in_one_sorted_file(spark, scratch):
    df = spark.range(0, 2000).select(
        (F.col("id") % 37).alias("user_id"), (F.col("id") % 5).alias("session_id"), F.col("id").alias("item"))
    path = os.path.join(scratch, "c")
    writers.write_clustered(df.repartition(7), path, ["user_id", "session_id"], ["item"], tasks=4)
    back = spark.read.parquet(path).select("*", F.input_file_name().alias("f"))
    assert back.groupBy("user_id", "session_id").agg(F.countDistinct("f").alias("n")).filter("n > 1").count() == 0
    for f in {r.f for r in back.select("f").distinct().collect()}:
        keys = [(r.user_id, r.session_id, r.item) for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)


def test_relative_paths_under_a_root_with_spaces(spark, scratch):
    root = os.path.join(scratch, "Music data ", "songs")
    names = ["song_data/A/TR9.json", "song_data/B b/TR+1 %x.json"]
    for name in names:
        r = song(file_path=name)
        _write(os.path.join(root, name), json.dumps({k: v for k, v in r.items() if k != "file_path"}))
    assert sorted(x.file_path for x in files.scan_song_json(spark, root).collect()) == sorted(names)


def test_event_csv_with_a_quoted_line_break(spark, scratch):
    root = os.path.join(scratch, "csv_multiline")
    path = os.path.join(root, "event_data/2018-11-03-events.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, lineterminator="\r\n")
        w.writerow(CSV_COLUMNS)
        for i, title in enumerate(["one", "two\nlines", "three"]):
            w.writerow([title if c == "song" else f"v{i}" for c in CSV_COLUMNS])
    got = [(r.line_no, r.song) for r in files.scan_event_csv(spark, root).orderBy("line_no").collect()]
    assert got == [(2, "one"), (3, "two\nlines"), (4, "three")]


def test_event_csv_line_numbers_survive_split_files(spark, scratch):
    root = os.path.join(scratch, "csv_split")
    path = os.path.join(root, "event_data/2018-11-04-events.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, lineterminator="\r\n")
        w.writerow(CSV_COLUMNS)
        for i in range(300):
            w.writerow([f"row {i}" if c == "song" else f"v{i}" for c in CSV_COLUMNS])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = files.scan_event_csv(spark, root, multiline=False)
        rows = df.collect()
        splits = spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(root) \
            .select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert splits > 5
    assert sorted((r.line_no, r.song) for r in rows) == [(i + 2, f"row {i}") for i in range(300)]


def test_lake_load_without_plays(spark, song_root, scratch):
    from cadence.plans.loads import load_lake_star
    root, _ = song_root
    logs = os.path.join(scratch, "logs_no_plays")
    row = play(1541106106796, page="Home", artist=None, song=None, length=None)
    _write(os.path.join(logs, "log_data/2018/11/2018-11-05-events.json"), json.dumps({c: row[c] for c in LOG_COLUMNS}))
    counts = {r.table_name: r.rows for r in load_lake_star(spark, root, logs, os.path.join(scratch, "lake")).collect()}
    assert counts == {"songs": 3, "artists": 3, "users": 0, "time": 0, "songplays": 0}


def test_quoted_csv_keeps_line_breaks(spark, scratch):
    from cadence.sinks.writers import write_csv_quoted
    rows = [("two\nlines", "a"), ("dos\r\nlines", None), ('say "hi", ok', " b ")]
    path = os.path.join(scratch, "quoted")
    df = spark.createDataFrame(rows, "title string, x string")
    write_csv_quoted(df, path)
    assert sorted(map(tuple, files.read_quoted_csv(spark, path, df.columns).collect())) == sorted(rows)


def test_partitioned_write_replaces_old_partitions_in_dynamic_mode(spark, scratch):
    from cadence.sinks.writers import write_partitioned
    path = os.path.join(scratch, "parts")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(spark.createDataFrame([(1, 1), (2, 2)], "y int, v int"), path, ["y"])
        write_partitioned(spark.createDataFrame([(3, 3)], "y int, v int"), path, ["y"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [(r.y, r.v) for r in spark.read.parquet(path).collect()] == [(3, 3)]


def test_query_first_load_answers_lookups(spark, scratch):
    from cadence.plans.loads import load_query_first
    # Invented plays: the last line writes over the first.
    plays = [("A", "old", "5", "0"), ("B", "two", "5", "1"), ("A", "one", "5", "0")]
    root = os.path.join(scratch, "lookup_csv")
    os.makedirs(root)
    lines = [",".join(CSV_COLUMNS)]
    for artist, title, session, item in plays:
        known = {"artist": artist, "song": title, "sessionId": session, "itemInSession": item, "userId": "7", "length": "1.5"}
        lines.append(",".join(known.get(c, "x") for c in CSV_COLUMNS))
    with open(os.path.join(root, "day.csv"), "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    out = os.path.join(scratch, "lookup_tables")
    load_query_first(spark, root, out, {"plays_by_session": (5, 0), "plays_by_user_session": (7, 5), "listeners_by_song": ("two",)})

    def answer(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{out}/answers/{name}").select(*columns).collect()]
    assert answer("plays_by_session", "artist", "song") == [("A", "one")]
    assert answer("plays_by_user_session", "item_in_session", "song") == [(0, "one"), (1, "two")]
    assert answer("listeners_by_song", "user_id") == [(7,)]


@pytest.mark.parametrize("batch", [3, 10_000])
def test_event_csv_with_line_breaks_is_read_by_several_tasks(spark, scratch, batch):
    rng = random.Random(batch)
    root = os.path.join(scratch, "csv_split_breaks")
    expected = []
    for name in ("a.csv", "sub/b.csv", "header only.csv"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, lineterminator=rng.choice(["\r\n", "\n"]))
            w.writerow(CSV_COLUMNS)
            for i in range(0 if "only" in name else 400):
                title = "".join(rng.choices(["\n", '"', "x, y", "é", "\n\n"], [2, 1, 9, 3, 1], k=rng.choice([1, 3, 9, 2500 if i % 150 == 7 else 2])))
                w.writerow([title if c == "song" else f"v{i}" for c in CSV_COLUMNS])
                expected.append((name, i + 2, title, f"v{i}"))
            f.write("\n\n")
    old = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    for key, value in zip(old, ("3000", str(batch))):
        spark.conf.set(key, value)
    try:
        df = files.scan_event_csv(spark, root)
        rows = [(r.csv_file, r.line_no, r.song, r.userId) for r in df.collect()]
        assert df.rdd.getNumPartitions() > 20
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert sorted(rows) == sorted(expected)


@pytest.mark.parametrize("months", [6, 12])
def test_lake_songplays_are_written_by_the_tasks_that_pair_them(spark, scratch, months):
    from cadence.plans.loads import write_lake_dataset
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    rows = spark.range(0, 3_000, 1, 3).selectExpr("id AS songplay_id", "2026 AS year", f"cast(id % {months} + 1 AS int) AS month")
    write_lake_dataset("songplays", rows, f"{scratch}/songplays")
    back = spark.read.parquet(f"{scratch}/songplays")
    assert sorted(back.select(rows.columns).collect()) == sorted(rows.collect())
    for month in range(1, months + 1):
        files_written = [f for f in os.listdir(f"{scratch}/songplays/year=2026/month={month}") if f.endswith(".parquet")]
        assert len({f.split("-")[1] for f in files_written}) == 3
    assert spark.conf.get(key, None) == before


def test_lake_songs_are_one_file_per_year_and_artist(spark, scratch):
    from cadence.plans.loads import read_lake_dataset, write_lake_dataset

    df = spark.range(0, 300, numPartitions=6).selectExpr(
        "cast(id as string) song_id", "'T' title", "concat('AR', id % 50) artist_id", "cast(2000 + id % 2 as int) year", "1.0D duration")
    write_lake_dataset("songs", df, f"{scratch}/songs")
    files = [os.path.relpath(os.path.join(at, f), scratch) for at, _, names in os.walk(f"{scratch}/songs") for f in names if f.endswith(".parquet")]
    assert len(files) == 50 and all("/year=" in f and "/artist_id=AR" in f for f in files)
    assert sorted(read_lake_dataset(spark, "songs", df.schema, f"{scratch}/songs").collect()) == sorted(df.collect())
