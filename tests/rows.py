"""Builders of small raw rows for tests.  All names, ids and texts are made
up for the tests."""

from pyspark.sql import types as T

from cadence.schemas import CSV_COLUMNS, LOG_FIELDS, SONG_FIELDS

SONG_RECORD = T.StructType([T.StructField("file_path", T.StringType())] + [
    T.StructField(n, t) for n, t in SONG_FIELDS])
EVENT = T.StructType([T.StructField("log_file", T.StringType())] + [
    T.StructField(n, t) for n, t in LOG_FIELDS])
CSV_ROW = T.StructType([T.StructField("csv_file", T.StringType()), T.StructField("line_no", T.IntegerType())] + [
    T.StructField(n, T.StringType()) for n in CSV_COLUMNS])


def song(file_path="song_data/A/A/A/TR1.json", song_id="SO1", title="Song One", artist_id="AR1",
         artist_name="Artist One", duration=200.5, year=2000, location="Town, ST", lat=10.0, lon=-20.0):
    return {
        "file_path": file_path, "num_songs": 1, "artist_id": artist_id, "artist_latitude": lat,
        "artist_longitude": lon, "artist_location": location, "artist_name": artist_name,
        "song_id": song_id, "title": title, "duration": duration, "year": year,
    }


def play(ts, user="1", session=100, item=0, song="Song One", artist="Artist One", length=200.5,
         level="free", first="Ann", last="Lee", gender="F", page="NextSong", log_file=None,
         agent='Agent "x"', location="Town, ST"):
    return {
        "log_file": log_file or "log_data/2018/11/2018-11-01-events.json", "artist": artist,
        "auth": "Logged In", "firstName": first, "gender": gender, "itemInSession": item, "lastName": last,
        "length": length, "level": level, "location": location, "method": "PUT", "page": page,
        "registration": 1540000000000.0, "sessionId": session, "song": song, "status": 200, "ts": ts,
        "userAgent": agent, "userId": user,
    }


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def songs_df(spark, rows):
    return frame(spark, rows, SONG_RECORD)


def events_df(spark, rows):
    return frame(spark, rows, EVENT)


def csv_row(csv_file, line_no, **fields):
    row = {c: None for c in CSV_COLUMNS}
    row.update(fields)
    row["csv_file"], row["line_no"] = csv_file, line_no
    return row


def csv_df(spark, rows):
    return frame(spark, rows, CSV_ROW)
