"""Reading raw song JSON, event log JSON and event CSV files.

Every reader declares its schema (inference is a separate, explicit
exploratory read), finds files recursively under a root, and records each
row's file as a path relative to that root, taken from Spark's hidden
``_metadata`` column.

CSV rows also get their line number in the file.  Lines are numbered from
the row's position: ``monotonically_increasing_id`` on the scan output is
consecutive within an input split, so a line's number is its split's offset
plus its distance from the split's first row.  Offsets come from a small
table with one row per split, so no shuffle of the rows is needed and files
may be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schemas import CSV_SCHEMA, LOG_SCHEMA, SONG_SCHEMA
from cadence.sources.small_files import mounted_folder, read_small_json
from cadence.sources.split_csv import csv_records, scan_lines


def qualified(spark: SparkSession, root: str) -> str:
    """The root as Spark reports file paths in ``_metadata.file_path``: fully
    qualified and URI-encoded (a space is ``%20``)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    plain = fs.makeQualified(path).toString()
    return jvm.org.apache.hadoop.fs.Path(plain).toUri().toString().rstrip("/") + "/"


def relative_path(spark: SparkSession, root: str) -> Column:
    """Path of the row's file relative to ``root``, percent-escapes decoded
    (a literal '+' is kept)."""
    prefix = qualified(spark, root)
    full = F.col("_metadata.file_path")
    rest = F.expr(f"substr(_metadata.file_path, {len(prefix) + 1})")
    decoded = F.url_decode(F.replace(rest, F.lit("+"), F.lit("%2B")))
    return F.when(full.startswith(prefix), decoded).otherwise(full)


def _reader(spark: SparkSession, schema: T.StructType | None, glob: str):
    r = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return r.schema(schema) if schema is not None else r


def scan_song_json(spark: SparkSession, root: str, path_col: str = "file_path") -> DataFrame:
    """Every ``*.json`` song file under ``root`` at any depth, one row per file,
    with the declared ten-field schema and the file's relative path."""
    folder = mounted_folder(spark, root)
    if folder:
        return read_small_json(spark, folder, SONG_SCHEMA).withColumnRenamed("file_path", path_col)
    df = _reader(spark, SONG_SCHEMA, "*.json").json(root)
    return df.select(relative_path(spark, root).alias(path_col), *SONG_SCHEMA.fieldNames())


def scan_json_projected(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """Song files read through a partial schema naming only ``fields``; the
    schema is the projection, so no other field is parsed."""
    by_name = {f.name: f for f in SONG_SCHEMA.fields}
    schema = T.StructType([by_name[f] for f in fields])
    folder = mounted_folder(spark, root)
    if folder:
        return read_small_json(spark, folder, schema).select(*fields)
    return _reader(spark, schema, "*.json").json(root).select(*fields)


def scan_log_json(spark: SparkSession, root: str, path_col: str = "log_file") -> DataFrame:
    """JSON-lines log files under ``root`` with the declared 18-field schema,
    every line kept, with the file's relative path."""
    df = _reader(spark, LOG_SCHEMA, "*.json").json(root)
    return df.select(relative_path(spark, root).alias(path_col), *LOG_SCHEMA.fieldNames())


def infer_json_schema(spark: SparkSession, root: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Column names and Spark types of an inferred read of JSON files.

    Inference reads the files once; ``sampling_ratio`` below 1 reads a
    fraction of the lines instead, which is cheaper on large inputs but may
    miss a type that appears only in unread lines.
    """
    reader = _reader(spark, None, "*.json").option("samplingRatio", str(sampling_ratio))
    schema = reader.json(root).schema
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, spark_type string")


_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def scan_event_csv(spark: SparkSession, root: str, multiline: bool = True) -> DataFrame:
    """Every ``*.csv`` file under ``root``: one row per data line with the 17
    fields as text (empty fields as null), plus ``csv_file`` and ``line_no``
    (the header is line 1).  Quotes are doubled inside quoted fields and
    spaces are kept.  Quoted fields may hold line breaks, and line numbers
    count records (see :mod:`cadence.sources.split_csv`); for files without
    such breaks ``multiline=False`` spares the pass that finds them.  Large
    files are split across tasks either way."""
    if not multiline:
        reader = _reader(spark, CSV_SCHEMA, "*.csv").options(header="true", encoding="UTF-8", **_CSV)
        return number_lines(reader.csv(root).select(
            "*", relative_path(spark, root).alias("csv_file"), F.col("_metadata.file_block_start").alias("_block")))
    lines = scan_lines(spark, root, "*.csv").select(
        "value", relative_path(spark, root).alias("file"), F.col("_metadata.file_block_start").alias("part"))
    fields = F.from_csv(F.rtrim("text", F.lit("\r")), ", ".join(f"{c} string" for c in CSV_SCHEMA.names), {"multiLine": "true", **_CSV})
    return csv_records(lines).where("number > 1").select(
        F.col("file").alias("csv_file"), F.col("number").cast("int").alias("line_no"), fields.alias("fields")).select(
        "csv_file", "line_no", "fields.*")


def number_lines(scanned: DataFrame, file_col: str = "csv_file", first_line: int = 2) -> DataFrame:
    """Add ``line_no`` to rows straight from a CSV scan.

    ``scanned`` must be the scan's output (no shuffle or filter in between)
    with the file in ``file_col`` and the split start in ``_block``.  The
    first data line of a file gets ``first_line`` (the header is line 1).
    The scan runs twice, once to count the rows of each split and once to
    number them; a file scan returns the same rows in the same order each
    time, so both runs agree.
    """
    tagged = scanned.withColumn("_row", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        file_col, "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(F.broadcast(offsets), [file_col, "_block"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + first_line).cast("int")
    data = [c for c in scanned.columns if c not in (file_col, "_block")]
    return numbered.select(file_col, line_no.alias("line_no"), *data)


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read back CSV written with a header and quoted fields, line breaks included, all as text.

    With ``columns`` the schema is declared rather than taken from the
    header, so output without any rows (and so without a header) reads as an
    empty table.
    """
    reader = (
        spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)
