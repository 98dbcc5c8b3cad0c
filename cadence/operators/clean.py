"""Filters, projections and type conforming of raw events.

All of these are narrow transformations except the whole-row distincts,
which shuffle on a hash of every column and so spread evenly even when one
user or session holds a large share of the rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.parse import (
    parse_decimal_text,
    parse_epoch_text,
    parse_int_text,
)
from cadence.operators.relational import distinct_wide_rows
from cadence.schemas import CSV_COLUMNS, EXTRACT_COLUMNS, LOG_COLUMNS, snake

PLAY_PAGE = "NextSong"


def filter_plays(events: DataFrame) -> DataFrame:
    """Song-play events: ``page`` exactly 'NextSong'; every column kept, repeats kept."""
    return events.filter(F.col("page") == PLAY_PAGE)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct event row, comparing every column (nulls equal)."""
    return distinct_wide_rows(events)


def complete_plays(events: DataFrame) -> DataFrame:
    """Play rows cut to the 18 raw fields, with no null in any of them ('' is not null); repeats kept.

    Enough where repeats change nothing, such as for a user's first and last play.
    """
    return filter_plays(events).select(*LOG_COLUMNS).na.drop("any", subset=LOG_COLUMNS)


def clean_plays(events: DataFrame) -> DataFrame:
    """Clean plays of the keyed star: the distinct rows of :func:`complete_plays`."""
    return distinct_wide_rows(complete_plays(events))


def event_extract(csv_rows: DataFrame, keep=()) -> DataFrame:
    """CSV plays with an artist: rows whose ``artist`` is neither null nor ''
    (no trimming), cut to the eleven columns the lookup tables need.

    ``keep`` names extra columns to carry along first (such as the file and
    line a row came from, which order last-write-wins merges).
    """
    rows = csv_rows.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))
    return rows.select(*keep, *EXTRACT_COLUMNS)


# Parsing rules of the CSV's numeric fields, by raw name, with target type.
CSV_NUMERIC = {
    "itemInSession": ("int", parse_int_text),
    "sessionId": ("int", parse_int_text),
    "status": ("int", parse_int_text),
    "userId": ("int", parse_int_text),
    "length": ("decimal(18,5)", parse_decimal_text),
    "ts": ("bigint", parse_epoch_text),
    "registration": ("bigint", parse_epoch_text),
}


def _failed(raw: str):
    """True when the raw text is present but does not parse."""
    _, parse = CSV_NUMERIC[raw]
    return F.col(raw).isNotNull() & parse(raw).isNull()


def conform_types(csv_rows: DataFrame) -> DataFrame:
    """Cast CSV text to typed snake_case columns, unparsable values to null.

    ``bad_fields`` counts the fields whose text was present but gave null.
    """
    typed = []
    for raw in CSV_COLUMNS:
        expr = CSV_NUMERIC[raw][1](raw) if raw in CSV_NUMERIC else F.col(raw)
        typed.append(expr.alias(snake(raw)))
    bad = reduce(lambda a, b: a + b, [_failed(raw).cast("int") for raw in CSV_NUMERIC])
    return csv_rows.select("csv_file", "line_no", *typed, bad.alias("bad_fields"))


def quarantine_split(csv_rows: DataFrame):
    """Split CSV rows into (loadable, quarantine).

    A row is quarantined when at least one present value does not parse; the
    quarantine names the failing raw fields in field order (``reason``) and
    their texts (``raw_values``), each joined by ','.  Nulls alone never
    quarantine a row.  ``loadable`` holds the conformed rows that parse.
    """
    numeric = [c for c in CSV_COLUMNS if c in CSV_NUMERIC]
    names = F.array_compact(F.array(*[F.when(_failed(c), F.lit(c)) for c in numeric]))
    values = F.array_compact(F.array(*[F.when(_failed(c), F.col(c)) for c in numeric]))
    flagged = csv_rows.select(
        "*", F.array_join(names, ",").alias("reason"), F.array_join(values, ",").alias("raw_values")
    )
    quarantine = flagged.filter(F.col("reason") != "").select("csv_file", "line_no", "reason", "raw_values")
    loadable = conform_types(flagged.filter(F.col("reason") == "").drop("reason", "raw_values"))
    return loadable, quarantine


def whole_number_keys(df: DataFrame, *cols) -> DataFrame:
    """Rows whose named text columns all hold whole numbers (optional minus, digits)."""
    cond = reduce(lambda a, b: a & b, [parse_int_text(c).isNotNull() for c in cols])
    return df.filter(cond)
