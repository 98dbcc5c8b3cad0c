"""Epoch-millisecond times and calendar parts.

Raw event times are epoch milliseconds.  They become ``timestamp_ntz`` values
holding UTC wall-clock time, computed by adding to a zone-less epoch, so the
result never depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts) -> Column:
    """UTC timestamp of an epoch-ms value, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ts), F.expr(_EPOCH))


def epoch_ms_to_second(ts) -> Column:
    """UTC timestamp of an epoch-ms value truncated to whole seconds.

    The remainder of the division by 1000 is dropped, as integer division of
    the raw value does; the arithmetic stays exact on longs.
    """
    c = _col(ts)
    return F.timestamp_add("MILLISECOND", c - c % 1000, F.expr(_EPOCH))


# Weekday numberings used by the star variants:
#   mon0: Monday 0 .. Sunday 6      (keyed profile)
#   sun0: Sunday 0 .. Saturday 6    (warehouse and refresh profiles)
#   sun1: Sunday 1 .. Saturday 7    (lake profile)
WEEKDAY_CONVENTIONS = ("mon0", "sun0", "sun1")


def weekday(t, convention: str) -> Column:
    """Weekday number of a timestamp under one of the three conventions."""
    t = _col(t)
    if convention == "mon0":
        return F.weekday(t)
    if convention == "sun0":
        return F.dayofweek(t) - 1
    if convention == "sun1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_columns(t, convention: str) -> list:
    """hour, day, week (ISO 8601), month, year and weekday of a timestamp."""
    t = _col(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday(t, convention).alias("weekday"),
    ]
