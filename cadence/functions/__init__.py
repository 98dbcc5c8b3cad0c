"""Column expressions: epoch time, calendar parts, text parsing and keys."""

from cadence.functions.time import (
    calendar_columns,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    weekday,
)
from cadence.functions.parse import (
    parse_decimal_text,
    parse_epoch_text,
    parse_int_text,
    round_whole,
    user_id_int,
)
from cadence.functions.keys import songplay_md5

__all__ = [
    "calendar_columns",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "weekday",
    "parse_decimal_text",
    "parse_epoch_text",
    "parse_int_text",
    "round_whole",
    "user_id_int",
    "songplay_md5",
]
