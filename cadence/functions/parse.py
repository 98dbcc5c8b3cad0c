"""Parsing of text fields into typed values, nulls instead of failures.

ANSI casts raise on bad text and ``try_cast`` is more lenient than the load
rules (it trims spaces and accepts a leading '+'), so each rule is a pattern
check followed by a ``try_cast`` that can no longer fail on form, only on
range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.schemas import DURATION, WHOLE

# Whole numbers: an optional minus sign and digits only.
INT_PATTERN = r"^-?[0-9]+$"
# Decimal numbers: optional minus, digits, optional fraction.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Numbers in plain or scientific notation, e.g. 1772320000000 or 1.77232E+12.
NUMBER_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c) -> Column:
    """Text to int when it is an optional minus and digits, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_decimal_text(c, dtype=DURATION) -> Column:
    """Text to a decimal (default decimal(18,5)) when it is a decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def parse_epoch_text(c) -> Column:
    """Epoch-ms text in plain or scientific notation to bigint ms, truncated.

    ``'1.77232E+12'`` gives 1772320000000.  The value goes through an exact
    decimal, so plain integers keep every digit.
    """
    c = _col(c)
    # A zero with a large exponent, such as 0E40, does not cast to a decimal.
    zero = F.when(c.rlike(r"^[-+]?[0.]+[eE]"), F.lit(0))
    return F.when(c.rlike(NUMBER_PATTERN), F.coalesce(c.try_cast("decimal(38,6)").try_cast("bigint"), zero))


def round_whole(c) -> Column:
    """Round a number to a whole decimal(18,0), halves away from zero."""
    return _col(c).try_cast(WHOLE)


def user_id_int(c="userId") -> Column:
    """The raw text user id as int; '' and non-digit ids become null."""
    return parse_int_text(c)
