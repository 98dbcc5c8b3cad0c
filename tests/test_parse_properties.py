"""The text parsers against a plain statement of their rules, on generated
strings (one DataFrame per batch of examples)."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.functions.parse import parse_decimal_text, parse_epoch_text, parse_int_text

ALPHABET = "0123456789-+.eE anu"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14),
                           st.integers(-10**12, 10**12).map(str)), min_size=1, max_size=60)


def want_int(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def want_decimal(s):
    if s is None or not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    v = Decimal(s).quantize(Decimal("0.00001"), rounding="ROUND_HALF_UP")
    return v if abs(v) < Decimal(10) ** 13 else None


def want_epoch(s):
    if s is None or not re.fullmatch(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", s):
        return None
    try:
        v = Decimal(s)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** 32:
        return None
    v = int(v.quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP"))
    return v if -2**63 <= v < 2**63 else None


@settings(max_examples=15, deadline=None)
@given(texts)
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_int_text("v"), parse_decimal_text("v"), parse_epoch_text("v")).collect()
    for v, (i, d, e) in zip(values, got):
        assert i == want_int(v), v
        assert d == want_decimal(v), v
        assert e == want_epoch(v), v
