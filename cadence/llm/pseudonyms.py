"""Replaces personal data in texts by keyed pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates
that hold up to their format's rules are permuted within it by a keyed Feistel network: a card
number becomes another valid card number, a date another date, and no two
values share a pseudonym.  Mail addresses and credentials, which have no
numbering to permute, get a keyed digest in the same characters.  Equal values
get equal pseudonyms in all documents, so links between documents stay, and
nobody without the key can undo them.

Everything is one projection of Spark SQL functions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Kinds by what their values look like; the first that fits counts.
PATTERNS = {
    "credential": r"\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|pwd|secret|token|api_?key)\b\s*[=:]\s*[\"']?)[^\s\"',;]{5,}[^\s\"',;.!?)]",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])",
    "short_date": r"(?<![\d/])[0-3]\d/[0-3]\d/(?:19|20)\d\d(?![\d/])",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\d+(])(?:\+1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "foreign_phone": r"(?<![\d+])\+(?!1)\d{1,3}(?:[ .-]?\d){7,12}(?!\d)",
}
#: A run of digits in which cards may lie, up to the next value of another kind.
PATTERNS["card"] = rf"(?<![\d-])\d(?:\d|[ -](?!{'|'.join(f'(?:{pattern})' for pattern in PATTERNS.values())})\d){{12,}}+"
_ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: One number, or groups as on cards; no card of several groups starts like a year.
_GROUPED = r"^(?:\d+|(?:[3-6]|2[2-7])\d{2,}(?:[ -]\d{3,})*)[ -]?$"
#: The label and quote before a credential's secret part.
_LABEL = r"^(AKIA|[A-Za-z_]+\s*[=:]\s*[\"']?)"
_FIRST_DAY, _DAYS = "1900-01-01", (270, 271)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def permuted(key: str, kind: str, left: Column, right: Column, sizes: tuple[Column, Column]) -> Column:
    """The pair (left, right), each below its size, sent to another such pair, one to one."""
    def step(pair: Column, number: Column) -> Column:
        def shifted(own: str, other: str, size: Column) -> Column:
            digest = _digest(key, F.lit(kind), number.cast("string"), size.cast("string"), pair[other].cast("string"))
            return F.pmod(pair[own] + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), size)
        even = number % 2 == 0
        return F.struct(F.when(even, shifted("left", "right", sizes[0])).otherwise(pair["left"]).alias("left"),
                        F.when(even, pair["right"]).otherwise(shifted("right", "left", sizes[1])).alias("right"))
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(value: Column, width: Column) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn."""
    return F.concat_ws("", F.transform(F.split(value, ""), lambda char, at: F.when(
        char.rlike(r"\d"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), at + 1))), F.lit(1))).otherwise(char)))


def _valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return digits.rlike(r"^[2-6]\d{12,18}$") & _valid(digits)


def _cards(key: str, run: Column) -> Column:
    """Replaces every card in a run of digits; other numbers, such as expiry dates, may stand before and after each.

    A run that holds no card in usual groups may be one in unusual groups.
    """
    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of the value, which is worked out once."""
        return F.transform(F.array(value), use)[0]

    def replaced(groups: Column) -> Column:
        def joined(first: Column, count: Column) -> Column:
            return F.array_join(F.slice(groups, first, count), "")

        def step(state: Column, at: Column) -> Column:
            counts = F.filter(F.sequence(F.lit(1), F.least(F.lit(6), F.size(groups) - at + 1)),
                              lambda count: joined(at, count).rlike(_GROUPED) & _is_card(joined(at, count)))
            return F.when(at < state["next"], state).otherwise(bound(F.get(counts, F.lit(0)), lambda count: F.when(
                count.isNull(), state).otherwise(F.struct((at + count).alias("next"), F.array_append(state["firsts"], at).alias("firsts"),
                                                          F.array_append(state["ends"], at + count).alias("ends")))))

        def filled(cards: Column) -> Column:
            def group(old: Column, at: Column) -> Column:
                place = F.array_position(cards["firsts"], at + 1).cast("int")
                inside = F.exists(F.arrays_zip(cards["firsts"], cards["ends"]), lambda card: (card["firsts"] <= at) & (at + 1 < card["ends"]))
                return F.when(place > 0, bound(joined(at + 1, F.get(cards["ends"], place - 1) - at - 1), lambda card: _card(key, card))).when(
                    inside, "").otherwise(old)
            return F.when(F.size(cards["firsts"]) > 0, F.array_join(F.transform(groups, group), "")).when(_is_card(run), _card(key, run)).otherwise(run)

        none = F.array().cast("array<int>")
        start = F.struct(F.lit(1).alias("next"), none.alias("firsts"), none.alias("ends"))
        return bound(F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step), filled)

    return bound(F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0)), replaced)


def _card(key: str, value: Column) -> Column:
    """Keeps the first digit, which names the network, and sets the check digit anew."""
    digits = _digits(value)
    inner = F.length(digits) - 2
    half = F.floor(inner / 2).cast("int")
    sizes = tuple(F.pow(F.lit(10), width).cast("long") for width in (half, inner - half))
    pair = permuted(key, "card", F.substring(digits, F.lit(2), half), F.substring(digits, half + 2, inner - half), sizes)
    body = F.concat(F.substring(digits, 1, 1), _padded(pair["left"], half), _padded(pair["right"], inner - half))
    check = F.filter(F.array(*[F.lit(str(digit)) for digit in range(10)]), lambda digit: _valid(F.concat(body, digit)))
    return _refilled(value, F.concat(body, check[0]))


def _phone(key: str, value: Column) -> Column:
    """Area code and exchange keep a first digit of 2 or more."""
    digits = _digits(value)
    own = F.substring(digits, F.length(digits) - 9, F.lit(10))
    pair = permuted(key, "phone", F.substring(own, 1, 3).cast("long") - 200, F.substring(own, 4, 7).cast("long"), (F.lit(800), F.lit(10 ** 7)))
    return _refilled(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), (pair["left"] + 200).cast("string"),
                                     _padded(pair["right"], F.lit(7))))


def _ip(key: str, value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    pair = permuted(key, "ip", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (F.lit(65536), F.lit(65536)))
    octets = [F.floor(pair["left"] / 256), pair["left"] % 256, F.floor(pair["right"] / 256), pair["right"] % 256]
    return F.when(F.forall(parts, lambda part: part < 256), F.concat_ws(".", *[octet.cast("string") for octet in octets])).otherwise(value)


def _date(key: str, value: Column) -> Column:
    """Any day of the 200 years from 1900."""
    day = F.datediff(F.try_to_date(value), F.lit(_FIRST_DAY).cast("date"))
    pair = permuted(key, "date", F.floor(day / _DAYS[1]), day % _DAYS[1], tuple(map(F.lit, _DAYS)))
    moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), (pair["left"] * _DAYS[1] + pair["right"]).cast("int"))
    return F.when(day < _DAYS[0] * _DAYS[1], moved.cast("string")).otherwise(value)


def _short_date(key: str, value: Column) -> Column:
    """Days and months in either order.

    Dates that are valid in both orders stay so, days from the 13th to the 28th
    stay among these, and later ones keep their day and month.
    """
    first, second, year = (F.substring(value, at, size).cast("int") for at, size in ((1, 2), (4, 2), (7, 4)))
    day, month = F.greatest(first, second), F.least(first, second)
    both, middle, leap = day < 13, day < 29, (day == 29) & (month == 2)
    days = F.when(month.between(1, 12), F.when(month == 2, F.when(year % 4 == 0, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31))
    place = F.when(both, (first - 1) * 12 + second - 1).when(middle, (day - 13) * 12 + month - 1).otherwise(0)
    size = F.when(both, 144).when(middle, 192).otherwise(day * 12 + month)
    span, since = F.when(leap, 49).otherwise(200), F.when(leap, F.floor((year - 1904) / 4)).otherwise(year - 1900)
    pair = permuted(key, "short date", F.when(middle, place).otherwise(0), since, (F.when(middle, size).otherwise(1), span))

    def written(pair: Column) -> Column:
        new_day = F.when(both, F.floor(pair["left"] / 12) + 1).when(middle, F.floor(pair["left"] / 12) + 13).otherwise(day)
        new_month = F.when(middle, pair["left"] % 12 + 1).otherwise(month)
        new_year = F.when(leap, pair["right"] * 4 + 1904).otherwise(pair["right"] + 1900)
        in_order = both | (first > second)
        parts = F.when(in_order, new_day).otherwise(new_month), F.when(in_order, new_month).otherwise(new_day), new_year
        return F.concat_ws("/", *[_padded(part, F.lit(width)) for part, width in zip(parts, (2, 2, 4))])
    return F.when(day <= days, F.transform(F.array(pair), written)[0]).otherwise(value)


def _social(key: str, value: Column) -> Column:
    """Social security numbers: no area 000, 666 or 9xx, and no part of zeros."""
    area, rest = F.substring(value, 1, 3).cast("int"), F.substring(value, 5, 2).cast("int") * 9999 + F.substring(value, 8, 4).cast("int") - 10_000
    pair = permuted(key, "social", area - F.when(area > 666, 2).otherwise(1), rest, (F.lit(898), F.lit(99 * 9999)))
    new = pair["left"] + F.when(pair["left"] > 664, 2).otherwise(1)
    return F.concat_ws("-", _padded(new, F.lit(3)), _padded(F.floor(pair["right"] / 9999) + 1, F.lit(2)), _padded(pair["right"] % 9999 + 1, F.lit(4)))


def _foreign_phone(key: str, value: Column) -> Column:
    """The first three digits, which hold the country's code, stay."""
    digits = _digits(value)
    inner = F.length(digits) - 3
    half = F.floor(inner / 2).cast("int")
    sizes = tuple(F.pow(F.lit(10), width).cast("long") for width in (half, inner - half))
    pair = permuted(key, "foreign phone", F.substring(digits, F.lit(4), half), F.substring(digits, half + 4, inner - half), sizes)
    return _refilled(value, F.concat(F.substring(digits, 1, 3), _padded(pair["left"], half), _padded(pair["right"], inner - half)))


def _respelled(key: str, kind: str, value: Column) -> Column:
    """A keyed digest of the value, letter for letter and digit for digit."""
    digest = F.concat(*[_digest(key, F.lit(f"{kind}{part}"), value) for part in range(4)])
    hexes = "0123456789abcdef"

    def char(old: Column, at: Column) -> Column:
        new = F.substring(digest, at % 256 + 1, F.lit(1))
        return (F.when(old.rlike("[0-9]"), F.translate(new, hexes, "0123456789012345")).when(old.rlike("[a-z]"), F.translate(new, hexes, "bcdfghjkmnpqrstv"))
                .when(old.rlike("[A-Z]"), F.translate(new, hexes, "BCDFGHJKMNPQRSTV")).otherwise(old))
    return F.concat_ws("", F.transform(F.split(value, ""), char))


def _email(key: str, value: Column) -> Column:
    """The domain's last part stays."""
    kept = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)
    return F.concat(_respelled(key, "email", F.substring(value, F.lit(1), F.length(value) - F.length(kept))), kept)


def _credential(key: str, value: Column) -> Column:
    label = F.regexp_extract(value, _LABEL, 0)
    secret = F.substring(value, F.length(label) + 1, F.length(value))
    as_hex = F.substring(_digest(key, F.lit("credential"), secret), F.lit(1), F.length(secret))
    return F.concat(label, F.when(secret.rlike("^[0-9a-f]{6,64}$"), as_hex).otherwise(_respelled(key, "credential", secret)))


_REPLACED = {"credential": _credential, "email": _email, "date": _date, "ip": _ip, "card": _cards, "phone": _phone, "short_date": _short_date, "social": _social,
             "foreign_phone": _foreign_phone}


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_replaced) for every row: its text with personal data replaced under ``key``.

    Values that only look like a number of their kind, such as a card number
    with a wrong check digit or the 31st of February, stay as they are.  Null
    texts stay null and have nothing replaced.  Other columns are left out.
    """
    def pseudonym(value: Column) -> Column:
        chosen = F
        for kind, pattern in PATTERNS.items():
            chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), _REPLACED[kind](key, value))
        return chosen.otherwise(value)

    found = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.regexp_extract_all(F.col(text_col), F.lit(_ANY), F.lit(0)).alias("old"))
    found = found.withColumn("new", F.transform("old", pseudonym))
    between = F.split("text", _ANY, -1)
    merged = F.concat_ws("", F.zip_with(between, "new", lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))))
    changed = F.size(F.filter(F.zip_with("old", "new", lambda old, new: old != new), lambda differs: differs))
    return found.select(id_col, F.when(F.size("old") > 0, merged).otherwise(F.col("text")).alias("text"),
                        F.when(F.col("text").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))
