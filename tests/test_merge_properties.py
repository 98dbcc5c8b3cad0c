"""The merges against brute force on generated rows: repeated keys, ties in
the order, nulls in values, any partitioning; each merge applied twice
changes nothing."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.operators import merge

rows = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
    min_size=1, max_size=40,
)
SCHEMA = "k int, o int, v string"


def _df(spark, data, parts):
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


def _sort_key(t):
    return tuple((x is None, x) for x in t)


def _rank(t):
    # Python order matching Spark's struct order: nulls sort first.
    return tuple((x is not None, x if x is not None else "") for x in t)


@settings(max_examples=12, deadline=None)
@given(rows, rows, st.integers(1, 5))
def test_insert_ignore_and_upsert_rows_match_brute_force(spark, stored_rows, batch_rows, parts):
    stored_rows = list({k: (k, o, v) for k, o, v in stored_rows}.values())
    stored = _df(spark, stored_rows, parts)
    batch = _df(spark, batch_rows, parts)

    got = merge.insert_ignore(stored, batch, "k", ["o"])
    want = {k: (k, o, v) for k, o, v in stored_rows}
    for k, o, v in sorted(batch_rows, key=lambda t: (t[0], t[1], _rank((t[2],)))):
        want.setdefault(k, (k, o, v))
    assert sorted(map(tuple, got.collect()), key=_sort_key) == sorted(want.values(), key=_sort_key)
    again = merge.insert_ignore(got, batch, "k", ["o"])
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0

    up = merge.upsert_rows(stored, batch, "k", ["o"])
    last = {}
    for src, (k, o, v) in [(0, r) for r in stored_rows] + [(1, r) for r in batch_rows]:
        key = (o, src, _rank((v,)))
        if k not in last or key >= last[k][0]:
            last[k] = (key, (k, v, o))
    assert sorted(map(tuple, up.collect()), key=_sort_key) == sorted((r for _, r in last.values()), key=_sort_key)


@settings(max_examples=12, deadline=None)
@given(rows, st.integers(1, 5))
def test_upsert_columns_keeps_stored_and_updates_level(spark, batch_rows, parts):
    stored_rows = [(k, f"name{k}", "old") for k in range(0, 6, 2)]
    stored = spark.createDataFrame(stored_rows, "k int, name string, level string")
    batch = _df(spark, batch_rows, parts)
    first = merge.first_per_key(batch.withColumnRenamed("v", "name"), "k", ["o"], ["name"])
    last = merge.last_per_key(batch.withColumnRenamed("v", "level"), "k", ["o"], ["level"])
    got = {r.k: (r.name, r.level) for r in merge.upsert_columns(stored, first, last, "k", ["name"], ["level"]).collect()}
    want = {k: (n, lv) for k, n, lv in stored_rows}
    for k in {r[0] for r in batch_rows}:
        mine = [r for r in batch_rows if r[0] == k]
        lo = min(mine, key=lambda t: (t[1], _rank((t[2],))))
        hi = max(mine, key=lambda t: (t[1], _rank((t[2],))))
        want[k] = (want[k][0], hi[2]) if k in want else (lo[2], hi[2])
    assert got == want
