"""Comparison of Spark results with expected-result SQL run by DuckDB."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("song_records", "event_log", "event_csv", "user_snapshot", "song_snapshot", "check_specs")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(timespec="microseconds")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(values, drop=()):
    out = []
    for r in values:
        out.append(tuple(norm(x) for i, x in enumerate(r) if i not in drop))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


# Spark type names and the DuckDB names of the same types.
TYPE_NAMES = {
    "int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP", "date": "DATE", "boolean": "BOOLEAN",
}


def _duck_type(spark_type: str) -> str:
    return TYPE_NAMES.get(spark_type, spark_type.upper())


def compare(df, folder: str, sql: str, ordered: bool = False, skip_columns=()):
    """Assert that a Spark DataFrame equals the SQL's result (as a multiset,
    or as a sequence when ``ordered``) with the same column types.
    ``skip_columns`` are left out."""
    spark_cols = df.columns
    drop = {spark_cols.index(c) for c in skip_columns}
    con = duck(folder)
    want_types = [str(t) for t in con.sql(sql).types]
    got_types = [_duck_type(f.dataType.simpleString()) for f in df.schema.fields]
    pairs = [(c, g, w) for c, g, w in zip(spark_cols, got_types, want_types) if c not in skip_columns]
    assert all(g == w for _, g, w in pairs), [p for p in pairs if p[1] != p[2]]
    got = rows(df.collect(), drop)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows(res.fetchall(), {want_cols.index(c) for c in skip_columns if c in want_cols})
    assert [c for c in spark_cols if c not in skip_columns] == [c for c in want_cols if c not in skip_columns], (
        spark_cols, want_cols)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, (i, g, w)
    return len(got)
