from fractions import Fraction

import numpy as np

from cadence.llm.eigenvectors import refined_eigenvectors
from cadence.llm.hard_negatives import hard_negatives
from cadence.llm.whitening import whiten
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, label int, id string, vector int"


def made_up_vectors(seed, n, length=12, families=6):
    """Invented vectors in families, with ties, repeated rows and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(families, length))
    rows = []
    for i in range(n):
        vector = centres[rng.integers(families)] * rng.choice([0.1, 0.3]) + rng.normal(size=length) * rng.choice([0.01, 0.1])
        rows.append((i, [float(np.float32(c)) for c in vector], int(rng.integers(3)), "x", 1))
    rows += [rows[5], (n, rows[7][1], 1, "x", 1), (n + 1, [0.0] * length, 2, "x", 1)]
    odd = [None, [], [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [1.0] * (length + 1)]
    return rows + [(n + 2 + k, vector, 1, "x", 1) for k, vector in enumerate(odd)]


def usable(rows, length=12):
    return [r for r in rows if r[1] and len(r[1]) == length and None not in r[1] and np.isfinite(r[1]).all()]


def test_refined_eigenvectors_reach_double_precision_also_in_clusters():
    rng = np.random.default_rng(0)
    turn, _ = np.linalg.qr(rng.normal(size=(30, 30)))
    for values in (rng.random(30), np.repeat([3.0, 1.0, 0.0], 10), 1 + np.arange(30) * 1e-10, np.r_[1e6, 1, 1 + 1e-9, np.zeros(27)]):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, axes = refined_eigenvectors(matrix)
        size = np.abs(values).max()
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size * 30
        assert np.abs(axes.T @ axes - np.eye(30)).max() < 1e-14
        assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * size * 30
    assert refined_eigenvectors(np.zeros((2, 2)))[0].tolist() == [0, 0]


def test_whitened_vectors_follow_from_exact_sums(spark):
    rows = made_up_vectors(1, 200)
    out = whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).toPandas()
    kept = usable(rows)
    x = np.floor(np.array([r[1] for r in kept]) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    assert len(out) == 8 * n and (out.n == n).all()
    by_id = {r[0]: row for r, row in zip(kept, x)}
    for vec_id, deviation in out[["vec_id", "deviation"]].itertuples(index=False):
        assert deviation == sum(int(d) ** 2 for d in n * by_id[vec_id] - total)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for component, own in out.groupby("component"):
        value, axis = values[-component], axes[:, -component]
        expected = np.array([(by_id[i] - total / n) @ axis for i in own.vec_id]) / np.sqrt(value)
        assert min(np.abs(own.whitened - expected).max(), np.abs(own.whitened + expected).max()) < 1e-9
        assert np.allclose(own.explained, value / values.sum(), rtol=1e-9)
    assert out.identity_error.nunique() == 1 and out.identity_error[0] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.25]), (None, [0.5, 0.0])], "vec_id long, embedding array<float>")
    out = whiten(rows).collect()
    assert len(out) == 6 and {r.whitened is None for r in out if r.component == 2} == {True}
    assert {r.deviation for r in whiten(rows.where("vec_id = 1")).collect()} == {0}
    assert whiten(rows.limit(0)).columns == whiten(rows).columns and whiten(rows.limit(0)).count() == 0


def expected_negatives(rows, anchors, positives, negatives, low, high):
    rows = [(r[0], r[2], [int(np.floor(256 * c)) for c in r[1]]) for r in rows if r[0] is not None and r[2] is not None]
    out = []
    for own in {(i, label, tuple(v)) for i, label, v in rows if i % anchors == 0}:
        scored = sorted((-sum(a * b for a, b in zip(own[2], v)), i, label) for i, label, v in rows if i != own[0])
        for minus, positive, _ in [s for s in scored if s[2] == own[1]][:positives]:
            inside = [(i, -s) for s, i, label in scored
                      if label != own[1] and Fraction(-minus * low, 100) <= -s <= Fraction(-minus * high, 100)]
            out += [(own[0], positive, rank, i, -minus, s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    rows = made_up_vectors(2, 400)
    rows += [(None, rows[0][1], 1, "x", 1), (1000, rows[0][1], None, "x", 1)]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    expected = expected_negatives(usable(rows), 7, 5, 10, 30, 90)
    assert len(expected) > 1000
    for tile, block in ((256, 2048), (8, 5)):
        monkeypatch.setattr("cadence.llm.hard_negatives.TILE", tile)
        monkeypatch.setattr("cadence.llm.hard_negatives.ANCHORS", block)
        assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 7 == 0).collect())) == expected


def test_negatives_of_large_entries_and_empty_tables(spark):
    rows = [(i, [900_000.0 + i, float(i % 5), -i / 3], i % 2) for i in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, hard_negatives(table, F.lit(True), low=0, high=101).collect()))
    assert found == expected_negatives(rows, 1, 5, 10, 0, 101)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
