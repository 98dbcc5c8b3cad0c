"""Mines hard negatives: rows of other labels that score nearly as high as an anchor's positives.

A score is the inner product of two vectors of whole numbers.  Every vector is
stored with its norm and its angles to a few reference directions.  Two angles
to the same direction bound the angle between two vectors, so their norms bound
the score.  Rows are cut into tiles of similar angles, and only tiles whose
bounds overlap an anchor's score window, and may still beat its best rows, are
scored, all in whole numbers.

Tasks hold their part of the rows and read the anchors from shared storage in
blocks, so that one pass serves any number of anchors.  Each task returns its
best rows per anchor, and Spark merges these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.dataset as arrow_dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import file_system, stored
from cadence.llm.vectors import repeated_lists, usable_vectors, whole_numbers

#: Reference directions, and the rows from which they are chosen; they decide the speed, not the result.
DIRECTIONS, SAMPLE = 16, 2000
#: Rows of a task that are searched at once, and of one tile; anchors that are read at once.
ROWS, TILE, ANCHORS = 1 << 16, 256, 2048
#: More than the rounding errors of a stored angle.
_SLACK = 1e-5
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


@dataclass
class _Rows:
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    norm: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, parts: list[pa.RecordBatch]) -> _Rows:
        table = pa.Table.from_batches(parts).combine_chunks()
        lists = {name: np.asarray(table[name].combine_chunks().flatten()).reshape(len(table), -1) for name in ("vector", "angles")}
        return cls(*[lists[f.name] if f.name in lists else table[f.name].to_numpy() for f in fields(cls)])

    def __getitem__(self, at) -> _Rows:
        return _Rows(*[getattr(self, f.name)[at] for f in fields(self)])


def _directions(rows: DataFrame, length: int, scale: int) -> np.ndarray:
    """Unit vectors that lie far apart, each the farthest of a sample from those before it."""
    sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).toArrow().column(0).combine_chunks()
    own = whole_numbers(sample, length, scale)
    own = own[np.abs(own).max(1) > 0]
    if not len(own):
        return np.eye(1, length)
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    chosen, near = [own[0]], own @ own[0]
    while len(chosen) < min(DIRECTIONS, len(own)):
        chosen.append(own[near.argmin()])
        near = np.maximum(near, own @ chosen[-1])
    return np.array(chosen)


def _with_angles(rows: DataFrame, length: int, scale: int) -> DataFrame:
    """The rows with whole-number vectors, norms and angles, stored."""
    towards = _directions(rows, length, scale).T

    def measured(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            vectors = whole_numbers(part.column(2), length, scale)
            norms = np.linalg.norm(vectors, axis=1)
            angles = np.arccos(np.clip(vectors @ towards / np.maximum(norms, 1)[:, None], -1, 1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), repeated_lists(vectors.astype(np.int32)), pa.array(norms),
                 repeated_lists(angles.astype(np.float32)), part.column(3)],
                ["id", "label", "vector", "norm", "angles", "asks"])

    return stored(rows.select("id", "label", "vector", "asks").mapInArrow(
        measured, "id long, label long, vector array<int>, norm double, angles array<float>, asks boolean"), "vectors")


def _bounds(anchors: _Rows, tile: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with a row of the tile."""
    low, high = tile.angles.min(0), tile.angles.max(0)
    nearest = np.maximum(anchors.angles - high, low - anchors.angles).max(1) - _SLACK
    farthest = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(1) + _SLACK
    most, least = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    short, long = tile.norm.min(), tile.norm.max()
    return (np.floor(anchors.norm * least * np.where(least > 0, short, long) * (1 - np.sign(least) * 1e-9)) - 1,
            np.ceil(anchors.norm * most * np.where(most > 0, long, short) * (1 + np.sign(most) * 1e-9)) + 1)


class _Best:
    """The highest ``count`` (score, id) of each window, ties going to the smaller id."""

    def __init__(self, lows: np.ndarray, count: int):
        self.count, self.least = count, lows.copy()
        self.found, self.waiting, self.held = np.zeros((3, 0), np.int64), [], 0

    def add(self, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.waiting.append(np.array([windows, ids, scores], np.int64))
        self.held += len(ids)
        if self.held > 4 * self.count * len(self.least):
            self.merge()

    def merge(self) -> np.ndarray:
        windows, ids, scores = found = np.concatenate([self.found, *self.waiting], axis=1)
        found = found[:, np.lexsort([ids, -scores, windows])]
        starts = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - starts
        last = found[:, rank == self.count - 1]
        self.least[last[0]] = last[2]
        self.found, self.waiting, self.held = found[:, rank < self.count], [], 0
        return self.found


def _search(rows: _Rows, anchors: _Rows, lows: np.ndarray, highs: np.ndarray, count: int, same: bool) -> np.ndarray:
    """(window, id, score) of the best rows in each score window of each anchor, of the anchor's label or of others."""
    per_anchor = lows.shape[1]
    best = _Best(lows.ravel(), count)
    largest = rows.norm.max() * anchors.norm.max()
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    nearest = rows.angles.argmin(1)
    rows = rows[np.lexsort([rows.angles.min(1), nearest, rows.label])]
    left, right = anchors.vector.astype(exact), rows.vector.astype(exact).T
    for at in range(0, len(rows.id), TILE):
        tile = rows[at:at + TILE]
        least, most = _bounds(anchors, tile)
        wanted = (most[:, None] >= np.maximum(best.least.reshape(lows.shape), lows)) & (least[:, None] <= highs)
        if same:
            wanted &= ((anchors.label >= tile.label[0]) & (anchors.label <= tile.label[-1]))[:, None]
        some = np.flatnonzero(wanted.any(1))
        if not len(some):
            continue
        scores = left[some] @ right[:, at:at + TILE]
        allowed = (anchors.label[some, None] == tile.label) == same
        allowed &= anchors.id[some, None] != tile.id
        for k in range(per_anchor):
            windows = some * per_anchor + k
            inside = allowed & (scores >= best.least[windows, None]) & (scores <= highs[some, k, None])
            i, j = np.nonzero(inside)
            best.add(windows[i], tile.id[j], scores[i, j])
    return best.merge()


def _best_rows(rows: DataFrame, anchors: DataFrame, count: int, same: bool) -> DataFrame:
    """(anchor, window, id, score, rank) of the best rows for every stored anchor and score window."""
    files = stored(anchors, "anchors").inputFiles()

    def searched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _groups(parts, ROWS):
            rows_here = _Rows.of(own)
            for block in _groups(_read(files), ANCHORS):
                asked = pa.Table.from_batches(block)
                lows, highs = np.array(asked["lows"].to_pylist()), np.array(asked["highs"].to_pylist())
                keys = asked["anchor"].to_numpy()
                window, ids, scores = _search(rows_here, _Rows.of(block), lows, highs, count, same)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[window // lows.shape[1]]), pa.array(window % lows.shape[1]), pa.array(ids), pa.array(scores)],
                    ["anchor", "window", "id", "score"])

    found = rows.mapInArrow(searched, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _read(files: list[str]) -> Iterator[pa.RecordBatch]:
    for name in files:
        system, path = file_system(name)
        yield from arrow_dataset.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=ANCHORS)


def _groups(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The batches in groups of about ``size`` rows."""
    held, count = [], 0
    for part in parts:
        if part.num_rows:
            held.append(part)
            count += part.num_rows
        if count >= size:
            yield held
            held, count = [], 0
    if held:
        yield held


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """One row per negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``anchors`` is a condition on the columns of ``rows``.  An anchor's positives
    are the ``positives`` highest-scoring other rows of its label.  For each,
    the ``negatives`` highest-scoring rows of other labels are returned whose
    score is ``low`` to ``high`` percent of the positive's.  Ties go to the
    smaller id.  An entry c counts as floor(``scale`` * c).

    Rows without an id or label, and those that
    :func:`~cadence.llm.vectors.usable_vectors` leaves out, take no part.  Rows
    that repeat an id count by themselves, but none is a positive or negative of
    its own id, and equal anchors answer once.  Other columns are ignored.
    """
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows, length = usable_vectors(rows.where("id is not null and label is not null"))
    names = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long",
             "negative_score": "long"}
    if not length:
        return rows.sparkSession.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in names.items()))
    rows = _with_angles(rows, length, int(scale))
    asking = rows.where("asks").distinct().withColumn("anchor", F.monotonically_increasing_id())
    asking = stored(asking, "anchors")

    everywhere = asking.withColumns({"lows": F.array(F.lit(_LOWEST)), "highs": F.array(F.lit(_HIGHEST))})
    best = _best_rows(rows, everywhere, positives, same=True).where("score >= 0").select(
        "anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = stored(best, "positives")

    # The least and greatest whole scores within the percentages; a window without a positive is empty.
    scores = best.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("window", "positive_score"))).alias("scores"))
    score = [F.col("scores")[F.lit(k).cast("long")] for k in range(positives)]
    lows = F.array(*[F.coalesce(F.ceil(s.cast("decimal(20,0)") * low / 100).cast("long"), F.lit(_HIGHEST)) for s in score])
    highs = F.array(*[F.coalesce(F.floor(s.cast("decimal(20,0)") * high / 100).cast("long"), F.lit(_LOWEST)) for s in score])
    windows = asking.join(scores, "anchor").withColumns({"lows": lows, "highs": highs}).drop("scores")
    found = _best_rows(rows, windows, negatives, same=False)
    ids = asking.select("anchor", F.col("id").alias("anchor_id"))
    return found.join(best, ["anchor", "window"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
