"""Reads CSV files whose quoted fields may hold line breaks, each file by many tasks.

Whether a task's part of a file starts inside a quoted field follows from the
number of quotes before it.  A first pass counts quotes and record starts per
part, the running sums over these few rows tell every part its state and first
record number, and a second pass joins lines to records.  A record that crosses
the border of two parts is put together afterwards.  So quotes have to be
doubled inside quoted fields, and none may stand within an unquoted one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_KEY = ["file", "part"]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The lines of each part of a file, in order."""
    if not batch.num_rows:
        return
    files, parts = batch.column("file").dictionary_encode(), batch.column("part").to_numpy()
    numbers = files.indices.to_numpy()
    changed = (np.diff(numbers) != 0) | (np.diff(parts) != 0)
    cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield (files.dictionary[numbers[a]].as_py(), int(parts[a])), batch.slice(a, b - a)


def _inside(run: pa.RecordBatch, inside: int) -> tuple[np.ndarray, int]:
    """For each line whether it starts inside a quoted field, and whether the next one does."""
    odd = run.column("quotes").to_numpy() % 2
    after = (inside + np.cumsum(odd)) % 2
    return (after + odd) % 2 == 1, int(after[-1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part: whether its quotes are odd, and the records that start in it if it starts outside or inside a field."""
    found: dict[tuple, list] = {}
    for batch in batches:
        for key, run in _runs(batch):
            state = found.setdefault(key, [0, 0, 0])
            inside, state[0] = _inside(run, state[0])
            filled = ~run.column("blank").to_numpy(zero_copy_only=False)
            state[1] += int((filled & ~inside).sum())
            state[2] += int((filled & inside).sum())
    rows = [(*key, *state) for key, state in found.items()]
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)] if rows else [
        pa.array([], kind) for kind in (pa.string(), *[pa.int64()] * 4)], ["file", "part", "odd", "outside", "inside"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each part, with ``open`` set for those that go on in another part."""
    key, held, number, inside = None, [], 0, 0

    def out(numbers, texts, is_open) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * len(numbers), pa.string()), pa.array([key[1]] * len(numbers), pa.int64()),
                                           pa.array(numbers, pa.int64()), texts.cast(pa.string()), pa.array(is_open, pa.bool_())],
                                          ["file", "part", "number", "text", "open"])

    for batch in batches:
        for own, run in _runs(batch):
            if own != key:
                if held:
                    yield out([number], pa.array(["\n".join(held)]), [True])
                key, held = own, []
                number, inside = run.column("before")[0].as_py(), run.column("starts_inside")[0].as_py()
                crossing = bool(inside)
            within, inside = _inside(run, inside)
            starts = ~within & ~run.column("blank").to_numpy(zero_copy_only=False)
            kept = np.flatnonzero(starts | within)
            if not len(kept):
                continue
            numbers = (number + np.cumsum(starts))[kept]
            lines = run.column("value").take(pa.array(kept))
            firsts = np.flatnonzero(np.diff(numbers, prepend=-1))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*firsts, len(kept)], pa.int32()), lines), "\n")
            numbers = numbers[firsts]
            if within[0] and held:
                texts = pa.concat_arrays([pa.array(["\n".join([*held, texts[0].as_py()])], texts.type), texts[1:]])
            number = int(numbers[-1])
            held = [texts[-1].as_py()] if inside else []
            done = len(texts) - bool(inside)
            is_open = np.zeros(done, bool)
            if done and crossing:
                is_open[0], crossing = True, False
            yield out(numbers[:done], texts[:done], is_open)
    if held:
        yield out([number], pa.array(["\n".join(held)]), [True])


def csv_records(lines: DataFrame) -> DataFrame:
    """(file, number, text): the records of CSV files, numbered from 1; blank lines between records don't count.

    ``lines`` comes straight from a text scan, split at line feeds only: value,
    ``file``, and ``part``, the place in the file where the task's part starts.
    """
    text = F.rtrim("value", F.lit("\r"))
    measured = lines.select(*_KEY, "value", (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
                            (F.length(text) == 0).alias("blank"))
    parts = measured.select(*_KEY, "quotes", "blank").mapInArrow(_count, "file string, part long, odd long, outside long, inside long")
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("starts_inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    own = F.when(F.col("starts_inside") == 1, F.col("inside")).otherwise(F.col("outside"))
    parts = parts.withColumn("before", F.coalesce(F.sum(own).over(earlier), F.lit(0)))
    crossed = (F.col("starts_inside") + F.col("odd")) > 0
    # One row per part of a file.
    placed = measured.join(F.broadcast(parts.select(*_KEY, "starts_inside", "before", crossed.alias("crossed"))), _KEY)

    schema = "file string, part long, number long, text string, open boolean"
    whole = placed.drop("crossed").mapInArrow(_join_lines, schema).where("not open")
    pieces = placed.where("crossed").drop("crossed").mapInArrow(_join_lines, schema).where("open")
    joined = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("pieces"))
    joined = joined.select("file", "number", F.array_join("pieces.text", "\n").alias("text"))
    return whole.select("file", "number", "text").unionByName(joined)


def scan_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """The lines of text files under ``root``, with ``part`` and the file's columns in ``_metadata``."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
    return reader.text(root)
