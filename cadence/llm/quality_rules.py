"""Tells documents worth training on from junk, by their statistics.

Two fixed limits reject texts that are too short or repeat themselves.  The
rest is judged by boosted trees over the text's statistics, learnt from
labelled documents.  More symbols, repeated lines or repeated passages never
raise a text's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.boosted_trees import Trees, fit
from cadence.llm.words import TextBatch, batches, grams, mixed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_digits", "n_stops", "n_lines", "n_distinct_words")
#: Labelled documents that the trees learn from at most, those with the lowest hash of their id.
TRAINING_ROWS = 20_000
_BYTES = np.arange(256)
_SYMBOL, _STOP = (np.isin(_BYTES, list(chars)) for chars in (b"#*$%&|<>", b".,;:!?"))
_UPPER, _DIGIT, _SPACE = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Bytes that begin a character and are no white space.
_WORD_CHAR = ((_BYTES & 0xC0) != 0x80) & ~_SPACE


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def counts_of(batch: TextBatch) -> np.ndarray:
    """The numbers named in COUNTS, a row for each text of an unfolded batch."""
    data, bounds, texts = batch.data, batch.bounds, len(batch.n_words)

    def number(of_bytes: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of_bytes[data])])[bounds])

    breaks = np.flatnonzero(data == 10)
    n_lines = np.diff(np.searchsorted(breaks, bounds)) + 1
    starts, stops = np.sort(np.append(bounds[:-1], breaks + 1)), np.sort(np.append(bounds[1:], breaks))
    line_text = np.repeat(np.arange(texts), n_lines)
    filled = np.searchsorted(batch.starts, stops) > np.searchsorted(batch.starts, starts)
    salt = mixed(np.arange(texts).astype(np.uint64))
    lines = batch.spans(starts[filled], stops[filled]) ^ salt[line_text[filled]]
    _, first = np.unique(lines, return_index=True)
    n_filled = np.bincount(line_text[filled], minlength=texts)

    words, text = batch.words(), batch.text_of_words()
    windows = np.flatnonzero(text[:-4] == text[4:]) if len(text) > 4 else np.zeros(0, np.int64)
    again = windows[_repeats(grams(words, 5)[windows] ^ salt[text[windows]])]
    covered = np.zeros(len(words), bool)
    for k in range(5):
        covered[again + k] = True
    _, distinct = np.unique(words ^ salt[text], return_index=True)
    return np.stack([
        batch.n_words, number(_WORD_CHAR), number(_SYMBOL),
        n_filled - np.bincount(line_text[filled][first], minlength=texts), np.bincount(text[covered], minlength=texts),
        number(_UPPER), number(_DIGIT), number(_STOP), n_lines, np.bincount(text[distinct], minlength=texts)], axis=1).astype(np.int64)


def _features(counts: np.ndarray) -> np.ndarray:
    """What the trees see: the number of words, and the other counts as shares."""
    words, chars, symbols, dup_lines, repeated, upper, digits, stops, lines, distinct = counts.astype(float).T
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([symbols / per_char, dup_lines / np.maximum(lines, 1), repeated / per_word, words, chars / per_word,
                     upper / per_char, digits / per_char, stops / per_word, words / np.maximum(lines, 1), distinct / per_word], axis=1)


_MONOTONIC = (-1, -1, -1, 0, 0, 0, 0, 0, 0, 0)


def _measured(docs: DataFrame, id_col: str, text_col: str, trees: Trees | None) -> DataFrame:
    def measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64),
                                     *(counts_of(batch) for _, batch in batches(part.column(1), fold=False))])
            scores = trees.scores(_features(counts)) if trees else np.zeros(len(counts))
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, counts.T.copy()), pa.array(scores)], [id_col, *COUNTS, "quality"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        measure, f"`{id_col}` {kind}, {', '.join(f'{name} long' for name in COUNTS)}, quality double")


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Trees that tell label 1 from 0; labels without an id, a value or a document are left out."""
    sample = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("label")).dropna()
    sample = sample.orderBy(F.xxhash64("of"), "of", "label").limit(rows)
    known = docs.select(id_col, text_col).join(F.broadcast(sample.select("of").distinct()), F.col(id_col) == F.col("of"))
    known = _measured(known.select(id_col, text_col), id_col, text_col, None).dropDuplicates([id_col])
    table = known.join(F.broadcast(sample), F.col(id_col) == F.col("of")).orderBy(id_col, "label").select(*COUNTS, "label").toPandas()
    return fit(_features(table[list(COUNTS)].to_numpy()), table["label"].to_numpy(), _MONOTONIC)


def judge_quality(docs: DataFrame, trees: Trees, least_words: int = 10, most_repeated: int = 20,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, the numbers of COUNTS, quality, base_failed, kept.

    A text fails at once with fewer than ``least_words`` words, or with more
    than ``most_repeated`` percent of its words in repeated 5-word windows.
    Others are kept if the trees find label 1 as likely as not (``quality``,
    the log-odds, is 0 or more).  A null text has no words.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return _measured(docs, id_col, text_col, trees).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0))
