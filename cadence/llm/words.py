"""Words of whole texts, found and hashed with numpy for a batch of texts at once.

A word is a run of characters other than the space and the five ASCII
controls from tab to carriage return.  Words, lines and other spans of bytes
are hashed to 64 bits from one running sum over the batch, so the cost is a
few array operations, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_GRAM = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_powers: dict[str, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled by a fixed one-to-one function."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _power(kind: str, base: int, size: int) -> np.ndarray:
    if len(_powers.get(kind, ())) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:size]


class TextBatch:
    """Consecutive texts as bytes, with their word positions and span hashes."""

    def __init__(self, texts: pa.Array, fold: bool):
        """``fold`` lower-cases A-Z before anything is hashed."""
        texts = texts.fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]] if raw else np.zeros(0, np.uint8)
        if fold:
            self.data = _LOWER[self.data]
        self.bounds = (ends - ends[0]).astype(np.int64)
        powers = _power("up", _BASE, len(self.data))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.data + np.uint64(1)) * powers)])
        inside = ~_IS_SPACE[self.data]
        first = np.ones(len(self.data), bool)
        first[1:] = ~inside[:-1]
        first[self.bounds[:-1][self.bounds[:-1] < len(self.data)]] = True
        last = np.ones(len(self.data), bool)
        last[:-1] = first[1:] | ~inside[1:]
        self.starts = np.flatnonzero(inside & first)
        self.stops = np.flatnonzero(inside & last) + 1
        #: Words of text i are those from word_bounds[i] to word_bounds[i + 1].
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.word_bounds)

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes."""
        inverse = _power("down", pow(_BASE, -1, 1 << 64), len(self.data) + 1)
        return mixed((self._sums[stops] - self._sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.spans(self.starts, self.stops)

    def text_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_words)), self.n_words)


def batches(texts: pa.Array | pa.ChunkedArray, fold: bool = True) -> Iterator[tuple[int, TextBatch]]:
    """The texts in order, in batches of about ``CHUNK_BYTES``, with the index of each batch's first."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, "right")) - 1)
        yield at, TextBatch(texts.slice(at, to - at), fold)
        at = to


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes; none if there are fewer."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mixed(total * _GRAM[0] + words[k:k + count] * _GRAM[1])
    return total
