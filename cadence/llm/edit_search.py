"""Finds places where a text repeats an item with few edits: sampled random walks to find places, edit distance to confirm them.

A random walk reads a text character by character.  At every step it notes the
character it stands on, then stays or goes on by a coin that depends on step and
character.  Two walks with the same coins that an edit has put out of step soon
meet again, so texts with few edits between them have the same characters noted
at most steps.  A key is the characters at some sampled steps.  Walks start at every
word of the items and of the texts, and places that share a key with an item are
compared with it.  More walks and keys find more of the heavily edited repeats;
exact ones are always found.

Items of few words must also begin and end where words of the text do, or any
text with "category" would repeat the item "cat".
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np

#: Steps of the walks from each word: the most that an item has characters for.
WALK_STEPS = (48, 24, 12, 6, 3, 2, 1)
#: Walks from each word, keys taken from each walk, and steps sampled for a key, whose characters fill eight bytes.
WALKS, KEYS, SAMPLED = 3, 3, 8
#: Characters of a block, which are compared before the whole item is, and places compared at once.
BLOCK_SIZE, _PLACES = 64, 1 << 15
#: Items of fewer words match whole words only.
_FREE_WORDS = 4
#: Scripts written without spaces, each character of which counts as a word: Thai to Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD, _INSIDE = re.compile(f"[{_UNSPACED}]|[^ {_UNSPACED}]+"), re.compile(rf"(?:(?![{_UNSPACED}])[^\W_]){{2}}")
_LETTERS = np.array([chr(code).isalnum() and not re.match(f"[{_UNSPACED}]", chr(code)) for code in range(1 << 16)])
_MIX, _ONE = np.uint64(0x9E3779B97F4A7C15), np.uint64(1)


def folded(text: str | None) -> str:
    """The text with A-Z lower-cased and its words one space apart."""
    return b" ".join((text or "").encode().lower().split()).decode()


def _symbols(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A byte for each character, followed by zeros, and the places where words start; different bytes mean different characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]
    inside = np.concatenate([[False], letters[1:] & letters[:-1]])[:len(codes)]
    symbols = (codes + (codes >> np.uint32(8)) * np.uint32(31)).astype(np.uint8)
    return np.concatenate([symbols, np.zeros(2 * BLOCK_SIZE, np.uint8)]), np.flatnonzero(~inside & (codes != 32) & (codes != 0))


class Walks:
    """Random walks of some length and the keys sampled from them, the same in every process."""

    def __init__(self, steps: int):
        random = np.random.Generator(np.random.PCG64(steps))
        # The coin is the top bit of factor * character + shift.
        self.coins = [list(zip(*random.integers(0, 256, (2, steps), np.uint8) | [[1], [0]])) for _ in range(WALKS)]
        self.sampled: list[dict[int, list]] = [defaultdict(list) for _ in range(WALKS)]
        for sampled in self.sampled:
            for key in range(KEYS):
                # Far apart, as a walk notes the same character while it stays.
                cuts = np.linspace(0, steps, min(SAMPLED, steps) + 1).astype(int)
                for at, step in enumerate(random.integers(cuts[:-1], cuts[1:]).tolist()):
                    sampled[step].append((key, at))

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For every key, its value at each start."""
        for coins, sampled in zip(self.coins, self.sampled):
            places, keys = starts.copy(), np.zeros((KEYS, len(starts), SAMPLED), np.uint8)
            for step, (factor, shift) in enumerate(coins):
                seen = symbols.take(places)
                for key, at in sampled.get(step, ()):
                    keys[key, :, at] = seen
                places += (seen * np.uint8(factor) + np.uint8(shift)) >> np.uint8(7)
            for key in keys:
                yield key.view("<u8")[:, 0] * _MIX


def edits_within(pattern: str, text: str) -> int:
    """The least number of edited characters between the pattern and any part of the text."""
    size = len(pattern)
    ones, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for at, char in enumerate(pattern):
        places[char] |= 1 << at
    # Bit i of up or down: the distance grows or falls by one from pattern[:i] to pattern[:i + 1].
    up, down, distance = ones, 0, size
    least = size
    for char in text:
        same = places.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(level | up)) & ones, up & level
        distance += bool(rise & top) - bool(fall & top)
        least = min(least, distance)
        rise, fall = (rise << 1) & ones, (fall << 1) & ones
        up, down = (fall | ~(level | rise)) & ones, rise & level
    return least


def edits_within_words(pattern: str, text: str, low: int, high: int, limit: int) -> int:
    """The least number of edits, or more than the limit, between the pattern and whole words of text[low:high]."""
    low, high, least, guard = max(0, low), min(len(text), high), limit + 1, "\0" * (limit + 1)
    cuts = [at for at in range(low, high + 1) if at in (0, len(text)) or not _INSIDE.match(text, at - 1)]
    for first in cuts:
        for last in cuts[bisect_left(cuts, first + len(pattern) - limit):bisect_right(cuts, first + len(pattern) + limit)]:
            if text[first:last] == pattern:
                return 0
            if limit:
                # The guards cost more than the limit unless all between them is compared.
                least = min(least, edits_within(guard + pattern + guard, guard + text[first:last] + guard))
    return least


class EditIndex:
    """Items to look for, with the keys that lead to them."""

    def __init__(self, items: Sequence[tuple], percent: int):
        """``percent`` of an item's characters may be edited; empty items are never found."""
        self.items, self.texts = [item for item, _ in items], [folded(text) for _, text in items]
        self.limits = [len(text) * percent // 100 for text in self.texts]
        self.whole = [len(_WORD.findall(text)) < _FREE_WORDS for text in self.texts]
        blocks, same, words = [], [], defaultdict(list)
        for number, text in enumerate(self.texts):
            if not text:
                continue
            symbols, starts = _symbols(text)
            steps = next(steps for steps in WALK_STEPS if steps <= len(text))
            # Half a walk's steps go on; walks that would leave the item are of no use.
            starts = starts[starts <= max(0, len(text) - steps // 2)]
            words[steps].append((symbols, starts, len(blocks) + starts // BLOCK_SIZE, starts % BLOCK_SIZE))
            for first in range(0, len(text), BLOCK_SIZE):
                size = min(BLOCK_SIZE, len(text) - first)
                places = np.zeros(256, np.uint64)
                np.bitwise_or.at(places, symbols[first:first + size], _ONE << np.arange(size, dtype=np.uint64))
                same.append(places)
                # Edits may be denser in one block than in the whole item.
                blocks.append((number, first, size, min(self.limits[number], 2 * size * percent // 100 + 1)))
        self.blocks, self.same = np.array(blocks, np.int64).reshape(-1, 4), np.array(same, np.uint64).reshape(-1)
        self.keys = []
        for steps, found in words.items():
            walks = Walks(steps)
            block, offset = (np.concatenate([entry[k] for entry in found]) for k in (2, 3))
            tables = []
            for values in zip(*(walks.keys(symbols, starts) for symbols, starts, _, _ in found)):
                keys = np.concatenate(values)
                order, shift = np.argsort(keys, kind="stable"), np.uint64(64 - min(26, len(keys).bit_length() + 5))
                present = np.zeros(1 << (64 - int(shift)), bool)
                present[keys >> shift] = True
                tables.append((keys[order], block[order], offset[order], shift, present))
            self.keys.append((walks, tables))

    def _shared(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks, and where they would start, for every key that a word of the symbols shares with an item."""
        for walks, tables in self.keys:
            for found, (keys, block, offset, shift, present) in zip(walks.keys(symbols, starts), tables):
                at = np.flatnonzero(present[found >> shift])
                first, last = (np.searchsorted(keys, found[at], side) for side in ("left", "right"))
                counts = last - first
                entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                yield block[entry], np.repeat(starts[at], counts) - offset[entry]

    def _agree(self, symbols: np.ndarray, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each block is within its edits of the symbols about its start."""
        size, edits = self.blocks[blocks, 2], self.blocks[blocks, 3]
        top, row, slack = (size - 1).astype(np.uint64), blocks * 256, int(edits.max(initial=0))
        up, down = np.full(len(blocks), ~np.uint64(0)), np.zeros(len(blocks), np.uint64)
        distance, least = size.copy(), size.copy()
        for step in range(-slack, int(size.max(initial=0)) + slack):
            same = self.same[row + symbols[np.clip(starts + step, 0, len(symbols) - 1)]]
            level = (((same & up) + up) ^ up) | same | down
            rise, fall = down | ~(level | up), up & level
            distance += ((rise >> top) & _ONE).astype(np.int64) - ((fall >> top) & _ONE).astype(np.int64)
            np.minimum(least, distance, out=least)
            rise, fall = rise << _ONE, fall << _ONE
            up, down = fall | ~(level | rise), rise & level
        return least <= edits

    def search(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, int]]:
        """(text, item number, least edits) for the items that a text repeats."""
        texts = [folded(text) for text in texts]
        bounds = list(accumulate((len(text) + 1 for text in texts), initial=0))
        (symbols, words), spots = _symbols("\0".join(texts)), set()
        for low in range(0, len(words) if self.keys else 0, _PLACES):
            blocks, starts = (np.concatenate(parts) for parts in zip(*self._shared(symbols, words[low:low + _PLACES])))
            places = np.unique(blocks * (len(symbols) + BLOCK_SIZE) + starts + BLOCK_SIZE)
            blocks, starts = places // (len(symbols) + BLOCK_SIZE), places % (len(symbols) + BLOCK_SIZE) - BLOCK_SIZE
            agree = self._agree(symbols, blocks, starts)
            for (item, first, size, _), start in zip(self.blocks[blocks[agree]].tolist(), starts[agree].tolist()):
                # A block at the edge of a text may reach into its neighbour.
                for text in {bisect_right(bounds, at) - 1 for at in (max(0, start), start + size // 2, start + size - 1)}:
                    if text < len(texts):
                        spots.add((text, item, (start - first - bounds[text]) // (self.limits[item] + 1)))
        found: dict[tuple[int, int], int] = {}
        for text, item, spot in spots:
            if found.get((text, item)) == 0:
                continue
            slack, pattern = self.limits[item] + 1, self.texts[item]
            low, high = max(0, (spot - 1) * slack), max(0, (spot + 2) * slack + len(pattern))
            edits = edits_within_words(pattern, texts[text], low, high, slack - 1) if self.whole[item] else edits_within(
                pattern, texts[text][low:high])
            if edits <= min(self.limits[item], found.get((text, item), edits)):
                found[text, item] = edits
        return ((text, item, edits) for (text, item), edits in found.items())
