"""Groups documents whose 64-bit SimHash fingerprints differ in few bits, exactly.

1. Every text becomes a fingerprint.  Equal fingerprints go on as one row.
2. A fingerprint is mapped to its bit counts: how many bits are set in each of
   32 segments of two.  The Manhattan distance of two such points is never more
   than the number of bits in which the fingerprints differ.
3. The points are joined on grids.  Each grid keeps half of the axes.  Points
   within the distance agree on so many axes that one grid has them in one cell.
4. Within a cell the Manhattan distance is taken first, then the exact one.
   Cells with many points are dealt into blocks, and every two blocks meet in
   one task, which returns the links of a spanning tree instead of all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadence.llm.components import components
from cadence.llm.storage import stored

HASH_SEED = 42
#: Text is cut into words in pieces of about so many bytes.
PIECE = 1 << 20
#: Points of a cell that one task compares with each other, or with as many more.
BLOCK = 4096
_SPACE = re.compile(rb"[ \t-\r]")
_LOW_BITS = 0x5555555555555555


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` words, or of all words if there are fewer; piece by piece."""
    at, words, short = 0, [], True
    while at < len(text):
        space = _SPACE.search(text, at + PIECE)
        to = space.start() if space else len(text)
        words += text[at:to].split()
        at = to
        if len(words) >= size:
            joined = b" ".join(words)
            stops = np.cumsum([len(word) + 1 for word in words])
            starts = [0, *stops[:len(words) - size].tolist()]
            ends = (stops[size - 1:] - 1).tolist()
            yield np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
            words, short = words[len(words) - size + 1:], False
    if short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def fingerprint(text: str | None, size: int = 3) -> int:
    """The unsigned SimHash of a text: each bit is set if it is in over half of the shingle hashes."""
    held, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode().lower(), size):
        for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
            held += np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
        total += len(hashes)
    return int(np.packbits(2 * held > total, bitorder="little").view("<u8")[0])


def near_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                      bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint, component_id.

    Fingerprints link at ``bits`` or fewer differing bits.  ``component_id`` is
    the smallest id that links lead to, the row's own included.  A-Z is
    lower-cased.  Null texts and texts without words have the fingerprint 0,
    which links like any other.  Repeated rows are copies of each other.  A row
    without an id gets its group's smallest id, or null if no row there has one.
    Other columns are ignored, whatever their names.
    """
    size, bits = int(size), int(bits)

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = np.array([fingerprint(text.as_py(), size) for text in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(rows.mapInArrow(hashed, "id long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = components(_links(prints, bits)).withColumnRenamed("id", "print")
    prints = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    lowest = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(prints.join(lowest, "component").select("print", "component_id"), "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def bit_counts(prints: Column) -> Column:
    """The bit counts of all segments in one number: 0, 1 and 2 are written 00, 01 and 11.

    So the Manhattan distance of two points is the number of differing bits.
    """
    after = F.shiftrightunsigned(prints, 1)
    some = prints.bitwiseOR(after).bitwiseAND(F.lit(_LOW_BITS))
    both = prints.bitwiseAND(after).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grids(bits: int) -> list[int]:
    """Masks of the axes that each grid keeps.

    The axes are dealt into twice as many sets as bits may differ.  Differing
    bits touch at most half of the sets, so the grid of the others agrees.
    """
    sets = [sum(3 << 2 * axis for axis in range(first, 32, 2 * bits)) for first in range(2 * bits)]
    return [_signed(sum(kept)) for kept in combinations(sets, bits)] if bits else [-1]


def _links(prints: DataFrame, bits: int) -> DataFrame:
    """(a, b) of linked fingerprints, enough of them to connect whatever is linked."""
    points = prints.select("print", bit_counts(F.col("print")).alias("point"))
    cells = points.select("print", F.posexplode(F.array(*[F.col("point").bitwiseAND(F.lit(g)) for g in _grids(bits)])).alias("grid", "cell"))
    full = cells.groupBy("grid", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("held"))
    dealt = cells.join(full.where("held > 1"), ["grid", "cell"])
    dealt = dealt.groupBy("grid", "cell", "blocks", F.pmod(F.xxhash64("print"), F.col("blocks")).alias("own")).agg(
        F.collect_list("print").alias("prints"))
    dealt = stored(dealt, "cells")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = dealt.where("blocks > 1").select("grid", "cell", "own", "prints", other).groupBy(
        "grid", "cell", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    met = met.agg(F.collect_list("prints").alias("sides"))
    alone = dealt.where("blocks = 1").select(F.array("prints").alias("sides"))

    def linked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ends = [_spanning_links([np.array(side, np.int64).view(np.uint64) for side in sides.as_py()], bits)
                    for sides in part.column(0)]
            ends = np.concatenate([*ends, np.zeros((0, 2), np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return alone.unionByName(met.select("sides")).mapInArrow(linked, "a long, b long").distinct()


def _counts_of(prints: np.ndarray) -> np.ndarray:
    low = np.uint64(_LOW_BITS)
    after = prints >> np.uint64(1)
    return (prints | after) & low | ((prints & after & low) << np.uint64(1))


def _spanning_links(sides: list[np.ndarray], bits: int) -> np.ndarray:
    """Links that connect all linked fingerprints: of one block, or between two blocks."""
    prints = np.concatenate(sides)
    points, tree, links = _counts_of(prints), np.arange(len(prints)), []
    for i in range(len(sides[0]) if len(sides) > 1 else len(prints) - 1):
        after = len(sides[0]) if len(sides) > 1 else i + 1
        near = after + np.flatnonzero(np.bitwise_count(points[after:] ^ points[i]) <= bits)
        near = near[np.bitwise_count(prints[near] ^ prints[i]) <= bits]
        trees, first = np.unique(tree[near], return_index=True)
        for old, j in zip(trees, near[first]):
            if old != tree[i]:
                tree[tree == old] = tree[i]
                links.append((prints[i], prints[j]))
    return np.array(links, np.uint64).reshape(-1, 2)
