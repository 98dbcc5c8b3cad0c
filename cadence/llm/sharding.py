"""Cuts a corpus into shards whose largest is as small as the order allows.

Documents are ordered by the hash of their text, so equal texts are
neighbours and stay in one shard.  The shards are runs of this order.  The
smallest shard capacity that still fits everything is found by binary search,
each capacity being tried by filling shards greedily.  Copies of one text that
exceed it have a shard to themselves, and the others stay even.  The search runs on
sums over ranges of hashes, which are split further only where a cut may
fall, so the driver sees a bounded number of sums at any corpus size.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.keys import dense_ids
from cadence.llm.storage import stored

_HASH_BITS, _FIRST_BITS, _STEP_BITS = 63, 12, 5
#: Ranges split in one pass over the sizes.
SPLITS = 2048


class HashRange(NamedTuple):
    low: int
    shift: int
    size: int
    single: bool


def _sums(sized: DataFrame, shift: int) -> list[HashRange]:
    rows = sized.groupBy(F.shiftrightunsigned("hash", shift).alias("range")).agg(
        F.sum("size"), F.min("hash") == F.max("hash")).collect()
    return [HashRange(r[0] << shift, shift, int(r[1]), r[2]) for r in rows]


def fill(sizes: list[int], capacity: int) -> list[int]:
    """Where each shard starts when each takes as many of the ordered sizes as it can hold, or one that is larger."""
    starts, held = [0], 0
    for at, size in enumerate(sizes):
        if held + size > capacity and held:
            starts.append(at)
            held = 0
        held += size
    return starts


def _least(sizes: list[int], atoms: list[int], shards: int) -> int:
    """A capacity below which the sizes can't fit: the average, without the atoms that exceed it and their shards."""
    rest = sum(sizes)
    for size in sorted(atoms, reverse=True):
        if size * shards <= rest or shards == 1:
            break
        rest, shards = rest - size, shards - 1
    return -(-rest // shards)


def smallest_capacity(sizes: list[int], shards: int, least: int = 1) -> int:
    """The least capacity, ``least`` or more, at which the ordered sizes fit into the shards, larger ones alone."""
    low, high = least, max(least, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if len(fill(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _may_be_cut(ranges: list[HashRange], capacity: int, shards: int) -> list[HashRange]:
    """Ranges of several hashes in which a cut of the best partition may fall."""
    # A single hash that exceeds the capacity fills a shard.
    ranges = [r._replace(size=min(r.size, capacity)) if r.single else r for r in ranges]
    total, at, found = sum(r.size for r in ranges), 0, []
    for r in ranges:
        # Cut k lies where k shards can reach and the other shards can hold the rest.
        nearest = max(1, -(-(at + 1) // capacity))
        if not r.single and nearest < shards and total - (shards - nearest) * capacity < at + r.size:
            found.append(r)
        at += r.size
    return found


def shard_starts(sized: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard but the first, for a (hash, size) table."""
    ranges = _sums(sized, _HASH_BITS - _FIRST_BITS)
    while ranges:
        ranges.sort()
        sizes = [r.size for r in ranges]
        least = _least(sizes, [r.size for r in ranges if r.single], shards)
        capacity = smallest_capacity(sizes, shards, max(least, max((r.size for r in ranges if not r.single), default=0)))
        split = [] if capacity == least else _may_be_cut(ranges, capacity, shards)
        if not split:
            return [ranges[at].low for at in fill(sizes, capacity)[1:]]
        split = sorted(split, key=lambda r: (-r.size, r.low))[:SPLITS]
        ranges = [r for r in ranges if r not in set(split)]
        for shift, own in groupby(sorted(split, key=lambda r: r.shift), key=lambda r: r.shift):
            inside = F.shiftrightunsigned("hash", shift).isin([r.low >> shift for r in own])
            ranges += _sums(sized.where(inside), max(0, shift - _STEP_BITS))
    return []


def shard_corpus(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of each row: id, size, text_crc32, law, shard, slot, grown_shard.

    A row's size is the bytes of its text in UTF-8 plus 8; a null text counts
    as empty.  The largest shard is as small as it can be with equal texts
    together and the texts in hash order, and so is the largest of those that
    hold several texts.  ``slot`` numbers a shard's rows
    from 0 by id.  ``law`` is ``bytes``: shards are even in size, so a further
    shard would move many rows, and ``grown_shard`` is null.  Fewer texts than
    shards leave the last shards empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(text), 1).alias("hash")), "sizes")
    starts = shard_starts(sized.select("hash", "size"), shards)
    shard = sum(((F.col("hash") >= F.lit(start)).cast("int") for start in starts), F.lit(0))
    placed = dense_ids(sized.withColumn("shard", shard), "number", ["shard", "id"], start=0)
    counts = placed.groupBy("shard").agg(F.min("number").alias("first_number"))
    return placed.join(F.broadcast(counts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("number") - F.col("first_number")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
