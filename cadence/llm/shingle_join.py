"""Groups documents whose sets of word shingles overlap, exactly and without listing all pairs.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a percentage.  The join runs in these steps, each of them exact:

1. Every text becomes its set of hashed shingles.  Documents with the same
   set form one class, which goes on as a single row, however many copies.
2. Of each set only the lowest hashes travel.  Linked sets must have a known
   number of these in common, so sets that share fewer with anyone drop out.
   In an ordinary corpus that is most of it.
3. For the sets left, shingles are ordered from rare to frequent.  Linked sets
   meet in a shingle of this order's prefix, which passages that many
   documents quote don't reach.  Sets that meet form families.
4. Each family is joined in an :class:`~cadence.llm.overlap_trie.OverlapTrie`.
   Large families are dealt into blocks, and every two blocks meet in one task,
   which returns one row per set instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.components import components
from cadence.llm.overlap_trie import OverlapTrie
from cadence.llm.storage import stored
from cadence.llm.words import batches, grams, mixed

#: Sets of a family that are joined in one task with each other, or with as many more.
BLOCK = 400
FILTER_BITS = 1 << 25
#: The most frequent shingles have their rows spread over all tasks: so many at most, each seen so often in this part of the rows.
FREQUENT, SEEN, PART = 10_000, 64, 1 / 64


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    for _, batch in batches(texts):
        words, bounds = batch.words(), batch.word_bounds
        runs = grams(words, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1]).view(np.int64)
            else:
                yield mixed(grams(words[a:b], b - a) + np.uint64(b - a)).view(np.int64) if b > a else np.zeros(0, np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*values, np.zeros(0, np.int64)])))


def _must_share(size, percent: int):
    """The least overlap of a set of ``size`` shingles with any set that it is linked to."""
    return (size * percent + 99) // 100


def _spare(size):
    """How many more of its lowest hashes a set sends than one certain match needs."""
    return size // 20 + 1


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, n_links.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; ``n_links`` counts the other rows it is linked to.  A-Z is
    lower-cased.  A text with fewer than ``size`` words is one shingle.  Null
    texts and texts without words have no shingle and no link.  Repeated rows
    are copies of each other like any others.  A row without an id is grouped
    if a row with an id has the same shingles; else its group is null.  Other
    columns are ignored, whatever their names.
    """
    percent, size = int(percent), int(size)

    def keyed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys, counts, low = [], [], []
            for hashes in _sets(part.column(1), size):
                n = len(hashes)
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()) if n else None)
                counts.append(n)
                low.append(np.sort(hashes)[:n - _must_share(n, percent) + _spare(n)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), _lists(low)],
                ["id", "n", "key", "low"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(rows.mapInArrow(keyed, "id long, n long, key binary, low array<long>"), "shingles")
    classes = rows.where("key is not null and id is not null").groupBy("key").agg(
        F.min("id").alias("set_id"), F.count("*").alias("copies"), F.max("n").alias("n"))
    classes = stored(classes, "classes")

    links = _links(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                   rows, classes, size, percent)
    links = stored(links, "links")
    groups = components(links.select(F.col("id").alias("a"), F.col("low_id").alias("b")))
    per_set = links.groupBy("id").agg(F.sum("n_links").alias("linked"))
    classes = (classes.join(groups, classes.set_id == groups.id, "left").drop("id")
               .join(per_set, F.col("set_id") == per_set.id, "left").drop("id"))
    return rows.select("id", "n", "key").join(classes.drop("n"), "key", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "set_id", "id").alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"),
    )


def _common(tokens: DataFrame) -> DataFrame:
    """Of distinct (token, id) rows those whose token several ids have, with ``held``, by which tokens are ordered.

    ``held`` is the number of a token's ids.  The most frequent tokens are
    known from a part of the rows to have many: ``held`` is then estimated,
    the same for all of a token's rows, and these go to tasks by id, so that
    no task gets all of them.  No row is left out for it.
    """
    frequent = tokens.sample(PART, seed=1).groupBy("token").agg(F.count("*").alias("seen")).where(F.col("seen") >= SEEN)
    frequent = stored(frequent.orderBy(F.desc("seen")).limit(FREQUENT), "frequent")
    dealt = tokens.join(F.broadcast(frequent), "token", "left")
    counted = F.count("*").over(Window.partitionBy("token", F.when(F.col("seen").isNotNull(), F.col("id"))))
    held = F.coalesce((F.col("seen") / PART).cast("long"), counted)
    return dealt.withColumn("held", held).where("held > 1").select("token", "id", "held")


def _id_filter(near: DataFrame) -> np.ndarray:
    """Bits set at the hashes of the candidates' ids: of the same size for any corpus, it spares most other texts the shuffle."""
    place = F.pmod(F.xxhash64("set_id"), F.lit(FILTER_BITS)) + 1
    parts = near.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, own in parts.toLocalIterator():
        bits[(part - 1) * len(own):part * len(own)] = np.frombuffer(own, np.uint8)
    return bits


def _links(docs: DataFrame, rows: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, low_id, n_links) per set and block with links: the smallest id that they lead to there, and copies linked to."""
    # A linked set may be smaller, down to the percentage, and then sends fewer spare hashes.
    spare = F.floor(F.ceil(F.col("n") * percent / 100) / 20) + 1
    one_per_class = rows.join(classes.select(F.col("set_id").alias("id"), "key"), ["id", "key"], "left_semi")
    low = one_per_class.dropDuplicates(["id", "key"]).select(F.explode("low").alias("token"), "id")
    met = _common(low).groupBy("id").agg(F.count("*").alias("met"))
    near = classes.join(met, classes.set_id == met.id).where(F.col("met") >= spare).select("set_id", "copies", "n")
    near = stored(near, "candidates")

    bits = _id_filter(near)

    def whole(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            place = part.column(2).to_numpy()
            part = part.filter(pa.array(bits[place >> 3] >> (place & 7) & 1 == 1))
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(list(_sets(part.column(1), size)))], ["id", "tokens"])

    texts = docs.where("id is not null").withColumn("place", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)))
    sets = texts.mapInArrow(whole, "id long, tokens array<long>").join(near, F.col("id") == near.set_id)
    sets = stored(sets.select("id", "copies", "tokens").dropDuplicates(["id", "tokens"]), "sets")

    tokens = sets.select(F.explode("tokens").alias("token"), "id")
    shared = _common(tokens)
    by_rarity = Window.partitionBy("id").orderBy("held", "token")
    counted = shared.withColumns({"rank": F.row_number().over(by_rarity),
                                  "shared": F.count("*").over(Window.partitionBy("id"))})
    n = sets.select(F.col("id").alias("of"), F.size("tokens").cast("long").alias("n"))
    # Shingles that no other set has come first in the order and take up their part of the prefix.
    room = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.col("shared"))
    prefix = stored(counted.join(n, counted.id == n.of).where(F.col("rank") <= room).select("token", "id"), "prefixes")
    centre = prefix.groupBy("token").agg(F.min("id").alias("b"))
    families = components(prefix.join(centre, "token").select(F.col("id").alias("a"), "b"))

    counts = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = families.join(counts, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("id", "component", "own", others).select(
        "id", "own", "component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))

    def join(block: pd.DataFrame) -> pd.DataFrame:
        return _join_block(block, percent)

    return dealt.join(sets, "id").groupBy("component", "first", "second").applyInPandas(
        join, "id long, low_id long, n_links long")


def _join_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links among the sets of a block, or between the two blocks that meet here."""
    ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
    between = bool((block["first"] != block["second"]).iloc[0])
    left = (block["own"] == block["first"]).to_numpy()
    sizes = [len(tokens) for tokens in block["tokens"]]
    _, inverse, held = np.unique(np.concatenate(block["tokens"].to_list()), return_inverse=True, return_counts=True)
    place = np.empty(len(held), np.int64)
    place[np.argsort(-held, kind="stable")] = np.arange(len(held))
    paths = [np.sort(path) for path in np.split(place[inverse], np.cumsum(sizes)[:-1])]
    trie = OverlapTrie(len(held), percent)
    low, linked = list(range(len(ids))), np.zeros(len(ids), np.int64)

    def lowest(i: int) -> int:
        while low[i] != i:
            low[i] = i = low[low[i]]
        return i

    order = [*np.flatnonzero(left), *np.flatnonzero(~left)]
    for i in order:
        if not between or not left[i]:
            for j in trie.matches(paths[i]):
                linked[i] += copies[j]
                linked[j] += copies[i]
                a, b = sorted((lowest(i), lowest(j)), key=ids.__getitem__)
                low[b] = a
        if not between or left[i]:
            trie.add(i, paths[i])
    keep = np.flatnonzero(linked)
    return pd.DataFrame({"id": ids[keep], "low_id": ids[[lowest(i) for i in keep]], "n_links": linked[keep]})
