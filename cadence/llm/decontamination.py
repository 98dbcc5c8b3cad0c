"""Finds documents that repeat benchmark items, word for word or with few edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cadence.llm.edit_search import EditIndex

#: Benchmark items and their characters that one pass over the documents looks for; more take more passes.
ITEMS, ITEM_CHARS = 5000, 2_000_000
#: Characters searched at once, unless one text has more.
_BATCH_CHARS = 1 << 20


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in order, a few at a time, with the index of each batch's first."""
    first, held, size = 0, [], 0
    for at, text in enumerate(texts):
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= _BATCH_CHARS:
            yield first, held
            first, held, size = at + 1, [], 0
    yield first, held


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item_id, edits) for every document and item that it repeats somewhere.

    A-Z is lower-cased and white space counts as one space.  At most
    ``percent`` of the item's characters may be edited.  Word-for-word repeats are
    always found, others with a probability of more than 0.9 even if their edits
    are spread as evenly as can be; ``edits`` is the least number in the document.  Items of fewer than
    four words match whole words only; in scripts written without spaces every
    character counts as a word.  Null texts and empty texts match nothing.
    Repeated documents or items give repeated rows.  Ids may be null.
    """
    kinds = dict(docs.dtypes)[id_col], dict(benchmark.dtypes)[item_col]
    rows = docs.select(id_col, text_col)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    item_kind = to_arrow_type(items.schema["item"].dataType)
    count, chars = items.agg(F.count("text"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(count // ITEMS, chars // ITEM_CHARS) + 1
    spread = F.pmod(F.xxhash64("item", "text"), F.lit(passes))

    def leaks(number: int) -> DataFrame:
        known = [(r.item, r.text) for r in items.where(spread == number).collect()]

        def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = EditIndex(known, percent)
            for part in parts:
                found = [(first + text, item, edits) for first, batch in _batches(part.column(1))
                         for text, item, edits in index.search(batch)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array([at for at, _, _ in found], pa.int64())),
                    pa.array([index.items[item] for _, item, _ in found], item_kind),
                    pa.array([edits for _, _, edits in found], pa.int64())], [id_col, item_col, "edits"])

        return rows.mapInArrow(search, f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, edits long")

    return reduce(DataFrame.unionAll, map(leaks, range(passes)))
