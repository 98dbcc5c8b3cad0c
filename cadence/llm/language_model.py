"""Scores texts with an n-gram model of the corpus that no single machine has to hold.

Texts are dealt into blocks of bounded size.  Every block sends the n-grams it
holds, each once, with how often its training texts have them, to the tasks
that add these counts up over the corpus.  Each block gets back what the other
blocks add to its own counts: the slice of the model that its texts can touch.
From it the block builds a :class:`~cadence.llm.backoff_automaton.BackoffAutomaton`
and reads every text once.

Probabilities are interpolated.  After the words h, a word w seen c(hw) times
has probability (c(hw) + k p) / (c(h) + k), where p is its probability after h
without the oldest word.  Without context, known words have a share by count,
and the words of the texts that training lacks share what is left, which is the
part of words seen once, evenly.  So the chances of all words of the texts add
up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.backoff_automaton import BackoffAutomaton, log10
from cadence.llm.storage import stored
from cadence.llm.words import batches, grams

BLOCK_BYTES = 6 << 20
_START, _END = np.uint64(1), np.uint64(2)


class _Tokens:
    """A block's texts as one sequence: a start, the words and an end for each text."""

    def __init__(self, texts: pa.ChunkedArray, trained: np.ndarray, order: int):
        words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, batch in batches(texts):
            words.append(batch.words())
            sizes.append(batch.n_words)
        sizes = np.concatenate(sizes)
        self.n_tokens = sizes + 1
        self.bounds = np.concatenate([[0], np.cumsum(sizes + 2)])
        hashes = np.zeros(self.bounds[-1], np.uint64)
        inner = np.ones(len(hashes), bool)
        hashes[self.bounds[:-1]], hashes[self.bounds[1:] - 1] = _START, _END
        inner[self.bounds[:-1]] = inner[self.bounds[1:] - 1] = False
        hashes[inner] = np.concatenate(words)
        self.text = np.repeat(np.arange(len(sizes)), sizes + 2)
        self.place = np.arange(len(hashes)) - self.bounds[self.text]
        #: Per n-gram length: distinct n-grams, the number of each position's, and their training counts here.
        self.keys, self.numbers, self.counts = [], [], []
        for size in range(1, order + 1):
            at = np.flatnonzero(self.place >= size - 1)
            keys, inverse = np.unique(grams(hashes, size)[at - size + 1], return_inverse=True)
            number = np.full(len(hashes), -1)
            number[at] = inverse
            self.keys.append(keys)
            self.numbers.append(number)
            self.counts.append(np.bincount(inverse[trained[self.text[at]]], minlength=len(keys)))


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The indexes of the keys that each bucket adds up, for buckets with any."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return ((int(b), order[cuts[b]:cuts[b + 1]]) for b in np.flatnonzero(np.diff(cuts)))


def _packed(counts: np.ndarray) -> dict:
    """Counts in as few bytes as the largest needs."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return {"counts": counts.astype(kind).tobytes(), "kind": kind.str}


def _unpacked(row: dict) -> np.ndarray:
    return np.frombuffer(row["counts"], row["kind"]).astype(np.int64)


_REQUEST = pa.schema({"bucket": pa.int64(), "size": pa.int32(), "block": pa.int64(), "keys": pa.binary(),
                      "counts": pa.binary(), "kind": pa.string()})
_REQUEST_SQL = "bucket long, size int, block long, keys binary, counts binary, kind string"
#: ``more`` has a bit for each key sent, set where other blocks add to its count.  The last four are set in one row
#: per task that adds up single words, and sum to those of the corpus.
_ANSWER = pa.schema({"bucket": pa.int64(), "size": pa.int32(), "block": pa.int64(), "more": pa.binary(), "counts": pa.binary(),
                     "kind": pa.string(), "n_train": pa.int64(), "n_words": pa.int64(), "n_once": pa.int64(), "n_new": pa.int64()})
_ANSWER_SQL = ("bucket long, size int, block long, more binary, counts binary, kind string, "
               "n_train long, n_words long, n_once long, n_new long")
_SUMS = ["n_train", "n_words", "n_once", "n_new"]


def _count(order: int, buckets: int):
    def counted(key: tuple, block: pa.Table) -> pa.Table:
        tokens = _Tokens(block.column("text"), block.column("trained").to_numpy(), order)
        return pa.Table.from_pylist([
            {"bucket": bucket, "size": size, "block": key[0].as_py(), "keys": keys[own].tobytes()} | _packed(counts[own])
            for size, (keys, counts) in enumerate(zip(tokens.keys, tokens.counts), 1) for bucket, own in _dealt(keys, buckets)], _REQUEST)
    return counted


def _add_up(requests: pa.Table) -> pa.Table:
    """What other blocks add to each block's counts, and for single words the sums over them."""
    requests = requests.to_pylist()
    where = {"bucket": requests[0]["bucket"], "size": requests[0]["size"]}
    own = np.concatenate([_unpacked(row) for row in requests])
    distinct, inverse = np.unique(np.concatenate([np.frombuffer(row["keys"], np.uint64) for row in requests]), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, inverse, own)
    more, at, rows = totals[inverse] - own, 0, []
    for row in requests:
        added = more[at:at + len(row["keys"]) // 8]
        at += len(added)
        if added.any():
            rows.append(where | {"block": row["block"], "more": np.packbits(added > 0).tobytes()} | _packed(added[added > 0]))
    if where["size"] == 1:
        totals = totals[distinct != grams(np.array([_START]), 1)[0]]
        rows.append({"n_train": int(totals.sum()), "n_words": int(np.count_nonzero(totals)),
                     "n_once": int(np.count_nonzero(totals == 1)), "n_new": int(np.count_nonzero(totals == 0))})
    return pa.Table.from_pylist(rows, _ANSWER)


def word_chances(counts: np.ndarray, n_train: int, n_once: int, n_new: int) -> np.ndarray:
    """Chances of words without context, from their training counts."""
    left = (n_once + 1) / (n_train + 2) if n_new and n_train else float(n_new > 0)
    return np.where(counts > 0, (1 - left) * counts / max(1, n_train), left / max(1, n_new))


def _automaton(tokens: _Tokens, counts: list[np.ndarray], chance: np.ndarray, weight: float) -> tuple[BackoffAutomaton, np.ndarray]:
    """The model over a block's words, of which ``chance`` holds the chances without context, and the state after each."""
    model = BackoffAutomaton()
    order, word = len(counts), tokens.numbers[0]
    # States are numbered by n-gram length; an n-gram that training lacks has none.
    first, states = 1, []
    for size in range(order - 1):
        seen = counts[size] > 0
        states.append(np.where(seen, first - 1 + np.cumsum(seen), 0))
        first += int(seen.sum())
    ends = [np.zeros(len(keys), np.int64) for keys in tokens.keys]
    for size in range(order):
        at = np.flatnonzero(tokens.numbers[size] >= 0)
        ends[size][tokens.numbers[size][at]] = at
    for size in range(order):
        last = ends[size]
        if size:
            before = tokens.numbers[size - 1][last - 1]
            shorter = chance[tokens.numbers[size - 1][last]]
            chance = (counts[size] + weight * shorter) / (counts[size - 1][before] + weight)
            kept = np.flatnonzero(counts[size] > 0)
            # In the order of the texts, arcs that are read one after the other lie side by side in memory.
            kept = kept[np.argsort(last[kept])]
            sources = states[size - 1][before[kept]]
        else:
            kept, sources = np.arange(len(last)), np.zeros(len(last), np.int64)
        reached = min(size, order - 2)
        targets = states[reached][tokens.numbers[reached][last[kept]]] if order > 1 else np.zeros(len(kept), np.int64)
        model.add_arcs(sources, word[last[kept]], log10(chance[kept]), targets)
        if size < order - 1:
            seen = np.flatnonzero(counts[size] > 0)
            failures = states[size - 1][tokens.numbers[size - 1][last[seen]]] if size else np.zeros(len(seen), np.int64)
            model.add_states(failures, log10(weight / (counts[size][seen] + weight)))
    return model, states[0] if order > 1 else np.zeros(len(tokens.keys[0]), np.int64)


def score_texts(docs: DataFrame, trained: Column, order: int = 2, weight: float = 20.0, smoothing: float = 0.1,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every row's text: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from rows where ``trained`` holds.  A-Z is lower-cased;
    the tokens are the words and one end.  ``base_score`` is that of single
    words with ``smoothing`` added to every count, ``score`` that of the model
    with n-grams up to ``order``, where ``weight`` is k of the module's
    formula.  A null or empty text is an end alone.  A null condition counts
    as not trained.  Rows may repeat; without rows to train on, every token
    is unseen.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(trained, F.lit(False)).alias("trained"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES) + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    requests = dealt.groupBy("block").applyInArrow(_count(order, blocks), _REQUEST_SQL)
    slices = requests.groupBy("bucket", "size").applyInArrow(_add_up, _ANSWER_SQL)
    slices = stored(slices, "model")
    n_train, n_words, n_once, n_new = (n or 0 for n in slices.agg(*map(F.sum, _SUMS)).first())

    def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
        held_out = ~block.column("trained").to_numpy()
        tokens = _Tokens(block.column("text"), ~held_out, order)
        counts = [count.copy() for count in tokens.counts]
        sent = [dict(_dealt(keys, blocks)) for keys in tokens.keys]
        for answer in answers.to_pylist():
            own = sent[answer["size"] - 1][answer["bucket"]]
            more = np.unpackbits(np.frombuffer(answer["more"], np.uint8), count=len(own)).astype(bool)
            counts[answer["size"] - 1][own[more]] += _unpacked(answer)
        read = tokens.place > 0
        seen = counts[0][tokens.numbers[0][read]]
        base = log10((seen + smoothing) / (n_train + smoothing * (n_words + 1)))
        text, texts = tokens.text[read], len(held_out)
        model, states = _automaton(tokens, counts, word_chances(counts[0], n_train, n_once, n_new), weight)
        words, scores = tokens.numbers[0], []
        for a, b in zip(tokens.bounds[:-1].tolist(), tokens.bounds[1:].tolist()):
            scores.append(model.score(words[a + 1:b].tolist(), int(states[words[a]])))
        return pa.table({
            id_col: block.column("id"), "held_out": pa.array(held_out), "n_tokens": pa.array(tokens.n_tokens),
            "n_known": pa.array(np.bincount(text, seen > 0, texts).astype(np.int64)),
            "train_tokens": pa.array(np.full(texts, n_train)), "base_score": pa.array(np.bincount(text, base, texts)),
            "score": pa.array(scores, pa.float64())})

    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    return dealt.groupBy("block").cogroup(slices.where("block is not null").drop(*_SUMS).groupBy("block")).applyInArrow(
        scored, f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

