"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents follow each other in id order, each closed by an end id, and the
stream of ids is cut into sequences of one length.  A file is an Arrow IPC
file whose batches hold

* ``ids``: the sequence, a fixed-size list of unsigned ids, of 16 bits if the
  tokenizer's ids fit and else of 32,
* ``mask``: a fixed-size list of bytes with a bit for each id, lowest first,
  unset for the padding after the file's last document,
* ``ended`` and ``ends``: the documents that end in the sequence, and the places
  after their end ids.

A memory-mapped file gives any sequence as a numpy view, without a copy.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.storage import file_system
from cadence.session import stable

#: Texts encoded in one call.
TEXTS = 500
#: Sequences in a record batch, and pieces of text whose ids a worker remembers.
BATCH, REMEMBERED = 256, 1_000_000
_SPACE = "\t-\r \x85\xa0  -     　"
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PIECES = re.compile(f" ?[{_LATIN}]+(?![^{_SPACE},.;:!?])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class PieceEncoder:
    """Encodes whole texts, remembering the ids of pieces between spaces.

    Made for byte-level tokenizers that split texts where a space follows a
    word and where a word ends, as their files state; the ids of a text are then those of its pieces
    in turn.  Other tokenizers, and texts that spell one of the tokenizer's
    added tokens, are encoded whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        splitter = self.tokenizer.pre_tokenizer
        self.by_piece = self.tokenizer.normalizer is None and "ByteLevel" in repr(splitter) and (
            "use_regex=True" in repr(splitter) and "add_prefix_space=False" in repr(splitter))
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.largest = max(self.tokenizer.get_vocab().values(), default=0)
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [None if not self.by_piece or any(token in text for token in self.added) else _PIECES.findall(text)
                  for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*filter(None, pieces)).difference(self.known))
        self.known.update(zip(new, self._whole(new)))
        known = self.known.__getitem__
        return [np.frombuffer(self._whole([text])[0] if own is None else b"".join(map(known, own)), np.uint32)
                for text, own in zip(texts, pieces)]


@cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


class _SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, sink, length: int, kind: type):
        self.length, self.kind = length, kind
        self.writer = pa.ipc.new_file(sink, pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.uint8(), length // 8),
            "ended": pa.list_(pa.int64()), "ends": pa.list_(pa.int32())}))
        self.ids, self.ended, self.held, self.n_tokens = [], [], 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids.astype(self.kind))
        self.held += len(ids)
        self.n_tokens += len(ids)
        self.ended.append((self.held, doc_id))
        if self.held >= BATCH * self.length:
            self._write(self.held // self.length, 0)

    def _write(self, rows: int, padding: int) -> None:
        ids, size = np.concatenate(self.ids), rows * self.length
        mask = np.packbits(np.arange(size) < size - padding, bitorder="little")
        done = [((end - 1) // self.length, (end - 1) % self.length + 1, doc_id) for end, doc_id in self.ended if end <= size]
        bounds = pa.array(np.searchsorted([row for row, _, _ in done], np.arange(rows + 1)).astype(np.int32))
        self.writer.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids[:size]), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length // 8),
            pa.ListArray.from_arrays(bounds, pa.array([doc_id for _, _, doc_id in done], pa.int64())),
            pa.ListArray.from_arrays(bounds, pa.array([end for _, end, _ in done], pa.int32()))], ["ids", "mask", "ended", "ends"]))
        self.ids, self.held = [ids[size:]], len(ids) - size
        self.ended = [(end - size, doc_id) for end, doc_id in self.ended if end > size]

    def close(self) -> None:
        if self.held:
            padding = -self.held % self.length
            self.ids.append(np.zeros(padding, self.kind))
            self._write((self.held + padding) // self.length, padding)
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = 2048,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the texts' ids and list the files: (place, path, n_tokens), in the order of their documents.

    Every text is encoded whole, without special tokens, and followed by
    ``end_id``; null texts count as empty.  Documents without an id come
    first.  ``tokenizer`` is a tokenizers JSON file that every executor can
    open.  A task that runs again writes a file of its own, so a half-written
    one is never listed.  ``length`` is a multiple of 8.
    """
    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((part for part in parts if part.num_rows), None)
        if first is None:
            return
        files, root = file_system(folder)
        place = TaskContext.get().partitionId()
        name = f"tokens-{place:06d}-{uuid.uuid4().hex[:8]}.arrow"
        files.create_dir(root, recursive=True)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(tokenizer)
        with files.open_output_stream(f"{root}/{name}") as sink:
            out = _SequenceWriter(sink, length, np.uint16 if max(end_id, encoder.largest) < 1 << 16 else np.uint32)
            for part in (part for group in ([first], parts) for part in group):
                for at in range(0, part.num_rows, TEXTS):
                    doc_ids, texts = (column.to_pylist() for column in part.slice(at, TEXTS).columns)
                    for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                        out.add(doc_id, np.append(ids, np.uint32(end_id)))
            out.close()
        yield pa.RecordBatch.from_pylist([{"place": place, "path": f"{folder}/{name}", "n_tokens": out.n_tokens}])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return stable(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        write, "place long, path string, n_tokens long"))


def read_documents(path: str) -> Iterator[tuple[int | None, int, int, int]]:
    """(id, start, n_tokens, crc32 of the ids as little-endian bytes) of a file's documents, one batch in memory at a time."""
    files, name = file_system(path)
    start = held = crc = 0
    with files.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            ids, at = batch.column("ids").flatten().to_numpy().astype("<u4"), 0
            length, used = len(ids) // batch.num_rows, int(np.unpackbits(batch.column("mask").flatten().to_numpy()).sum())
            rows = np.repeat(np.arange(batch.num_rows), batch.column("ends").value_lengths().to_numpy())
            stops = rows * length + batch.column("ends").flatten().to_numpy()
            for stop, doc_id in zip(stops.tolist(), batch.column("ended").flatten().to_pylist()):
                held += stop - at
                yield doc_id, start, held, zlib.crc32(ids[at:stop], crc)
                start, held, crc, at = start + held, 0, 0, stop
            held, crc = held + used - at, zlib.crc32(ids[at:used], crc)


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and mask of one sequence of a local file, as views of the mapped file."""
    reader = pa.ipc.open_file(pa.memory_map(path.removeprefix("file:")))
    batch = reader.get_batch(number // BATCH)
    return tuple(batch.column(c)[number % BATCH].values.to_numpy(zero_copy_only=True) for c in ("ids", "mask"))


def token_index(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per document, read from the files: doc_id, start (ids in all documents before it), n_tokens, ids_crc32."""
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for path, before in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                rows = [(doc_id, before + start, n, crc) for doc_id, start, n, crc in read_documents(path)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    tasks = max(1, files.count())
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
