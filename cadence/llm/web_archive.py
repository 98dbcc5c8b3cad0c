"""Stores web pages as WARC files, equal pages once, and reads such files back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import file_system
from cadence.llm.warc_records import read_records, record
from cadence.session import stable

_INDEX = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None,
                  id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page, in a gzip file per task, and list the files: (path).

    The payload is the page in UTF-8, empty for null.  Of pages with equal
    payloads of ``least_bytes`` or more, the one with the largest id is stored
    as a response and the others as revisits of it; smaller payloads are all
    stored.  Where rows repeat the largest id, each of them is a response.
    Pages without an id are revisits if an equal page has one, else responses.
    A task that runs again writes a file of its own, so a half-written one is
    never listed.
    """
    written = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((part for part in parts if part.num_rows), None)
        if first is None:
            return
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as sink:
            for part in (part for group in ([first], parts) for part in group):
                for page_id, url, html, kept in zip(*(column for column in part.columns)):
                    page, response = page_id.as_py(), kept.as_py()
                    sink.write(record(page, url.as_py(), written, (html.as_py() or "").encode(), response,
                                      response is not None and response != page))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}"}])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    large = rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
    kept = large.groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    return stable(rows.join(kept.drop("n"), "digest", "left").select("id", "url", "html", "kept").mapInArrow(write, "path string"))


def read_archive(files: DataFrame) -> DataFrame:
    """One row per record of the listed files: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are those of the page's payload, for revisits too.
    """
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">") or -1) if name else None
        for path in (path for part in parts for path in part.column(0).to_pylist()):
            system, name = file_system(path)
            with system.open_input_stream(name, compression=None) as stream:
                rows = [(None if h["warc-record-id"] == "<urn:page:>" else number(h["warc-record-id"]), int(http["content-length"]),
                         h["warc-payload-digest"].removeprefix("sha1:"), h["warc-type"], number(h.get("warc-refers-to")))
                        for h, http, _ in read_records(stream)]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             [field.split()[0] for field in _INDEX.split(", ")])

    return files.repartition(max(1, files.count())).mapInArrow(read, _INDEX)
