"""WARC 1.1 records in gzip files, one member per record: writing, and reading in sequence."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

READ_BYTES = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    #: Header lines of the HTTP response, by lower-case name.
    http: dict[str, str]
    payload: bytes


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, date: str, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """A response with its payload, or a revisit that names the response with an equal payload; as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "urn:unknown", safe="%/:?#[]@!$&'()*+,;=~"),
        "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _PROFILE}
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _text(header: bytes) -> str:
    """Header lines are UTF-8, but some servers send Latin-1."""
    try:
        return header.decode()
    except UnicodeDecodeError:
        return header.decode("latin-1")


def _fits(name: str | None, data: bytes) -> bool:
    """Whether a digest header, if there is one and it is a SHA-1, fits the data."""
    kind, _, value = (name or "").partition(":")
    return kind.lower() != "sha1" or value.lower() in (digest(data).lower(), hashlib.sha1(data).hexdigest())


class _Member:
    """One gzip member of a stream, decompressed as it is read; ``rest`` is what follows it."""

    def __init__(self, stream: BinaryIO, rest: bytes):
        self.stream, self.unpacker, self.raw, self.data = stream, zlib.decompressobj(wbits=31), rest, bytearray()

    def _more(self) -> bool:
        if self.unpacker.eof:
            return False
        raw = self.raw or self.stream.read(READ_BYTES)
        if not raw:
            raise ValueError("the file ends within a record")
        self.data += self.unpacker.decompress(raw, READ_BYTES)
        self.raw = self.unpacker.unconsumed_tail
        return True

    def line(self) -> str:
        while (end := self.data.find(b"\r\n")) < 0:
            if not self._more():
                raise ValueError("a header line has no end")
        line = _text(self.data[:end])
        del self.data[:end + 2]
        return line

    def block(self, size: int) -> bytes:
        while len(self.data) < size:
            if not self._more():
                raise ValueError("a record is shorter than its content length")
        block = bytes(self.data[:size])
        del self.data[:size]
        return block

    def close(self) -> bytes:
        while self._more():
            pass
        if self.data != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        return self.unpacker.unused_data


def _fields(lines: Iterator[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """A file's records in order, one in memory at a time.

    Content lengths frame the blocks.  A block or payload that doesn't fit the
    SHA-1 digest given for it is an error.  Records that hold no HTTP message
    have their whole block as payload.
    """
    rest = stream.read(READ_BYTES)
    while rest:
        member = _Member(stream, rest)
        if not member.line().startswith("WARC/"):
            raise ValueError("not a WARC record")
        headers = _fields(iter(member.line, ""))
        block = member.block(int(headers["content-length"]))
        rest = member.close() or stream.read(READ_BYTES)
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        if not _fits(headers.get("warc-block-digest"), block):
            raise ValueError(f"the block of {headers['warc-record-id']} doesn't fit its digest")
        if headers["warc-type"] == "response" and not _fits(headers.get("warc-payload-digest"), payload):
            raise ValueError(f"the payload of {headers['warc-record-id']} doesn't fit its digest")
        yield Record(headers, _fields(iter(_text(head).split("\r\n")[1:])), payload)
