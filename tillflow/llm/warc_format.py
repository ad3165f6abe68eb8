"""Low-level WARC (ISO 28500) support: record parsing and per-record gzip compression."""

import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - 1


class Record(NamedTuple):
    """A parsed WARC record. `http_head` is the HTTP start line and headers; `payload` is the rest of the block."""

    record_type: str | None
    record_id: str | None = None
    concurrent_to: list[str] | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    http_head: str | None = None
    payload: bytes = b""


def parse_records(content: memoryview) -> Iterator[Record]:
    """Parse a plain or gzipped WARC file. On corrupt input, yield a `damaged` record with the error and stop."""
    stream = (
        io.BufferedReader(_GzipMemberReader(content), 1 << 16)
        if content[:2] == _GZIP_MAGIC
        else io.BytesIO(content)
    )
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("A record does not start with its version.")
    except (ValueError, zlib.error) as error:
        yield Record("damaged", payload=str(error).encode())


def compress_as_line(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record as a separate gzip member and strip the output's trailing zero byte.

    The text writer restores that byte as its line separator. A gzip member ends with the most significant
    byte of its uncompressed size, which is nonzero at 16 MB or more. If the last record is that large,
    an empty member is appended to supply the zero byte.
    """
    members = b"".join(zlib.compress(record, level, _GZIP_FORMAT) for record in records)
    return (
        members + zlib.compress(b"", level, _GZIP_FORMAT) if members[-1] else members
    )[:-1]


def _read_record(stream: BinaryIO) -> Record:
    fields: list[tuple[str, str]] = []
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        else:
            name, _, value = line.partition(":")
            fields.append((name.lower(), value.strip(" \t")))
    header = dict(fields)
    length = int(header.get("content-length", -1))
    if (
        not 0 <= length <= _MAX_BLOCK_BYTES
        or len(block := stream.read(length)) < length
    ):
        raise ValueError("A record does not have the length that it declares.")

    http_head = None
    if header.get("content-type", "").startswith("application/http"):
        line_end = (
            b"\r\n" if block[: block.find(b"\n") + 1].endswith(b"\r\n") else b"\n"
        )
        head, _, block = block.partition(2 * line_end)
        http_head = head.decode(errors="replace")
    return Record(
        header.get("warc-type"),
        header.get("warc-record-id"),
        [value for name, value in fields if name == "warc-concurrent-to"],
        header.get("warc-refers-to"),
        header.get("warc-target-uri"),
        header.get("warc-date"),
        http_head,
        block,
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompress many small concatenated gzip members without the stdlib reader's 128 KB input copy per member."""

    def __init__(self, content: memoryview):
        self._rest = content
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self._rest or self._member:
            decompressor = self._member or zlib.decompressobj(_GZIP_FORMAT)
            chunk = self._rest[:4096]
            decompressed = decompressor.decompress(chunk, len(buffer))
            self._rest = self._rest[
                len(chunk)
                - len(
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                ) :
            ]
            self._member = None if decompressor.eof else decompressor
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if self._member and not chunk:
                raise ValueError("The file ends inside a gzip member.")
        return 0
