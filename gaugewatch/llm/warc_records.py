"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

PAGE_ID_FIELD = "Page-ID"
_HEADER_TERMINATOR = b"\r\n\r\n"
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_MAX_HEADER_BYTES = 1 << 20
_READ_AHEAD_BYTES = 1 << 16
_GZIP_WBITS = 31
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, payload and next record offset."""

    fields: dict[str, str]
    payload: bytes
    successor: int


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id}').urn}>"


def serialize_page_record(
    page_id: int,
    url: str,
    payload: bytes,
    original_id: int | None,
    date: str,
    compress: bool,
) -> bytes:
    """Serialize a response record, or a revisit record without payload if given ``original_id``."""
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _HEADER_TERMINATOR
        + (payload if original_id is None else b"")
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{compute_payload_digest(payload)}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original_id, date)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


class ArchiveRangeReader:
    """Reader for the records that start in one byte range. Records may extend past its end."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, compressed: bool
    ) -> None:
        self.start, self.end = start, end
        self._file = file
        self._size = file.size()
        self._compressed = compressed
        self._held = file.read_at(
            min(end + _READ_AHEAD_BYTES, self._size) - start, start
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_pos = offset - self.start
        if size <= 0 or buffer_pos + size <= len(self._held):
            return self._held[buffer_pos : buffer_pos + max(size, 0)]
        return self._file.read_at(size, offset)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record, even inside payloads."""
        for match in (_GZIP_MAGIC if self._compressed else _PLAIN_MAGIC).finditer(
            self._held
        ):
            if (offset := self.start + match.start()) >= self.end:
                return
            if parsed := (
                self._member(offset) if self._compressed else self._frame(offset)
            ):
                yield offset, parsed[1]

    def record(self, offset: int) -> WarcRecord | None:
        """Return the record at ``offset``, or None if corrupt. Payloads exclude HTTP headers."""
        if self._compressed:
            content, next_offset = self._member(offset) or (b"", 0)
            inner_record = ArchiveRangeReader(
                pa.BufferReader(content), 0, len(content), False
            ).record(0)
            is_valid = inner_record and inner_record.successor == len(content)
            return inner_record._replace(successor=next_offset) if is_valid else None
        if not (frame := self._frame(offset)):
            return None
        header, next_offset = frame
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:-2]
        split_lines = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in split_lines}
        block = self._read(offset, next_offset - offset)[
            len(header) : -len(_HEADER_TERMINATOR)
        ]
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(_HEADER_TERMINATOR)[2]
        return WarcRecord(fields, block, next_offset)

    def _frame(self, offset: int) -> tuple[bytes, int] | None:
        """Return the header and end offset of an uncompressed record, or None if invalid."""
        header, terminator, _ = self._read(offset, 2048).partition(_HEADER_TERMINATOR)
        if not terminator:
            header, terminator, _ = self._read(offset, _MAX_HEADER_BYTES).partition(
                _HEADER_TERMINATOR
            )
        length_match = (
            terminator
            and _PLAIN_MAGIC.match(header)
            and _CONTENT_LENGTH_PATTERN.search(header + terminator)
        )
        if not length_match:
            return None
        block_end = offset + len(header + terminator) + int(length_match[1])
        is_terminated = self._read(block_end, len(terminator)) == terminator
        return (
            (header + terminator, block_end + len(terminator))
            if is_terminated
            else None
        )

    def _member(self, offset: int) -> tuple[bytes, int] | None:
        """Return the decompressed content and end offset of a gzip member, or None if invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        read_size = 4096
        while not decompressor.eof and (data := self._read(offset, read_size)):
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error:
                return None
            offset = offset + len(data)
            read_size = 2 * read_size
        return (
            (b"".join(chunks), offset - len(decompressor.unused_data))
            if decompressor.eof
            else None
        )
