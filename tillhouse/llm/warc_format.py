"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _GZIP_MAGIC = 31, b"\x1f\x8b\x08"
_READ_BYTES, _HEAD_BYTES = 1 << 13, 1 << 24
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when bytes violate the WARC or HTTP format. The message gives the reason."""


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, stripped of chunk sizes, chunk extensions and trailers."""
    header, separator, body = response.partition(_BLANK_LINE)
    if not separator or not header.startswith(b"HTTP/"):
        raise MalformedRecordError("no HTTP response")
    if not _fields(header).get("transfer-encoding", "").lower().endswith("chunked"):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise MalformedRecordError("broken chunks")


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a standalone gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP)


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, dict[str, str] | None]]:
    """Yield each record's offset, stored size and header fields from a file that is uncompressed or gzipped per record.

    A corrupt byte range is reported once, with ``None`` for its fields, and the scan resumes at the next record.
    """
    offset = 0
    file_size = file.seek(0, 2)
    in_corrupt_range = False
    file.seek(0)
    scan_record, magic = (
        (_scan_gzip_member, _GZIP_MAGIC)
        if file.read(3) == _GZIP_MAGIC
        else (_scan_plain_record, b"WARC/1.")
    )
    while offset < file_size:
        try:
            file.seek(offset)
            stored_size, fields = scan_record(file)
        except (MalformedRecordError, zlib.error):
            stored_size, fields = (
                _find_magic_offset(file, magic, offset + 1, file_size) - offset,
                None,
            )
        if fields or not in_corrupt_range:
            yield offset, stored_size, fields
        offset = offset + stored_size
        in_corrupt_range = not fields


def read_block(file: BinaryIO, offset: int, stored_size: int) -> bytes:
    """Read the content block of a record located by :func:`scan_records`."""
    file.seek(offset)
    record = file.read(stored_size)
    if record.startswith(_GZIP_MAGIC):
        record = zlib.decompress(record, _GZIP)
    return record[record.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]


def _scan_gzip_member(file: BinaryIO) -> tuple[int, dict[str, str]]:
    decompressor = zlib.decompressobj(_GZIP)
    header = b""
    bytes_read = 0
    decompressed_size = 0
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise MalformedRecordError("cut short")
        decompressed = decompressor.decompress(data)
        bytes_read = bytes_read + len(data)
        decompressed_size = decompressed_size + len(decompressed)
        if len(header) < _HEAD_BYTES and _BLANK_LINE not in header:
            header += decompressed
    record_length, fields = _parse_record_header(header)
    if record_length != decompressed_size:
        raise MalformedRecordError("not exactly one record")
    return bytes_read - len(decompressor.unused_data), fields


def _scan_plain_record(file: BinaryIO) -> tuple[int, dict[str, str]]:
    start, header = file.tell(), b""
    while (
        len(header) < _HEAD_BYTES
        and _BLANK_LINE not in header
        and (data := file.read(_READ_BYTES))
    ):
        header += data
    record_length, fields = _parse_record_header(header)
    file.seek(min(start + record_length - len(_BLANK_LINE), file.seek(0, 2)))
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise MalformedRecordError("cut short")
    return record_length, fields


def _parse_record_header(record_prefix: bytes) -> tuple[int, dict[str, str]]:
    """Return the total record length implied by the header, and the header fields."""
    header, separator, _ = record_prefix.partition(_BLANK_LINE)
    fields = _fields(header)
    content_length = fields.get("content-length", "")
    if not (
        separator
        and header.startswith(b"WARC/")
        and content_length.isdecimal()
        and "warc-record-id" in fields
    ):
        raise MalformedRecordError("no record header")
    return len(header) + int(content_length) + 2 * len(_BLANK_LINE), fields


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name, joining folded lines."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _find_magic_offset(file: BinaryIO, magic: bytes, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _READ_BYTES):
        file.seek(offset)
        if (match_index := file.read(_READ_BYTES + len(magic)).find(magic)) >= 0:
            return offset + match_index
    return file_size
