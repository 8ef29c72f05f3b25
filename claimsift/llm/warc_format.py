"""Serialize and parse individual WARC records (ISO 28500, WARC 1.1) and the HTTP messages they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Fields = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when archive data is malformed or fails an integrity check. The message is an error code."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length and the trailing blank lines. Fields set to None are omitted."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def parse_fields(lines: bytes) -> Fields:
    """Parse header lines into a dict keyed by lowercase field name."""
    split_lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(" ", lines.decode(errors="replace")).split(
            "\n"
        )
    )
    return {
        name.strip().lower(): value.strip()
        for name, colon, value in split_lines
        if colon
    }


def number(fields: Fields, name: str) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    value = fields.get(name, "")
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    for version_line in stream:
        if version_line.isspace():
            continue
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length = number(fields, "content-length")
        if (
            not version_line.startswith(b"WARC/")
            or length is None
            or not 0 <= length < 2**31
        ):
            raise CorruptArchiveError("bad_record_header")
        block = stream.read(length)
        if len(block) < length or stream.readline().strip():
            raise CorruptArchiveError("wrong_record_length")
        yield fields, block


def parse_records(archive: bytes) -> Iterator[tuple[Fields, bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive, decompressing one record at a time."""
    stream = io.BytesIO(archive)
    try:
        yield from _iter_records(
            gzip.GzipFile(fileobj=stream) if archive[:2] == _GZIP_MAGIC else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError("bad_compression") from error


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, discarding chunk extensions and trailers."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = header.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[header.end() : offset - 2])
    raise CorruptArchiveError("bad_chunking")


def parse_http(message: bytes) -> tuple[int | None, Fields, bytes]:
    """Parse an HTTP response into its status code, headers and raw (still transfer-encoded) body."""
    head, *body = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    status_line, _, header_lines = head.partition(b"\n")
    status_match = re.match(rb"HTTP/\S+ +([0-9]{3})", status_line)
    return (
        status_match and int(status_match[1]),
        parse_fields(header_lines),
        b"".join(body),
    )


def labeled_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest in the conventional WARC form, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def verify_digest(expected_digest: str | None, *candidates: bytes) -> None:
    """Raise unless a candidate payload matches the expected base32 or hex digest. Unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return
    digests = (hashlib.new(algorithm, candidate).digest() for candidate in candidates)
    encoded_digests = (
        text
        for digest in digests
        for text in (digest.hex(), base64.b32encode(digest).decode().lower())
    )
    if not any(text.rstrip("=") == value.rstrip("=") for text in encoded_digests):
        raise CorruptArchiveError("wrong_payload_digest")
