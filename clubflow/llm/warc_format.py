"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_HEADER_BYTES = 1024**2
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_STATUS = re.compile(rb"HTTP/[0-9.]+ ([0-9]{3})")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed. The message is a short error code."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def record_bytes(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block, holding one record in memory at a time."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError("not_a_record")
        headers, name = {}, ""
        while (
            line := stream.readline(_MAX_HEADER_BYTES).decode(errors="replace")
        ).strip():
            if line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                headers[name] = value.strip()
        length = parse_header_int(headers.get("content-length"))
        if (
            length is None
            or not line
            or len(block := _read_up_to(stream, length)) < length
        ):
            raise CorruptRecordError("cut_off")
        yield headers, block


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot allocate far more than the file holds."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 16 * 1024**2))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_header_int(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer. Return None if missing, invalid or out of range."""
    value = int(text) if re.fullmatch(r"-?[0-9]{1,19}", text or "") else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding, discarding chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        end = size_line.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        offset = end + 2
    raise CorruptRecordError("bad_chunks")


def parse_http_status(message: bytes) -> int | None:
    return int(match[1]) if (match := _STATUS.match(message)) else None


def extract_http_payload(message: bytes) -> bytes:
    """Return the body with chunked encoding removed. Content encoding is part of the payload and is preserved."""
    headers, _, body = message.partition(b"\r\n\r\n")
    return decode_chunked(body) if body and _CHUNKED.search(headers) else body
