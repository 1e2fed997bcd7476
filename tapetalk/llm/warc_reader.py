"""Read a compressed WARC file sequentially, keeping one record in memory at a time."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield one record per non-empty gzip member of the seekable `stream`.

    Each record's `status` is "ok" or an error code. After a corrupt or truncated member, reading
    resumes at the next gzip header.
    """
    offset = 0
    while True:
        stream.seek(offset)
        status, length, data = _inflate_member(stream, max_record_bytes)
        if not length:
            return
        if status in ("corrupt", "truncated"):
            length = _find_next_member(stream, offset + 1) - offset
        if status != "ok":
            yield {"offset": offset, "length": length, "status": status}
        elif data:
            yield {"offset": offset, "length": length} | _parse_record(data)
        offset += length


def _inflate_member(stream: BinaryIO, max_bytes: int) -> tuple[str, int, bytes]:
    """Decompress the member at the current position into (status, compressed length, content)."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    chunks = []
    decompressed_size = 0
    bytes_read = 0
    while not decompressor.eof:
        compressed = stream.read(_READ_BYTES)
        if not compressed:
            return "truncated", bytes_read, b""
        bytes_read += len(compressed)
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            return "corrupt", bytes_read, b""
        decompressed_size += len(chunk)
        if decompressed_size <= max_bytes:
            chunks.append(chunk)
    length = bytes_read - len(decompressor.unused_data)
    return (
        ("ok", length, b"".join(chunks))
        if decompressed_size <= max_bytes
        else ("too_large", length, b"")
    )


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the position of the first gzip header at or after `offset`, or of EOF if none."""
    while True:
        stream.seek(offset)
        block = stream.read(_READ_BYTES)
        if _GZIP_MAGIC in block:
            return offset + block.index(_GZIP_MAGIC)
        if len(block) < _READ_BYTES:
            return offset + len(block)
        offset += len(block) - len(_GZIP_MAGIC) + 1


def _parse_record(data: bytes) -> dict:
    """Parse a WARC record, validating its Content-Length framing and any declared digests."""
    raw_headers, _, body = data.partition(_BLANK_LINE)
    if not raw_headers.startswith(b"WARC/"):
        return {"status": "bad_framing"}
    headers = _parse_headers(raw_headers)
    record = {"record_type": headers.get("warc-type"), "headers": headers}
    content_length = headers.get("content-length", "")
    if (
        not (content_length.isdecimal() and len(content_length) < 20)
        or body[int(content_length) :] != _BLANK_LINE
    ):
        return record | {"status": "bad_framing"}

    block = payload = body[: int(content_length)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        record["http_headers"] = _parse_headers(raw_http_headers)
    digests_match = _digest_matches(headers.get("warc-block-digest"), block)
    # Revisits and truncated captures lack the full payload, so its digest cannot be verified.
    if record["record_type"] != "revisit":
        record["payload"] = payload
        if "warc-truncated" not in headers:
            digests_match = digests_match and _digest_matches(
                headers.get("warc-payload-digest"), payload
            )
    return record | {"status": "ok" if digests_match else "bad_digest"}


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the fields after the start line, lowercasing names and comma-joining repeats."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _digest_matches(declared_digest: str | None, content: bytes) -> bool:
    """Check `content` against a hex or Base32 `algorithm:value` digest. A missing digest passes."""
    if declared_digest is None:
        return True
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
