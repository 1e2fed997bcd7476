"""WARC files round-trip exactly, are standard gzip, and remain readable past corrupt records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from tapetalk.llm.warc import extract_page_metadata, read_warc, write_warc
from tapetalk.llm.warc_reader import read_records
from tests.llm.corpus import with_conflicting_columns
from tests.rows import at, make_dataframe, sorted_values, values

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    block: bytes, length: int | None = None, digest_of: bytes | None = None
) -> bytes:
    """Build a gzipped record with a base-32 digest and a folded header, as other crawlers do."""
    digest = base64.b32encode(hashlib.sha1(digest_of or block).digest())
    header = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha1:%b\r\n"
        % digest
    )
    header += b"Content-Length: %d\r\n" % (length or len(block))
    return gzip.compress(b"%b\r\n%b\r\n\r\n" % (header, block), mtime=0)


def test_pages_round_trip_with_whole_file_and_streaming_reads(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    shared_html = "<p>é</p>" * 200
    large_html = "0123456789abcdef" * 2**20
    rows = [
        (1, "http://a.example/", shared_html),
        (1, "http://a.example/", shared_html),
        (5, None, shared_html),
    ]
    rows += [(None, "http://b.example/a b", None), (6, "http://c.example/", large_html)]
    write_warc(
        with_conflicting_columns(make_dataframe(spark, PAGE_SCHEMA, rows)),
        str(archive_dir),
        at("2024-05-06"),
    )
    for stream_above_bytes in (0, 2**30):
        pages = extract_page_metadata(
            read_warc(spark, str(archive_dir), stream_above_bytes=stream_above_bytes)
        )
        assert sorted_values(
            pages, "page_id", "url", "payload_bytes", "refers_to", "html"
        ) == [
            (None, "http://b.example/a%20b", 0, None, ""),
            *[(1, "http://a.example/", 1800, 5, None)] * 2,
            (5, "about:blank", 1800, None, shared_html),
            (6, "http://c.example/", 2**24, None, large_html),
        ]

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    line_counts = Counter(decompressed.split(b"\r\n"))
    assert (
        line_counts[b"WARC/1.1"] == line_counts[b"WARC-Date: 2024-05-06T00:00:00Z"] == 5
    )
    (refers_to_header,) = (
        line for line in line_counts if line.startswith(b"WARC-Refers-To:")
    )
    assert line_counts[refers_to_header.replace(b"Refers-To", b"Record-ID")] == 1


def test_reader_reports_each_error_type_and_continues():
    random_bytes = random.Random(0).randbytes(100_000)
    # The invalid gzip members are corrupted intentionally.
    members = [
        ("ok", make_warc_record(b"a\r\n\r\nWARC/1.0\r\n\r\n" + random_bytes)),
        ("bad_digest", make_warc_record(b"changed", digest_of=b"original")),
        ("bad_framing", make_warc_record(b"longer than declared", length=3)),
        ("bad_framing", make_warc_record(b"short", length=99)),
        ("bad_framing", gzip.compress(b"no record")),
        ("corrupt", make_warc_record(random_bytes)[:-6] + b"\xff" * 6),
        ("too_large", make_warc_record(bytes(300_000))),
        ("ok", make_warc_record(b"")),
        ("truncated", make_warc_record(random_bytes)[:-9]),
    ]
    records = list(
        read_records(io.BytesIO(b"".join(data for _, data in members)), 200_000)
    )
    assert [(row["status"], row["length"]) for row in records] == [
        (s, len(d)) for s, d in members
    ]
    assert records[0]["record_type"] == "resource" and records[0]["payload"].endswith(
        random_bytes
    )


def test_page_extraction_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "crawl.warc.gz").write_bytes(
        make_warc_record(b"a") + make_warc_record(b"b", digest_of=b"c")
    )
    records = read_warc(spark, str(tmp_path))
    assert values(records, "status", "payload") == [("ok", b"a"), ("bad_digest", b"b")]
    with pytest.raises(Exception, match="bad_digest record in .*crawl"):
        extract_page_metadata(records).collect()
