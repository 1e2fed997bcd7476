"""Write and read WARC 1.1 archives, with one gzip member per record."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapetalk.llm.documents import MAX_DOC_ID, sanitized_text
from tapetalk.llm.warc_reader import GZIP_WBITS, read_records
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 4
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 2_000
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "status": pa.string(),
        "record_type": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to .warc.gz files in a new `output_dir`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest ID gets the
    response record, and the other IDs get revisit records that refer to it. A null `html` is
    written as an empty payload and a null `url` as about:blank. Spaces and control characters in
    URLs are replaced with %20. A null ID is treated as the largest and omitted from the headers.
    Duplicate rows produce duplicate records, and empty input produces an empty archive. Other
    columns are ignored.

    Files are written with Spark's commit protocol, so a lost executor leaves no partial archive.
    """
    hashed_pages = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.regexp_replace(sanitized_text("url"), r"[\x00-\x20\x7F]", "%20").alias("url"),
        sanitized_text("html").alias("html"),
    ).select("*", F.sha1("html").alias("sha1"), F.xxhash64("html").alias("tag"))
    payload_key = ["sha1", "tag"]
    large_pages = hashed_pages.where(F.octet_length("html") >= min_revisit_bytes)
    candidates = materialize(large_pages.select("id", *payload_key))
    payload_groups = candidates.groupBy(*payload_key).agg(
        F.max("id").alias("original"), F.count("*").alias("size")
    )
    revisits = materialize(
        join_skewed_groups(
            candidates,
            materialize(payload_groups.where("size > 1")),
            payload_key,
            "size",
        )
        .where("id < original")
        .select("id", *payload_key, "original")
        .distinct()
    )
    records = hashed_pages.join(revisits, ["id", *payload_key], "left")
    members = F.arrow_udf(_gzip_without_last_byte, "binary")(
        _build_record(captured_at).cast("binary")
    )
    records.select(members.cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )

    filesystem = FileSystem(pages.sparkSession, output_dir)
    for part_file in filesystem.files(f"{output_dir}/part-*.txt"):
        filesystem.publish(part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    stream_above_bytes: int = 32 << 20,
) -> DataFrame:
    """Read each record of the .warc.gz files under `path`, with its `file`, `offset` and `length`.

    Keys in `headers` and `http_headers` are lowercase. `payload` is the content block without its
    HTTP headers, and is null for revisit records. Invalid records never fail the job. They produce
    a row whose `status` is "corrupt", "truncated", "bad_framing", "bad_digest" or "too_large" (over
    `max_record_bytes` when decompressed) instead of "ok". Empty files and directories produce no
    rows.

    Files are processed in parallel, and each is read sequentially. Spark loads small files whole.
    Files over `stream_above_bytes` are streamed by Arrow from local disk, HDFS or an object store.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(path, pathGlobFilter="*.warc.gz")
    is_small = F.col("length") <= stream_above_bytes
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select("path", F.lit(None).cast("binary"))

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open(file)
                )
                with stream:
                    yield from _to_record_batches(
                        file, read_records(stream, max_record_bytes)
                    )

    return small_files.union(large_files).mapInArrow(
        parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by `write_warc`, failing on invalid records.

    `payload_bytes` and `payload_digest` always describe the full payload. For a revisit record,
    `html` is null and `refers_to` identifies the page that stores the content.
    """
    error_message = F.concat_ws(
        " ", "status", F.lit("record in"), "file", F.lit("at byte"), "offset"
    )
    validated_type = F.when(F.col("status") == "ok", F.col("record_type")).otherwise(
        F.raise_error(error_message)
    )
    headers = F.col("headers")
    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        F.coalesce(F.length("payload"), declared_bytes).alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        validated_type.alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        F.col("payload").cast("string").alias("html"),
    )


def _build_record(captured_at: datetime) -> Column:
    """Build a page's uncompressed WARC record: a revisit if `original` is set, else a response."""
    is_revisit = F.col("original").isNotNull()
    media_type = F.lit("text/html; charset=utf-8")
    payload_bytes = F.octet_length("html")
    http_headers = _format_headers(
        "HTTP/1.1 200 OK", {"Content-Type": media_type, "Content-Length": payload_bytes}
    )
    block = F.when(is_revisit, http_headers).otherwise(F.concat(http_headers, "html"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), F.sha1(block)),
        "Page-ID": F.nullif("id", F.lit(MAX_DOC_ID)),
        "Refers-To-Page-ID": F.nullif("original", F.lit(MAX_DOC_ID)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(_format_headers("WARC/1.1", fields), block, F.lit("\r\n\r\n"))


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header section with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID from the page ID and payload digest.

    The ID is deterministic, so a revisit can reference its original record without a lookup.
    """
    digest = F.md5(F.concat_ws(" ", F.col(id_column).cast("string"), "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the final zero byte, which Spark restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. Larger records get an extra empty member, which ends in zero and adds no content.
    """
    members = []
    for record in records:
        member = zlib.compress(record.as_buffer(), _COMPRESSION_LEVEL, GZIP_WBITS)
        if member[-1]:
            member += zlib.compress(b"", wbits=GZIP_WBITS)
        members.append(member[:-1])
    return pa.array(members, pa.binary())


def _open(uri: str) -> BinaryIO:
    filesystem, path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), "/:@")
    )
    return io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES)


def _to_record_batches(file: str, records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record | {"file": file})
        batch_bytes += len(record.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
