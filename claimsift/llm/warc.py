"""Write web pages to WARC archives and read them back, reassembling segmented records.

A long record is stored as a first segment plus ``continuation`` records, which may be spread across files. Each archive
is parsed by one task. Unsegmented records are decoded in that task, so only segments are shuffled: they are grouped by
origin id, sorted by segment number and validated against the total length declared by the last segment. Chunked
transfer encoding is decoded after reassembly because chunk boundaries are independent of segment boundaries.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimsift.llm import warc_format
from claimsift.llm.columns import to_valid_utf8
from claimsift.llm.warc_format import CorruptArchiveError, Fields, number
from claimsift.operators.lookup import Lookup
from claimsift.runtime import map_concurrently, materialize
from claimsift.sources.files import JsonFolder, resolve_committed_path, atomic_overwrite

ARCHIVE_GLOB = "*.{warc,warc.gz}"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Non-alphanumeric characters allowed in a URI, and the fallback URI for pages without a URL.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URI = "about:blank"
_MAX_SEGMENT_BYTES = 1 << 23
_BATCH_BYTES = 1 << 22

_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin_id": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "file": pa.string(),
        "fields": pa.list_(pa.list_(pa.string())),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_id": pa.string(),
        "segments": pa.int32(),
        "status": pa.int32(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for writing WARC archives.

    Payloads of at least ``revisit_bytes`` are deduplicated across pages. Each payload is encoded in HTTP chunks of
    ``chunk_bytes``, and the message is split into segments of ``segment_bytes``. ``file_records`` caps the number of
    records or segments per file, which bounds the file size. ``date`` is the capture timestamp.
    """

    revisit_bytes: int = 1000
    chunk_bytes: int = 1 << 12
    segment_bytes: int = 1 << 13
    file_records: int = 1 << 14
    date: datetime = field(default_factory=partial(datetime.now, UTC))

    def __post_init__(self) -> None:
        if (
            min(self.chunk_bytes, self.segment_bytes, self.file_records) < 1
            or self.segment_bytes > _MAX_SEGMENT_BYTES
        ):
            raise ValueError(
                f"All sizes must be positive, and a segment at most {_MAX_SEGMENT_BYTES} bytes"
            )


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, assuming the last column dominates the row size."""
    buffer = []
    buffer_bytes = 0
    payload_col = schema.names[-1]
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row.get(payload_col) or b"") + 512
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_rows(
            (
                result
                for batch in batches
                for row in batch.to_pylist()
                for result in func(row)
            ),
            schema,
        )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _make_record_id(capture: dict, content_hash: bytes) -> str:
    """Build a deterministic record id, so revisits can reference it and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((capture['page_id'], capture['url'], content_hash))).urn}>"


def _iter_page_records(
    layout: ArchiveLayout, page: dict
) -> Iterator[tuple[dict, bytes]]:
    """Yield ``(fields, block)`` for a page's revisit record, or for each segment of its response."""
    capture = page["capture"]
    payload = page["payload"]
    record_id = _make_record_id(capture, page["content"])
    common_fields = {
        "WARC-Date": f"{layout.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(
            capture["url"] or _PLACEHOLDER_URI, safe=_URI_SAFE_CHARS
        ),
    }
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": warc_format.labeled_digest(
            hashlib.sha1(payload).digest()
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] not in (None, capture):
        revisit_fields = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original"], page["content"]),
        }
        yield response_fields | {
            "WARC-Type": "revisit"
        } | revisit_fields, _HTTP_RESPONSE_HEADER
        return

    block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
        payload, layout.chunk_bytes
    )
    size = layout.segment_bytes
    yield response_fields | {
        "WARC-Segment-Number": 1 if len(block) > size else None
    }, block[:size]
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(
                capture, b"%b%d" % (page["content"], segment_number)
            ),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield continuation_fields, block[start : start + size]


def _iter_gzip_members(layout: ArchiveLayout, page: dict) -> Iterator[dict]:
    """Yield each record as a gzip member minus its last byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed length, so it is 0 for records under 16 MiB.
    """
    for fields, block in _iter_page_records(layout, page):
        member = zlib.compress(
            warc_format.format_record(fields, block), level=1, wbits=16 + zlib.MAX_WBITS
        )
        # If an oversized header pushes the record past that limit, append an empty member so the last byte is still 0.
        yield {
            "member": (
                member + zlib.compress(b"", wbits=16 + zlib.MAX_WBITS)
                if member[-1]
                else member
            )[:-1]
        }


def write_archives(
    pages_df: DataFrame, path: str, layout: ArchiveLayout | None = None
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files, compressing each record separately.

    Payloads of at least ``layout.revisit_bytes`` are deduplicated: the page with the highest id (nulls lowest, ties
    broken by URL) becomes the ``response`` and the rest become ``revisit`` records. Finding duplicates shuffles only
    digests. The pages themselves are shuffled only if the lookup table of duplicates is too large to broadcast.

    Null html becomes an empty payload, a null id is omitted, and a null or empty URL becomes ``about:blank``. Invalid
    URI characters are percent-encoded. Exact duplicate rows are all written, as identical records. Other columns are
    ignored, and empty input produces an empty archive. Existing output is replaced only once the write completes.
    """
    spark = pages_df.sparkSession
    layout = layout or ArchiveLayout()
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
    )
    payloads_df = pages_df.select(
        capture.alias("capture"), to_valid_utf8("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    by_hash = payloads_df.where(length("payload") >= layout.revisit_bytes).groupBy(
        "content"
    )
    originals_df = by_hash.agg(
        F.max("capture").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    joined_df = Lookup.of(originals_df.drop("pages"), "content").join(payloads_df)
    members_df = _flat_map(
        joined_df, partial(_iter_gzip_members, layout), _MEMBER_SCHEMA
    ).select(col("member").cast("string"))
    with atomic_overwrite(spark, path) as staging_path:
        members_df.write.option("maxRecordsPerFile", layout.file_records).text(
            staging_path, compression="none", lineSep="\0"
        )
        folder = JsonFolder(spark, staging_path)
        map_concurrently(
            spark,
            lambda name: folder.rename(name, name.replace(".txt", ".warc.gz")),
            folder.names("*.txt"),
        )


def _extract_record_metadata(
    file_path: str, fields: Fields, num_segments: int = 1
) -> dict:
    return {
        "file": file_path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": number(fields, "warc-page-id"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": fields.get("warc-date"),
        "refers_to_id": fields.get("warc-refers-to"),
        "segments": num_segments,
    }


def _extract_payload(fields: Fields, block: bytes) -> dict:
    """Extract the payload from a complete block and verify it against the record's declared digest."""
    status, headers, body = None, {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        status, headers, body = warc_format.parse_http(block)
    if fields.get("warc-type") == "revisit":
        return {"status": status}
    try:
        is_chunked = headers.get("transfer-encoding", "").lower().endswith("chunked")
        payload = warc_format.decode_chunked(body) if is_chunked else body
        # Many crawlers compute the digest before dechunking, so also accept a match on the raw body.
        warc_format.verify_digest(fields.get("warc-payload-digest"), payload, body)
    except CorruptArchiveError as error:
        return {"status": status, "problem": str(error)}
    digest = hashlib.sha1(payload).hexdigest()
    return {
        "status": status,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _get_origin_id(fields: Fields) -> str | None:
    """Return the id shared by a record's segments, or None if the record is unsegmented or the id is missing."""
    if fields.get("warc-type") == "continuation":
        return fields.get("warc-segment-origin-id")
    return fields.get("warc-record-id") if "warc-segment-number" in fields else None


def _read_unsegmented_records(archive: dict) -> Iterator[dict]:
    try:
        for fields, block in warc_format.parse_records(archive["content"]):
            if _get_origin_id(fields) is None:
                is_segment = (
                    "warc-segment-number" in fields
                    or fields.get("warc-type") == "continuation"
                )
                content = (
                    {"problem": "missing_origin"}
                    if is_segment
                    else _extract_payload(fields, block)
                )
                yield _extract_record_metadata(archive["path"], fields) | content
    except CorruptArchiveError as error:
        yield {"file": archive["path"], "problem": str(error)}


def _read_segments(archive: dict) -> Iterator[dict]:
    try:
        for fields, block in warc_format.parse_records(archive["content"]):
            if (origin_id := _get_origin_id(fields)) is not None:
                yield {
                    "origin_id": origin_id,
                    "number": number(fields, "warc-segment-number"),
                    "total_length": number(fields, "warc-segment-total-length"),
                    "file": archive["path"],
                    "fields": (
                        None
                        if fields.get("warc-type") == "continuation"
                        else list(fields.items())
                    ),
                    "block": block,
                }
    except CorruptArchiveError:
        return  # _read_unsegmented_records already reports the corrupt file.


def _reassemble_segments(origin: dict) -> Iterator[dict]:
    segments = origin["segments"]
    fields = next(
        (dict(segment["fields"]) for segment in segments if segment["fields"]), None
    )
    numbers = [segment["number"] for segment in segments]
    block = b"".join(segment["block"] for segment in segments)
    if len(set(numbers)) < len(numbers):
        content = {"problem": "conflicting_segments"}
    elif (
        not fields
        or numbers != list(range(1, len(numbers) + 1))
        or segments[-1]["total_length"] is None
    ):
        content = {"problem": "missing_segment"}
    elif segments[-1]["total_length"] != len(block):
        content = {"problem": "wrong_total_length"}
    else:
        content = _extract_payload(fields, block)
    record = (
        _extract_record_metadata(
            origin["file"],
            fields or {"warc-record-id": origin["origin_id"]},
            len(segments),
        )
        | content
    )
    return (record for _ in range(max(origin["copies"], 1)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files under ``path``, returning one row per reassembled record.

    Columns are ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, the ``segments`` count, the
    HTTP ``status``, ``payload``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1). A revisit has no payload and
    references its original through ``refers_to_id``. Duplicate records are preserved, one row per copy.

    Corrupt data is never silently dropped. A record that fails validation has a null payload and an error code in
    ``problem``. A truncated file yields the records read so far plus one error row. A directory without archives yields
    no rows. Each task holds one compressed file and one record in memory at a time, so each must be under 2 GB.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=ARCHIVE_GLOB)
    archives_df = reader.load(resolve_committed_path(spark, path), "binaryFile").select(
        "path", "content"
    )
    # Segments are deduplicated map-side before the shuffle, so a group is never larger than its record.
    by_origin = _flat_map(archives_df, _read_segments, _SEGMENT_SCHEMA).groupBy(
        "origin_id"
    )
    segment_groups_df = by_origin.agg(
        sort_array(
            collect_set(struct("number", "total_length", "fields", "block"))
        ).alias("segments"),
        F.min(struct("number", "file"))["file"].alias("file"),
        count("fields").alias("copies"),
    )
    return _flat_map(archives_df, _read_unsegmented_records, _RECORD_SCHEMA).union(
        _flat_map(segment_groups_df, _reassemble_segments, _RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns from its original, and add the original's page id as ``refers_to``.

    Drop ``payload`` first if only its length and digest are needed. If the original is missing or corrupt, the
    revisit's ``problem`` is set to ``missing_original``.
    """
    records_df, is_revisit = materialize(records_df), col("record_type").eqNullSafe(
        "revisit"
    )
    payload_cols = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records_df.columns
    ]
    revisits_df = records_df.where(is_revisit)
    non_revisits_df = records_df.where(~is_revisit)
    referenced_ids_df = revisits_df.select(
        col("refers_to_id").alias("record_id")
    ).distinct()
    valid_by_id = (
        non_revisits_df.where("problem IS NULL")
        .join(referenced_ids_df, "record_id")
        .groupBy(col("record_id").alias("refers_to_id"))
    )
    originals_lookup = Lookup.of(
        valid_by_id.agg(F.max(struct("page_id", *payload_cols)).alias("original")),
        "refers_to_id",
    )
    resolved_cols = {
        **{name: col("original")[name] for name in payload_cols},
        "refers_to": col("original.page_id"),
        "problem": when(col("original").isNull(), "missing_original"),
    }
    resolved_df = (
        originals_lookup.join(revisits_df).withColumns(resolved_cols).drop("original")
    )
    return non_revisits_df.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved_df
    )
