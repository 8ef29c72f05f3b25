"""WARC tests using round trips and hand-built archives. All pages and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from claimsift.llm import jobs
from claimsift.llm.jobs_sql import ARCHIVED_PAGES
from claimsift.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from claimsift.llm.warc_format import (
    CorruptArchiveError,
    decode_chunked,
    encode_chunked,
)
from tests.llm.corpus import random_sentence
from tests.support import assert_same_rows, random_texts, run_sql

MESSAGE = (
    b"HTTP/1.1 404 Not Found\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"
    b"5;note=x\r\nHello\r\nA\r\n, archive!\r\n0\r\nT: 1\r\n\r\n"
)


def pages(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)


def record(block: bytes, **fields) -> bytes:
    headers = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(record_id: str, block: bytes = MESSAGE, **fields) -> bytes:
    return record(
        block,
        WARC_Type="response",
        WARC_Record_ID=record_id,
        Content_Type="application/http",
        **fields,
    )


def make_segmented_records(
    record_id: str, total: int = len(MESSAGE), message: bytes = MESSAGE
) -> list[bytes]:
    """Split a message into 12 segment records, enough for numeric and lexicographic order to differ."""
    blocks = [
        message[len(message) * i // 12 : len(message) * (i + 1) // 12]
        for i in range(12)
    ]
    continuation_fields = {
        "WARC_Type": "continuation",
        "WARC_Segment_Origin_ID": record_id,
    }
    middle = [
        record(block, **continuation_fields, WARC_Segment_Number=number)
        for number, block in enumerate(blocks[1:-1], 2)
    ]
    last = record(
        blocks[-1],
        **continuation_fields,
        WARC_Segment_Number=12,
        WARC_Segment_Total_Length=total,
    )
    return [
        make_response_record(record_id, blocks[0], WARC_Segment_Number=1),
        *middle,
        last,
    ]


def read_gzip_members(path: Path) -> list[bytes]:
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


def test_chunked_encoding_round_trips_and_rejects_malformed_input():
    for text in random_texts(["0", "\r\n", "a", "5\r\n"], 300, 30):
        assert all(
            decode_chunked(encode_chunked(text.encode(), size)) == text.encode()
            for size in (1, 3, 17, 999)
        )
    for body in (
        b"",
        b"5\r\nabc",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"3\r\nabc\r\n",
        b"x\r\n",
        b"ffffffffffffffff\r\na",
    ):
        with pytest.raises(CorruptArchiveError):
            decode_chunked(body)


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_pages_segmented_across_files_round_trip(
    spark, tmp_path, set_broadcast_budget, budget
):
    set_broadcast_budget(budget)
    rng = random.Random(0)
    texts = random_texts(
        ["\r\n\r\n", "WARC/1.1\r\n", "Content-Length: 3", "0\r\n", "\0", "é", "😀"],
        60,
        60,
    )
    duplicate_text = random_sentence(rng, 40)
    boundary_text = "é" * 50
    texts += [duplicate_text] * 40 + [
        boundary_text,
        boundary_text,
        boundary_text[1:] + "e",
        boundary_text[1:] + "e",
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(rng.sample(texts, len(texts)))
    ]
    path = str(tmp_path / "archives")
    write_archives(
        pages(spark, rows),
        path,
        ArchiveLayout(100, chunk_bytes=7, segment_bytes=50, file_records=29),
    )

    latest_id_by_html = {
        html: page_id for page_id, _, html in rows if len(html.encode()) >= 100
    }
    actual = resolve_revisits(read_archives(spark, path)).orderBy("page_id").collect()
    for (page_id, url, html), row in zip(rows, actual, strict=True):
        expected = (
            ("response", None)
            if latest_id_by_html.get(html, page_id) == page_id
            else ("revisit", latest_id_by_html[html])
        )
        assert (row.page_id, row.url, row.payload, row.problem, row.status) == (
            page_id,
            url,
            html.encode(),
            None,
            200,
        )
        assert (row.record_type, row.refers_to) == expected
        assert (row.payload_bytes, row.payload_digest) == (
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
        )
    assert (
        max(row.segments for row in actual) > 10
        and sum(row.record_type == "revisit" for row in actual) == 40
    )


def test_writes_one_well_formed_record_per_gzip_member(spark, tmp_path):
    rows = [
        (page_id, "https://example.org/a b\r\nWARC-Type: forged", "x" * 3000)
        for page_id in range(2)
    ]
    write_archives(
        pages(spark, rows), str(tmp_path / "out"), ArchiveLayout(segment_bytes=1024)
    )
    members = [
        member
        for file in tmp_path.glob("out/*.warc.gz")
        for member in read_gzip_members(file)
    ]
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Target-URI"]
            == "https://example.org/a%20b%0D%0AWARC-Type:%20forged"
        )
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
    assert Counter(member.split()[2] for member in members) == {
        b"response": 1,
        b"continuation": 3,
        b"revisit": 1,
    }
    assert (
        len(
            {
                re.search(rb"WARC-Record-ID: <urn:uuid:.{36}>", member)[0]
                for member in members
            }
        )
        == 5
    )


def test_reassembles_segments_and_reports_each_corruption_type(spark, tmp_path):
    gap_segments = make_segmented_records("gap")
    conflicting_segment = make_segmented_records("rivals", message=MESSAGE.upper())[1]
    records = [
        *make_segmented_records("sound"),
        *make_segmented_records("twice") * 2,
        *gap_segments[:5],
        *gap_segments[6:],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("endless")[:-1],
        *make_segmented_records("short", total=len(MESSAGE) + 1),
        *make_segmented_records("rivals"),
        conflicting_segment,
        make_response_record(
            "hex",
            WARC_Payload_Digest=f"sha256:{hashlib.sha256(b'Hello, archive!').hexdigest()}",
        ),
        make_response_record("forged", WARC_Payload_Digest="sha1:" + "A" * 32),
        make_response_record("cut", MESSAGE[:-20]),
        record(b"x", WARC_Type="continuation", WARC_Record_ID="orphan"),
        record(
            b"", WARC_Type="revisit", WARC_Record_ID="again", WARC_Refers_To="sound"
        ),
        record(
            b"", WARC_Type="revisit", WARC_Record_ID="in vain", WARC_Refers_To="gap"
        ),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[0::3]))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[1::3])))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2::3]))
    )
    actual = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert Counter(
        (row.record_id, row.problem or row.payload.decode()) for row in actual
    ) == Counter(
        [
            *(
                (record_id, "Hello, archive!")
                for record_id in ("sound", "twice", "twice", "hex", "again")
            ),
            *(
                (record_id, "missing_segment")
                for record_id in ("gap", "headless", "endless")
            ),
            ("short", "wrong_total_length"),
            ("rivals", "conflicting_segments"),
            ("forged", "wrong_payload_digest"),
            ("cut", "bad_chunking"),
            ("orphan", "missing_origin"),
            ("in vain", "missing_original"),
        ]
    )


def test_recovers_records_before_truncation_or_corruption(spark, tmp_path):
    files = {
        "a.warc": make_response_record("a") + make_response_record("lost")[:-30],
        "b.warc": make_response_record("b") + b"no record\r\n",
        "c.warc.gz": gzip.compress(make_response_record("c"))
        + gzip.compress(make_response_record("lost"))[:40],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_archives(spark, str(tmp_path)).collect()
    actual = [(Path(row.file).name[0], row.record_id or row.problem) for row in rows]
    expected_errors = zip(
        "abc",
        ["wrong_record_length", "bad_record_header", "bad_compression"],
        strict=True,
    )
    assert sorted(actual) == sorted([*zip("abc", "abc", strict=True), *expected_errors])


def test_edge_case_rows_round_trip(spark, tmp_path):
    long_text = random_sentence(random.Random(2), 200_000)
    duplicate_text = random_sentence(random.Random(3), 3000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, None, duplicate_text),
        (3, "u", duplicate_text),
        (3, "u", duplicate_text),
        (3, "t", duplicate_text),
    ]
    rows += [
        (-(2**63), "u", long_text),
        (2**63 - 1, "u", long_text),
        (None, None, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["payload", "content", "capture", "original", "member"], lit("mine")
    )
    write_archives(
        pages(spark, rows).withColumns(conflicting_columns), str(tmp_path / "out")
    )
    actual = resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect()
    original_ids = [None, None, 3, None, None, 3, 2**63 - 1, None, None]
    expected = [
        (page_id, (html or "").encode(), original_id)
        for (page_id, _, html), original_id in zip(rows, original_ids, strict=True)
    ]
    assert Counter(
        (row.page_id, bytes(row.payload), row.refers_to) for row in actual
    ) == Counter(expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []


def test_archive_job_matches_reference_sql_and_overwrites_existing_archives(
    spark, small_dir, medium_dir, tmp_path
):
    source_pages = spark.read.parquet(f"{medium_dir}/pages.parquet")
    copy_id = expr("if(page_id % 2 = 0, -1, 1) * (page_id + 1000000)")
    copies = source_pages.where("page_id % 3 = 0").withColumn("page_id", copy_id)
    source_pages.union(copies).write.parquet(f"{tmp_path}/pages.parquet")
    jobs.archive_pages(spark, small_dir, str(tmp_path / "out"))
    result = jobs.archive_pages(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        result.drop("segments", "problem"), run_sql(str(tmp_path), ARCHIVED_PAGES)
    )
    assert tuple(
        result.selectExpr(
            "max(segments) > 1", "count(problem)", "count(refers_to) > 0"
        ).first()
    ) == (1, 0, 1)
