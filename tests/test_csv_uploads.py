"""Tests that CSV parsing is consistent across split sizes, in batch and streaming. Malformed files are synthetic."""

import csv
import gzip
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimsift.plans.ingest import audit_uploads
from claimsift.sources import csv_lines
from claimsift.sources.csv_lines import read_records, build_record_pattern
from claimsift.sources.tables import QUARANTINE_SETTING, load_table
from claimsift.streaming import uploads
from claimsift.streaming.feeds import (
    add_batch,
    process_available_batches,
    read_table_stream,
)
from claimsift.streaming.uploads import follow_annotation_files, load_annotation_files
from tests.support import assert_same_rows, random_texts, to_sorted_rows
from tests.test_files import write_files

HEADER = ",food_entity,disease_entity,sentence,disease_doid,is_cause,is_treat"
LINE_ENDINGS = ("\n", "\r\n", "\r")
UNCLOSED_QUOTE_CSV = (
    'review_id,text,label\n1,"cut off,positive\n2,fine,negative\n3,good,positive\n'
)
VALID_REVIEW_FILES = {
    "reviews.csv/returns.csv": "review_id,text,label\r1,one,positive\r2,two,negative\r",
    "reviews.csv/both.csv": '\ufeffreview_id,text,label\r\n3,"a\r\nb",positive\r\n\r\n4,"",',
}
VALID_ROWS = [
    (1, "one", "positive"),
    (2, "two", "negative"),
    (3, "a\r\nb", "positive"),
    (4, "", None),
]


def reference_records(
    content: str, is_valid=lambda fields: True, skip: int = 0
) -> list[tuple]:
    """Return (start line, raw text, fields) for each record. A rejected line is its own record, with fields of None."""
    lines, start, records = (
        re.findall(r"(?!\Z)[^\r\n]*(?:\r\n|\r|\n|\Z)", content),
        skip,
        [],
    )
    while start < len(lines):
        reader = csv.reader((lines[i] for i in range(start, len(lines))), strict=True)
        try:
            fields = next(reader)
        except csv.Error:
            fields = None
        num_lines, fields = (
            (reader.line_num, fields)
            if fields is not None and is_valid(fields)
            else (1, None)
        )
        records.append(
            (
                start + 1,
                re.sub(
                    r"(\r\n|\r|\n)\Z", "", "".join(lines[start : start + num_lines])
                ),
                fields,
            )
        )
        start += num_lines
    return records


def reference_annotations(files: dict[str, str]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected loaded rows and quarantined rows for the given annotation files."""

    def is_valid(fields: list[str]) -> bool:
        flags_are_numeric = all(
            re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?)?", flag) for flag in fields[5:]
        )
        return (
            len(fields) == 7
            and bool(re.fullmatch("[0-9]{1,18}", fields[0]))
            and flags_are_numeric
        )

    rows = []
    quarantine = []
    casts = (int, str, str, str, str, float, float)
    for name, content in sorted(files.items()):
        for line, text, fields in reference_records(content, is_valid, skip=1):
            values = (
                cast(field) if field else None
                for cast, field in zip(casts, fields or [""] * 7, strict=True)
            )
            rows.append((name, line, fields is not None, *values))
            quarantine += [(name, line, text)] * (fields is None)
    return rows, quarantine


def make_annotation_file(seed: int, num_records: int) -> str:
    """Generate CSV text with valid and malformed records. Some quoted fields contain lines that are valid records."""
    rng, lines = random.Random(seed), [HEADER]
    for i in range(num_records):
        text = "".join(
            rng.choices(
                ["a", '""', ",", "é", *LINE_ENDINGS, "\n7,x,y,z,,1,0\n"],
                k=rng.randrange(6),
            )
        )
        fields = [
            rng.choice([str(i)] * 5 + ["x", "", '"5"', "1" * 19]),
            "tea",
            rng.choice(["pain", 'p"n', ""]),
        ]
        fields += [
            f'"{text}"',
            *[""] * rng.choice([1] * 8 + [0, 2]),
            rng.choice(["1", "0.0", "", '"-2"', "1."]),
            "0",
        ]
        record = ",".join(fields)
        lines.append(
            rng.choice(
                [record] * 6
                + ["", record[: rng.randrange(len(record))], '",,1,0', '3,a,b,"']
            )
        )
    return "".join(line + LINE_ENDINGS[seed % 3] for line in lines)


def collect_in_file_order(df) -> list[tuple]:
    return list(map(tuple, df.orderBy("file_name", "line").collect()))


def collect_streamed_rows(spark, data_dir: Path) -> list[tuple]:
    rows = []
    stream = read_table_stream(
        spark, str(data_dir), "reviews", f"{data_dir}/staging", batches=1
    )
    process_available_batches(
        stream,
        f"{data_dir}/checkpoint",
        lambda batch, _: rows.extend(to_sorted_rows(batch)),
    )
    return sorted(rows)


@pytest.fixture
def tiny_pages(configure, monkeypatch):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    monkeypatch.setattr(csv_lines, "PAGE_LINES", 2)


@pytest.fixture(params=[1 << 27, 16], ids=["one_split", "many_splits"])
def any_split_size(request, configure):
    configure("spark.sql.files.maxPartitionBytes", request.param)


@pytest.mark.parametrize("budget", [0, 1 << 26])
def test_mixed_line_endings_match_strict_csv_reader(
    spark, tmp_path, tiny_pages, set_broadcast_budget, budget
):
    set_broadcast_budget(budget)
    fragments = ['"', '"', ',"', '",', "a", *LINE_ENDINGS]
    cases = [
        ("\r", "\r\n"),
        ("\r", "\r\n\r"),
        ("\r", "x"),
        ("\n", "\r"),
        ("\n", "\n\n"),
    ]
    files = {
        f"{i}.csv": "\n"
        + "".join(random_texts([*fragments, dominant_eol, dominant_eol], 250, seed=i))
        + suffix
        for i, (dominant_eol, suffix) in enumerate(cases)
    }
    actual = collect_in_file_order(
        read_records(spark, write_files(tmp_path, files)).drop("record_id")
    )
    expected = (
        (name, *record)
        for name, text in files.items()
        for record in enumerate(reference_records(text), 1)
    )
    assert [(Path(uri).name, *rest) for uri, *rest in actual] == [
        (name, i, *rest[:2]) for name, i, rest in expected
    ]


def test_batch_and_stream_rows_match_at_any_split_size(spark, tmp_path, any_split_size):
    data_dir = write_files(tmp_path, VALID_REVIEW_FILES)
    assert (
        to_sorted_rows(load_table(spark, data_dir, "reviews"))
        == collect_streamed_rows(spark, tmp_path)
        == VALID_ROWS
    )
    (tmp_path / "reviews.csv/later.csv.gz").write_bytes(
        gzip.compress(b"review_id,text,label\r5,five,\r")
    )
    assert collect_streamed_rows(spark, tmp_path) == [(5, "five", None)]


def test_truncated_record_fails_batch_and_stream_at_any_split_size(
    spark, tmp_path, any_split_size
):
    data_dir = write_files(tmp_path, {"reviews.csv/cut.csv": UNCLOSED_QUOTE_CSV})
    with pytest.raises(Exception, match=r"Line 2 of \S+/cut.csv is a malformed record"):
        load_table(spark, data_dir, "reviews").count()
    with pytest.raises(
        StreamingQueryException, match=r"Line 2 of \S+/cut.csv is a malformed record"
    ):
        collect_streamed_rows(spark, tmp_path)


def test_malformed_records_are_quarantined_when_configured(spark, tmp_path, configure):
    configure(QUARANTINE_SETTING, str(tmp_path / "bad"))
    data_dir = write_files(
        tmp_path, {"reviews.csv": UNCLOSED_QUOTE_CSV + "four,text,label\n5,short\n"}
    )
    assert to_sorted_rows(load_table(spark, data_dir, "reviews")) == [
        (2, "fine", "negative"),
        (3, "good", "positive"),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad/reviews.csv-*").drop(
        "file_name"
    )
    assert to_sorted_rows(quarantined_df) == [
        (2, '1,"cut off,positive', "broken_quoting"),
        (5, "four,text,label", "bad_review_id"),
        (6, "5,short", "too_few_fields"),
    ]


def test_valid_records_between_truncated_record_and_later_quote_are_kept(
    spark, tmp_path, configure, any_split_size
):
    configure(QUARANTINE_SETTING, str(tmp_path / "bad"))
    data_dir = write_files(
        tmp_path, {"reviews.csv": UNCLOSED_QUOTE_CSV + '4,a screen,of 5"\n'}
    )
    expected = [
        (2, "fine", "negative"),
        (3, "good", "positive"),
        (4, "a screen", 'of 5"'),
    ]
    assert to_sorted_rows(load_table(spark, data_dir, "reviews")) == expected
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad/reviews.csv-*").select(
        "line", "problem"
    )
    assert to_sorted_rows(quarantined_df) == [(2, "broken_quoting")]


def test_multiline_records_require_expected_field_count(spark, tmp_path, tiny_pages):
    content = (
        "".join(
            random_texts(['"', '"', ',"', '",', ",", "a", "a", "\n", "\n", "\r\n"], 600)
        )
        + "x"
    )
    records_df = read_records(
        spark,
        write_files(tmp_path, {"a.csv": content}),
        acceptable=build_record_pattern(2),
    )
    expected = [
        record[:2]
        for record in reference_records(content, lambda fields: len(fields) == 2)
    ]
    assert [
        row[1:]
        for row in collect_in_file_order(
            records_df.select("file_name", "line", "record")
        )
    ] == expected
    assert len(reference_records(content)) < len(expected) < content.count("\n")


def test_audit_counts_records_by_file_and_outcome(spark, tmp_path):
    files = {
        "train.csv": 'label,sentence\n1,"a\nb"\nx,c\n\n2,d,e\n0,f\n1,g\n,h\n2,"cut',
        "valid.csv": "text,label\na,1\n",
        "dev.csv": "sentence,label\na,1\n",
    }
    audit_df = audit_uploads(spark, "", "split", write_files(tmp_path, files)).drop(
        "kind"
    )
    assert [(Path(uri).name, *rest) for uri, *rest in to_sorted_rows(audit_df)] == [
        ("dev.csv", "unknown_split", 1, 2, 1.0),
        ("train.csv", "accepted", 3, 2, 3 / 8),
        ("train.csv", "bad_label", 2, 3, 2 / 8),
        ("train.csv", "blank_line", 1, 4, 1 / 8),
        ("train.csv", "broken_quoting", 1, 9, 1 / 8),
        ("train.csv", "too_many_fields", 1, 5, 1 / 8),
        ("valid.csv", "bad_header", 1, 2, 1.0),
    ]
    with pytest.raises(ValueError, match="Name the kind"):
        audit_uploads(spark, "", csv_dir=str(tmp_path))


def test_parsing_resumes_after_first_line_of_rejected_record(spark, tmp_path):
    content = '1,a,b,"header\n",,1,0\nx,tea,pain,"bad id\n2,salt,gout,inside,,0,1\nend",,1,0\r3,a,b,"c\rd",,,'
    loaded_df = load_annotation_files(
        spark, write_files(tmp_path / "in", {"a.csv": content}), str(tmp_path / "out")
    )
    expected = [
        (2, None, None),
        (3, None, None),
        (4, 2, "inside"),
        (5, None, None),
        (6, 3, "c\rd"),
    ]
    assert to_sorted_rows(loaded_df.select("line", "id", "sentence")) == expected


def test_large_annotation_files_match_sequential_reader(spark, tmp_path, tiny_pages):
    files = {f"{seed}.csv": make_annotation_file(seed, 200) for seed in range(3)}
    loaded_df = load_annotation_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert (
        collect_in_file_order(loaded_df),
        collect_in_file_order(spark.read.parquet(f"{tmp_path}/out/quarantine")),
    ) == reference_annotations(files)


def test_stream_restarted_after_mid_batch_failure_matches_batch_read(
    spark, tmp_path, monkeypatch
):
    names = ["a b+c.csv", "day=1/100%25 [x].csv", "day=2/é.csv", "late/a b+c.csv"]
    files = {name: make_annotation_file(seed, 30) for seed, name in enumerate(names)}
    out_dir = str(tmp_path / "out")
    data_dir = write_files(
        tmp_path / "in box", {"notes.txt": "no upload", "empty.csv": ""}
    )
    assert follow_annotation_files(spark, data_dir, out_dir).collect() == []

    def failing_add_batch(df, table: str, batch_id: int) -> None:
        if batch_id == 2 and table.endswith("quarantine"):
            raise InterruptedError("stopped on purpose")
        add_batch(df, table, batch_id)

    write_files(Path(data_dir), {name: files[name] for name in names[:3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(uploads, "add_batch", failing_add_batch)
        follow_annotation_files(spark, data_dir, out_dir, files_per_batch=2)
    write_files(Path(data_dir), {names[3]: files[names[3]]})
    streamed_df, (rows, quarantine) = follow_annotation_files(
        spark, data_dir, out_dir
    ), reference_annotations(files)
    assert (
        collect_in_file_order(streamed_df) == rows
        and collect_in_file_order(
            spark.read.parquet(f"{out_dir}/quarantine").drop("batch")
        )
        == quarantine
    )
    assert_same_rows(
        streamed_df, load_annotation_files(spark, data_dir, str(tmp_path / "at once"))
    )
