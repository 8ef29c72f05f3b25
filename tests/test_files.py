"""Tests for reading and writing CSV and model files. Malformed files are synthetic."""

import csv
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimsift.functions.csv_fields import parse_csv_fields
from claimsift.models.count_model import load_count_model, to_weights
from claimsift.plans import datasets, ingest, sentiment, sequences
from claimsift.sources import csv_lines
from claimsift.sources.csv_lines import read_records
from claimsift.sources.records import parse_annotations, parse_splits
from claimsift.sources.tables import (
    SCHEMAS,
    load_table,
    read_table,
    write_csv,
    write_table,
)
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, evaluate, random_texts, to_sorted_rows


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_field_splitting_matches_strict_csv_reader(spark):
    records = random_texts(['"', '"', ",", "a", " ", "\\", "é"], longest=9) + [
        '"' + 'x""' * 100_000 + '",y'
    ]
    for record, fields in zip(
        records,
        evaluate(spark, parse_csv_fields("record"), record=records),
        strict=True,
    ):
        if len(record) > csv.field_size_limit():
            assert fields == ['x"' * 100_000, "y"]
            continue
        try:
            expected = [
                field or None
                for field in next(csv.reader([record], strict=True)) or [""]
            ]
        except csv.Error:
            expected = None
        assert fields == expected, record


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a ",
        "\r",
        "x\r\n",
        '"',
        '""',
        "ends\\",
        '\\"',
        "#c",
        "null",
        "\\N",
        "a\0b",
    ]
    schema = {"first": "string", "id": "bigint", "last": "string"}
    df = spark.createDataFrame(
        [(text, i, text) for i, text in enumerate(texts)], list(schema)
    )
    assert_same_rows(write_csv(df, str(tmp_path / "t.csv")), df)
    assert_same_rows(read_table(spark, str(tmp_path / "t.csv"), schema), df)


def test_read_labeled_text_quarantines_malformed_records(spark, tmp_path):
    data_dir = write_files(
        tmp_path / "in",
        {"a.csv": 'good,positive\n"x, ""y""\nz",negative\n"lone,field"\n"a"b,c\nlast,'},
    )
    parsed_df = ingest.read_labeled_text(
        spark, data_dir, str(tmp_path / "out"), csv_dir=data_dir
    )
    accepted_df = spark.read.parquet(str(tmp_path / "out/accepted")).drop("file_name")
    assert to_sorted_rows(accepted_df) == [
        (1, "good", "positive"),
        (2, 'x, "y"\nz', "negative"),
        (5, "last", None),
    ]
    quarantined_rows = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine"))
    )
    assert [(Path(name).name, *rest) for name, *rest in quarantined_rows] == [
        ("a.csv", 3, '"lone,field"', "too_few_fields"),
        ("a.csv", 4, '"a"b,c', "broken_quoting"),
    ]
    assert parsed_df.count() == 5


def test_strict_mode_fails_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="Record 3 of l.csv"):
        ingest.read_labeled_text(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_split_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "x/train.csv": "sentence,label\r\ntea,1\r\n",
        "x/valid.csv": "label,sentence\n2,salt",
        "test.csv": "a,b\nc,0",
    }
    df = parse_splits(read_records(spark, write_files(tmp_path, files))).select(
        "split", "accepted", "sentence", "label"
    )
    assert to_sorted_rows(df) == [
        ("test", False, None, None),
        ("train", True, "tea", 1),
        ("valid", True, "salt", 2),
    ]


def test_annotation_file_with_unnamed_first_column(spark, tmp_path):
    content = ',food_entity,disease_entity,sentence,disease_doid,is_cause,is_treat\n7,tea,pain,"a,\nb",,0.0,1.0\n'
    data_dir = write_files(tmp_path, {"relation_sentences.csv": content})
    expected = [(7, "tea", "pain", "a,\nb", None, 0.0, 1.0)]
    assert to_sorted_rows(load_table(spark, data_dir, "relation_sentences")) == expected
    assert (
        to_sorted_rows(
            parse_annotations(read_records(spark, data_dir)).select(
                *SCHEMAS["relation_sentences"]
            )
        )
        == expected
    )


def reference_records(content: str) -> list[str]:
    """Split text into records with a strict CSV reader. On a parse error, emit the first line as its own record."""
    lines, records, start = content.removesuffix("\n").split("\n"), [], 0
    while start < len(lines):
        reader = csv.reader((f"{line}\n" for line in lines[start:]), strict=True)
        try:
            next(reader)
            num_lines = reader.line_num
        except csv.Error:
            num_lines = 1
        records.append("\n".join(lines[start : start + num_lines]).removesuffix("\r"))
        start += num_lines
    return records


def test_parallel_read_of_large_files_matches_strict_csv_reader(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    monkeypatch.setattr(csv_lines, "PAGE_LINES", 3)
    cases = [
        ['"', '"', ",", "a", "é", "\n", "\r\n"],
        ['","', '",a', "a", "\n", "\n", "\n"],
        ['"\n', '"\n', "b\n"],
    ]
    files = {
        f"{i}.csv": "".join(random_texts(fragments, 500)) + "x"
        for i, fragments in enumerate(cases)
    }
    data_dir = write_files(tmp_path, files)
    records = read_records(spark, data_dir).orderBy("file_name", "record_no").collect()
    expected = [
        (name, *numbered)
        for name, text in files.items()
        for numbered in enumerate(reference_records(text), 1)
    ]
    assert [
        (Path(row.file_name).name, row.record_no, row.record) for row in records
    ] == expected
    assert len({row.record_id for row in records}) == len(records)
    assert (
        len({row.record_id >> 33 for row in records if row.file_name.endswith("0.csv")})
        > 1
    )


def test_blank_line_and_truncated_record_do_not_affect_valid_records(spark, tmp_path):
    data_dir = write_files(
        tmp_path / "in", {"a.csv": 'a,x\n\nlone\n"cut off,x\nb,y\n"c, d",z\n'}
    )
    parsed_df = ingest.read_labeled_text(
        spark, data_dir, str(tmp_path / "out"), csv_dir=data_dir
    )
    assert to_sorted_rows(parsed_df.where("accepted").select("text")) == [
        ("a",),
        ("b",),
        ("c, d",),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine")).drop(
        "file_name"
    )
    expected = [
        (2, "", "blank_line"),
        (3, "lone", "too_few_fields"),
        (4, '"cut off,x', "broken_quoting"),
    ]
    assert to_sorted_rows(quarantined_df) == expected
    with pytest.raises(ValueError, match=r"Record 2 of \S+ is malformed: blank_line"):
        ingest.read_labeled_text(spark, data_dir, csv_dir=data_dir, strict=True)


def test_partitioned_table_read_is_independent_of_split_size(
    spark, tmp_path, configure
):
    rows = [
        (i, text, ["a b+%", None][i % 2])
        for i, text in enumerate([*EDGE_CASE_TEXTS, "x\r\n", '"'])
    ]
    written_df = write_csv(
        spark.createDataFrame(rows, "id long, text string, part string"),
        str(tmp_path),
        ["part"],
    )
    expected = written_df.toArrow()
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert_same_rows(
        read_table(spark, str(tmp_path), dict(written_df.dtypes), "csv"), expected
    )


def test_crowd_files_are_unioned_with_relation_from_file_name(spark, tmp_path):
    files = {
        "truth_cause.csv": "SID,relation,crowd,sentence\n1,x,-0.5,a\n2,x,much,b\n",
        "more/Treat.csv": "sentence,crowd,SID\nb,,1\n",
        "treat_too.csv": "sentence,SID\nc,3\n",
        "unnamed.csv": "sentence,crowd,SID\nd,1,4\n",
    }
    data_dir = write_files(tmp_path / "in", files)
    out_dir = str(tmp_path / "out")
    crowd_df = ingest.read_annotations(
        spark, data_dir, out_dir, csv_dir=data_dir, kind="crowd"
    ).where("accepted")
    assert to_sorted_rows(crowd_df.drop("record_id", "accepted")) == [
        (1, "cause", -0.5, "a"),
        (1, "treat", None, "b"),
    ]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine").drop("file_name")
    expected = [
        (2, "c,3", "bad_header"),
        (2, "d,1,4", "unknown_relation"),
        (3, "2,x,much,b", "bad_crowd"),
    ]
    assert to_sorted_rows(quarantined_df) == expected


def test_parquet_read_casts_columns_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    path = f"{awkward_dir}/relation_sentences.parquet"
    annotations_df = ingest.read_annotations(
        spark, awkward_dir, parquet_dir=path, strict=True
    )
    assert_same_rows(
        annotations_df.drop("record_id", "accepted"),
        load_table(spark, awkward_dir, "relation_sentences"),
    )

    path = str(tmp_path / "scores.parquet")
    out_dir = str(tmp_path / "out")
    pq.write_table(
        pa.table(
            {
                "SID": [1, None, 3],
                "crowd": ["0.5", "1", "much"],
                "sentence": list("abc"),
            }
        ),
        path,
    )
    crowd_df = ingest.read_annotations(
        spark, awkward_dir, out_dir, parquet_dir=path, kind="crowd", relation="treat"
    )
    assert to_sorted_rows(crowd_df.where("accepted").drop("record_id", "accepted")) == [
        (1, "treat", 0.5, "a")
    ]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine").select(
        "record_no", "problem"
    )
    assert to_sorted_rows(quarantined_df) == [(2, "bad_sid"), (3, "bad_crowd")]


def test_directory_with_wrong_file_format_fails(spark, awkward_dir):
    with pytest.raises(FileNotFoundError, match="matches"):
        ingest.read_annotations(spark, awkward_dir, csv_dir=awkward_dir)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_missing_columns_fail(spark, tmp_path, file_format):
    df = spark.createDataFrame(
        [(1, "cause", "a")], "sid long, judged string, sentence string"
    )
    df.write.option("header", True).save(
        str(tmp_path / f"crowd_sentences.{file_format}"), file_format
    )
    with pytest.raises(ValueError, match="lacks the columns crowd"):
        datasets.prepare_crowd(spark, str(tmp_path))


def test_mismatched_csv_headers_fail(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"a.csv": "text,label\nx,y\n", "b.csv": "label,text\ny,x\n"}
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_table(
            spark, data_dir, {"text": "string", "label": "string"}, "csv"
        ).collect()


def test_job_results_match_for_csv_and_parquet_input(spark, awkward_dir, tmp_path):
    for name in ("stop_words", "lemma_lexicon"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    write_csv(
        load_table(spark, awkward_dir, "relation_sentences"),
        str(tmp_path / "relation_sentences.csv"),
    )
    assert_same_rows(
        datasets.prepare_multiclass(spark, str(tmp_path)),
        datasets.multiclass_dataset(spark, awkward_dir),
    )


def test_rerun_overwrites_splits_and_excludes_unused_rows(
    spark, small_dir, awkward_dir, tmp_path
):
    datasets.prepare_balanced_neutral(spark, small_dir, str(tmp_path))
    df = datasets.prepare_balanced_neutral(spark, awkward_dir, str(tmp_path))
    assert {path.name for path in tmp_path.glob("splits/split=*")} == {
        "split=train",
        "split=valid",
        "split=test",
    }
    for split in ("train", "valid", "test"):
        stored_df = read_table(
            spark,
            f"{tmp_path}/splits/split={split}",
            dict(df.drop("split").dtypes),
            "csv",
        )
        assert_same_rows(stored_df, df.where(df.split == split).drop("split"))


def test_overwritten_table_is_backed_up_to_hidden_directory(spark, tmp_path):
    for num_rows in (3, 5, 2):
        assert (
            write_table(spark.range(num_rows), f"{tmp_path}/day=1").count() == num_rows
        )
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert sorted(
        len(pq.read_table(backup_dir))
        for backup_dir in tmp_path.glob("_superseded-day-1-*")
    ) == [3, 5]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_output_does_not_overwrite_unrelated_files(
    spark, awkward_dir, tmp_path, target
):
    write_files(tmp_path, {"notes.txt": "keep me"})
    with pytest.raises(FileExistsError):
        sentiment.train_count_model(
            spark, awkward_dir, save_path=str(tmp_path / target)
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_tagged_text_round_trips_through_python_csv_reader(
    spark, awkward_dir, tmp_path
):
    tagged_df = datasets.prepare_tagged(spark, awkward_dir, str(tmp_path))
    stored_sentences = {}
    for path in tmp_path.glob("cause/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            stored_sentences |= {
                int(row["id"]): row["sentence"] for row in csv.DictReader(csv_file)
            }
    assert stored_sentences == dict(to_sorted_rows(tagged_df.select("id", "sentence")))


def test_invalid_flags_are_quarantined_per_relation(spark, awkward_dir, tmp_path):
    valid_df = datasets.prepare_per_relation(spark, awkward_dir, str(tmp_path)).select(
        "relation", "id"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "relation", "id"
    )
    assert quarantined_df.count() > 0
    assert (
        valid_df.count() + quarantined_df.count()
        == valid_df.union(quarantined_df).distinct().count()
        == 2 * 96
    )


def test_entity_windows_table_preserves_other_columns(spark, awkward_dir, tmp_path):
    windows_df = datasets.prepare_entity_windows(
        spark, awkward_dir, str(tmp_path), left=1, right=0
    )
    stored_df = read_table(
        spark, str(tmp_path / "windows"), SCHEMAS["relation_sentences"], "csv"
    )
    assert_same_rows(
        stored_df.drop("sentence"),
        load_table(spark, awkward_dir, "relation_sentences").drop("sentence"),
    )
    assert_same_rows(stored_df.select("id", "sentence"), windows_df.drop("matched"))


def test_stored_vocabulary_includes_special_tokens(spark, awkward_dir, tmp_path):
    sequences.prepare_sequences(spark, awkward_dir, str(tmp_path))
    vocabulary = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "vocabulary")).select("term_id", "term")
    )
    assert vocabulary == list(
        enumerate(["<unk>", "<pad>", ".", "eases", "pain", "tea"])
    )


def test_count_model_round_trips_exactly(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "model")
    weights_df = sentiment.train_count_model(spark, awkward_dir, save_path=path)
    assert {"", "mixed: a\tb"} < {row.label for row in weights_df.collect()}
    assert_same_rows(to_weights(load_count_model(spark, path)), weights_df, tolerance=0)
    counts = sentiment.evaluate_count_model(
        spark, awkward_dir, model_path=path, split=False
    ).first()
    assert (
        counts.tp + counts.fp + counts.fn
        == load_table(spark, awkward_dir, "reviews").dropna(subset="label").count()
    )


def test_malformed_model_lines_are_quarantined_with_line_numbers(
    spark, awkward_dir, tmp_path
):
    write_files(
        tmp_path,
        {"m.tsv": "tea\tpositive:-1\r\n\nsalt\tnegative:x\ntea\tnegative:-2\n"},
    )
    sentiment.evaluate_stored_count_model(
        spark, awkward_dir, str(tmp_path / "out"), str(tmp_path / "m.tsv")
    )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine/lines"))
    ) == [(2, ""), (3, "salt\tnegative:x")]
    assert to_sorted_rows(
        to_weights(load_count_model(spark, str(tmp_path / "m.tsv")))
    ) == [("tea", "negative", -2.0)]
