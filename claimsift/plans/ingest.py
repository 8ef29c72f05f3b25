"""Jobs that parse uploaded files into typed tables and quarantine invalid records.

The CSV jobs read the data folder's ``csv_records``, or the files under ``csv_dir`` if provided. They write ``accepted``
and ``quarantine`` tables; with ``strict``, an invalid record fails the job before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from claimsift.functions.labels import label_by_score
from claimsift.operators import corpora
from claimsift.runtime import (
    materialize,
    resolve_output_folder,
    repartition_if_small,
    run_concurrently,
)
from claimsift.sources.csv_lines import read_records, build_record_pattern
from claimsift.sources.records import (
    ANNOTATION_RECORD,
    CROWD_FILE_SCHEMA,
    summarize_outcomes,
    parse_annotations,
    parse_crowd,
    parse_labeled_text,
    parse_splits,
    read_parquet_records,
    get_rejected_records,
    require_accepted,
    with_judged_relation,
)
from claimsift.sources.tables import SCHEMAS, load_table, write_table
from claimsift.sources.weights_file import parse_lines, read_lines, extract_weights

__all__ = [
    "audit_uploads",
    "read_annotations",
    "read_labeled_text",
    "read_splits",
    "read_weights_tsv",
    "union_corpora",
]

_PARSERS = {
    "labeled": parse_labeled_text,
    "annotations": parse_annotations,
    "split": parse_splits,
}
# Options for joining lines into multiline records, per kind of file. Crowd files have no fixed column count.
_RECORD_JOIN_OPTIONS = {
    "labeled": {"acceptable": build_record_pattern(2)},
    "annotations": {"acceptable": ANNOTATION_RECORD, "header_line": True},
    "split": {"acceptable": build_record_pattern(2)},
    "crowd": {},
}


def load_uploaded_records(
    spark: SparkSession, data_dir: str, kind: str, csv_dir: str | None = None
) -> DataFrame:
    """Load the raw records for one kind of upload, from ``csv_records`` or the files under ``csv_dir``."""
    if csv_dir is not None:
        return read_records(spark, csv_dir, **_RECORD_JOIN_OPTIONS[kind])
    return repartition_if_small(
        load_table(spark, data_dir, "csv_records")
        .where(col("kind") == kind)
        .drop("kind"),
        "record_id",
    )


def load_model_lines(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Load the numbered lines of a word-count model, from the data folder or the text files at ``model_path``."""
    lines = (
        load_table(spark, data_dir, "count_model_lines")
        if model_path is None
        else read_lines(spark, model_path)
    )
    return repartition_if_small(lines, "line_no")


def _ingest(
    parsed: DataFrame, fields: Sequence[str], folder: str, strict: bool
) -> DataFrame:
    parsed = materialize(
        parsed.withColumn("record", expr("if(accepted, NULL, record)"))
    )
    if strict:
        require_accepted(parsed)
    run_concurrently(
        parsed.sparkSession,
        lambda: write_table(
            parsed.where("accepted").select("file_name", "record_no", *fields),
            f"{folder}/accepted",
        ),
        lambda: write_table(get_rejected_records(parsed), f"{folder}/quarantine"),
    )
    return parsed


def ingest_weights(lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse word-count model lines into weights, writing invalid lines and their line numbers to ``quarantine``."""
    parsed = materialize(parse_lines(lines))
    write_table(parsed.where("NOT accepted").select("line_no", "line"), quarantine)
    return extract_weights(parsed)


def read_labeled_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read and validate the headerless ``text,label`` uploads."""
    folder = resolve_output_folder(spark, out_dir, "read_labeled_text")
    fields = ["text", "label"]
    parsed = parse_labeled_text(
        load_uploaded_records(spark, data_dir, "labeled", csv_dir)
    )
    return _ingest(parsed, fields, folder, strict).select(
        "record_id", "accepted", *fields
    )


def read_annotations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    strict: bool = False,
    parquet_dir: str | None = None,
    kind: Literal["annotations", "crowd"] = "annotations",
    relation: str | None = None,
) -> DataFrame:
    """Read the annotation uploads into typed columns, using the unnamed first column as the row id.

    Files come from ``csv_dir`` or ``parquet_dir``; pass ``kind="crowd"`` for crowd-scored files. For those,
    ``relation`` is the relation being scored and defaults to the one in the file name.
    """
    input_dirs = [path for path in (csv_dir, parquet_dir) if path is not None]
    if (
        kind not in ("annotations", "crowd")
        or len(input_dirs) > 1
        or (kind == "crowd" and not input_dirs)
    ):
        raise ValueError(
            "Pass the kind annotations with at most one folder, or the kind crowd with exactly one"
        )
    folder = resolve_output_folder(spark, out_dir, "read_annotations")
    is_crowd = kind == "crowd"
    fields = SCHEMAS["crowd_sentences" if is_crowd else "relation_sentences"]
    if parquet_dir is not None:
        parsed = read_parquet_records(
            spark, parquet_dir, CROWD_FILE_SCHEMA if is_crowd else fields
        )
    else:
        parsed = (parse_crowd if is_crowd else parse_annotations)(
            load_uploaded_records(spark, data_dir, kind, csv_dir)
        )
    parsed = with_judged_relation(parsed, relation) if is_crowd else parsed
    return _ingest(parsed, list(fields), folder, strict).select(
        "record_id", "accepted", *fields
    )


def read_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the uploaded train, valid and test files together, resolving columns from each file's own header."""
    folder = resolve_output_folder(spark, out_dir, "read_splits")
    fields = ["sentence", "label"]
    parsed = parse_splits(load_uploaded_records(spark, data_dir, "split", csv_dir))
    return _ingest(parsed, ["split", *fields], folder, strict).select(
        "record_id", "split", "accepted", *fields
    )


def audit_uploads(
    spark: SparkSession,
    data_dir: str,
    kind: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Dry-run ingestion, counting each file's accepted records and its rejected records by reason.

    All kinds of upload are audited unless ``kind`` selects one: labeled, annotations or split. Files under ``csv_dir``
    must be of that kind. Header-only files produce no rows.
    """
    if kind not in (*_PARSERS, None) or (csv_dir is not None and kind is None):
        raise ValueError(f"Name the kind of the files, one of {', '.join(_PARSERS)}")
    kinds = _PARSERS if kind is None else [kind]
    audits = {
        name: summarize_outcomes(
            _PARSERS[name](load_uploaded_records(spark, data_dir, name, csv_dir))
        )
        for name in kinds
    }
    return corpora.union_corpora(audits, "kind")


def read_weights_tsv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Load a downloaded word-count model from the data folder or ``model_path`` into a table of weights."""
    folder = resolve_output_folder(spark, out_dir, "read_weights_tsv")
    return ingest_weights(
        load_model_lines(spark, data_dir, model_path), f"{folder}/quarantine"
    )


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the annotated and crowd-scored sentences into one table with binary labels, keeping duplicates."""
    annotated = corpora.label_per_relation(
        load_table(spark, data_dir, "relation_sentences")
    ).where("label IS NOT NULL")
    crowd = load_table(spark, data_dir, "crowd_sentences").withColumn(
        "label", label_by_score()
    )
    return corpora.union_corpora(
        {
            "annotated": annotated.select(
                "relation", "id", "sentence", "label", "disease_doid"
            ),
            "crowd": crowd.selectExpr(
                "judged AS relation", "sid AS id", "sentence", "label"
            ),
        }
    )
