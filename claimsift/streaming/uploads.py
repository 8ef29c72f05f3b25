"""Batch and incremental ingestion of uploaded annotation files, without silently dropping any line.

Both jobs use the same parser regardless of file size and write the same two tables to ``out_dir``: the typed
``annotations``, and a ``quarantine`` with the raw text of every rejected line. Both return one row per accepted record
or rejected line, with its ``file_name`` relative to the upload folder and its starting ``line`` number.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from claimsift.runtime import materialize, require_path, union_by_name, run_concurrently
from claimsift.sources.csv_lines import CsvScan
from claimsift.sources.files import JsonFolder
from claimsift.sources.records import ANNOTATION_RECORD, parse_annotations
from claimsift.sources.tables import SCHEMAS, to_ddl, write_table
from claimsift.sources.text_pages import TextFiles
from claimsift.streaming.feeds import add_batch, process_available_files

__all__ = ["follow_annotation_files", "load_annotation_files"]

_SOURCE_LOCATION_SCHEMA = {"file_name": "string", "line": "bigint"}
# Maps each output table to its schema and the ``accepted`` value of the rows routed to it.
_TABLES = {
    "annotations": (_SOURCE_LOCATION_SCHEMA | SCHEMAS["relation_sentences"], True),
    "quarantine": (_SOURCE_LOCATION_SCHEMA | {"text": "string"}, False),
}


def _route_records(files: TextFiles) -> dict[str, DataFrame]:
    """Parse the files and return the accepted and rejected rows, keyed by output table name."""
    parsed = parse_annotations(
        CsvScan.of(files).records(ANNOTATION_RECORD, header_line=True)
    )
    columns = {
        "file_name": files.name_below_root("file_name"),
        "text": expr("if(accepted, NULL, record)"),
    }
    parsed = materialize(
        parsed.withColumns(columns).drop("record_id", "record_no", "record", "problem")
    )
    return {
        name: parsed.where(col("accepted") == accepted).select(*schema)
        for name, (schema, accepted) in _TABLES.items()
    }


def _stored(spark: SparkSession, out_dir: str) -> DataFrame:
    def read_output_table(name: str) -> DataFrame:
        (schema, accepted), paths = _TABLES[name], [f"{out_dir}/{name}"] * JsonFolder(
            spark, out_dir
        ).has(name)
        return (
            spark.read.schema(to_ddl(schema))
            .parquet(*paths)
            .withColumn("accepted", lit(accepted))
        )

    return union_by_name(map(read_output_table, _TABLES)).select(
        *_SOURCE_LOCATION_SCHEMA, "accepted", *SCHEMAS["relation_sentences"]
    )


def load_annotation_files(
    spark: SparkSession, upload_dir: str, out_dir: str, pattern: str = "*.csv"
) -> DataFrame:
    """Load all annotation files under ``upload_dir``, overwriting the annotations and quarantine tables."""
    out_dir, tables = require_path(out_dir), _route_records(
        TextFiles(spark, upload_dir, pattern)
    )
    run_concurrently(
        spark,
        *(
            partial(write_table, rows, f"{out_dir}/{name}")
            for name, rows in tables.items()
        ),
    )
    return _stored(spark, out_dir)


def follow_annotation_files(
    spark: SparkSession,
    upload_dir: str,
    out_dir: str,
    pattern: str = "*.csv",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Append the files added under ``upload_dir`` since the last run to the annotations and quarantine tables.

    Each run resumes from the checkpoint, so every file is loaded exactly once, even after an interrupted run. A file
    is read only when first discovered, so give it a name that matches ``pattern`` only once it is fully written.
    """
    out_dir = require_path(out_dir)

    def load_batch(files: TextFiles, batch_id: int) -> None:
        tables = _route_records(files).items()
        run_concurrently(
            files.spark,
            *(
                partial(add_batch, rows, f"{out_dir}/{name}", batch_id)
                for name, rows in tables
            ),
        )

    process_available_files(
        TextFiles(spark, upload_dir, pattern),
        f"{out_dir}/checkpoint",
        files_per_batch,
        load_batch,
    )
    return _stored(spark, out_dir)
