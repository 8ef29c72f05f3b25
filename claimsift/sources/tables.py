"""Input table schemas, and Parquet and CSV readers and writers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    get,
    inline,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from claimsift.functions.csv_fields import parse_csv_fields, get_shape_error
from claimsift.runtime import materialize_with_metrics, require_path
from claimsift.sources.csv_lines import CsvScan, build_record_pattern
from claimsift.sources.files import JsonFolder, resolve_committed_path, atomic_overwrite
from claimsift.sources.text_pages import TextFiles, percent_decode

log = logging.getLogger(__name__)

QUARANTINE_SETTING = "spark.claimsift.csvQuarantine"

Schema = Mapping[str, str]
Format = Literal["parquet", "csv"]

# Required columns for each table; extra columns are ignored.
SCHEMAS: dict[str, Schema] = {
    "relation_sentences": {
        "id": "bigint",
        "food_entity": "string",
        "disease_entity": "string",
        "sentence": "string",
        "disease_doid": "string",
        "is_cause": "double",
        "is_treat": "double",
    },
    "crowd_sentences": {
        "sid": "bigint",
        "judged": "string",
        "crowd": "double",
        "sentence": "string",
    },
    "reviews": {"review_id": "bigint", "text": "string", "label": "string"},
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
    "csv_records": {
        "record_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "record_no": "int",
        "record": "string",
    },
    "incoming_sentences": {
        "sentence_id": "bigint",
        "food_entity": "string",
        "disease_entity": "string",
        "sentence": "string",
        "published_at": "timestamp",
        "received_at": "timestamp",
    },
    "tagged_sentences": {
        "tagged_id": "bigint",
        "tokens": "array<struct<token: string, tag: string>>",
    },
    "heldout_outputs": {
        "id": "bigint",
        "model": "string",
        "score_cause": "double",
        "score_treat": "double",
        "score_neutral": "double",
        "scored_at": "timestamp",
    },
    "training_log": {
        "run_id": "bigint",
        "step": "int",
        "network": "string",
        "epoch": "int",
        "train_loss": "double",
        "valid_loss": "double",
        "logged_at": "timestamp",
    },
    "stop_words": {"word": "string"},
    "lemma_lexicon": {"form": "string", "pos": "string", "lemma": "string"},
    "count_model_lines": {"line_no": "bigint", "line": "string"},
    "network_weights": {
        "model": "string",
        "tensor": "string",
        "row_no": "int",
        "term": "string",
        "weights": "array<float>",
    },
    "tagger_weights": {
        "tensor": "string",
        "row_no": "int",
        "term": "string",
        "weights": "array<float>",
    },
}

# Spark reads the null marker and unquoted empty fields as null. Using a non-empty marker lets a
# quoted empty field round-trip as an empty string.
_NULL_MARKER = "\0"
# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_READ_OPTIONS = {"escape": '"', "multiLine": True, "nullValue": _NULL_MARKER}
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit the file size, because other readers cannot split a multiline CSV file across tasks.
_MAX_CSV_RECORDS = 1_000_000


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark resolves it even if it contains dots or backticks."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(rows: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select and cast the schema's columns, raising ``ValueError`` if any is missing."""
    existing_columns = {name.lower() for name in rows.columns}
    if missing := [name for name in schema if name.lower() not in existing_columns]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")
    # A cast matches struct fields by position, so leave those columns uncast and access their fields by name.
    exprs = {
        name: f"`{name}`" if "struct<" in dtype else f"CAST(`{name}` AS {dtype})"
        for name, dtype in schema.items()
    }
    return rows.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))


def extract_partition_value(name: str, uri_col: str, table_root: str) -> Column:
    """Extract the ``name=value`` partition value below ``table_root`` from the URI in ``uri_col``; null if absent."""
    relative_path = substring_index(
        percent_decode(col(uri_col)),
        f"/{table_root.rstrip('/').rpartition('/')[2]}/",
        -1,
    )
    value = get(
        regexp_extract_all(relative_path, lit(f"(?i)(?:^|/){name}=([^/]*)/")), 0
    )
    return percent_decode(nullif(value, lit("__HIVE_DEFAULT_PARTITION__")))


def _read_common_header(
    scan: CsvScan, files: TextFiles
) -> tuple[list[str | None], str]:
    """Return the column names of the header shared by all files and one file's relative path, both lowercased."""
    names = parse_csv_fields(lower("record")).alias("names")
    sample_path = lower(files.name_below_root("file_name"))
    headers = scan.headers().groupBy(names).agg(F.min(sample_path)).take(2)
    if len(headers) != 1 or headers[0].names is None:
        raise ValueError(
            f"A CSV header does not conform to the quoting rules, or to the others below {files.root}"
        )
    return tuple(headers[0])


def read_csv(files: TextFiles, schema: Schema) -> DataFrame:
    """Read CSV files with a common header as one table. Parsing does not depend on file size.

    Columns are resolved by name, from the header or from ``name=value`` partition folders. A blank first header field
    maps to the schema's first column. Empty fields are null unless they are quoted strings. Blank lines are skipped.

    A record with invalid quoting, the wrong field count or a value of the wrong type fails the job. If
    :data:`QUARANTINE_SETTING` is set to a folder, such records are instead dropped and written to a new table there,
    with the error in ``problem``. Lines are only merged into a record if its field count matches the header, so a
    record truncated inside quotes does not consume the following lines up to an unrelated quote.
    """
    scan = CsvScan.of(files)
    id_column = next(iter(schema)).lower()
    header, sample_path = _read_common_header(scan, files)
    if header[0] is None and id_column not in header:
        header[0] = id_column
    partition_cols = [name for name in schema if name.lower() not in header]
    if missing := [
        name for name in partition_cols if f"/{name.lower()}=" not in f"/{sample_path}"
    ]:
        raise ValueError(f"{files.root} lacks the columns {', '.join(missing)}")
    quarantine_dir = files.spark.conf.get(QUARANTINE_SETTING, None)
    root = JsonFolder(files.spark, files.root)

    def cast_and_validate(fields: Column) -> Column:
        errors = [get_shape_error(col("record"), fields, len(header))]
        values = []
        for name, dtype in schema.items():
            text = (
                col("folders")[name]
                if name in partition_cols
                else get(fields, header.index(name.lower()))
            )
            values.append(text.try_cast(dtype).alias(name))
            if dtype != "string":
                errors.append(
                    when((text != "") & text.try_cast(dtype).isNull(), f"bad_{name}")
                )
        error = coalesce(*errors)
        result = struct(error.alias("problem"), struct(*values).alias("row"))
        error_message = format_string(
            "Line %d of %s is a malformed record: %s", "line", "file_name", error
        )
        return (
            result
            if quarantine_dir
            else when(error.isNull(), result).otherwise(raise_error(error_message))
        )

    is_blank = (trim("record") if len(header) > 1 else col("record")) == ""
    records = scan.records(build_record_pattern(len(header))).where(
        (col("record_no") > 1) & ~is_blank
    )
    partition_values = (
        extract_partition_value(name, "file_name", root.uri).alias(name)
        for name in partition_cols
    )
    # Use a generator function so that validation runs once per record even if all columns are pruned downstream.
    parsed = inline(
        transform(
            array(parse_csv_fields("record", keep_quoted_empty=True)), cast_and_validate
        )
    )
    rows = records.withColumn("folders", struct(*partition_values)).select(
        "file_name", "line", "record", parsed
    )
    if not quarantine_dir:
        return rows.select("row.*")
    rows, metrics = materialize_with_metrics(rows, rejected=count("problem"))
    if metrics["rejected"]:
        path = f"{quarantine_dir}/{root.name}-{uuid.uuid4().hex[:12]}"
        write_table(rows.where("problem IS NOT NULL").drop("row"), path)
        log.warning(
            "%d malformed records of %s are in %s",
            metrics["rejected"],
            files.root,
            path,
        )
    return rows.where("problem IS NULL").select("row.*")


def read_table(
    spark: SparkSession, path: str, schema: Schema, file_format: Format | None = None
) -> DataFrame:
    """Read a file or folder with the given schema, resolving columns by name. A ``.csv`` path defaults to CSV."""
    is_csv = (
        file_format == "csv"
        if file_format
        else require_path(path).rstrip("/").endswith(".csv")
    )
    path = resolve_committed_path(spark, path)
    return (
        read_csv(TextFiles(spark, path, "*"), schema)
        if is_csv
        else conform_to_schema(spark.read.parquet(path), schema, path)
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``name.parquet`` in ``data_dir``, or of ``name.csv`` if only that exists."""
    folder = JsonFolder(spark, data_dir)
    is_csv = not folder.has(f"{name}.parquet") and folder.has(f"{name}.csv")
    return f"{folder.path}/{name}.{'csv' if is_csv else 'parquet'}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in :data:`SCHEMAS` from ``data_dir``."""
    return read_table(spark, table_path(spark, data_dir, name), SCHEMAS[name])


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite ``path`` with Parquet output and return a DataFrame that reads it back."""
    with atomic_overwrite(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quote_identifier, rows.columns))
    )


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite ``path`` with CSV output, including headers, and return a DataFrame that reads it back."""
    writer = rows.write.partitionBy(*partition_by).options(
        **CSV_WRITE_OPTIONS, maxRecordsPerFile=_MAX_CSV_RECORDS
    )
    with atomic_overwrite(rows.sparkSession, path) as staging_path:
        writer.csv(staging_path)
    # The files just written are well-formed and bounded in size, so the validation in read_csv is unnecessary.
    reader = rows.sparkSession.read.options(
        **CSV_READ_OPTIONS, header=True, mode="FAILFAST"
    ).schema(rows.schema)
    return reader.csv(path).select(*map(quote_identifier, rows.columns))


def write_splits(
    dataset: DataFrame, path: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Write CSV partitioned by ``group_cols`` and ``split``, excluding the ``unused`` split, and read it back."""
    return write_csv(dataset.where("split != 'unused'"), path, [*group_cols, "split"])
