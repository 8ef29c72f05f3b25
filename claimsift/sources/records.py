"""Parse uploaded CSV files record by record, so malformed records are rejected without affecting valid ones.

The parsers take raw records with the columns ``file_name``, ``record_no`` (1-based) and ``record``, from a table or
from files. They keep every row and add ``accepted`` and the typed fields, which are null for rejected records.

The ``problem`` column holds a rejected record's first error. File-level errors (``unknown_split``, ``bad_header``) take
precedence, then structural errors (``blank_line``, ``broken_quoting``, ``too_few_fields``, ``too_many_fields``), then
invalid values (``bad_<column>``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    substring_index,
    to_json,
    when,
)

from claimsift.functions.csv_fields import (
    DECIMAL_PATTERN,
    parse_csv_fields,
    digits_pattern,
    is_decimal,
    is_digits,
    get_shape_error,
)
from claimsift.functions.labels import RELATION_FLAGS
from claimsift.operators.lookup import Lookup
from claimsift.sources.csv_lines import FIELD
from claimsift.sources.files import require_files
from claimsift.sources.tables import SCHEMAS, Schema, conform_to_schema

SPLITS = ("train", "valid", "test")
# The columns read from a crowd-scored file. The judged relation is not one of them.
CROWD_FILE_SCHEMA = {
    name: dtype
    for name, dtype in SCHEMAS["crowd_sentences"].items()
    if name != "judged"
}

_MAX_ID_DIGITS = 18
_ID, _FLAG = (
    f'(?:"{pattern}"|{pattern})'
    for pattern in (digits_pattern(_MAX_ID_DIGITS), f"(?:{DECIMAL_PATTERN})?")
)
# Matches the records that :func:`parse_annotations` accepts, so lines are only joined into valid multiline records.
ANNOTATION_RECORD = ",".join([_ID, FIELD, FIELD, FIELD, FIELD, _FLAG, _FLAG])


def _field(index: int | Column) -> Column:
    return get("_fields", index)


def _validation_errors(checks: Mapping[str, Column]) -> list[Column]:
    return [
        when(is_valid, None).otherwise(f"bad_{name}")
        for name, is_valid in checks.items()
    ]


def _validate_and_bind_fields(
    records: DataFrame,
    num_fields: int | Column,
    checks: Mapping[str, Column],
    values: Mapping[str, Column],
    *file_errors: Column,
) -> DataFrame:
    error = coalesce(
        *file_errors,
        get_shape_error(col("record"), col("_fields"), num_fields),
        *_validation_errors(checks),
    )
    validated_df = records.withColumn("_fields", parse_csv_fields("record")).withColumn(
        "problem", error
    )
    typed_cols = {
        name: when(isnull("problem"), value) for name, value in values.items()
    }
    return validated_df.withColumns({"accepted": isnull("problem"), **typed_cols}).drop(
        "_fields"
    )


def parse_labeled_text(records: DataFrame) -> DataFrame:
    """Parse headerless records with exactly two fields, ``text`` and ``label``."""
    return _validate_and_bind_fields(
        records, 2, {}, {"text": _field(0), "label": _field(1)}
    )


def parse_annotations(records: DataFrame) -> DataFrame:
    """Parse records into the ``relation_sentences`` schema by position, skipping the header."""
    schema = SCHEMAS["relation_sentences"]
    fields = {name: _field(index) for index, name in enumerate(schema)}
    flag_checks = {
        flag: fields[flag].isNull() | is_decimal(fields[flag])
        for flag in ("is_cause", "is_treat")
    }
    checks = {"id": is_digits(fields["id"], _MAX_ID_DIGITS), **flag_checks}
    values = {name: fields[name].try_cast(dtype) for name, dtype in schema.items()}
    return _validate_and_bind_fields(
        records.where("record_no != 1"), len(schema), checks, values
    )


def parse_crowd(records: DataFrame) -> DataFrame:
    """Parse crowd-scored records, resolving columns by name from each file's header and ignoring extra columns.

    The score may be empty. If the header is missing a required column, the whole file is rejected.
    """
    headers_df = records.where("record_no = 1").select(
        "file_name", parse_csv_fields(lower("record")).alias("names")
    )
    index_cols = {
        f"_{name}_at": expr(f"int(nullif(array_position(names, '{name}'), 0)) - 1")
        for name in CROWD_FILE_SCHEMA
    }
    layouts_df = (
        headers_df.withColumns({**index_cols, "_width": size("names")})
        .drop("names")
        .dropna()
    )
    data_df = Lookup.of(layouts_df, "file_name").join(records.where("record_no != 1"))
    fields = {name: _field(col(f"_{name}_at")) for name in CROWD_FILE_SCHEMA}
    values = {
        name: fields[name].try_cast(dtype) for name, dtype in CROWD_FILE_SCHEMA.items()
    }
    is_valid_score = fields["crowd"].isNull() | values["crowd"].isNotNull()
    checks = {"sid": is_digits(fields["sid"], _MAX_ID_DIGITS), "crowd": is_valid_score}
    return _validate_and_bind_fields(
        data_df, col("_width"), checks, values, when(isnull("_width"), "bad_header")
    ).drop(*index_cols, "_width")


def with_judged_relation(
    parsed_df: DataFrame, relation: str | None = None
) -> DataFrame:
    """Add ``judged`` to crowd rows from ``relation``, falling back to the file name. Reject rows that have neither."""
    inferred_relation = regexp_substr(
        lower(substring_index("file_name", "/", -1)), lit("|".join(RELATION_FLAGS))
    )
    judged_relation = inferred_relation if relation is None else lit(relation)
    error = when(judged_relation.isNull(), "unknown_relation").otherwise(col("problem"))
    validated_df = parsed_df.withColumns(
        {"judged": judged_relation, "problem": error, "accepted": error.isNull()}
    )
    return validated_df.withColumns(
        {name: when(col("accepted"), col(name)) for name in SCHEMAS["crowd_sentences"]}
    )


def read_parquet_records(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read all ``.parquet`` files under ``path`` as parsed records, with each row serialized as JSON in ``record``.

    A row is accepted if its ID (the first schema column) is not null and every value casts to its declared type.
    Raises if a column is missing or there are no matching files.
    """
    require_files(spark, path, "*.parquet")
    df = spark.read.parquet(path, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    conform_to_schema(df, schema, path)
    values = {name: col(name).try_cast(dtype) for name, dtype in schema.items()}
    cast_checks = {
        name: col(name).isNull() | value.isNotNull() for name, value in values.items()
    }
    id_col = next(iter(schema))
    error = coalesce(
        *_validation_errors(cast_checks | {id_col: values[id_col].isNotNull()})
    )
    is_accepted = error.isNull()
    return df.select(
        monotonically_increasing_id().alias("record_id"),
        col("_metadata.file_path").alias("file_name"),
        (col("_metadata.row_index") + 1).alias("record_no"),
        to_json(struct(*schema)).alias("record"),
        error.alias("problem"),
        is_accepted.alias("accepted"),
        *(when(is_accepted, value).alias(name) for name, value in values.items()),
    )


def parse_splits(records: DataFrame) -> DataFrame:
    """Parse train, valid and test files, resolving ``sentence`` and ``label`` from each file's header.

    Also derives ``split`` from the file name. A file with any other name, or a missing or invalid header, is rejected.
    """
    label_index = expr(
        "CASE names WHEN array('label', 'sentence') THEN 0 WHEN array('sentence', 'label') THEN 1 END"
    )
    headers_df = records.where("record_no = 1").select(
        "file_name", parse_csv_fields("record").alias("names")
    )
    layout_lookup = Lookup.of(
        headers_df.groupBy("file_name").agg(F.min(label_index).alias("_label_at")),
        "file_name",
    )

    split = regexp_replace(substring_index("file_name", "/", -1), r"\.csv\z", "")
    data_df = layout_lookup.join(records.where("record_no != 1")).withColumn(
        "split", split
    )
    label = _field(col("_label_at"))
    sentence = _field(1 - col("_label_at"))
    file_error = when(~col("split").isin(*SPLITS), "unknown_split").when(
        isnull("_label_at"), "bad_header"
    )
    values = {"sentence": sentence, "label": label.try_cast("int")}
    return _validate_and_bind_fields(
        data_df, 2, {"label": is_digits(label, 9)}, values, file_error
    ).drop("_label_at")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected records with their file name, record number and rejection reason."""
    return parsed_df.where("NOT accepted").select(
        "file_name", "record_no", "record", "problem"
    )


def summarize_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Count ``records`` by ``file_name`` and ``outcome``, which is "accepted" or a rejection reason.

    Each row also has the outcome's ``share`` of the file's records and the ``first_record_no`` where it occurs.
    """
    grouped = parsed_df.groupBy(
        "file_name", coalesce("problem", lit("accepted")).alias("outcome")
    )
    counts_df = grouped.agg(
        count("*").alias("records"),
        F.min("record_no").cast("long").alias("first_record_no"),
    )
    return counts_df.withColumn(
        "share", col("records") / F.sum("records").over(Window.partitionBy("file_name"))
    )


def require_accepted(parsed_df: DataFrame) -> DataFrame:
    """Enforce strict mode: raise on the first rejected record, otherwise return ``parsed_df``."""
    for rejected in (
        get_rejected_records(parsed_df)
        .drop("record")
        .orderBy("file_name", "record_no")
        .take(1)
    ):
        raise ValueError(
            f"Record {rejected.record_no} of {rejected.file_name} is malformed: {rejected.problem}"
        )
    return parsed_df
