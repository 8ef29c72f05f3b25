"""Text format for word-count models: one line per word, followed by tab-separated ``label:weight`` fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    get,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from claimsift.operators.corpora import get_latest_versions
from claimsift.operators.ranking import with_position
from claimsift.runtime import materialize, require_path

STORABLE_LABEL = r"[^\t\n]+"

_SURROUNDING_WHITESPACE = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)
# Matches a label, the field's last colon, and a decimal number with an optional exponent.
_FIELD = r"(?s)\A(.+):([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as ``line_no`` and ``line``, numbering lines across files in file name order."""
    lines = spark.read.text(require_path(path), lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS slot",
        "value AS line",
    )
    return with_position(lines, ["file_path", "file_block_start", "slot"]).selectExpr(
        "position + 1 AS line_no", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``word``, its ``(label, weight)`` ``entries``, and ``accepted`` (true if entries exist and all are valid)."""
    split_lines = lines.withColumn(
        "_fields", split(regexp_replace("line", _SURROUNDING_WHITESPACE, ""), "\t")
    )
    entries = transform(
        F.slice("_fields", 2, size("_fields")),
        lambda field: struct(
            regexp_extract(field, _FIELD, 1).alias("label"),
            regexp_extract(field, _FIELD, 2).try_cast("double").alias("weight"),
        ),
    )
    is_valid = "size(entries) > 0 AND forall(entries, entry -> abs(entry.weight) < double('inf'))"
    parsed = split_lines.withColumns(
        {"word": get("_fields", 0), "entries": entries}
    ).drop("_fields")
    return parsed.withColumn("accepted", expr(f"coalesce({is_valid}, false)"))


def extract_weights(parsed: DataFrame) -> DataFrame:
    """Return ``word``, ``label`` and ``weight`` for the last entry per label on each word's last accepted line."""
    latest_lines = get_latest_versions(
        parsed.where("accepted").select("word", "line_no", "entries"),
        ["word"],
        "line_no",
    )
    later_labels = "slice(entries.label, i + 2, size(entries))"
    deduplicated_entries = f"filter(entries, (entry, i) -> NOT array_contains({later_labels}, entry.label))"
    return latest_lines.selectExpr("word", f"inline({deduplicated_entries})")


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the weights from a model file or folder."""
    return extract_weights(
        materialize(parse_lines(read_lines(spark, path)).drop("line"))
    )


def format_lines(weights: DataFrame) -> DataFrame:
    """Format one ``line`` per ``word``, with fields sorted by label and weights that round-trip exactly."""
    label = col("label").cast("string")
    validated_label = when(label.rlike(rf"\A{STORABLE_LABEL}\z"), label).otherwise(
        raise_error(format_string("A model file cannot hold the label '%s'", label))
    )
    fields = sort_array(
        collect_list(
            struct(label, concat_ws(":", validated_label, "weight").alias("field"))
        )
    )
    return weights.groupBy("word").agg(
        concat_ws("\t", "word", fields["field"]).alias("line")
    )


def write_weights(weights: DataFrame, path: str) -> None:
    """Write ``word``, ``label`` and ``weight`` rows as a new folder of model files."""
    format_lines(weights).select("line").write.text(require_path(path), lineSep="\n")
