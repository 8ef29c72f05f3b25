"""Strict CSV field parsing. ``from_csv`` silently repairs broken quoting, so it cannot detect malformed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    trim,
    when,
)

from claimsift.functions import ColumnOrName
from claimsift.functions.sequences import bind

# Matches a field and its comma directly after the previous match: quoted (inner quotes doubled) or unquoted.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def _unquote(field: Column, null_values: list[str]) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin(null_values), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_csv_fields(record: ColumnOrName, keep_quoted_empty: bool = False) -> Column:
    """Split a record into untrimmed fields, with null for empty ones. Return null if the quoting is malformed."""
    null_values = [""] if keep_quoted_empty else ["", '""']
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)

    def unquote_if_valid(fields: Column) -> Column:
        is_fully_parsed = octet_length(array_join(fields, ",")) == octet_length(record)
        return when(
            is_fully_parsed,
            transform(fields, lambda field: _unquote(field, null_values)),
        )

    return bind(raw_fields, unquote_if_valid)


def get_shape_error(record: Column, fields: Column, num_fields: int | Column) -> Column:
    """Return an error code if :func:`parse_csv_fields` did not produce ``num_fields`` fields, otherwise null."""
    return (
        when(size(fields) == num_fields, None)
        .when(trim(record) == "", "blank_line")
        .when(fields.isNull(), "broken_quoting")
        .when(size(fields) < num_fields, "too_few_fields")
        .otherwise("too_many_fields")
    )


def digits_pattern(max_digits: int) -> str:
    """Return a regex matching 1 to ``max_digits`` ASCII digits."""
    return f"[0-9]{{1,{max_digits}}}"


def is_digits(field: Column, max_digits: int) -> Column:
    """Check whether the field consists of 1 to ``max_digits`` ASCII digits."""
    return field.rlike(rf"\A{digits_pattern(max_digits)}\z")


def is_decimal(field: Column) -> Column:
    """Check whether the field consists of ASCII digits with an optional minus sign and fractional part."""
    return field.rlike(rf"\A{DECIMAL_PATTERN}\z")
