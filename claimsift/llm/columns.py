"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)

from claimsift.functions import ColumnOrName
from claimsift.operators.lookup import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def nest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added working ``columns``."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def release(df: DataFrame, *output_cols: str) -> DataFrame:
    """Undo :func:`nest_input_columns` and append ``output_cols``, replacing input columns of the same name."""
    output_names = {name.lower() for name in output_cols}
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *output_cols
    )


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize and measure one side of a join, and add a broadcast hint if it is within the broadcast threshold.

    Above the threshold both sides are reshuffled, which lets AQE split partitions skewed by a hot key.
    """
    lookup = Lookup.of(df, df.columns[0])
    return broadcast(lookup.table) if lookup.fits else lookup.table
