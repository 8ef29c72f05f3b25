"""Derive class labels from annotation flags and crowd scores. Comparisons with null or NaN are treated as false."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    format_string,
    lit,
    nanvl,
    raise_error,
    when,
)

from claimsift.functions import ColumnOrName, as_column

# Class names, ordered by label index.
CLASSES = ("cause", "treat", "neutral")
SENTIMENTS = ("negative", "positive")
BINARY = (0, 1)

# Maps each relation to its flag column.
RELATION_FLAGS = {"cause": "is_cause", "treat": "is_treat"}


def label_by_precedence(
    is_cause: ColumnOrName = "is_cause", is_treat: ColumnOrName = "is_treat"
) -> Column:
    """Return the relation whose flag is 1, or ``neutral`` if neither is. ``treat`` takes precedence over ``cause``."""
    return (
        when(as_column(is_treat) == 1, "treat")
        .when(as_column(is_cause) == 1, "cause")
        .otherwise("neutral")
    )


def label_exclusive(
    is_cause: ColumnOrName = "is_cause", is_treat: ColumnOrName = "is_treat"
) -> Column:
    """Return the flagged relation, or ``neutral`` if both flags are set, neither is set or either is missing."""
    # Spark orders NaN above every number, so convert it to null before comparing.
    cause, treat = (nanvl(flag, lit(None)) for flag in (is_cause, is_treat))
    return (
        when((cause < 1) & (treat > 0), "treat")
        .when((cause > 0) & (treat < 1), "cause")
        .otherwise("neutral")
    )


def label_by_score(score: ColumnOrName = "crowd", threshold: float = 0.0) -> Column:
    """Return 0 if the score is below ``threshold``, otherwise 1. Missing scores are labeled 1."""
    return when(as_column(score) < threshold, 0).otherwise(1)


def to_binary_flag(flag: ColumnOrName) -> Column:
    """Return the flag as an integer if it is exactly 0 or 1, otherwise null."""
    return when(as_column(flag) == 0, 0).when(as_column(flag) == 1, 1)


def encode_labels(label: ColumnOrName, classes: Sequence = CLASSES) -> Column:
    """Encode the label as its zero-based index in ``classes``. An unknown or null label fails the job."""
    label = as_column(label)
    position = array_position(array(*map(lit, classes)), label)
    error_message = format_string("The class %s has no code", label)
    return (
        when(position > 0, position - 1)
        .otherwise(raise_error(error_message))
        .cast("int")
    )


def label_code() -> Column:
    """Return the encoded :func:`label_exclusive` label, the target of the three-class sequence models."""
    return encode_labels(label_exclusive())


def collapse_labels(
    label: ColumnOrName, keep: str = "neutral", merged_label: str = "non_neutral"
) -> Column:
    """Map every class except ``keep`` to ``merged_label``, preserving nulls."""
    return when(as_column(label) == keep, keep).when(
        as_column(label).isNotNull(), merged_label
    )
