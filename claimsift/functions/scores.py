"""Compute predictions and losses from per-class scores."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    exp,
    get,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from claimsift.functions import ColumnOrName, as_column

# Scores are compared at this many decimals, so floating-point summation order cannot affect tie-breaking.
TIE_DECIMALS = 6


def is_finite(*values: ColumnOrName) -> Column:
    """Check that none of the values is null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return coalesce(
        reduce(operator.and_, (F.abs(value) < float("inf") for value in values)),
        lit(False),
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregations ignore them."""
    return when(is_finite(value), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def argmax_class(scores: ColumnOrName, classes: Sequence) -> Column:
    """Return the highest-scoring class (the first on ties). ``scores`` must follow the order of ``classes``."""
    if not classes:
        return lit(None).cast("string")
    return get(array(*map(lit, classes)), argmax(scores))


def cross_entropy(logits: Sequence[Column], label_index: Column) -> Column:
    """Compute the softmax cross-entropy loss, using log-sum-exp to avoid overflow on large logits."""
    max_logit = greatest(*logits)
    sum_exp = reduce(operator.add, (exp(logit - max_logit) for logit in logits))
    return log(sum_exp) + (max_logit - get(array(*logits), label_index))
