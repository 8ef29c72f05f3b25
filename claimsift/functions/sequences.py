"""Row-level operations on arrays of terms or IDs. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from claimsift.functions import ColumnOrName, as_column

Side = Literal["left", "right"]

_TERM_COUNTS_TYPE = "array<struct<term: string, occurrences: bigint>>"


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, avoiding per-element evaluation inside lambdas."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def ngrams(terms: ColumnOrName, min_n: int, max_n: int) -> Column:
    """Return all space-joined n-grams of ``min_n`` to ``max_n`` terms, ordered by increasing n."""
    if not 1 <= min_n <= max_n:
        raise ValueError(f"Not an n-gram range: {min_n} to {max_n}")
    ngrams_by_size = [as_column(terms)]
    for n in range(2, max_n + 1):
        num_ngrams = greatest(size(terms) - (n - 1), lit(0))
        prefixes = F.slice(ngrams_by_size[-1], 1, num_ngrams)
        last_terms = F.slice(terms, n, num_ngrams)
        ngrams_by_size.append(
            zip_with(
                prefixes,
                last_terms,
                lambda prefix, term: concat(prefix, lit(" "), term),
            )
        )
    return concat(*ngrams_by_size[min_n - 1 :]) if min_n < max_n else ngrams_by_size[-1]


def term_counts(terms: ColumnOrName) -> Column:
    """Count each distinct term, returning an array of ``(term, occurrences)`` structs."""

    def run_length_encode(sorted_terms: Column) -> Column:
        # A run ends after the i-th term if the next term differs; its length is the distance to the previous end.
        markers = transform(
            sorted_terms,
            lambda x, i: when(x == get(sorted_terms, i + 1), 0).otherwise(i + 1),
        )

        def to_entry(ends: Column, end: Column, run_index: Column) -> Column:
            length = end - coalesce(get(ends, run_index - 1), lit(0))
            return struct(
                element_at(sorted_terms, end).alias("term"),
                length.cast("bigint").alias("occurrences"),
            )

        return bind(
            array_remove(markers, 0),
            lambda ends: transform(ends, lambda end, i: to_entry(ends, end, i)),
        )

    def count_terms(items: Column) -> Column:
        # Most sentences have no duplicate terms, and checking for them is much cheaper than counting.
        unit_counts = arrays_zip(items, array_repeat(lit(1), size(items))).cast(
            _TERM_COUNTS_TYPE
        )
        all_distinct = size(array_distinct(items)) == size(items)
        return when(all_distinct, unit_counts).otherwise(
            bind(sort_array(items), run_length_encode)
        )

    return bind(terms, count_terms)


def pad_sequences(
    ids: ColumnOrName,
    length: int | Column,
    value: int | str = 0,
    pad: Side = "right",
    cut: Side = "right",
) -> Column:
    """Resize an array to ``length`` by padding the ``pad`` side with ``value`` or truncating the ``cut`` side."""
    if not {pad, cut} <= {"left", "right"}:
        raise ValueError("pad and cut must be 'left' or 'right'")
    length = lit(length)
    start = lit(1) if cut == "right" else greatest(size(ids) - length + 1, lit(1))
    truncated = F.slice(ids, start, length)
    padding = array_repeat(lit(value), length - size(ids))
    return concat(truncated, padding) if pad == "right" else concat(padding, truncated)
