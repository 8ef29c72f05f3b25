"""Vocabulary building and token encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    lit,
)

from claimsift.functions import ColumnOrName
from claimsift.operators.lookup import Lookup
from claimsift.operators.ranking import with_position

# Reserved vocabulary tokens.
UNKNOWN = "<unk>"
PADDING = "<pad>"


def distinct_vocabulary(docs: DataFrame, terms: ColumnOrName) -> DataFrame:
    """Return one row per distinct ``term`` in the corpus."""
    return docs.select(explode(array_distinct(terms)).alias("term")).distinct()


def count_terms(docs: DataFrame, terms: ColumnOrName) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` across the corpus."""
    # explode_outer prevents the optimizer from inferring a non-empty filter that would re-evaluate the tokenizer.
    exploded_df = docs.select(explode_outer(terms).alias("term")).where(
        "term IS NOT NULL"
    )
    return exploded_df.groupBy("term").agg(count("*").alias("occurrences"))


def ranked_vocabulary(
    docs: DataFrame,
    terms: ColumnOrName,
    min_count: int = 1,
    max_ids: int | None = None,
    reserved: Sequence[str] = (UNKNOWN, PADDING),
) -> DataFrame:
    """Return ``term_id``, ``term`` and ``occurrences``, numbering reserved tokens and then terms by descending count.

    Ties are broken by code point order. Terms with a count below ``min_count`` or an id >= ``max_ids`` are excluded.
    """
    frequent_df = count_terms(docs, terms).where(col("occurrences") >= min_count)
    ranked_df = with_position(frequent_df, [desc("occurrences"), "term"])
    vocabulary_df = ranked_df.selectExpr(
        f"position + {len(reserved)} AS term_id", "term", "occurrences"
    )
    if reserved:
        reserved_term = get(array(*map(lit, reserved)), expr("int(id)"))
        reserved_df = docs.sparkSession.range(0, len(reserved), numPartitions=1).select(
            "id", reserved_term, lit(0)
        )
        vocabulary_df = vocabulary_df.union(reserved_df)
    return (
        vocabulary_df
        if max_ids is None
        else vocabulary_df.where(col("term_id") < max_ids)
    )


def term_index(vocabulary: DataFrame, unique: bool = True) -> Lookup:
    """Build a term-to-id lookup. If ``unique`` is false, deduplicate terms by keeping the smallest id."""
    term_ids_df = vocabulary.selectExpr("term", "int(term_id)")
    if not unique:
        term_ids_df = (
            term_ids_df.where("term IS NOT NULL")
            .groupBy("term")
            .agg(F.min("term_id").alias("term_id"))
        )
    return Lookup.of(term_ids_df, "term")


def encode_tokens(
    docs: DataFrame,
    tokens: ColumnOrName,
    index: Lookup,
    output: str = "token_ids",
    unknown_id: int = 0,
) -> DataFrame:
    """Add ``output`` with each token's :func:`term_index` id, in order. Out-of-vocabulary tokens get ``unknown_id``."""
    return index.translate(docs, tokens, output, default=unknown_id)
