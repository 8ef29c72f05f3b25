"""Part-of-speech tagging using the most frequent tag of each token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline

from claimsift.functions import ColumnOrName
from claimsift.operators.lookup import Lookup

# Universal POS tag for words with an unknown part of speech.
UNKNOWN_TAG = "X"


def fit_tag_lexicon(tagged_docs: DataFrame, tokens_column: str = "tokens") -> DataFrame:
    """Find each token's most frequent tag in ``(token, tag)`` arrays, breaking ties by tag sort order.

    The result has the columns ``token``, ``tag``, ``tag_count`` and ``token_count``.
    """
    tag_counts_df = (
        tagged_docs.select(inline(tokens_column))
        .dropna()
        .groupBy("token", "tag")
        .agg(count("*").alias("tag_count"))
    )
    top_tags_df = tag_counts_df.groupBy("token").agg(
        expr("min(struct(-tag_count, tag, tag_count)) AS best"),
        F.sum("tag_count").alias("token_count"),
    )
    return top_tags_df.select("token", "best.tag", "best.tag_count", "token_count")


def build_tag_index(lexicon: DataFrame) -> Lookup:
    """Build a lookup from ``token`` to ``tag`` for a lexicon."""
    return Lookup.of(lexicon.select("token", "tag"), "token")


def tag_tokens(
    docs: DataFrame, tokens: ColumnOrName, tag_index: Lookup, output: str = "tags"
) -> DataFrame:
    """Add ``output`` with the tag of each token, in order. Other columns, such as labels, are preserved."""
    return tag_index.translate(docs, tokens, output, default=UNKNOWN_TAG)
