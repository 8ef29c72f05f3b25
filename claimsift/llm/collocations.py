"""Collocation mining: find the phrases with the strongest word association in each language.

A phrase's score is the minimum Dice coefficient ``2a / (l + r)`` over its two-way splits, in millionths, where ``a`` is
the phrase count and ``l`` and ``r`` are the counts of the two parts. Counts come from ``prefix_free``; all later steps
are joins over frequent phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from claimsift.llm.columns import prepare_join_side, to_valid_utf8
from claimsift.llm.prefix_free import (
    ParsingConfig,
    chunk_dictionary,
    find_frequent_ngrams,
)
from claimsift.runtime import materialize

UNKNOWN_LANGUAGE = "und"
_SCORE_SCALE = 1_000_000
# Top phrases are first selected within this many salt buckets, so that no single task ranks an entire language.
_TOP_K_SALT_BUCKETS = 256


def _subphrase_key(first: Column | int, length: Column) -> Column:
    """Build the join key for the slice of ``words`` with the given ``length``, starting at 1-based index ``first``."""
    return struct(
        col("lang"), array_join(F.slice("words", first, length), " ").alias("phrase")
    )


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer candidate that accounts for at least ``percent`` of their occurrences."""
    num_words = size("words")
    lengths_df = candidates.where(num_words > 2).withColumn(
        "length", explode(sequence(lit(2), num_words - 1))
    )
    spans_df = lengths_df.withColumn(
        "first", explode(sequence(lit(1), num_words - col("length") + 1))
    )
    by_subphrase = spans_df.groupBy(
        "lang", _subphrase_key(col("first"), col("length"))["phrase"].alias("phrase")
    )
    joined_df = candidates.join(
        by_subphrase.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    decimals = {name: col(name).cast("decimal(20, 0)") for name in ("a", "longer")}
    return joined_df.where(
        decimals["longer"].isNull()
        | (100 * decimals["longer"] < percent * decimals["a"])
    ).drop("longer")


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits_df = candidates.withColumn("k", explode(sequence(lit(1), size("words") - 1)))
    k = col("k")
    for name, key in {
        "l": _subphrase_key(1, k),
        "r": _subphrase_key(k + 1, size("words") - k),
    }.items():
        # Both sides are reshuffled, so AQE can split partitions skewed by hot keys such as "the".
        splits_df = (
            splits_df.withColumn("key", key)
            .join(counts.toDF("key", name).hint("merge"), "key")
            .drop("key")
        )
    decimals = {name: f"CAST({name} AS decimal(20, 0))" for name in "alr"}
    score = expr(
        f"({2 * _SCORE_SCALE} * {decimals['a']}) DIV ({decimals['l']} + {decimals['r']})"
    ).alias("score")
    weakest_df = splits_df.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "k", "l", "r")).alias("cut")
    )
    return weakest_df.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _select_top_phrases(scored_df: DataFrame, top: int) -> DataFrame:
    sort_order = desc("score"), desc("a"), "phrase"
    for partition_cols in (
        ["lang", pmod(xxhash64("phrase"), lit(_TOP_K_SALT_BUCKETS))],
        ["lang"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_order)
        )
        scored_df = scored_df.withColumn("rank", rank).where(col("rank") <= top)
    return scored_df.withColumn("rank", col("rank").cast("long"))


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    top: int = 2000,
    absorb_percent: int = 80,
    parsing: ParsingConfig = ParsingConfig(),
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, ranked by ``score``, then by count ``a``, then in byte order.

    Texts are split into segments at ``.,;:!?`` and line breaks, then tokenized on spaces and tabs; only A to Z are
    lowercased. A candidate is an n-gram of 2 to ``parsing.max_words`` words within a segment that occurs at least
    ``min_count`` times, including overlaps. It is dropped if a longer candidate contains it and has at least
    ``absorb_percent`` of its count. Each row also has its 1-based ``rank``, the counts ``l`` and ``r`` of its
    lowest-scoring split (the leftmost on ties), and the language's total word count ``n``. All arithmetic is exact.

    Only ``text`` and ``lang`` are read. Null text is treated as empty and a null language as "und". Duplicate rows are
    counted separately, and a table or language without candidates yields no rows.
    """
    texts_df = docs.select(
        make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE))), to_valid_utf8()
    )
    dictionary_df = materialize(
        chunk_dictionary(texts_df.toDF("corpus", "text"), parsing)
    )
    key = struct(col("corpus").alias("lang"), "phrase").alias("key")
    counts_df = materialize(
        find_frequent_ngrams(dictionary_df, min_count, parsing).select(key, "count")
    )

    phrases_df = counts_df.select(
        "key.*", split("key.phrase", " ").alias("words"), col("count").alias("a")
    )
    candidates_df = _drop_subsumed_phrases(
        phrases_df.where(size("words") > 1), absorb_percent
    )
    totals_df = dictionary_df.groupBy(col("corpus").alias("lang")).agg(
        expr("sum(owned * frequency) AS n")
    )
    ranked_df = _select_top_phrases(
        _score_weakest_splits(candidates_df, counts_df), top
    ).join(prepare_join_side(totals_df), "lang")
    return ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
