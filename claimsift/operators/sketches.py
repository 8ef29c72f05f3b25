"""Memory-efficient corpus statistics. Only sketches and histograms are shuffled, never the n-grams themselves."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    xxhash64,
)

from claimsift.operators.features import explode_ngrams

# Per-partition sketches are pre-aggregated into this many groups, so no single task has to merge all of them.
_MERGE_GROUPS = 256
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def _ngrams(docs: DataFrame, min_n: int, max_n: int, terms_column: str) -> DataFrame:
    salted_df = docs.select(
        "label",
        terms_column,
        (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group"),
    )
    return explode_ngrams(salted_df, min_n, max_n, terms_column)


def approx_vocabulary_size(
    docs: DataFrame, max_n: int = 3, terms_column: str = "terms"
) -> DataFrame:
    """Compute exact ``occurrences`` and a ``distinct_estimate`` for each n-gram size, per label and for ``all``."""
    sketches_df = (
        _ngrams(docs, 1, max_n, terms_column)
        .groupBy("label", "n", "_merge_group")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg(xxhash64("term"), _HLL_BITS).alias("sketch"),
        )
    )
    scoped_df = sketches_df.withColumn("scope", explode(array("label", lit("all"))))
    return scoped_df.groupBy("scope", "n").agg(
        F.sum("occurrences").alias("occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def approx_frequent_ngrams(
    docs: DataFrame, n: int = 2, min_support: float = 0.001, terms_column: str = "terms"
) -> DataFrame:
    """Find the n-grams that make up at least ``min_support`` of a label's ``total``, using a frequent-items sketch.

    The sketch is sized so that the error in ``count_estimate`` is below ``0.25 * min_support * total``. Filtering at
    75% of ``min_support`` therefore gives no false negatives, and no false positives below half of ``min_support``.
    """
    max_items_tracked = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches_df = (
        _ngrams(docs, n, n, terms_column)
        .groupBy("label", "_merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
        )
    )
    merged_df = sketches_df.groupBy("label").agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    estimates_df = merged_df.selectExpr(
        "label",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (ngram, count_estimate)",
        "total",
    )
    return estimates_df.where(
        col("count_estimate") >= col("total") * (0.75 * min_support)
    )


def length_quantiles(
    df: DataFrame, group_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's row count (``texts``) and the nearest-rank ``length`` at each ``percentile``.

    Lengths have low cardinality, so their histogram is both exact and smaller than a quantile sketch.
    """
    histogram_df = df.groupBy(group_column, "length").count()
    window = Window.partitionBy(group_column)
    cumulative_df = histogram_df.withColumns(
        {
            "covered": F.sum("count").over(window.orderBy("length")),
            "texts": F.sum("count").over(window),
        }
    )
    candidates_df = cumulative_df.withColumn(
        "percentile", explode(array(*map(lit, percentiles)))
    )
    qualifying_df = candidates_df.where("covered * 100 >= texts * percentile")
    return qualifying_df.groupBy(group_column, "percentile", "texts").agg(
        F.min("length").alias("length")
    )
