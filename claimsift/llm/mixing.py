"""Weighted sampling of a training mixture from a tree of sources.

The tree has one level per column, such as domain, language and source. A node's token budget is split among its
children by weight. Budget that exceeds a child's capacity is redistributed to its siblings, and goes to the parent's
siblings only once they are all at capacity. Each leaf then samples its documents in a different seeded order per
epoch until its budget is exhausted. Only built-in Spark expressions are used, and texts are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    try_element_at,
    when,
    xxhash64,
)

from claimsift.llm.columns import (
    WORD_PATTERN,
    nest_input_columns,
    prepare_join_side,
    release,
)
from claimsift.runtime import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a mixture.

    ``weights`` maps each level's column, from the root down, to the relative weights of its values. Null and
    unlisted values use ``default_weight``, and a weight of 0 excludes a branch. The budget is ``total_tokens`` if
    set, otherwise ``corpus_share`` times the input token count. Each leaf is capped at ``max_epochs`` epochs, even
    if that leaves the budget unmet.
    """

    weights: Mapping[str, Mapping[str, float]]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    default_weight: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        explicit_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        values = [
            *explicit_weights,
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if not self.weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "A mixture needs at least one level, and finite weights and budgets of 0 or more"
            )

    def weight(self, path: Column, level: int) -> Column:
        """Return the weight of the node at ``level`` of ``path``, relative to its siblings."""
        level_weights = list(self.weights.values())[level]
        names = lit([str(name) for name in level_weights]).cast("array<string>")
        weights = lit([float(weight) for weight in level_weights.values()]).cast(
            "array<double>"
        )
        return coalesce(
            try_element_at(map_from_arrays(names, weights), path[level]),
            lit(self.default_weight),
        )


def _add_mixture_columns(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    return nest_input_columns(
        docs,
        path=array(*(col(level).cast("string") for level in config.weights)),
        n_tokens=greatest(token_count.cast("long"), lit(0)),
        identity=xxhash64("doc_id", "text"),
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capping each at its capacity (water-filling)."""
    sibling_window = Window.partitionBy("parent")
    sort_keys = [col("capacity") / col("weight"), col("node")]
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(*sort_keys)
    ) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*(key.desc() for key in sort_keys))
    )
    # Each rate assumes exactly the preceding siblings are at capacity. Wrong assumptions underestimate, so use the max.
    rates = nodes.withColumn(
        "rate", (col("offer") - preceding_capacity) / remaining_weight
    )
    return rates.select(
        "node",
        least("capacity", F.max("rate").over(sibling_window) * col("weight")).alias(
            "budget"
        ),
    )


def _compute_leaf_budgets(df: DataFrame, config: MixtureConfig) -> DataFrame:
    leaf_totals = df.groupBy("path").agg(F.sum("n_tokens").alias("available"))
    leaves, metrics = materialize_with_metrics(
        leaf_totals, tokens=coalesce(F.sum("available"), lit(0))
    )
    total_budget = (
        config.corpus_share * metrics["tokens"]
        if config.total_tokens is None
        else config.total_tokens
    )

    levels = range(len(config.weights))
    eligible = leaves.where(
        least("available", *(config.weight(col("path"), level) for level in levels)) > 0
    )
    budgets = None
    for level in levels:
        capacity = (F.sum("available") * float(config.max_epochs)).alias("capacity")
        nodes = eligible.groupBy(F.slice("path", 1, level + 1).alias("node")).agg(
            capacity
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, level),
                "weight": config.weight(col("node"), level),
            }
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("offer", lit(float(total_budget)))
            )
        else:
            budgets = _allocate_sibling_budgets(
                nodes.join(budgets.toDF("parent", "offer"), "parent")
            )
    rounded_budget = coalesce(F.round("budget").cast("long"), lit(0))
    return leaves.join(budgets.toDF("path", "budget"), "path", "left").withColumn(
        "budget", rounded_budget
    )


def plan_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's ``path``, ``available`` tokens and token ``budget``, as used by :func:`mix_documents`."""
    return _compute_leaf_budgets(_add_mixture_columns(docs, config, tokens), config)


def _sampling_key(config: MixtureConfig, epoch_col: str) -> Column:
    return xxhash64(lit(config.seed), epoch_col, "identity")


def _find_budget_cutoff(df: DataFrame, key: str) -> DataFrame:
    """Find the ``key`` where each leaf's ``rest`` budget runs out, with that key's token count and remaining budget."""
    totals = df.groupBy("path", "rest", key).agg(F.sum("n_tokens").alias("n_tokens"))
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(key)
    ) - col("n_tokens")
    return totals.withColumn("rest", col("rest") - preceding_tokens).where(
        "rest >= 0 AND rest < n_tokens"
    )


def _find_partial_epoch_cutoffs(
    df: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find each leaf's partial epoch cutoff. A histogram locates its bucket, so only that bucket is sorted."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.join(plan, "path").withColumn(
        "draw", _sampling_key(config, "full_epochs")
    )
    keyed = keyed.withColumn(
        "stretch", shiftright("draw", 64 - n_partitions.bit_length())
    )
    cutoff_buckets = prepare_join_side(
        _find_budget_cutoff(keyed, "stretch").select("path", "stretch", "rest")
    )
    cutoffs = _find_budget_cutoff(
        keyed.drop("rest").join(cutoff_buckets, ["path", "stretch"]), "draw"
    )
    return cutoffs.selectExpr(
        "path", "draw AS last_draw", "2 * rest >= n_tokens AS takes_last"
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return a row per sampled document and epoch, adding ``n_tokens``, 0-based ``epoch`` and the sort key ``draw``.

    ``tokens`` is the document size and defaults to the word count. Each leaf contributes full epochs plus the prefix
    of the next epoch, in ``draw`` order, that comes closest to its budget, so the error is at most half a document.
    The result is deterministic for a given seed and input, regardless of partitioning.

    A null level value is treated as a regular node. Rows without tokens, including null and empty texts, are never
    sampled. Rows with the same ``doc_id`` and text all count and are sampled together; null ids are treated like any
    other id. Empty input produces empty output, and output columns overwrite input columns of the same name.
    """
    df = _add_mixture_columns(docs, config, tokens)
    doc_sizes = materialize(df.drop("row"))
    leaves = _compute_leaf_budgets(doc_sizes, config).where("budget > 0")
    plan = prepare_join_side(
        leaves.selectExpr(
            "path", "budget DIV available AS full_epochs", "budget % available AS rest"
        )
    )
    plan = prepare_join_side(
        _find_partial_epoch_cutoffs(doc_sizes, plan, config).join(plan, "path")
    )

    sort_key = _sampling_key(config, "full_epochs")
    cutoff = col("last_draw")
    n_epochs = col("full_epochs") + (
        (sort_key < cutoff) | ((sort_key == cutoff) & col("takes_last"))
    ).cast("long")
    epochs = when(
        (n_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0).cast("long"), n_epochs - 1),
    )
    sampled = df.join(plan, "path").withColumn("epoch", explode(epochs))
    return release(
        sampled.withColumn("draw", _sampling_key(config, "epoch")),
        "n_tokens",
        "epoch",
        "draw",
    )
