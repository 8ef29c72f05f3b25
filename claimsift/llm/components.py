"""Group duplicates by computing the connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from claimsift.runtime import materialize, materialize_with_metrics

_EDGES_PER_TASK = 1 << 18


def _deduplicate_edges(
    edges: DataFrame, num_partitions: int | None = None
) -> tuple[DataFrame, bool, int]:
    """Return distinct ``(high, low)`` edges without self-loops, whether any changed, and the target partition count."""
    endpoints = [
        greatest("left", "right").alias("high"),
        least("left", "right").alias("low"),
    ]
    distinct_df = (
        edges.where("left != right")
        .groupBy(*endpoints)
        .agg(bool_and("moved").alias("moved"))
    )
    materialized_df, metrics = materialize_with_metrics(
        distinct_df.coalesce(num_partitions) if num_partitions else distinct_df,
        moved=count_if("moved"),
        n=count("*"),
    )
    num_partitions = metrics["n"] // _EDGES_PER_TASK + 1
    return (
        materialized_df.drop("moved").coalesce(num_partitions),
        metrics["moved"] > 0,
        num_partitions,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(left, right)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each node's parent is the minimum of its smaller neighbors. The edge to the parent is then redirected to the
    grandparent, and every other edge to the parents of its endpoints, until only stars remain (Liu and Tarjan, 2019,
    "Simple Concurrent Labeling Algorithms for Connected Components"). The edge table never grows, path lengths halve
    on every iteration, and the neighbors of a high-degree node are only ever aggregated to their minimum.
    """
    edges, changed, num_partitions = _deduplicate_edges(
        edges.withColumn("moved", lit(True))
    )
    while changed:
        parents_df = materialize(
            edges.groupBy("high").agg(F.min("low")).coalesce(num_partitions)
        )
        joined_df = edges.join(parents_df.toDF("high", "parent"), "high").join(
            parents_df.toDF("low", "above"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        redirected_df = joined_df.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("left"),
            coalesce("above", "low").alias("right"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        edges, changed, num_partitions = _deduplicate_edges(
            redirected_df, num_partitions
        )
    return edges.toDF("node", "root")


def label_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (the smallest reachable ``doc_id``) to rows with ``doc_id`` and ``node``."""
    rooted_df = members.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return rooted_df.join(
        materialize(
            rooted_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        ),
        "root",
    )
