"""Jobs that label, split, sample and batch the annotated sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.labels import (
    collapse_labels,
    label_by_precedence,
    label_code,
    label_exclusive,
)
from claimsift.operators import batching, corpora, splits
from claimsift.plans.inputs import load_coded_sentences, load_named_sentences
from claimsift.sources.tables import load_table

__all__ = [
    "batch_shuffled",
    "class_distribution",
    "label_relations",
    "split_holdout",
    "split_stratified",
    "split_three_way",
    "undersample",
]


def _load_sentence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "relation_sentences").select("id")


def label_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sentence's class under both labeling rules, which differ on conflicting and missing flags."""
    return load_table(spark, data_dir, "relation_sentences").select(
        "id",
        label_by_precedence().alias("precedence_class"),
        label_exclusive().alias("exclusive_class"),
        label_code().alias("label_code"),
        collapse_labels(label_exclusive()).alias("collapsed_class"),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence count and proportion of each class, ranked by descending count."""
    return corpora.class_distribution(load_named_sentences(spark, data_dir))


def split_three_way(
    spark: SparkSession, data_dir: str, seed: int = splits.THREE_WAY_SEED
) -> DataFrame:
    """Split the sentences deterministically into train, dev and test sets with an exact 80/10/10 ratio."""
    return splits.split_three_way(_load_sentence_ids(spark, data_dir), seed=seed)


def split_holdout(
    spark: SparkSession, data_dir: str, seed: int = splits.HOLDOUT_SEED
) -> DataFrame:
    """Hold out exactly 20% of the sentences as a fixed test set for model comparison."""
    return splits.split_holdout(_load_sentence_ids(spark, data_dir), seed=seed)


def split_stratified(
    spark: SparkSession, data_dir: str, seed: int = splits.STRATIFIED_SEED
) -> DataFrame:
    """Split the sentences into train, valid and test sets (about 64/16/20), stratified by class."""
    return splits.split_stratified(
        load_coded_sentences(spark, data_dir).drop("sentence"), seed=seed
    )


def undersample(
    spark: SparkSession,
    data_dir: str,
    cap: int = 150,
    seed: int = splits.UNDERSAMPLE_SEED,
) -> DataFrame:
    """Add each sentence's class size and flag a random sample of at most ``cap`` sentences per class as ``kept``."""
    flagged_df = splits.undersample(
        load_named_sentences(spark, data_dir), cap, seed=seed
    )
    return corpora.with_class_size(flagged_df).select(
        "id", "label", "class_size", "kept"
    )


def batch_shuffled(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 10,
    size: int = 64,
    seed: int = 1234,
) -> DataFrame:
    """Assign the sentences to training batches, reshuffled for every epoch."""
    return batching.batch_shuffled(
        _load_sentence_ids(spark, data_dir), epochs, size, seed
    ).select("epoch", "id", "position", "batch")
