"""Jobs that encode sentences as padded token id sequences. Each job also writes its vocabulary."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.sequences import pad_sequences
from claimsift.functions.text import basic_terms
from claimsift.models.preparation import TextPreparation
from claimsift.operators.batching import batch_by_length, batch_in_order
from claimsift.operators.lookup import Lookup
from claimsift.operators.ranking import RowOrder
from claimsift.operators.splits import split_holdout
from claimsift.operators.vocabulary import (
    PADDING,
    UNKNOWN,
    encode_tokens,
    ranked_vocabulary,
    term_index,
)
from claimsift.plans.datasets import cause_dataset
from claimsift.plans.ingest import load_uploaded_records
from claimsift.plans.inputs import IN_TRAIN, load_coded_sentences, load_normalizer
from claimsift.runtime import (
    materialize,
    resolve_output_folder,
    repartition_if_small,
    run_concurrently,
)
from claimsift.sources.records import parse_splits
from claimsift.sources.tables import write_table

__all__ = ["prepare_fixed_sequences", "prepare_pooled_sequences", "prepare_sequences"]

# Special tokens in id order, for the recurrent networks and the zero-padded encodings respectively.
RECURRENT_SPECIAL_TOKENS = (UNKNOWN, PADDING)
ZERO_PADDED_SPECIAL_TOKENS = (PADDING, UNKNOWN)
POOLED_LENGTH = 50
NO_PREPROCESSING = TextPreparation()


class EncodedDataset(NamedTuple):
    """Rows with ``sentence`` replaced by ``token_ids``, along with the vocabulary and its unknown-token id.

    ``preparation`` describes how raw sentences are preprocessed and tokenized.
    """

    rows: DataFrame
    vocabulary: Lookup
    unknown_id: int
    preparation: TextPreparation
    is_materialized: bool = False

    def materialized(self) -> EncodedDataset:
        """Return the dataset with its rows materialized to avoid recomputation."""
        return (
            self
            if self.is_materialized
            else self._replace(rows=materialize(self.rows), is_materialized=True)
        )


def _encode(
    dataset: DataFrame,
    preparation: TextPreparation,
    reserved: tuple[str, ...],
    **vocabulary_limits: int,
) -> EncodedDataset:
    tokens = preparation.split()
    unknown_id = reserved.index(UNKNOWN)
    vocabulary = term_index(
        ranked_vocabulary(
            dataset.where(IN_TRAIN), tokens, reserved=reserved, **vocabulary_limits
        )
    )
    rows = encode_tokens(dataset, tokens, vocabulary, unknown_id=unknown_id).drop(
        "sentence"
    )
    return EncodedDataset(rows, vocabulary, unknown_id, preparation)


def encode_recurrent(
    dataset: DataFrame,
    min_count: int = 3,
    preparation: TextPreparation = NO_PREPROCESSING,
) -> EncodedDataset:
    """Encode sentences already preprocessed by ``preparation``, using a vocabulary of frequent training tokens."""
    return _encode(dataset, preparation, RECURRENT_SPECIAL_TOKENS, min_count=min_count)


def encode_pooled(
    dataset: DataFrame,
    length: int = POOLED_LENGTH,
    max_ids: int = 40_000,
    preparation: TextPreparation = NO_PREPROCESSING,
) -> EncodedDataset:
    """Encode preprocessed sentences as exactly ``length`` ids, left-padded, using a size-limited vocabulary."""
    preparation = replace(preparation, tokenizer="spaced", length=length)
    encoded = _encode(dataset, preparation, ZERO_PADDED_SPECIAL_TOKENS, max_ids=max_ids)
    return encoded._replace(
        rows=encoded.rows.withColumn(
            "token_ids", pad_sequences("token_ids", length, pad="left")
        )
    )


def prepare_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_count: int = 3,
    batch_size: int = 32,
) -> DataFrame:
    """Encode the uploaded train, valid and test files as length-bucketed batches, each padded to its longest row."""
    folder = resolve_output_folder(spark, out_dir, "prepare_sequences")
    parsed = parse_splits(load_uploaded_records(spark, data_dir, "split"))
    accepted_df = materialize(
        parsed.select("record_id", "split", "accepted", "label", "sentence")
    ).where("accepted")
    encoded = encode_recurrent(accepted_df, min_count)
    padding_id = RECURRENT_SPECIAL_TOKENS.index(PADDING)
    batches = batch_by_length(
        materialize(encoded.rows),
        "token_ids",
        batch_size,
        padding_id,
        "record_id",
        ["split"],
    )
    batches = batches.select(
        "record_id", "split", "label", "batch", "length", "token_ids"
    )
    saved_batches, _ = run_concurrently(
        spark,
        lambda: write_table(batches, f"{folder}/batches", ["split"]),
        lambda: write_table(encoded.vocabulary.table, f"{folder}/vocabulary"),
    )
    return saved_batches


def prepare_fixed_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: int = 20,
    batch_size: int = 64,
    seed: int = 2022,
) -> DataFrame:
    """Encode and batch the annotated sentences as ``length`` ids each, building the vocabulary from train and test."""
    folder = resolve_output_folder(spark, out_dir, "prepare_fixed_sequences")
    sentences, normalizer = run_concurrently(
        spark,
        lambda: split_holdout(load_coded_sentences(spark, data_dir), seed=seed),
        lambda: load_normalizer(spark, data_dir),
    )
    normalized = normalizer.normalize(repartition_if_small(sentences, "id"))
    docs = materialize(
        normalized.select(
            "id", "split", "label", basic_terms("sentence").alias("tokens")
        )
    )
    vocabulary = term_index(
        ranked_vocabulary(docs, "tokens", reserved=ZERO_PADDED_SPECIAL_TOKENS)
    )
    encoded = encode_tokens(docs, "tokens", vocabulary).drop("tokens")
    padded = encoded.withColumn("token_ids", pad_sequences("token_ids", length))
    with_sort_key = padded.withColumn("order", RowOrder.shuffled("id", seed).key)
    batches, _ = run_concurrently(
        spark,
        lambda: batch_in_order(
            materialize(with_sort_key), ["order"], batch_size, ["split"]
        ),
        lambda: write_table(vocabulary.table, f"{folder}/vocabulary"),
    )
    return batches.select("id", "split", "label", "batch", "token_ids")


def prepare_pooled_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: int = POOLED_LENGTH,
    max_ids: int = 40_000,
) -> DataFrame:
    """Encode the cause dataset for the averaged-embedding network, building the vocabulary from the train split."""
    folder = resolve_output_folder(spark, out_dir, "prepare_pooled_sequences")
    encoded = encode_pooled(
        repartition_if_small(cause_dataset(spark, data_dir), "id"), length, max_ids
    )
    write_table(encoded.vocabulary.table, f"{folder}/vocabulary")
    return encoded.rows.select("id", "split", "label", "token_ids")
