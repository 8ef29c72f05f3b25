"""Jobs that persist datasets, models, loss histories and word counts, and return the data read back from storage."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, pmod, xxhash64

from claimsift.functions.labels import CLASSES, SENTIMENTS
from claimsift.functions.text import tokenize
from claimsift.models.count_model import fit_count_model, save_count_model
from claimsift.models.tensors import TERMS, load_tensors, save_tensors
from claimsift.operators.corpora import build_and_union
from claimsift.operators.features import document_frequencies, with_overall_frequency
from claimsift.operators.lookup import Lookup
from claimsift.operators.splits import split_stratified
from claimsift.plans.inputs import load_coded_sentences, load_named_sentences
from claimsift.runtime import (
    collect_bounded,
    materialize,
    resolve_output_folder,
    repartition_if_small,
)
from claimsift.sources import tables
from claimsift.sources.keyed_store import KeyedStore, sum_by_key, keep_latest
from claimsift.sources.tables import SCHEMAS, load_table
from claimsift.sources.weights_file import read_weights

__all__ = [
    "history_store",
    "merge_document_frequencies",
    "model_store",
    "write_splits",
    "write_weights_tsv",
]

_MAX_MODELS = 1000


def open_loss_history_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open a loss history store that keeps the latest record for each run and step."""
    return KeyedStore(
        spark,
        path,
        SCHEMAS["training_log"],
        keep_latest(["run_id", "step"], "logged_at"),
    )


def open_frequency_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open a store that accumulates document frequencies per word and label across batches."""
    schema = {"word": "string", "label": "string", "label_docs": "bigint"}
    return KeyedStore(spark, path, schema, sum_by_key(["word", "label"]))


def _split_into_batches(rows: DataFrame, count: int, *columns: str) -> list[DataFrame]:
    """Split all rows deterministically into ``count`` disjoint batches by hashing ``columns``."""
    if count < 1:
        raise ValueError("There must be at least one batch")
    return [
        rows.where(pmod(xxhash64(*columns), lit(count)) == batch_index)
        for batch_index in range(count)
    ]


def write_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the unmodified sentences and their class codes as stratified train, valid and test CSV folders."""
    folder = resolve_output_folder(spark, out_dir, "write_splits")
    return tables.write_splits(
        split_stratified(load_coded_sentences(spark, data_dir)), f"{folder}/splits"
    )


def write_weights_tsv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the word-count model on all annotated sentences and export it as tab-separated model files."""
    path = f"{resolve_output_folder(spark, out_dir, 'write_weights_tsv')}/model"
    docs = repartition_if_small(load_named_sentences(spark, data_dir), "id").withColumn(
        "terms", tokenize("sentence")
    )
    save_count_model(fit_count_model(docs), path)
    return read_weights(spark, path)


def model_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each pretrained network to its own folder, with its vocabulary and class names, and reload them all."""
    folder = resolve_output_folder(spark, out_dir, "model_store")
    weights = load_table(spark, data_dir, "network_weights")
    has_terms_by_model = weights.groupBy("model").agg(bool_or(col("tensor") == TERMS))
    is_sentiment_model = dict(
        collect_bounded(has_terms_by_model, _MAX_MODELS, "models")
    )

    def save_and_load(model_name: str) -> DataFrame:
        path = f"{folder}/model-{quote(model_name, safe='')}"
        save_tensors(
            weights.where(col("model") == model_name),
            SENTIMENTS if is_sentiment_model[model_name] else CLASSES,
            path,
        )
        return load_tensors(spark, path)[0]

    return (
        build_and_union(spark, "model", is_sentiment_model, save_and_load)
        if is_sentiment_model
        else weights
    )


def history_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the training log into the loss history store in batches. The load is idempotent."""
    store = open_loss_history_store(
        spark, f"{resolve_output_folder(spark, out_dir, 'history_store')}/history"
    )
    training_log = load_table(spark, data_dir, "training_log")
    for batch in _split_into_batches(
        training_log, batches, "run_id", "step", "logged_at"
    ):
        store.upsert(batch)
    return store.read()


def merge_document_frequencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally merge batches of labeled reviews into the stored document frequencies per label.

    Each batch is tracked by its review ids. Rerunning with the same output folder, whether on an appended table or
    a different one, adds only the reviews that have not been processed yet.
    """
    folder = resolve_output_folder(spark, out_dir, "merge_document_frequencies")
    store = open_frequency_store(spark, f"{folder}/counts")
    reviews = load_table(spark, data_dir, "reviews").where("label IS NOT NULL")
    if store.next_batch_id:
        # A batch's ids are written before its counts, so ignore ids from batches the store has not committed.
        processed_ids = spark.read.parquet(f"{folder}/ids").where(
            col("batch") < store.next_batch_id
        )
        new_ids = Lookup.of(
            reviews.select("review_id").join(processed_ids, "review_id", "left_anti"),
            "review_id",
        )
        if not new_ids.rows:
            return with_overall_frequency(store.read())
        reviews = materialize(new_ids.join(reviews, "inner"))
    for batch in _split_into_batches(reviews, batches, "review_id"):
        tables.write_table(
            batch.select("review_id"), f"{folder}/ids/batch={store.next_batch_id}"
        )
        store.upsert(
            document_frequencies(
                repartition_if_small(batch, "review_id"), tokenize("text")
            ),
            store.next_batch_id,
        )
    return with_overall_frequency(store.read())
