"""Structured Streaming jobs.

The ``track_*`` functions consume any stream, incrementally update their table in ``folder`` and return it. When rerun
with the same folder, they resume from their checkpoint with exactly-once semantics. The ``stream_*`` jobs run
them on the tables in a data folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from claimsift.functions.scores import safe_divide
from claimsift.functions.text import tokenize
from claimsift.models.classifier import Preparation, SentenceClassifier
from claimsift.models.count_model import from_frequencies, save_count_model, to_weights
from claimsift.models.naive_bayes import fit_multinomial_bayes
from claimsift.models.parameters import EMBEDDING
from claimsift.operators.features import document_frequencies
from claimsift.operators.history import best_checkpoint
from claimsift.operators.lookup import Lookup
from claimsift.operators.normalize import Normalizer
from claimsift.operators.outcomes import attach_annotations, predict_from_scores
from claimsift.operators.vocabulary import term_index
from claimsift.plans.inputs import (
    IN_TRAIN,
    build_holdout_corpus,
    load_normalizer,
    load_named_sentences,
    get_latest_sentences,
    with_network_tokens,
)
from claimsift.plans.stores import open_frequency_store, open_loss_history_store
from claimsift.runtime import (
    resolve_output_folder,
    repartition_if_small,
    run_concurrently,
)
from claimsift.sources.files import JsonFolder, summarize_files
from claimsift.sources.keyed_store import KeyedStore, sum_by_key, keep_latest
from claimsift.sources.model_store import has_model
from claimsift.sources.tables import load_table, table_path, write_table
from claimsift.streaming.feeds import (
    process_available_batches,
    deduplicate_stream,
    read_table_stream,
)

__all__ = [
    "stream_best_checkpoint",
    "stream_classify_sentences",
    "stream_count_model",
    "stream_daily_accuracy",
    "stream_daily_unknown_words",
]

# A batch's ids are bucketed into about 2 ** _ID_RANGE_BITS ranges.
_ID_RANGE_BITS = 4


def _utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    ).alias("day")


def _build_id_range_filter(batch: DataFrame) -> Column:
    """Build a filter covering the batch's ids with several ranges, so one late id does not widen the others' range."""
    min_id, max_id = batch.selectExpr(
        "ifnull(min(id), 0)", "ifnull(max(id), 0)"
    ).first()
    bucket = shiftright("id", max((max_id - min_id).bit_length() - _ID_RANGE_BITS, 0))
    ranges = batch.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    return expr(
        " OR ".join(
            [
                "false",
                *(f"id BETWEEN {lower}L AND {upper}L" for _, lower, upper in ranges),
            ]
        )
    )


def track_predictions(
    stream: DataFrame, classifier: SentenceClassifier, folder: str
) -> DataFrame:
    """Upsert the prediction for the latest version of each sentence in a stream."""
    schema = {
        "sentence_id": "bigint",
        "received_at": "timestamp",
        "predicted": "string",
        "score": "double",
    }
    merge_strategy = keep_latest(["sentence_id"], "received_at")
    prediction_store = KeyedStore(
        stream.sparkSession, f"{folder}/predictions", schema, merge_strategy
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        prediction_store.upsert(
            classifier.transform(
                get_latest_sentences(batch, "received_at", "sentence")
            ),
            batch_id,
        )

    process_available_batches(
        stream.select("sentence_id", "received_at", "sentence"),
        f"{folder}/checkpoint",
        upsert_batch,
    )
    return prediction_store.read()


def track_word_counts(reviews: DataFrame, folder: str) -> DataFrame:
    """Maintain each word's document frequency per label over the labeled reviews."""
    frequency_store = open_frequency_store(reviews.sparkSession, f"{folder}/counts")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        frequency_store.upsert(
            document_frequencies(
                repartition_if_small(batch, "review_id"), tokenize("text")
            ),
            batch_id,
        )

    process_available_batches(
        reviews.where("label IS NOT NULL"), f"{folder}/checkpoint", upsert_batch
    )
    return frequency_store.read()


def track_daily_accuracy(
    outputs: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Maintain each model's accuracy per UTC day, from a stream of scores and a table of ``id`` and true ``label``.

    Each batch filters the labels to its own id ranges, which enables data skipping if the table is sorted by id.
    """
    schema = {
        "model": "string",
        "day": "date",
        "sentences": "bigint",
        "correct": "bigint",
    }
    daily_store = KeyedStore(
        outputs.sparkSession, f"{folder}/days", schema, sum_by_key(["model", "day"])
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        labeled = attach_annotations(batch, labels.where(_build_id_range_filter(batch)))
        daily_store.upsert(
            labeled.selectExpr(
                "model", "day", "1 AS sentences", "int(label = predicted) AS correct"
            ),
            batch_id,
        )

    predictions = predict_from_scores(outputs).where("predicted IS NOT NULL")
    deduplicated = deduplicate_stream(
        predictions.select("id", "model", "predicted", _utc_day("scored_at")),
        ["id", "model"],
    )
    process_available_batches(deduplicated, f"{folder}/checkpoint", upsert_batch)
    return daily_store.read().withColumn(
        "accuracy", safe_divide("correct", "sentences")
    )


def track_best_checkpoints(training_log: DataFrame, folder: str) -> DataFrame:
    """Maintain each training run's last step and best checkpoint.

    A resumed run may overwrite its best step with a worse loss, so all steps are stored and each batch recomputes
    the summaries of the affected runs. A run's steps are never collected on a single task, however long the run is.
    """
    step_store = open_loss_history_store(training_log.sparkSession, f"{folder}/steps")
    schema = {
        "run_id": "bigint",
        "last_step": "int",
        "best_step": "int",
        "best_valid_loss": "double",
        "as_of": "bigint",
    }
    run_store = KeyedStore(
        training_log.sparkSession,
        f"{folder}/runs",
        schema,
        keep_latest(["run_id"], "as_of"),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        _, affected_runs = run_concurrently(
            batch.sparkSession,
            lambda: step_store.upsert(batch, batch_id),
            lambda: Lookup.of(
                batch.select("run_id").distinct(),
                "run_id",
                low=F.min("run_id"),
                high=F.max("run_id"),
            ),
        )
        # The range filter lets the scan skip the row groups of old runs.
        in_range = col("run_id").between(
            affected_runs.totals["low"], affected_runs.totals["high"]
        )
        run_steps = step_store.read(
            only=lambda rows: affected_runs.join(rows.where(in_range), "inner")
        )
        run_store.upsert(
            best_checkpoint(run_steps).withColumn("as_of", lit(batch_id)), batch_id
        )

    process_available_batches(training_log, f"{folder}/checkpoint", upsert_batch)
    return run_store.read().drop("as_of")


def track_unknown_words(
    stream: DataFrame, vocabulary: Lookup, normalizer: Normalizer, folder: str
) -> DataFrame:
    """Maintain counts of delivered sentences, tokens and out-of-vocabulary tokens per UTC publication day."""
    schema = {
        "day": "date",
        "deliveries": "bigint",
        "tokens": "bigint",
        "unknown_tokens": "bigint",
    }
    daily_store = KeyedStore(
        stream.sparkSession, f"{folder}/days", schema, sum_by_key(["day"])
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        tokens = with_network_tokens(batch, normalizer).selectExpr(
            "day", "posexplode_outer(tokens) AS (place, term)"
        )
        counts = vocabulary.join(tokens).selectExpr(
            "day",
            "int(coalesce(place, 0) = 0) AS deliveries",
            "int(term IS NOT NULL) AS tokens",
            "int(term IS NOT NULL AND term_id IS NULL) AS unknown_tokens",
        )
        daily_store.upsert(counts, batch_id)

    keys = ["sentence_id", "received_at"]
    published = stream.where("published_at IS NOT NULL").select(
        *keys, "sentence", _utc_day("published_at")
    )
    process_available_batches(
        deduplicate_stream(published, keys), f"{folder}/checkpoint", upsert_batch
    )
    return daily_store.read().withColumn(
        "unknown_share", safe_divide("unknown_tokens", "tokens")
    )


def stream_classify_sentences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Classify incoming sentences with a multinomial naive Bayes model, fitted and saved on the first run."""
    folder = resolve_output_folder(spark, out_dir, "stream_classify_sentences")

    def load_or_fit_model() -> SentenceClassifier:
        if not has_model(spark, f"{folder}/model"):
            model = fit_multinomial_bayes(
                build_holdout_corpus(spark, data_dir).where(IN_TRAIN)
            )
            SentenceClassifier(
                model, Preparation(load_normalizer(spark, data_dir))
            ).save(f"{folder}/model")
        return SentenceClassifier.load(spark, f"{folder}/model")

    stream, classifier = run_concurrently(
        spark,
        lambda: read_table_stream(
            spark, data_dir, "incoming_sentences", f"{folder}/deliveries", batches
        ),
        load_or_fit_model,
    )
    return track_predictions(stream, classifier, folder)


def stream_count_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update the word-count sentiment model from a stream of labeled reviews and save it as a model file."""
    folder = resolve_output_folder(spark, out_dir, "stream_count_model")
    reviews = read_table_stream(
        spark, data_dir, "reviews", f"{folder}/deliveries", batches
    )
    model = from_frequencies(track_word_counts(reviews, folder))
    save_count_model(model, f"{folder}/model")
    return to_weights(model, "label_docs").withColumn(
        "label_docs", col("label_docs").cast("bigint")
    )


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Track each model's daily accuracy as its held-out scores stream in."""
    folder = resolve_output_folder(spark, out_dir, "stream_daily_accuracy")

    def load_sorted_labels() -> DataFrame:
        """Load the labels from a copy sorted by id, rebuilding it when the annotation files change."""
        fingerprint = summarize_files(
            spark, table_path(spark, data_dir, "relation_sentences")
        ).fingerprint
        labels_folder = JsonFolder(spark, f"{folder}/labels")
        if not labels_folder.has(f"_{fingerprint}.json"):
            labels = load_named_sentences(spark, data_dir).drop("sentence")
            write_table(
                labels.repartitionByRange("id").sortWithinPartitions("id"),
                labels_folder.path,
            )
            labels_folder.add_json(f"_{fingerprint}.json", fingerprint)
        return spark.read.schema("id bigint, label string").parquet(labels_folder.path)

    outputs, labels = run_concurrently(
        spark,
        lambda: read_table_stream(
            spark, data_dir, "heldout_outputs", f"{folder}/deliveries", batches
        ),
        load_sorted_labels,
    )
    return track_daily_accuracy(outputs, labels, folder)


def stream_best_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the training log and track each run's progress and best checkpoint."""
    folder = resolve_output_folder(spark, out_dir, "stream_best_checkpoint")
    training_log = read_table_stream(
        spark, data_dir, "training_log", f"{folder}/deliveries", batches
    )
    return track_best_checkpoints(training_log, folder)


def stream_daily_unknown_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    model: str = "bi_lstm",
) -> DataFrame:
    """Track the daily out-of-vocabulary rate of incoming text against a stored network's vocabulary."""
    folder = resolve_output_folder(spark, out_dir, "stream_daily_unknown_words")
    weights = load_table(spark, data_dir, "network_weights").where(
        col("model") == model
    )
    embedding = weights.where(col("tensor") == EMBEDDING)
    stream, vocabulary, normalizer = run_concurrently(
        spark,
        lambda: read_table_stream(
            spark, data_dir, "incoming_sentences", f"{folder}/deliveries", batches
        ),
        lambda: term_index(
            embedding.selectExpr("row_no AS term_id", "term"), unique=False
        ),
        lambda: load_normalizer(spark, data_dir),
    )
    return track_unknown_words(stream, vocabulary, normalizer, folder)
