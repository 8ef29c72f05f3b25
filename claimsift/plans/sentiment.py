"""Jobs that train and evaluate word-count and bag-of-words classifiers on film reviews and long documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, sort_array

from claimsift.functions.labels import SENTIMENTS
from claimsift.functions.scores import argmax_class
from claimsift.functions.text import split_words, tokenize
from claimsift.models import bag_of_words
from claimsift.models.count_model import (
    fit_count_model,
    from_weights,
    load_count_model,
    save_count_model,
    to_weights,
)
from claimsift.models.linear import LinearModel
from claimsift.models.tensors import load_tensors, save_tensors
from claimsift.operators.corpora import filter_classes
from claimsift.operators.metrics import (
    binary_metrics,
    class_metrics,
    confusion_counts,
    log_loss,
    match_counts,
)
from claimsift.operators.splits import split_three_way
from claimsift.plans.ingest import ingest_weights, load_model_lines
from claimsift.plans.inputs import IN_TEST, IN_TRAIN, load_normalizer
from claimsift.runtime import (
    materialize,
    resolve_output_folder,
    repartition_if_small,
    run_concurrently,
)
from claimsift.sources.tables import load_table, write_table
from claimsift.sources.weights_file import parse_lines, extract_weights

__all__ = [
    "count_nb_explain",
    "count_nb_predict",
    "document_language_report",
    "evaluate_count_model",
    "evaluate_stored_bow_model",
    "evaluate_stored_count_model",
    "train_bow_model",
    "train_count_model",
]


def _with_tokens(texts: DataFrame, id_column: str = "review_id") -> DataFrame:
    return (
        repartition_if_small(texts, id_column)
        .withColumn("terms", tokenize("text"))
        .drop("text")
    )


def _with_terms(spark: SparkSession, data_dir: str, reviews: DataFrame) -> DataFrame:
    normalized = load_normalizer(spark, data_dir).normalize(
        repartition_if_small(reviews, "review_id"), "text", lowercase=True
    )
    return normalized.withColumn("terms", split_words("text")).drop("text")


def _load_labeled_reviews(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the labeled reviews and write the unlabeled ones to quarantine."""
    reviews = load_table(spark, data_dir, "reviews")
    write_table(reviews.where("label IS NULL"), f"{folder}/quarantine/reviews")
    return reviews.where("label IS NOT NULL")


def _load_pretrained_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> LinearModel:
    return from_weights(
        extract_weights(
            materialize(
                parse_lines(load_model_lines(spark, data_dir, model_path)).drop("line")
            )
        )
    )


def _evaluate_model(model: LinearModel, reviews: DataFrame, folder: str) -> DataFrame:
    predictions = model.transform(_with_tokens(reviews)).select(
        "review_id", "label", "predicted"
    )
    return match_counts(write_table(predictions, f"{folder}/predictions"))


def train_count_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    save_path: str | None = None,
) -> DataFrame:
    """Train the word-count classifier on the training reviews, save it as text and return its weights."""
    folder = resolve_output_folder(spark, out_dir, "train_count_model")
    reviews = split_three_way(
        _load_labeled_reviews(spark, data_dir, folder), "review_id"
    )
    model = fit_count_model(_with_tokens(reviews.where(IN_TRAIN)))
    save_count_model(model, f"{folder}/model" if save_path is None else save_path)
    return to_weights(model)


def evaluate_count_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    split: bool = True,
) -> DataFrame:
    """Evaluate a saved word-count model on the test reviews, or on all labeled reviews if ``split`` is false.

    If ``model_path`` is not given, a model is first trained and saved, then reloaded for evaluation.
    """
    folder = resolve_output_folder(spark, out_dir, "evaluate_count_model")
    reviews = _load_labeled_reviews(spark, data_dir, folder)
    if split or model_path is None:
        reviews = split_three_way(reviews, "review_id")
    if model_path is None:
        model_path = f"{folder}/model"
        save_count_model(
            fit_count_model(_with_tokens(reviews.where(IN_TRAIN))), model_path
        )
    return _evaluate_model(
        load_count_model(spark, model_path),
        reviews.where(IN_TEST) if split else reviews,
        folder,
    )


def evaluate_stored_count_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Evaluate the pretrained word-count model from ``data_dir`` (or ``model_path``) on all labeled reviews."""
    folder = resolve_output_folder(spark, out_dir, "evaluate_stored_count_model")
    model, reviews = run_concurrently(
        spark,
        lambda: from_weights(
            ingest_weights(
                load_model_lines(spark, data_dir, model_path),
                f"{folder}/quarantine/lines",
            )
        ),
        lambda: _load_labeled_reviews(spark, data_dir, folder),
    )
    return _evaluate_model(model, reviews, folder)


def count_nb_predict(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every review for each label of the pretrained word-count model and flag the predicted label."""
    reviews = _with_tokens(load_table(spark, data_dir, "reviews").drop("label"))
    return _load_pretrained_model(spark, data_dir, model_path).class_scores(reviews)


def count_nb_explain(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each review token's contribution to each label's score under the pretrained word-count model."""
    reviews = _with_tokens(load_table(spark, data_dir, "reviews").drop("label"))
    return _load_pretrained_model(spark, data_dir, model_path).explain(reviews)


def document_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the word-count classifier for language detection and report its metrics on the test documents."""
    documents = load_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang AS label"
    )
    documents = split_three_way(documents.where("label IS NOT NULL"), "doc_id")
    model = fit_count_model(_with_tokens(documents.where(IN_TRAIN), "doc_id"))
    return class_metrics(
        confusion_counts(
            model.transform(_with_tokens(documents.where(IN_TEST), "doc_id"))
        )
    )


def train_bow_model(
    spark: SparkSession,
    data_dir: str,
    save_path: str | None = None,
    max_words: int = 3000,
) -> DataFrame:
    """Train and save a bag-of-words softmax sentiment classifier, then reload it and score the test reviews."""
    save_path = (
        f"{resolve_output_folder(spark, None, 'train_bow_model')}/model"
        if save_path is None
        else save_path
    )
    reviews = split_three_way(
        filter_classes(load_table(spark, data_dir, "reviews"), SENTIMENTS), "review_id"
    )
    docs = materialize(_with_terms(spark, data_dir, reviews))
    save_tensors(
        bag_of_words.fit_tensors(docs.where(IN_TRAIN), SENTIMENTS, max_words),
        SENTIMENTS,
        save_path,
    )

    model = bag_of_words.from_tensors(*load_tensors(spark, save_path))
    scored = model.transform(
        docs.where(IN_TEST).withColumn("terms", sort_array("terms"))
    )
    predictions = scored.selectExpr(
        "review_id", "label", "1 / (1 + exp(scores[0] - scores[1])) AS p_positive"
    )
    return predictions.withColumn(
        "predicted", expr("if(p_positive > 0.5, 'positive', 'negative')")
    )


def evaluate_stored_bow_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report loss, precision, recall and F1 for the bag-of-words network from ``data_dir`` (or ``model_path``)."""
    if model_path is None:
        tensors, classes = (
            load_table(spark, data_dir, "network_weights").where("model = 'bow'"),
            SENTIMENTS,
        )
    else:
        tensors, classes = load_tensors(spark, model_path)
    model, docs = run_concurrently(
        spark,
        lambda: bag_of_words.from_tensors(tensors, classes),
        lambda: _with_terms(
            spark,
            data_dir,
            filter_classes(load_table(spark, data_dir, "reviews"), classes),
        ),
    )
    scored = model.transform(docs).withColumn(
        "predicted", argmax_class("scores", classes)
    )
    loss = log_loss(
        [col("scores")[class_index] for class_index in range(len(classes))], classes
    )
    return binary_metrics(
        scored, "positive", count("*").alias("reviews"), loss.alias("loss")
    )
