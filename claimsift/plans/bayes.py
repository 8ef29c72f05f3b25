"""Naive Bayes experiments on the annotated sentences, and batch inference on new sentences."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from claimsift.functions.labels import BINARY, CLASSES, RELATION_FLAGS
from claimsift.functions.text import word_terms
from claimsift.models import naive_bayes
from claimsift.models.classifier import Preparation, SentenceClassifier
from claimsift.models.naive_bayes import fit_multinomial_bayes, fit_presence_bayes
from claimsift.models.two_step import TwoStepModel
from claimsift.operators.corpora import build_and_union
from claimsift.operators.metrics import class_metrics, confusion_counts
from claimsift.operators.outcomes import aggregate_pair_evidence
from claimsift.operators.splits import HOLDOUT_SEED, THREE_WAY_SEED
from claimsift.plans.datasets import crowd_sentences, flagged_sentences
from claimsift.plans.inputs import (
    IN_TRAIN,
    build_corpus_variants,
    build_holdout_corpus,
    load_normalizer,
    load_preparation,
    get_latest_sentences,
    build_raw_word_corpus,
)
from claimsift.plans.reports import (
    fit_and_predict,
    fit_and_predict_two_step,
    write_predictions_and_report,
    with_model_saving,
)
from claimsift.runtime import map_concurrently, resolve_output_folder
from claimsift.sources.tables import load_table, write_table

__all__ = [
    "classify_new_sentences",
    "food_disease_evidence",
    "informative_features",
    "multinomial_nb_experiment",
    "nb_variant_comparison",
    "presence_nb_experiment",
    "transfer_nb_report",
    "two_step_nb_experiment",
]


def presence_nb_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = THREE_WAY_SEED,
    save_path: str | None = None,
) -> DataFrame:
    """Fit naive Bayes on word-presence features of the raw sentences and write test predictions and a report.

    If ``save_path`` is set, the model is saved for :func:`classify_new_sentences` and :func:`food_disease_evidence`.
    """
    output_path = resolve_output_folder(spark, out_dir, "presence_nb_experiment")
    fit = with_model_saving(fit_presence_bayes, save_path, Preparation)
    return write_predictions_and_report(
        fit_and_predict(build_raw_word_corpus(spark, data_dir, seed), fit),
        output_path,
        CLASSES,
    )


def multinomial_nb_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = HOLDOUT_SEED,
    save_path: str | None = None,
) -> DataFrame:
    """Fit multinomial naive Bayes on TF-IDF features of normalized sentences; write test predictions and a report."""
    output_path = resolve_output_folder(spark, out_dir, "multinomial_nb_experiment")
    fit = with_model_saving(
        fit_multinomial_bayes,
        save_path,
        lambda: Preparation(load_normalizer(spark, data_dir)),
    )
    return write_predictions_and_report(
        fit_and_predict(build_holdout_corpus(spark, data_dir, seed), fit),
        output_path,
        CLASSES,
    )


def two_step_nb_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = HOLDOUT_SEED,
    save_path: str | None = None,
) -> DataFrame:
    """Fit and evaluate two-step multinomial naive Bayes: neutral vs. non-neutral, then cause vs. treat."""
    output_path = resolve_output_folder(spark, out_dir, "two_step_nb_experiment")
    fit = partial(TwoStepModel.fit, fit_step=fit_multinomial_bayes)
    fit = with_model_saving(
        fit, save_path, lambda: Preparation(load_normalizer(spark, data_dir))
    )
    return write_predictions_and_report(
        fit_and_predict_two_step(build_holdout_corpus(spark, data_dir, seed), fit),
        output_path,
        CLASSES,
    )


def informative_features(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Return the most discriminative features of the word-presence classifier."""
    return naive_bayes.informative_features(
        build_raw_word_corpus(spark, data_dir).where(IN_TRAIN), k
    )


def classify_sentences(
    classifier: SentenceClassifier, incoming_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Classify the latest version of each incoming sentence, preserving ``passthrough_columns``.

    Two-step models do not produce a single score, so their ``score`` is null.
    """
    scored_df = classifier.transform(
        get_latest_sentences(incoming_df, "sentence", *passthrough_columns)
    )
    score_expr = "score" if "score" in scored_df.columns else "double(NULL) AS score"
    return scored_df.selectExpr(
        "sentence_id",
        *passthrough_columns,
        "predicted",
        score_expr,
        "known_terms AS known_words",
    )


def _get_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> SentenceClassifier:
    if model_path is None:
        return SentenceClassifier(
            fit_presence_bayes(build_raw_word_corpus(spark, data_dir).where(IN_TRAIN)),
            Preparation(),
        )
    return SentenceClassifier.load(spark, model_path)


def classify_new_sentences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Classify incoming sentences with the model at ``model_path``, or by default a newly fit word-presence model."""
    output_path = resolve_output_folder(spark, out_dir, "classify_new_sentences")
    model = _get_classifier(spark, data_dir, model_path)
    incoming_df = load_table(spark, data_dir, "incoming_sentences")
    return write_table(
        classify_sentences(model, incoming_df), f"{output_path}/predictions"
    )


def food_disease_evidence(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Classify incoming sentences and aggregate the cause and treat evidence for each food-disease pair."""
    model = _get_classifier(spark, data_dir, model_path)
    incoming_df = load_table(spark, data_dir, "incoming_sentences")
    return aggregate_pair_evidence(
        classify_sentences(model, incoming_df, "food_entity", "disease_entity")
    )


def nb_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare multinomial naive Bayes across variants: all classes, cause and treat only, balanced and windowed."""
    variants = build_corpus_variants(spark, data_dir)
    predictions_df = build_and_union(
        spark,
        "variant",
        variants,
        lambda name: fit_and_predict(variants[name], fit_multinomial_bayes),
    )
    return class_metrics(confusion_counts(predictions_df, by=["variant"]), ["variant"])


def transfer_nb_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a naive Bayes baseline per relation on the crowd-scored corpus and evaluate it on the annotated corpus."""
    preparation = load_preparation(spark, data_dir, cleaned=True)
    corpora = map_concurrently(
        spark,
        lambda loader: loader(spark, data_dir, preparation),
        [crowd_sentences, flagged_sentences],
    )
    source_df, target_df = (
        df.withColumn("terms", word_terms("sentence")).drop("sentence")
        for df in corpora
    )

    def evaluate_relation(relation: str) -> DataFrame:
        relation_filter = col("relation") == relation
        predictions_df = fit_multinomial_bayes(
            source_df.where(relation_filter)
        ).transform(target_df.where(relation_filter))
        return confusion_counts(
            predictions_df.withColumn("predicted", expr("coalesce(int(predicted), 0)")),
            BINARY,
        )

    return class_metrics(
        build_and_union(spark, "relation", RELATION_FLAGS, evaluate_relation),
        ["relation"],
    )
