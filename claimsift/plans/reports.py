"""Evaluation steps shared by the experiments: scoring the test split and writing reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import sort_array

from claimsift.models.classifier import Preparation, SentenceClassifier
from claimsift.models.linear import LinearModel
from claimsift.models.two_step import TwoStepModel
from claimsift.operators.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from claimsift.plans.inputs import IN_TEST, IN_TRAIN
from claimsift.runtime import materialize, run_concurrently
from claimsift.sources.tables import write_table

FitFn = Callable[[DataFrame], LinearModel | TwoStepModel]


def with_model_saving(
    fit: FitFn, save_path: str | None, get_preparation: Callable[[], Preparation]
) -> FitFn:
    """Wrap ``fit`` to also save the model and its text preprocessing to ``save_path``, if given."""

    def fit_and_save(train_df: DataFrame) -> LinearModel | TwoStepModel:
        model = fit(train_df)
        SentenceClassifier(model, get_preparation()).save(save_path)
        return model

    return fit if save_path is None else fit_and_save


def _select_test_split(docs: DataFrame) -> DataFrame:
    # Sort the terms so that sentences differing only in word order produce identical floating-point sums.
    return docs.where(IN_TEST).select("id", "label", sort_array("terms").alias("terms"))


def fit_and_predict_two_step(docs: DataFrame, fit: FitFn) -> DataFrame:
    """Fit a two-step model on the train split and return the output of both steps for the test split."""
    return (
        fit(docs.where(IN_TRAIN))
        .transform(_select_test_split(docs))
        .drop("known_terms")
    )


def predict_test(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``id``, ``label``, ``predicted`` and ``score`` for the test split."""
    return model.transform(_select_test_split(docs)).select(
        "id", "label", "predicted", "score"
    )


def fit_and_predict(docs: DataFrame, fit: FitFn) -> DataFrame:
    """Fit on the train split and predict on the test split."""
    return predict_test(docs, fit(docs.where(IN_TRAIN)))


def write_report(
    counts: DataFrame, folder: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Write ``confusion_matrix`` and ``metrics`` (per-class metrics, averages and accuracy), and return the counts."""
    # The counts have only one row per model and class pair, so a single partition is enough.
    counts = materialize(counts).coalesce(1)
    run_concurrently(
        counts.sparkSession,
        lambda: write_table(
            confusion_matrix(counts, group_columns), f"{folder}/confusion_matrix"
        ),
        lambda: write_table(
            classification_report(counts, group_columns), f"{folder}/metrics"
        ),
    )
    return counts


def write_predictions_and_report(
    predictions: DataFrame,
    folder: str,
    classes: Sequence | None = None,
    group_columns: Sequence[str] = (),
    judged: str = "true",
) -> DataFrame:
    """Write ``predictions``, report on the rows matching the ``judged`` filter and return all stored predictions."""
    stored = write_table(predictions, f"{folder}/predictions")
    write_report(
        confusion_counts(stored.where(judged), classes, group_columns),
        folder,
        group_columns,
    )
    return stored
