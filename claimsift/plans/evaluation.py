"""Jobs that evaluate external classifiers from their held-out scores, and past training runs from their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from claimsift.functions.labels import CLASSES
from claimsift.operators import history, metrics
from claimsift.operators.comparison import compare_with_baseline
from claimsift.operators.outcomes import (
    SCORE_COLUMNS,
    attach_annotations,
    predict_from_scores,
)
from claimsift.plans.inputs import load_named_sentences
from claimsift.sources.tables import load_table

__all__ = [
    "accuracy_and_loss",
    "best_checkpoint",
    "classification_report",
    "compare_models",
    "confusion_matrix",
    "loss_curve",
]


def _load_labeled_outputs(
    spark: SparkSession, data_dir: str, *carried: str
) -> DataFrame:
    """Load ``model``, ``predicted`` and the true ``label`` for each deduplicated output with finite scores."""
    outputs = predict_from_scores(load_table(spark, data_dir, "heldout_outputs")).where(
        "predicted IS NOT NULL"
    )
    deduplicated = outputs.select("id", "model", "predicted", *carried).distinct()
    return attach_annotations(
        deduplicated, load_named_sentences(spark, data_dir).drop("sentence")
    )


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.deduplicate_steps(
        load_table(spark, data_dir, "training_log").drop("network")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, as raw counts and normalized by true class."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(
            _load_labeled_outputs(spark, data_dir), CLASSES, ["model"]
        ),
        ["model"],
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with micro, macro and weighted averages."""
    counts = metrics.confusion_counts(
        _load_labeled_outputs(spark, data_dir), CLASSES, ["model"]
    )
    return metrics.classification_report(counts, ["model"]).drop("accuracy")


def accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's held-out accuracy and mean cross-entropy."""
    by_model = _load_labeled_outputs(spark, data_dir, *SCORE_COLUMNS).groupBy("model")
    loss = metrics.log_loss([col(name) for name in SCORE_COLUMNS], CLASSES)
    return by_model.agg(
        count("*").alias("sentences"),
        metrics.accuracy().alias("accuracy"),
        loss.alias("log_loss"),
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    baseline: str = "baseline",
    confidence: float = 0.95,
) -> DataFrame:
    """Test whether each model outperforms the baseline on the sentences both scored, overall and per class."""
    return compare_with_baseline(
        _load_labeled_outputs(spark, data_dir), baseline, confidence
    )


def loss_curve(spark: SparkSession, data_dir: str, block: int = 5) -> DataFrame:
    """Compute each run's mean training loss per block of steps, along with its validation loss."""
    return history.loss_curve(_steps(spark, data_dir), block)


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the step with the lowest validation loss in each training run."""
    return history.best_checkpoint(_steps(spark, data_dir)).drop("last_step")
