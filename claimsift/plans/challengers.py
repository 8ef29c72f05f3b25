"""Champion/challenger evaluation of saved models. Three-class models of any type can be compared with each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from claimsift.functions.labels import CLASSES
from claimsift.models.classifier import SentenceClassifier
from claimsift.operators.comparison import compare_with_baseline
from claimsift.operators.corpora import build_and_union
from claimsift.operators.features import passthrough_columns
from claimsift.plans.inputs import load_named_sentences
from claimsift.plans.reports import write_predictions_and_report
from claimsift.plans.stored_networks import load_network
from claimsift.runtime import resolve_output_folder, repartition_if_small
from claimsift.sources.model_store import has_model, load_model
from claimsift.sources.tables import write_table

__all__ = ["compare_saved_models"]


def predict_classes(sentences: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved linear classifier or network, replacing the raw ``sentence`` with the ``predicted`` class name."""
    spark = sentences.sparkSession
    passthrough = passthrough_columns(sentences, "sentence")
    if (
        has_model(spark, model_path)
        and "steps" in load_model(spark, model_path).description
    ):
        return (
            SentenceClassifier.load(spark, model_path)
            .transform(sentences)
            .select(*passthrough, "predicted")
        )
    network = load_network(spark, model_path)
    if tuple(network.classes) != CLASSES:
        raise ValueError(
            f"The network at {model_path} has the classes {network.classes}, not {CLASSES}"
        )
    return network.classify(sentences).select(
        *passthrough, get(lit(list(CLASSES)), "predicted").alias("predicted")
    )


def compare_saved_models(
    spark: SparkSession,
    data_dir: str,
    baseline: str,
    challengers: str | Sequence[str],
    out_dir: str | None = None,
    confidence: float = 0.95,
) -> DataFrame:
    """Test whether saved challengers outperform a saved baseline on the annotated sentences, without retraining.

    Models are identified by path. Each applies its own preprocessing to the raw sentences, so ``data_dir`` only needs
    ``relation_sentences``. Every sentence is evaluated, so to avoid data leakage none may be in a model's training set.
    The result is written to ``comparison`` under ``out_dir``, along with each model's predictions and report.
    """
    model_paths = list(
        dict.fromkeys(
            [
                baseline,
                *([challengers] if isinstance(challengers, str) else challengers),
            ]
        )
    )
    if len(model_paths) < 2:
        raise ValueError("Name a challenger other than the baseline")
    folder = resolve_output_folder(spark, out_dir, "compare_saved_models")
    sentences = repartition_if_small(load_named_sentences(spark, data_dir), "id")
    predictions = build_and_union(
        spark, "model", model_paths, lambda path: predict_classes(sentences, path)
    )
    comparison = compare_with_baseline(
        write_predictions_and_report(predictions, folder, CLASSES, ["model"]),
        baseline,
        confidence,
    )
    return write_table(comparison.coalesce(1), f"{folder}/comparison")
