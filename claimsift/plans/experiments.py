"""Common entry point for all three-class experiments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, get, lit

from claimsift.functions.labels import CLASSES
from claimsift.models.network_training import NETWORK_SEED
from claimsift.operators.corpora import filter_classes, build_and_union
from claimsift.operators.metrics import classification_report, confusion_counts
from claimsift.plans.bayes import multinomial_nb_experiment, presence_nb_experiment
from claimsift.plans.inputs import IN_TEST
from claimsift.plans.networks import TRAINING_CONFIGS, multiclass_experiment
from claimsift.plans.svm import linear_svm_experiment
from claimsift.runtime import resolve_output_folder

__all__ = ["run_experiment"]


def _run_network_experiment(
    name: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    seed: int = NETWORK_SEED,
) -> DataFrame:
    predictions = multiclass_experiment(
        spark, data_dir, {name: replace(TRAINING_CONFIGS[name], seed=seed)}, out_dir
    )
    class_names = array(*map(lit, CLASSES))
    return predictions.where(IN_TEST).select(
        *(get(class_names, column).alias(column) for column in ("label", "predicted"))
    )


# Each experiment writes its own report and returns the true and predicted class names of its test rows.
EXPERIMENTS: dict[str, Callable[..., DataFrame]] = {
    "presence_nb": presence_nb_experiment,
    "multinomial_nb": multinomial_nb_experiment,
    "svm": linear_svm_experiment,
    **{name: partial(_run_network_experiment, name) for name in TRAINING_CONFIGS},
}


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | Sequence[str] = ("presence_nb", "multinomial_nb"),
    seed: int | None = None,
) -> DataFrame:
    """Prepare and split the data, fit and evaluate the named models, and return their per-class reports.

    Each model's predictions, metrics and confusion matrix are written to a folder named after it. If ``seed`` is
    omitted, each model uses its own default.
    """
    model_names = [model] if isinstance(model, str) else list(dict.fromkeys(model))
    if not model_names or not set(model_names) <= EXPERIMENTS.keys():
        raise ValueError(
            f"Unknown model {model!r}; choose from {', '.join(EXPERIMENTS)}"
        )
    folder = resolve_output_folder(spark, out_dir, "run_experiment")
    options = {} if seed is None else {"seed": seed}

    def train_and_evaluate(name: str) -> DataFrame:
        return confusion_counts(
            EXPERIMENTS[name](spark, data_dir, f"{folder}/{name}", **options), CLASSES
        )

    report = filter_classes(
        classification_report(
            build_and_union(spark, "model", model_names, train_and_evaluate), ["model"]
        ),
        CLASSES,
        "scope",
    )
    return report.selectExpr(
        "model", "scope AS label", "support", "precision", "recall", "f1", "accuracy"
    )
