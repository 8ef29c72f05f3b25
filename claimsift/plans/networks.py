"""Experiments that train neural classifiers.

Each writes one training folder per model, containing checkpoints and the loss ``history``, alongside the
``predictions`` of the reloaded models and their ``metrics`` and ``confusion_matrix``. Keyword arguments (``tuning``)
override fields of the experiment's :class:`TrainingConfig`, such as ``epochs``, ``learning_rate`` and ``seed``.
Setting ``validate_every`` enables step-based training, which resumes when rerun with the same ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.functions.labels import BINARY, CLASSES, RELATION_FLAGS
from claimsift.functions.text import lowercase_tokens
from claimsift.models.architectures import Pooled, Recurrent
from claimsift.models.network import Network
from claimsift.models.network_training import TrainingConfig, TrainingRun, init_network
from claimsift.models.step_training import StepRun, StepTrainer, leg_ends
from claimsift.operators.corpora import (
    collect_class_sizes,
    filter_classes,
    build_and_union,
)
from claimsift.operators.history import best_checkpoint, loss_curve
from claimsift.operators.splits import split_stratified
from claimsift.plans import datasets
from claimsift.plans.inputs import (
    IN_TEST,
    IN_TRAIN,
    load_coded_sentences,
    load_preparation,
)
from claimsift.plans.reports import write_predictions_and_report
from claimsift.plans.sequences import (
    NO_PREPROCESSING,
    EncodedDataset,
    encode_pooled,
    encode_recurrent,
)
from claimsift.runtime import (
    materialize,
    resolve_output_folder,
    repartition_if_small,
    run_concurrently,
)
from claimsift.sources.tables import write_splits, write_table

__all__ = [
    "balanced_lstm_experiment",
    "bi_lstm_experiment",
    "crowd_lstm_experiment",
    "deep_rnn_comparison",
    "lstm_experiment",
    "per_relation_lstm_experiment",
    "pooled_embedding_experiment",
    "resumable_network_training",
    "rnn_experiment",
    "tagged_lstm_experiment",
    "train_network_by_steps",
    "transfer_lstm_experiment",
]

# Three-class model configs by name, with their default epochs and learning rates.
TRAINING_CONFIGS = {
    "rnn": TrainingConfig(Recurrent("tanh", 50, (50,)), 15, 0.01, keep="last"),
    "bi_rnn": TrainingConfig(
        Recurrent("tanh", 50, (50,), bidirectional=True), 15, 0.01, keep="last"
    ),
    "deep_rnn": TrainingConfig(
        Recurrent("tanh", 20, (50, 50, 50)), 15, 0.001, keep="last"
    ),
    "stacked_rnn": TrainingConfig(
        Recurrent("tanh", 20, (30, 40, 50)), 15, 0.001, keep="last"
    ),
    "deep_bi_rnn": TrainingConfig(
        Recurrent("tanh", 20, (40, 40, 40), bidirectional=True), 15, 0.001, keep="last"
    ),
    "lstm": TrainingConfig(Recurrent("lstm", 50, (50,), input_dropout=0.2), 15, 0.01),
    "bi_lstm": TrainingConfig(
        Recurrent("lstm", 300, (64,), bidirectional=True, output_dropout=0.5), 20, 0.01
    ),
}
# Binary model configs for the crowd-scored corpus, the annotation flags and the pooled-embedding cause classifier.
CROWD_CONFIG = replace(TRAINING_CONFIGS["bi_lstm"], epochs=10, learning_rate=0.01)
PER_RELATION_CONFIG = replace(
    TRAINING_CONFIGS["bi_lstm"], epochs=10, learning_rate=0.001
)
POOLED_CONFIG = TrainingConfig(Pooled(width=16, hidden=6), 25, 0.01, keep="last")


def select_training_examples(encoded: DataFrame, monitored: str = "valid") -> DataFrame:
    """Select the encoded rows of the train split for training and of the ``monitored`` split for evaluation."""
    examples = filter_classes(encoded, ["train", monitored], "split")
    return examples.selectExpr(
        "id", "label", f"{IN_TRAIN} AS learn", "token_ids AS term_ids"
    )


def encode_multiclass_dataset(
    spark: SparkSession,
    data_dir: str,
    splits_path: str | None = None,
    tagged: bool = False,
) -> EncodedDataset:
    """Encode the stratified three-class dataset, first round-tripping it through CSV at ``splits_path`` if given."""
    dataset, preparation = datasets.prepared(
        spark,
        data_dir,
        lambda: split_stratified(load_coded_sentences(spark, data_dir)),
        tagged,
    )
    dataset = (
        materialize(dataset)
        if splits_path is None
        else repartition_if_small(write_splits(dataset, splits_path), "id")
    )
    return encode_recurrent(dataset, preparation=preparation).materialized()


def write_step_history(run: StepRun, recipe: TrainingConfig, folder: str) -> DataFrame:
    """Write a run's ``history`` and the derived ``loss_curve`` and ``best_checkpoint``, and return the history."""
    history = write_table(run.history().repartition(1), f"{folder}/history")
    training_log = history.withColumn("run_id", lit(folder))
    run_concurrently(
        history.sparkSession,
        lambda: write_table(
            loss_curve(training_log, recipe.validate_every), f"{folder}/loss_curve"
        ),
        lambda: write_table(best_checkpoint(training_log), f"{folder}/best_checkpoint"),
    )
    return history


def train_network(
    data: EncodedDataset,
    recipe: TrainingConfig,
    classes: Sequence,
    folder: str,
    monitored: str = "valid",
) -> tuple[Network, DataFrame]:
    """Train on the train split and evaluate on ``monitored``, given encoded rows with ``id``, ``label`` and ``split``.

    Returns the model reloaded from its checkpoint and its predictions for all splits.
    """
    data, spark = data.materialized(), data.rows.sparkSession
    initial_model = init_network(
        recipe, data.vocabulary, classes, data.unknown_id, data.preparation
    )
    examples = select_training_examples(data.rows, monitored)
    if recipe.validate_every:
        run = StepRun(spark, folder)
        run.train(initial_model, StepTrainer(examples, recipe))
        write_history = partial(write_step_history, run, recipe, folder)
    else:
        run = TrainingRun(spark, folder)
        run.train(initial_model, examples, recipe)
        renames = {
            f"valid_{metric}": f"{monitored}_{metric}"
            for metric in ("loss", "accuracy")
        }
        write_history = partial(
            write_table, run.history().withColumnsRenamed(renames), f"{folder}/history"
        )
    model, _ = run_concurrently(spark, run.model, write_history)
    return model, model.transform_ids(
        data.rows.withColumnRenamed("token_ids", "term_ids")
    )


def _select_binary_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    prediction_exprs = [
        "int(probabilities[1] > 0.5) AS predicted",
        "probabilities[1] AS p_one",
    ]
    return predictions.selectExpr(*columns, "label", *prediction_exprs)


def multiclass_experiment(
    spark: SparkSession,
    data_dir: str,
    recipes: dict[str, TrainingConfig],
    folder: str,
    from_files: bool = False,
) -> DataFrame:
    """Train one three-class model per named config, score all sentences and report test metrics.

    With ``from_files``, the splits are first written to the folder as CSV and read back for training.
    """
    data = encode_multiclass_dataset(
        spark, data_dir, f"{folder}/splits" if from_files else None
    )

    def train_and_predict(name: str) -> DataFrame:
        _, scored = train_network(
            data, recipes[name], CLASSES, f"{folder}/models/{name}"
        )
        return scored.select("id", "split", "label", "predicted", "probabilities")

    return write_predictions_and_report(
        build_and_union(spark, "model", recipes, train_and_predict),
        folder,
        range(len(CLASSES)),
        ["model"],
        IN_TEST,
    )


def _get_relation_classes_and_folder(
    relation: str, folder: str
) -> tuple[list[str], str]:
    """Return the class names and training folder for a relation's binary network."""
    return [
        f"not_{relation}",
        relation,
    ], f"{folder}/models/relation-{quote(relation, safe='')}"


def _run_per_relation(
    spark: SparkSession,
    data_dir: str,
    build: Callable[..., DataFrame],
    recipe: TrainingConfig,
    folder: str,
) -> DataFrame:
    """Train one binary network per relation in a cleaned dataset, score all sentences and report test metrics."""
    preparation = load_preparation(spark, data_dir, cleaned=True)
    dataset = build(spark, data_dir, preparation=preparation).withColumnRenamed(
        "sid", "id"
    )

    def train_and_predict(relation: str) -> DataFrame:
        data = encode_recurrent(
            dataset.where(col("relation") == relation), preparation=preparation
        )
        _, scored = train_network(
            data, recipe, *_get_relation_classes_and_folder(relation, folder)
        )
        return _select_binary_predictions(scored, "id", "split")

    relations = collect_class_sizes(dataset, "relation") or RELATION_FLAGS
    scored = build_and_union(spark, "relation", relations, train_and_predict)
    return write_predictions_and_report(scored, folder, BINARY, ["relation"], IN_TEST)


def rnn_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train and evaluate a vanilla and a bidirectional RNN classifier."""
    recipes = {
        name: replace(TRAINING_CONFIGS[name], **tuning) for name in ("rnn", "bi_rnn")
    }
    folder = resolve_output_folder(spark, out_dir, "rnn_experiment")
    return multiclass_experiment(spark, data_dir, recipes, folder, from_files=True)


def deep_rnn_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train and compare three RNN classifiers, each with three layers, on the same data."""
    names = ("deep_rnn", "stacked_rnn", "deep_bi_rnn")
    recipes = {name: replace(TRAINING_CONFIGS[name], **tuning) for name in names}
    return multiclass_experiment(
        spark,
        data_dir,
        recipes,
        resolve_output_folder(spark, out_dir, "deep_rnn_comparison"),
    )


def lstm_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train a unidirectional LSTM classifier and evaluate its checkpoint with the lowest validation loss."""
    recipes = {"lstm": replace(TRAINING_CONFIGS["lstm"], **tuning)}
    folder = resolve_output_folder(spark, out_dir, "lstm_experiment")
    return multiclass_experiment(spark, data_dir, recipes, folder).drop("model")


def bi_lstm_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train the bidirectional LSTM classifier and evaluate its checkpoint with the lowest validation loss."""
    folder = resolve_output_folder(spark, out_dir, "bi_lstm_experiment")
    recipes = {"bi_lstm": replace(TRAINING_CONFIGS["bi_lstm"], **tuning)}
    return multiclass_experiment(
        spark, data_dir, recipes, folder, from_files=True
    ).drop("model")


def tagged_lstm_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train the bidirectional LSTM on tokens interleaved with their POS tags and evaluate its best checkpoint."""
    folder = resolve_output_folder(spark, out_dir, "tagged_lstm_experiment")
    data = encode_multiclass_dataset(spark, data_dir, f"{folder}/splits", tagged=True)
    _, scored = train_network(
        data,
        replace(TRAINING_CONFIGS["bi_lstm"], **tuning),
        CLASSES,
        f"{folder}/models/bi_lstm",
    )
    predictions = scored.select("id", "split", "label", "predicted", "probabilities")
    return write_predictions_and_report(
        predictions, folder, range(len(CLASSES)), judged=IN_TEST
    )


def crowd_lstm_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train and evaluate one binary bidirectional LSTM per relation on the crowd-scored sentences."""
    folder = resolve_output_folder(spark, out_dir, "crowd_lstm_experiment")
    recipe = replace(CROWD_CONFIG, **tuning)
    return _run_per_relation(
        spark, data_dir, datasets.crowd_dataset, recipe, folder
    ).withColumnRenamed("id", "sid")


def per_relation_lstm_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train and evaluate one binary bidirectional LSTM for the cause flag and one for the treat flag."""
    folder = resolve_output_folder(spark, out_dir, "per_relation_lstm_experiment")
    recipe = replace(PER_RELATION_CONFIG, **tuning)
    return _run_per_relation(
        spark, data_dir, datasets.per_relation_dataset, recipe, folder
    )


def balanced_lstm_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train and evaluate binary bidirectional LSTMs on the two undersampled datasets; unused rows are only scored."""
    folder = resolve_output_folder(spark, out_dir, "balanced_lstm_experiment")
    recipe = replace(TRAINING_CONFIGS["bi_lstm"], **tuning)

    def train_and_predict(task: str) -> DataFrame:
        load_sentences, classes = datasets.BALANCED_TASKS[task]
        dataset, preparation = datasets.prepared(
            spark, data_dir, partial(load_sentences, spark, data_dir)
        )
        data = encode_recurrent(materialize(dataset), preparation=preparation)
        _, scored = train_network(data, recipe, classes, f"{folder}/models/{task}")
        return _select_binary_predictions(scored, "id", "split")

    return write_predictions_and_report(
        build_and_union(spark, "task", datasets.BALANCED_TASKS, train_and_predict),
        folder,
        BINARY,
        ["task"],
        IN_TEST,
    )


def transfer_lstm_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train on the crowd-scored corpus and evaluate on all annotated sentences, encoded with the crowd vocabulary."""
    folder = resolve_output_folder(spark, out_dir, "transfer_lstm_experiment")
    recipe = replace(CROWD_CONFIG, **tuning)
    preparation = load_preparation(spark, data_dir, cleaned=True)
    source, target = run_concurrently(
        spark,
        lambda: datasets.crowd_dataset(
            spark, data_dir, preparation=preparation
        ).withColumnRenamed("sid", "id"),
        lambda: datasets.flagged_sentences(spark, data_dir, preparation),
    )

    def train_and_predict(relation: str) -> DataFrame:
        relation_filter = col("relation") == relation
        data = encode_recurrent(source.where(relation_filter), preparation=preparation)
        model, _ = train_network(
            data, recipe, *_get_relation_classes_and_folder(relation, folder)
        )
        return _select_binary_predictions(
            model.transform(
                target.where(relation_filter),
                lowercase_tokens("sentence"),
                ["id", "label"],
            ),
            "id",
        )

    return write_predictions_and_report(
        build_and_union(spark, "relation", RELATION_FLAGS, train_and_predict),
        folder,
        BINARY,
        ["relation"],
    )


def pooled_embedding_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **tuning
) -> DataFrame:
    """Train and compare small mean-pooled embedding networks for the cause flag on plain and POS-tagged text.

    The test split is evaluated after each epoch for the history only; the final model uses the last epoch's weights.
    """
    folder = resolve_output_folder(spark, out_dir, "pooled_embedding_experiment")
    recipe = replace(POOLED_CONFIG, **tuning)
    plain_dataset = repartition_if_small(datasets.cause_dataset(spark, data_dir), "id")

    def train_and_predict(variant: str) -> DataFrame:
        dataset = plain_dataset
        preparation = NO_PREPROCESSING
        if variant == "tagged":
            preparation = load_preparation(spark, data_dir, tagged=True)
            dataset = materialize(preparation.render(plain_dataset))
        data = encode_pooled(dataset, preparation=preparation)
        _, scored = train_network(
            data,
            recipe,
            ["not_cause", "cause"],
            f"{folder}/models/{variant}",
            monitored="test",
        )
        return _select_binary_predictions(scored.where(IN_TEST), "id")

    return write_predictions_and_report(
        build_and_union(spark, "variant", ("plain", "tagged"), train_and_predict),
        folder,
        BINARY,
        ["variant"],
    )


def resumable_network_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = 15,
    stop_after: int = 7,
) -> DataFrame:
    """Train the LSTM with a checkpoint per epoch, stop once, resume from the checkpoint and return the history.

    Rerunning with the same ``out_dir`` resumes from where the previous run stopped.
    """
    folder = resolve_output_folder(spark, out_dir, "resumable_network_training")
    recipe = replace(TRAINING_CONFIGS["lstm"], epochs=epochs)
    data = encode_multiclass_dataset(spark, data_dir)
    initial_model = init_network(
        recipe, data.vocabulary, CLASSES, data.unknown_id, data.preparation
    )
    examples = select_training_examples(data.rows)
    TrainingRun(spark, folder).train(
        initial_model, examples, recipe, resumable=True, stop_after=stop_after
    )
    resumed_run = TrainingRun(spark, folder)
    resumed_run.train(initial_model, examples, recipe, resumable=True)
    return write_table(resumed_run.history(), f"{folder}/history").drop(
        "train_accuracy"
    )


def train_network_by_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    validate_every: int = 5,
    **tuning,
) -> DataFrame:
    """Train the bidirectional LSTM, validating and checkpointing every few steps, and return the step history.

    The run stops at its first mid-epoch checkpoint and resumes from it to verify recovery early. Rerunning with the
    same ``out_dir`` resumes from where the previous run stopped. That folder is the load path for the best model and
    also holds its test report, ``loss_curve`` and ``best_checkpoint``.
    """
    folder = resolve_output_folder(spark, out_dir, "train_network_by_steps")
    recipe = replace(
        TRAINING_CONFIGS["bi_lstm"], validate_every=validate_every, **tuning
    )
    data = encode_multiclass_dataset(spark, data_dir)
    initial_model = init_network(
        recipe, data.vocabulary, CLASSES, data.unknown_id, data.preparation
    )
    trainer = StepTrainer(select_training_examples(data.rows), recipe)
    mid_epoch_steps = (
        step
        for step in leg_ends(recipe, trainer.schedule)
        if step % trainer.schedule.per_epoch
    )
    StepRun(spark, folder).train(
        initial_model, trainer, stop_after=next(mid_epoch_steps, validate_every)
    )
    run = StepRun(spark, folder)
    run.train(initial_model, trainer)

    def write_test_report() -> None:
        scored = run.model().transform_ids(
            data.rows.where(IN_TEST).withColumnRenamed("token_ids", "term_ids")
        )
        write_predictions_and_report(
            scored.select("id", "label", "predicted", "probabilities"),
            folder,
            range(len(CLASSES)),
        )

    return run_concurrently(
        spark, lambda: write_step_history(run, recipe, folder), write_test_report
    )[0]
