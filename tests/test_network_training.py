"""Network training: held-out accuracy, checkpointing, resuming, reproducibility and test-set leakage."""

from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import reverse

from claimsift.functions.labels import BINARY, CLASSES
from claimsift.models import network_training
from claimsift.models.architectures import Recurrent
from claimsift.models.changes import FAN_IN, sum_deltas, apply_deltas, encode_delta
from claimsift.models.examples import Examples
from claimsift.models.network_training import TrainingConfig, TrainingRun, init_network
from claimsift.models.parameters import EMBEDDING, Parameters
from claimsift.models.trainer import compute_round_boundaries, task_count
from claimsift.operators.vocabulary import term_index
from claimsift.plans import networks
from claimsift.plans.datasets import multiclass_dataset
from claimsift.plans.experiments import run_experiment
from claimsift.plans.sequences import encode_recurrent
from claimsift.runtime import materialize
from tests.support import assert_same_rows, accuracy_gain_over_baseline, to_sorted_rows

TINY_RECIPE = TrainingConfig(
    Recurrent("lstm", 4, (3,), bidirectional=True, output_dropout=0.2),
    epochs=3,
    learning_rate=0.05,
    shards=3,
)


@pytest.fixture
def toy(spark):
    """Return an untrained network and examples whose label is determined by the middle term id."""
    vocabulary = term_index(
        spark.range(40).selectExpr("id AS term_id", "string(id) AS term")
    )
    examples = spark.range(400).selectExpr(
        "id",
        "int(id % 2) AS label",
        "id % 5 > 0 AS learn",
        "slice(array(int(2 + id % 37), int(id % 2), int(2 + id % 11)), 1, int(least(id % 23, 3))) AS term_ids",
    )
    return init_network(TINY_RECIPE, vocabulary, BINARY), examples


def run_training(
    spark, output_dir: Path, network_and_examples, config=TINY_RECIPE, **options
) -> TrainingRun:
    run = TrainingRun(spark, str(output_dir))
    run.train(*network_and_examples, config, **options)
    return run


def cross_entropy(predictions: pd.DataFrame) -> float:
    return -np.mean(
        [np.log(row.probabilities[row.label]) for row in predictions.itertuples()]
    )


def test_resumed_run_matches_uninterrupted_run(spark, toy, tmp_path):
    uninterrupted = run_training(spark, tmp_path / "whole", toy)
    partial_history = to_sorted_rows(
        run_training(
            spark, tmp_path / "parts", toy, resumable=True, stop_after=1
        ).history()
    )
    resumed = run_training(spark, tmp_path / "parts", toy, resumable=True)
    assert (
        len(partial_history) == 1
        and to_sorted_rows(resumed.history())[:1] == partial_history
    )
    assert_same_rows(resumed.history(), uninterrupted.history(), tolerance=0)
    assert_same_rows(
        resumed.model().tensors(), uninterrupted.model().tensors(), tolerance=0
    )


def test_resuming_with_different_vocabulary_fails(spark, toy, tmp_path):
    run_training(spark, tmp_path, toy, resumable=True, stop_after=1)
    mismatched_network = replace(
        toy[0], vocabulary=toy[0].vocabulary.withColumn("term", reverse("term"))
    )
    with pytest.raises(ValueError, match="another architecture or vocabulary"):
        run_training(spark, tmp_path, (mismatched_network, toy[1]), resumable=True)


@pytest.mark.parametrize("width", [4, 40])
def test_distributed_embedding_matches_broadcast_embedding(
    spark, toy, tmp_path, set_broadcast_budget, width
):
    config = replace(
        TINY_RECIPE,
        architecture=replace(TINY_RECIPE.architecture, width=width),
        epochs=2,
    )
    vocabulary = term_index(toy[0].vocabulary)
    examples = toy[1]
    broadcast_run = run_training(
        spark,
        tmp_path / "whole",
        (init_network(config, vocabulary, BINARY), examples),
        config,
    )
    set_broadcast_budget(500)
    distributed_network = init_network(config, vocabulary, BINARY)
    assert 0 < len(distributed_network.parameters.head) < 40
    distributed_run = run_training(
        spark,
        tmp_path / "joined",
        (distributed_network, examples.repartition(7)),
        config,
    )
    assert_same_rows(distributed_run.history(), broadcast_run.history(), tolerance=0)
    assert_same_rows(
        distributed_run.model().tensors(), broadcast_run.model().tensors(), tolerance=0
    )


def test_deltas_are_averaged_over_contributing_shards(spark):
    num_shards = 2 * FAN_IN + 5
    deltas = [
        encode_delta(
            shard,
            EMBEDDING,
            np.full((2, 3), float(shard)),
            np.array([0, 1 + shard % 2]),
        )
        for shard in range(num_shards)
    ]
    delta_sums = sum_deltas(
        spark.createDataFrame(pa.concat_tables(deltas)).repartition(3), num_shards
    )
    updated = apply_deltas(
        Parameters(spark, {}, np.ones((4, 3), np.float32)), delta_sums
    )
    assert updated.head[:, 0].tolist() == [67, 67, 67, 1]


def test_round_sizes_ramp_up_and_cover_every_row_once():
    assert np.diff(compute_round_boundaries(1, 1600, 100, 400)).tolist() == [
        size << 20 for size in (1, 1, 2, 4, 4, 4)
    ]
    assert compute_round_boundaries(2, 1600, 100, 400) == [i << 22 for i in range(5)]


def test_experiment_is_independent_of_cluster_resources(
    spark, medium_dir, pretend_cores, set_broadcast_budget
):
    expected = networks.lstm_experiment(spark, medium_dir).toArrow()
    pretend_cores(2)
    set_broadcast_budget(400_000)
    assert_same_rows(
        networks.lstm_experiment(spark, medium_dir), expected, tolerance=1e-12
    )


def test_accuracy_with_forty_shards_is_comparable_to_four(spark, large_dir):
    def compute_accuracy(num_shards: int) -> float:
        predictions = (
            networks.lstm_experiment(spark, large_dir, shards=num_shards)
            .where("split = 'test'")
            .toPandas()
        )
        return (predictions.label == predictions.predicted).mean()

    assert compute_accuracy(40) >= compute_accuracy(4) - 0.02 >= 0.85


def train_one_step(
    config: TrainingConfig, examples: Examples, scale: float = 1.0
) -> dict[str, np.ndarray]:
    """Train on one batch and return the updated layers."""
    rng = np.random.default_rng(0)
    layers = {
        name: scale * matrix
        for name, matrix in config.architecture.initial_layers(2, rng).items()
    }
    state = config.with_optimizer(
        Parameters(
            None, layers, rng.normal(size=(5, 4)).astype(np.float32) * (scale == 1)
        )
    )
    config.fit(state.layers, state.head, examples, 1.0, rng)
    return state.layers


def test_gradient_accumulation_matches_full_batch_step(monkeypatch):
    config = TrainingConfig(Recurrent("lstm", 4, (3,)), epochs=1, learning_rate=0.05)
    examples = Examples(np.arange(10, 18), np.arange(108) % 5, np.arange(8) % 2)
    full_batch_layers = train_one_step(config, examples)
    monkeypatch.setattr(network_training, "MAX_BATCH_TOKENS", 20)
    for name, matrix in train_one_step(config, examples).items():
        np.testing.assert_allclose(
            matrix, full_batch_layers[name], rtol=1e-3, atol=1e-5
        )


def test_exploding_gradient_gives_finite_update_toward_label():
    config = TrainingConfig(Recurrent("tanh", 4, (3,)), epochs=1, learning_rate=0.05)
    layers = train_one_step(
        config,
        Examples(np.array([3000]), np.zeros(3000, int), np.array([1])),
        scale=3.0,
    )
    assert all(np.isfinite(matrix).all() for matrix in layers.values())
    assert layers["output"][1, -1] > 0 > layers["output"][0, -1]


def test_task_retries_do_not_change_the_model(spark, toy, tmp_path):
    failure_marker = tmp_path / "failed"

    @dataclass(frozen=True)
    class FlakyConfig(TrainingConfig):
        def fit(self, layers, embeddings, examples, lr_scale, rng):
            stats = TrainingConfig.fit(
                self, layers, embeddings, examples, lr_scale, rng
            )
            if layers["seen"].item() > 0 and TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("This task fails on purpose")
            return stats

    retried_run = run_training(
        spark, tmp_path / "disturbed", toy, FlakyConfig(**vars(TINY_RECIPE))
    )
    assert failure_marker.exists()
    assert_same_rows(
        retried_run.model().tensors(),
        run_training(spark, tmp_path / "calm", toy).model().tensors(),
        tolerance=0,
    )


def test_test_split_does_not_leak_into_the_model(spark, awkward_dir, tmp_path):
    dataset = materialize(multiclass_dataset(spark, awkward_dir))
    altered = dataset.selectExpr(
        "id",
        "if(split = 'test', 'kale kale kale', sentence) AS sentence",
        "label",
        "split",
    )
    expected, actual = (
        networks.train_network(
            encode_recurrent(df), TINY_RECIPE, CLASSES, str(tmp_path / name)
        )[1]
        for name, df in (("first", dataset), ("second", altered))
    )
    assert_same_rows(
        expected.where("split != 'test'"),
        actual.where("split != 'test'"),
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    ("job", "name", "epochs"),
    [
        (networks.lstm_experiment, "lstm", 15),
        (networks.bi_lstm_experiment, "bi_lstm", 20),
        (networks.tagged_lstm_experiment, "bi_lstm", 20),
    ],
)
def test_lstms_beat_baseline_and_predict_with_best_checkpoint(
    spark, medium_dir, tmp_path, job, name, epochs
):
    predictions = job(spark, medium_dir, str(tmp_path)).toPandas()
    probabilities = np.stack(predictions.probabilities)
    assert (
        len(predictions) == 5000
        and (probabilities.argmax(axis=1) == predictions.predicted).all()
    )
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert accuracy_gain_over_baseline(predictions.query("split == 'test'")) >= 0.05

    history = pd.read_parquet(tmp_path / f"models/{name}/history").sort_values("epoch")
    assert list(history.epoch) == list(range(1, epochs + 1))
    assert (
        history.saved
        == (history.valid_loss < history.valid_loss.cummin().shift(fill_value=np.inf))
    ).all()
    assert cross_entropy(predictions.query("split == 'valid'")) == pytest.approx(
        history.valid_loss.min(), abs=1e-5
    )


@pytest.mark.parametrize(
    ("job", "models"), [(networks.rnn_experiment, 2), (networks.deep_rnn_comparison, 3)]
)
def test_vanilla_rnns_beat_class_prior_baseline(spark, medium_dir, job, models):
    by_model = job(spark, medium_dir).toPandas().groupby("model")
    assert len(by_model) == models
    for _, predictions in by_model:
        train = predictions.query("split == 'train'")
        class_priors = train.label.value_counts(normalize=True)
        assert cross_entropy(train) < -(class_priors * np.log(class_priors)).sum()
        assert accuracy_gain_over_baseline(predictions.query("split == 'test'")) >= 0.05


@pytest.mark.parametrize(
    "job",
    [
        networks.crowd_lstm_experiment,
        networks.per_relation_lstm_experiment,
        networks.balanced_lstm_experiment,
    ],
)
def test_binary_lstms_beat_majority_class_baseline(spark, medium_dir, job):
    predictions = job(spark, medium_dir).toPandas()
    assert ((predictions.p_one > 0.5) == predictions.predicted).all()
    by_model = predictions.query("split == 'test'").groupby(predictions.columns[0])
    assert len(by_model) == 2 and all(
        accuracy_gain_over_baseline(group) >= 0.05 for _, group in by_model
    )


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (networks.transfer_lstm_experiment, 0.55),
        (networks.pooled_embedding_experiment, 0.6),
    ],
)
def test_macro_recall_meets_threshold(spark, medium_dir, job, floor):
    predictions = job(spark, medium_dir).toPandas()
    recalls = (
        (predictions.label == predictions.predicted)
        .groupby([predictions.iloc[:, 0], predictions.label])
        .mean()
    )
    assert len(recalls) == 4 and (recalls.groupby(level=0).mean() >= floor).all()


@pytest.mark.parametrize(
    "job", [networks.crowd_lstm_experiment, networks.pooled_embedding_experiment]
)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, job):
    predictions = job(spark, awkward_dir, epochs=2).toPandas()
    assert len(predictions) > 0 and predictions.p_one.between(0, 1).all()


def test_resumable_job_completes_each_epoch_once(spark, small_dir, tmp_path):
    history = (
        networks.resumable_network_training(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("epoch")
    )
    assert list(history.epoch) == list(range(1, 16)) and history.saved.iloc[0]
    assert history.train_loss.iloc[-1] < history.train_loss.iloc[0]


def test_run_experiment_selects_models_by_name(spark, awkward_dir):
    report = run_experiment(spark, awkward_dir, model=["svm", "rnn"], seed=3).toPandas()
    assert report.groupby("model").support.agg(["size", "sum"]).values.tolist() == [
        [3, 20],
        [3, 20],
    ]


def test_unknown_model_is_rejected_before_reading_data(spark):
    with pytest.raises(
        ValueError, match="presence_nb, multinomial_nb, svm, rnn, bi_rnn"
    ):
        run_experiment(spark, "no such folder", model="cnn")


def test_task_count_is_multiple_of_cores_when_shards_exceed_partitions(
    spark, pretend_cores, configure
):
    pretend_cores(12)
    configure("spark.sql.shuffle.partitions", 26)
    assert [task_count(spark, num_shards) for num_shards in (5, 26, 80)] == [5, 26, 24]
