"""Step-based training: scheduling, mid-epoch interruption, and reports built from the training history."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from claimsift.functions.labels import BINARY
from claimsift.models.network import Network
from claimsift.models.network_training import init_network
from claimsift.operators.vocabulary import term_index
from claimsift.plans import networks
from tests.support import accuracy_gain_over_baseline
from tests.test_network_training import TINY_RECIPE, cross_entropy

# 320 training rows at 27 rows per step: each epoch has 11 full steps and one partial step of 23 rows.
STEP_VALIDATION_RECIPE = replace(TINY_RECIPE, epochs=2, batch_size=9, validate_every=5)


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(400).selectExpr(
        "id",
        "int(id % 2) AS label",
        "id % 5 > 0 AS learn",
        "slice(array(int(2 + id % 37), int(id % 2), int(2 + id % 11)), 1, int(least(id % 23, 3))) AS term_ids",
    )


def make_untrained_network(spark) -> Network:
    vocabulary = term_index(
        spark.range(40).selectExpr("id AS term_id", "string(id) AS term")
    )
    return init_network(TINY_RECIPE, vocabulary, BINARY)


def test_reports_match_history_and_best_checkpoint_is_saved(
    spark, medium_dir, tmp_path
):
    history = (
        networks.train_network_by_steps(spark, medium_dir, str(tmp_path), epochs=3)
        .orderBy("step")
        .toPandas()
    )
    assert (
        history.step.tolist() == list(range(1, 31))
        and (history.groupby("epoch").sentences.sum() == 3200).all()
    )
    assert history.groupby("epoch").train_loss.mean().is_monotonic_decreasing
    eval_steps = history.dropna()
    assert eval_steps.step.tolist() == list(range(5, 31, 5))
    improved_steps = eval_steps[
        eval_steps.valid_loss < eval_steps.valid_loss.cummin().shift(fill_value=np.inf)
    ]
    assert history[history.saved].step.tolist() == improved_steps.step.tolist()

    loss_curve = pd.read_parquet(tmp_path / "loss_curve").sort_values("end_step")
    assert loss_curve.train_loss.tolist() == pytest.approx(
        history.train_loss.values.reshape(-1, 5).mean(axis=1)
    )
    assert pd.read_parquet(tmp_path / "best_checkpoint").best_step.tolist() == [
        improved_steps.step.max()
    ]
    validation_df = networks.encode_multiclass_dataset(spark, medium_dir).rows.where(
        "split = 'valid'"
    )
    scored_df = Network.load(spark, str(tmp_path)).transform_ids(
        validation_df.withColumnRenamed("token_ids", "term_ids")
    )
    assert cross_entropy(scored_df.toPandas()) == pytest.approx(
        history.valid_loss.min(), abs=1e-5
    )
    assert accuracy_gain_over_baseline(pd.read_parquet(tmp_path / "predictions")) > 0.2


def test_experiment_supports_step_based_training(spark, awkward_dir, tmp_path):
    assert (
        networks.lstm_experiment(
            spark, awkward_dir, str(tmp_path), epochs=2, validate_every=3
        ).count()
        == 96
    )
    assert pd.read_parquet(
        tmp_path / "models/lstm/best_checkpoint"
    ).best_step.tolist() == [3]
