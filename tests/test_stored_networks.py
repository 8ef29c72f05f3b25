"""Check network persistence, and inference with saved networks against a reference implementation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from claimsift.functions.labels import CLASSES
from claimsift.models.network import Network
from claimsift.models.tensors import load_tensors, save_tensors
from claimsift.plans.networks import lstm_experiment
from claimsift.plans.stores import model_store
from claimsift.sources.tables import load_table
from tests.plain_network import reference_logits
from tests.support import assert_same_rows, run_sql


def reference_probabilities(
    data_dir: str, model_name: str, sentences: pd.Series
) -> np.ndarray:
    weights = run_sql(
        data_dir,
        f"SELECT * FROM network_weights WHERE model = '{model_name}' ORDER BY row_no",
    ).to_pandas()
    layers = {
        name: np.stack(tensor.weights).astype(float)
        for name, tensor in weights.groupby("tensor")
    }
    term_ids = (
        weights[weights.tensor == "embedding"].groupby("term").row_no.min().to_dict()
    )
    inputs = (
        layers["embedding"][
            [term_ids.get(word, 0) for word in sentence.lower().split()]
        ]
        for sentence in sentences
    )
    exp_logits = np.exp([reference_logits(layers, embeddings) for embeddings in inputs])
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def load_stored_weights(spark, data_dir, model_name):
    return (
        load_table(spark, data_dir, "network_weights")
        .where(col("model") == model_name)
        .drop("model")
    )


@pytest.mark.parametrize("budget", [1 << 20, 200])
def test_network_round_trip_preserves_weights_exactly(
    spark, awkward_dir, tmp_path, set_broadcast_budget, budget
):
    set_broadcast_budget(budget)
    tensors = load_stored_weights(spark, awkward_dir, "bi_lstm")
    Network.from_tensors(tensors, CLASSES).save(str(tmp_path / "model"))
    loaded, classes = load_tensors(spark, str(tmp_path / "model"))
    assert classes == list(CLASSES)
    assert_same_rows(loaded, tensors, tolerance=0)


def test_model_store_overwrites_existing_models(
    spark, small_dir, awkward_dir, tmp_path
):
    model_store(spark, small_dir, str(tmp_path))
    assert_same_rows(
        model_store(spark, awkward_dir, str(tmp_path)),
        load_table(spark, awkward_dir, "network_weights"),
        0,
    )


@pytest.mark.parametrize(
    "damage",
    ["tensor != 'backward1'", "tensor != 'embedding' OR row_no != 3", "row_no < 11"],
)
def test_load_tensors_validates_shapes(spark, awkward_dir, tmp_path, damage):
    save_tensors(
        load_stored_weights(spark, awkward_dir, "bi_lstm").where(damage),
        CLASSES,
        str(tmp_path / "model"),
    )
    with pytest.raises(ValueError, match="do not"):
        load_tensors(spark, str(tmp_path / "model"))


@pytest.mark.parametrize("path", ["", " ", None])
def test_empty_paths_are_rejected(spark, awkward_dir, path):
    with pytest.raises(ValueError, match="must not be empty"):
        save_tensors(load_stored_weights(spark, awkward_dir, "rnn"), CLASSES, path)
    with pytest.raises(ValueError, match="must not be empty"):
        Network.load(spark, path)
