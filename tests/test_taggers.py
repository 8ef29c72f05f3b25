"""Test the pretrained tagger against a reference implementation and the trained tagger on held-out data."""

import shutil

import numpy as np
import pandas as pd
import pytest

from claimsift.models.parameters import Parameters
from claimsift.plans import text
from claimsift.plans.inputs_sql import NAMED_SENTENCES, normalized, three_way
from tests.plain_network import reference_states
from tests.support import run_sql

HAND_TAGGED = f"""
    SELECT tagged_id, split, generate_subscripts(tokens, 1) AS position, unnest(tokens, recursive := true)
    FROM ({three_way("SELECT * FROM tagged_sentences", "tagged_id")})"""


def normalized_words(data_dir: str) -> dict[int, list[str]]:
    sentences = run_sql(data_dir, normalized(NAMED_SENTENCES)).to_pylist()
    return {
        row["id"]: row["sentence"].split(" ") for row in sentences if row["sentence"]
    }


@pytest.mark.parametrize("budget", [1 << 24, 100_000])
def test_pretrained_tagger_matches_reference(
    spark, awkward_dir, small_dir, tmp_path, set_broadcast_budget, budget
):
    set_broadcast_budget(budget)
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    weights = pd.read_parquet(
        shutil.copy(f"{small_dir}/tagger_weights.parquet", tmp_path)
    ).sort_values("row_no")
    matrices = {
        name: np.stack(rows.weights).astype(float)
        for name, rows in weights.groupby("tensor")
    }
    vocabs = {
        name: dict(zip(rows.term, rows.row_no, strict=True))
        for name, rows in weights.groupby("tensor")
    }

    def embed_token(token: str) -> np.ndarray:
        features = {
            "word": token.lower(),
            "ending": token.lower()[-3:],
            "initial": token[0],
        }
        return sum(
            matrices[name][vocabs[name].get(term, 0)] for name, term in features.items()
        )

    tagged = (
        text.tag_with_pretrained_model(spark, str(tmp_path))
        .toPandas()
        .sort_values("position")
        .groupby("id")
    )
    assert tagged.token.agg(list).to_dict() == normalized_words(awkward_dir)
    for _, rows in tagged:
        inputs = np.array([embed_token(token) for token in rows.token])
        forward = reference_states(matrices["forward1"], inputs)
        backward = reference_states(matrices["backward1"], inputs[::-1])
        exp_logits = np.exp(
            np.column_stack([forward[1:], backward[:0:-1], np.ones(len(rows))])
            @ matrices["output"].T
        )
        assert (
            rows.tag.map(vocabs["output"]).tolist()
            == exp_logits.argmax(axis=1).tolist()
        )
        np.testing.assert_allclose(
            rows.probability, exp_logits.max(axis=1) / exp_logits.sum(axis=1)
        )


def test_trained_tagger_is_accurate_and_reusable(
    spark, medium_dir, awkward_dir, tmp_path
):
    predictions = text.train_context_tagger(spark, medium_dir, str(tmp_path)).toPandas()
    gold = run_sql(medium_dir, HAND_TAGGED).to_pandas().dropna(subset="token")
    assert (
        len(predictions.merge(gold.query("split == 'test'")))
        == len(predictions)
        == (gold.split == "test").sum()
    )
    labeled = predictions.dropna(subset="tag")
    is_correct = labeled.predicted == labeled.tag
    is_oov = ~labeled.token.isin(gold.query("split == 'train'").token)
    assert is_correct.mean() >= 0.92 and is_correct[is_oov].mean() >= 0.75
    assert pd.read_parquet(tmp_path / "metrics").accuracy.values == pytest.approx(
        is_correct.mean()
    )

    tags = (
        text.tag_with_pretrained_model(spark, awkward_dir, f"{tmp_path}/model")
        .toPandas()
        .sort_values("position")
    )
    assert tags.groupby("id").token.agg(list).to_dict() == normalized_words(awkward_dir)
    assert tags.tag.notna().all() and set(tags.tag[tags.token == "2020"]) == {"NUM"}


def test_edge_case_inputs_get_tags_from_train_split(spark, awkward_dir):
    predictions = text.train_context_tagger(spark, awkward_dir).toPandas()
    gold = run_sql(awkward_dir, HAND_TAGGED).to_pandas().dropna(subset="token")
    assert len(predictions) == (gold.split == "test").sum()
    assert set(predictions.predicted) <= set(gold.query("split == 'train'").tag)


def test_trained_parameters_are_collected_only_for_inference(
    spark, awkward_dir, monkeypatch
):
    calls, from_rows = [], Parameters.from_rows
    monkeypatch.setattr(
        Parameters, "from_rows", lambda *args: calls.append(args) or from_rows(*args)
    )
    assert text.train_context_tagger(spark, awkward_dir).count() > 0
    assert len(calls) == 1
