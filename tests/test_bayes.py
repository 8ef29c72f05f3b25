"""Tests for the closed-form classifiers against worked examples and dense reference computations."""

import math

import pytest
from claimsift.models.count_model import fit_count_model
from claimsift.operators.features import fit_idf, tfidf
from claimsift.plans import bayes, bayes_sql
from tests.support import assert_same_rows, run_sql

TRAIN = [
    ("tea eases pain", "treat"),
    ("tea tea eases cough", "treat"),
    ("salt raises pain", "cause"),
]


def corpus(spark, rows):
    docs = [
        (doc_id, sentence.split(), label)
        for doc_id, (sentence, label) in enumerate(rows)
    ]
    return spark.createDataFrame(docs, "id long, terms array<string>, label string")


def score(spark, model, *sentences):
    return (
        model.transform(corpus(spark, [(sentence, None) for sentence in sentences]))
        .orderBy("id")
        .collect()
    )


def test_count_model_example(spark):
    scored = score(
        spark,
        fit_count_model(corpus(spark, TRAIN)),
        "tea tea pain",
        "salt raises cough",
        "kale",
        "",
    )
    assert [row.predicted for row in scored] == ["treat", "cause", "cause", "cause"]
    expected = [-5.545177, -3.347953, -4.451436, -5.144583, 0, 0, 0, 0]
    assert [value for row in scored for value in row.scores] == pytest.approx(
        expected, abs=1e-6
    )


def test_tfidf_example(spark):
    docs = corpus(spark, TRAIN)
    weights = dict(
        tfidf(docs, fit_idf(docs)).where("id = 1").select("term", "weight").collect()
    )
    assert weights == pytest.approx(
        {"tea": 0.771006, "eases": 0.385503, "cough": 0.506890}, abs=1e-6
    )


def test_classifies_new_sentences_with_saved_experiment_model(
    spark, awkward_dir, tmp_path
):
    bayes.presence_nb_experiment(spark, awkward_dir, save_path=str(tmp_path))
    labels = bayes.classify_new_sentences(spark, awkward_dir, model_path=str(tmp_path))
    assert_same_rows(labels, run_sql(awkward_dir, bayes_sql.NEW_SENTENCE_LABELS))
