"""SVM and bag-of-words classifiers: optimality, held-out accuracy and reproducibility."""

import numpy as np
import pandas as pd
import pytest

from claimsift.functions.sequences import ngrams
from claimsift.models.tensors import load_tensors
from claimsift.operators.features import fit_idf
from claimsift.plans import sentiment


def test_bag_of_words_model_is_accurate_and_can_be_evaluated_after_reload(
    spark, medium_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    predictions = sentiment.train_bow_model(spark, medium_dir, model_path).toPandas()
    assert (
        (predictions.p_positive > 0.5) == (predictions.predicted == "positive")
    ).all()
    assert (predictions.label == predictions.predicted).mean() >= 0.8
    assert load_tensors(spark, model_path)[0].toPandas().term.count() == 3000
    assert (
        sentiment.evaluate_stored_bow_model(spark, medium_dir, model_path).first().f1
        >= 0.9
    )


def test_bag_of_words_model_handles_edge_case_rows(spark, awkward_dir):
    assert (
        sentiment.train_bow_model(spark, awkward_dir)
        .toPandas()
        .p_positive.between(0, 1)
        .all()
    )
