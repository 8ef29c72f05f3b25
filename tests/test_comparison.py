"""Tests for paired model comparisons, using hand-computed counts and saved models of different types."""

import math
import shutil

import pytest

from claimsift.operators.comparison import compare_with_baseline
from claimsift.plans.networks import bi_lstm_experiment
from tests.support import to_sorted_rows

PREDICTIONS_SCHEMA = "model string, id long, label string, predicted string"


def test_verdict_depends_only_on_discordant_pairs(spark):
    cases = (
        [("cause", "treat", "cause")] * 12
        + [("cause", "cause", "cause")] * 50
        + [("cause", None, "treat")] * 3
    )
    cases += [("treat", "treat", None)] * 6 + [("neutral", "neutral", "neutral")] * 9
    rows = [
        ("old", sentence_id, label, old)
        for sentence_id, (label, old, _) in enumerate(cases)
    ]
    rows += [
        ("new", sentence_id, label, new)
        for sentence_id, (label, _, new) in enumerate(cases)
    ]
    unpaired = [
        ("new", -1, "cause", "cause"),
        ("old", -2, "cause", "cause"),
        ("stranger", -3, "cause", "cause"),
    ]
    unlabeled = [("new", -4, None, None), ("old", -4, None, "cause")]
    predictions = spark.createDataFrame(rows + unpaired + unlabeled, PREDICTIONS_SCHEMA)

    expected = [
        (
            "new",
            "all",
            59,
            12,
            6,
            3,
            80,
            65 / 80,
            71 / 80,
            6 / 80,
            5 / math.sqrt(18),
            "undecided",
        ),
        (
            "new",
            "cause",
            50,
            12,
            0,
            3,
            65,
            50 / 65,
            62 / 65,
            12 / 65,
            11 / math.sqrt(12),
            "better",
        ),
        ("new", "neutral", 9, 0, 0, 0, 9, 1.0, 1.0, 0.0, 0.0, "undecided"),
        ("new", "treat", 0, 0, 6, 0, 6, 1.0, 0.0, -1.0, -5 / math.sqrt(6), "worse"),
    ]
    assert to_sorted_rows(compare_with_baseline(predictions, "old")) == [
        pytest.approx(row) for row in expected
    ]
    significant = compare_with_baseline(predictions, "old", 0.99).where(
        "verdict != 'undecided'"
    )
    assert to_sorted_rows(significant.select("scope")) == [("cause",)]


def test_empty_input_returns_no_rows_and_invalid_confidence_raises(spark):
    empty_df = spark.createDataFrame([], PREDICTIONS_SCHEMA)
    assert compare_with_baseline(empty_df, "old").collect() == []
    with pytest.raises(ValueError, match="confidence"):
        compare_with_baseline(empty_df, "old", 95)
