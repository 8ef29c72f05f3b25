"""Check metrics, training summaries and word profiles against hand-computed values."""

import math

import pytest
from pyspark.sql.functions import col
from claimsift.operators import history, metrics, word_profiles
from claimsift.operators.tagging import fit_tag_lexicon

NAN, INF = float("nan"), float("inf")


def assert_rows(df, *expected: tuple) -> None:
    actual = df.orderBy(*df.columns).collect()
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def predictions(spark):
    """Return predictions in which class c is never predicted and class d is never the true label."""
    pairs = ["aa", "aa", "ab", "bb", "bd", "ca"]
    return (
        spark.createDataFrame(map(tuple, pairs), "label string, predicted string")
        .coalesce(1)
        .cache()
    )


@pytest.fixture(scope="module")
def sentences(spark):
    rows = [
        (1, "a", "train", "tea tea salt"),
        (2, "a", "train", "kale"),
        (3, "b", "train", "salt salt tea"),
        (4, "a", "correct", "tea"),
        (5, "a", "misclassified", "salt salt new"),
        (6, "b", "correct", ""),
    ]
    return (
        spark.createDataFrame(
            rows, "id long, label string, outcome string, sentence string"
        )
        .coalesce(1)
        .cache()
    )


def test_accuracy(predictions):
    assert_rows(predictions.agg(metrics.accuracy()).toDF("accuracy"), (0.5,))
    assert_rows(predictions.limit(0).agg(metrics.accuracy()).toDF("accuracy"), (0,))


def test_confusion_matrix_includes_zero_count_cells(predictions):
    matrix = metrics.confusion_matrix(metrics.confusion_counts(predictions, "abcd"))
    nonzero = {
        "aa": (2, 2 / 3),
        "ab": (1, 1 / 3),
        "bb": (1, 0.5),
        "bd": (1, 0.5),
        "ca": (1, 1),
    }
    assert_rows(
        matrix,
        *(
            (label, pred, *nonzero.get(label + pred, (0, 0)))
            for label in "abcd"
            for pred in "abcd"
        )
    )


def test_classification_report_returns_zero_for_zero_denominators(predictions):
    assert_rows(
        metrics.classification_report(metrics.confusion_counts(predictions)),
        ("a", 2 / 3, 2 / 3, 2 / 3, 3, 0.5),
        ("b", 0.5, 0.5, 0.5, 2, 0.5),
        ("c", 0, 0, 0, 1, 0.5),
        ("d", 0, 0, 0, 0, 0.5),
        ("macro", 7 / 24, 7 / 24, 7 / 24, 6, 0.5),
        ("micro", 0.5, 0.5, 0.5, 6, 0.5),
        ("weighted", 0.5, 0.5, 0.5, 6, 0.5),
    )


def test_precision_and_recall_differ(predictions):
    class_metrics = metrics.class_metrics_with_counts(
        metrics.confusion_counts(predictions.where("label != 'c' AND predicted != 'd'"))
    )
    assert_rows(
        class_metrics, ("a", 3, 2, 2, 1, 2 / 3, 0.8), ("b", 1, 2, 1, 0.5, 1, 2 / 3)
    )


def test_match_counts_treats_every_correct_prediction_as_true_positive(predictions):
    assert_rows(
        metrics.match_counts(predictions, positive="a"), (3, 2, 1, 0.6, 0.75, 2 / 3)
    )
    assert_rows(metrics.match_counts(predictions.limit(0)), (0,) * 6)


def test_log_loss_is_finite_for_extreme_logits(spark):
    rows = [
        ("a", 0.0, 0.0),
        ("b", 0.0, math.log(3)),
        ("a", -2000.0, 1000.0),
        ("b", -2000.0, 1000.0),
    ]
    logits = spark.createDataFrame(rows, "label string, a double, b double")
    loss = logits.agg(metrics.log_loss([col("a"), col("b")], ["a", "b"]).alias("loss"))
    assert_rows(loss, ((math.log(2) + math.log(4 / 3) + 3000) / 4,))


def test_loss_curve_and_best_checkpoint_ignore_non_finite_losses(spark):
    rows = [
        (1, 1, 1, 4.0, None),
        (1, 2, 1, NAN, 0.7),
        (1, 5, 1, 2.0, 0.5),
        (1, 6, 2, INF, -INF),
        (1, 10, 2, None, 0.5),
        (2, 5, 1, 1.0, NAN),
    ]
    steps = spark.createDataFrame(
        rows, "run_id long, step int, epoch int, train_loss double, valid_loss double"
    )
    assert_rows(
        history.loss_curve(steps),
        (1, 5, 3, 3.0, 0.5),
        (1, 10, 2, None, 0.5),
        (2, 5, 1, 1.0, None),
    )
    assert_rows(
        history.best_checkpoint(steps),
        (1, 10, 3, 5, 1, 0.5),
        (2, 5, 0, None, None, None),
    )


def test_word_counts_are_normalized_by_train_or_total_held_out_sentence_count(
    sentences,
):
    assert_rows(
        word_profiles.word_counts_by_outcome(sentences),
        ("correct", "a", "tea", 1, 0.5),
        ("correct", "b", "", 1, 1),
        ("misclassified", "a", "new", 1, 0.5),
        ("misclassified", "a", "salt", 2, 1),
        ("train", "a", "kale", 1, 0.5),
        ("train", "a", "salt", 1, 0.5),
        ("train", "a", "tea", 2, 1),
        ("train", "b", "salt", 2, 2),
        ("train", "b", "tea", 1, 1),
    )


def test_top_words_breaks_ties_alphabetically(sentences):
    counts = word_profiles.count_words(sentences.where("id <= 2"))
    assert_rows(
        word_profiles.top_words(counts, 2),
        ("train", "a", 1, "tea", 2),
        ("train", "a", 2, "kale", 1),
    )


def test_top_word_profiles_compare_classes_and_outcomes(sentences):
    assert_rows(
        word_profiles.top_word_profiles(
            word_profiles.word_counts_by_outcome(sentences), 1
        ),
        ("a", "across_classes", "tea", "train", "a", 1),
        ("a", "across_classes", "tea", "train", "b", 1),
        ("a", "across_outcomes", "tea", "correct", "a", 0.5),
        ("a", "across_outcomes", "tea", "train", "a", 1),
        ("a", "misclassified_words", "salt", "train", "a", 0.5),
        ("a", "misclassified_words", "salt", "train", "b", 2),
        ("b", "across_classes", "salt", "train", "a", 0.5),
        ("b", "across_classes", "salt", "train", "b", 2),
        ("b", "across_outcomes", "salt", "train", "b", 2),
    )


def test_sentence_profile_lists_each_known_word_once_per_class(sentences):
    counts = word_profiles.word_counts_by_outcome(sentences)
    profile = word_profiles.sentence_word_profiles(sentences.where("id >= 5"), counts)
    assert_rows(
        profile,
        (5, "salt", "a", "misclassified", 0.5),
        (5, "salt", "b", "misclassified", 2),
    )


def test_tag_lexicon_breaks_ties_by_tag_and_ignores_nulls(spark):
    first_tokens = [
        ("can", "VERB"),
        ("can", "NOUN"),
        ("Can", "AUX"),
        ("tea", "VERB"),
        (None, "X"),
    ]
    second_tokens = [("tea", "NOUN"), ("tea", "VERB"), ("tea", None)]
    schema = "tokens array<struct<token: string, tag: string>>"
    lexicon = fit_tag_lexicon(
        spark.createDataFrame(
            [(first_tokens,), (second_tokens,), (None,), ([],)], schema
        )
    )
    assert_rows(
        lexicon, ("Can", "AUX", 1, 1), ("can", "NOUN", 1, 2), ("tea", "VERB", 2, 3)
    )
