"""Join classifier output to annotations and aggregate predictions by entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, lit, try_divide, when

from claimsift.functions.entities import entity_key
from claimsift.functions.labels import CLASSES
from claimsift.functions.scores import argmax_class, is_finite

SCORE_COLUMNS = tuple(f"score_{name}" for name in CLASSES)
EVALUATED_OUTCOMES = ("correct", "misclassified")


def predict_from_scores(scores: DataFrame) -> DataFrame:
    """Add ``predicted``: the class with the highest score, or null unless all three scores are finite."""
    predicted = when(
        is_finite(*SCORE_COLUMNS), argmax_class(array(*SCORE_COLUMNS), CLASSES)
    )
    return scores.withColumn("predicted", predicted)


def attach_annotations(
    df: DataFrame, annotations: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Inner join the annotations on ``id_column``, dropping rows that have no annotation."""
    return df.join(annotations, id_column)


def tag_outcome(
    sentences: DataFrame, predictions: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Add ``predicted`` and ``outcome`` to labeled sentences. Expects at most one prediction per id.

    The outcome is ``train`` if there is no prediction row, ``unscored`` if the prediction is null, and otherwise
    ``correct`` or ``misclassified``.
    """
    held_out_df = predictions.select(
        id_column, "predicted", lit(True).alias("_held_out")
    )
    outcome = expr("""CASE WHEN _held_out IS NULL THEN 'train'
                WHEN predicted IS NULL THEN 'unscored'
                WHEN predicted = label THEN 'correct'
                ELSE 'misclassified' END""")
    return (
        sentences.join(held_out_df, id_column, "left")
        .withColumn("outcome", outcome)
        .drop("_held_out")
    )


def errors_by_entity(outcomes: DataFrame, entity_column: str, output: str) -> DataFrame:
    """Compute the training class counts and held-out error rate for each entity."""
    train_count_exprs = (
        expr(f"count_if(outcome = 'train' AND label = '{name}') AS train_{name}")
        for name in CLASSES
    )
    counts_df = outcomes.groupBy(entity_key(entity_column).alias(output)).agg(
        *train_count_exprs,
        count_if(col("outcome").isin(*EVALUATED_OUTCOMES)).alias("evaluated"),
        expr("count_if(outcome = 'misclassified') AS misclassified"),
    )
    return counts_df.withColumn("error_rate", try_divide("misclassified", "evaluated"))


def aggregate_pair_evidence(predictions: DataFrame) -> DataFrame:
    """Count sentences by predicted class for each ``food`` and ``disease`` pair, and derive its ``verdict``."""
    pairs_df = predictions.select(
        entity_key("food_entity").alias("food"),
        entity_key("disease_entity").alias("disease"),
        "predicted",
    ).where("food != '' AND disease != ''")
    class_count_exprs = (
        expr(f"count_if(predicted = '{name}') AS {name}_sentences") for name in CLASSES
    )
    verdict = expr("""CASE WHEN cause_sentences > treat_sentences THEN 'cause'
                WHEN treat_sentences > cause_sentences THEN 'treat'
                WHEN cause_sentences > 0 THEN 'mixed'
                ELSE 'neutral' END""")
    return (
        pairs_df.groupBy("food", "disease")
        .agg(*class_count_exprs)
        .withColumn("verdict", verdict)
    )
