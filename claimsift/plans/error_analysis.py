"""Error analysis jobs for an external classifier. Sentences absent from its outputs are treated as its training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.labels import label_by_precedence
from claimsift.operators import outcomes, word_profiles
from claimsift.operators.corpora import filter_classes
from claimsift.plans.inputs import load_normalizer
from claimsift.runtime import materialize, repartition_if_small
from claimsift.sources.tables import load_table

__all__ = [
    "errors_by_food",
    "errors_by_unseen_words",
    "sentence_word_profiles",
    "tag_outcome",
    "top_word_profiles",
    "top_words",
    "word_counts_by_outcome",
]

DEFAULT_MODEL = "baseline"


def _tag_outcomes(annotated: DataFrame, data_dir: str, model: str) -> DataFrame:
    outputs = filter_classes(
        load_table(annotated.sparkSession, data_dir, "heldout_outputs"),
        [model],
        "model",
    )
    predictions = (
        outcomes.predict_from_scores(outputs).select("id", "predicted").distinct()
    )
    return outcomes.tag_outcome(
        annotated.withColumn("label", label_by_precedence()), predictions
    )


def _sentences(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Load the training and evaluated sentences with their outcome and lowercased, normalized text."""
    annotated = _tag_outcomes(
        repartition_if_small(load_table(spark, data_dir, "relation_sentences"), "id"),
        data_dir,
        model,
    )
    sentences = annotated.where("outcome != 'unscored'").select(
        "id", "label", "outcome", "sentence"
    )
    return load_normalizer(spark, data_dir).normalize(sentences, lowercase=True)


def _load_evaluated_and_train(
    spark: SparkSession, data_dir: str, model: str
) -> tuple[DataFrame, DataFrame]:
    sentences = materialize(_sentences(spark, data_dir, model))
    return filter_classes(
        sentences, outcomes.EVALUATED_OUTCOMES, "outcome"
    ), sentences.where("outcome = 'train'")


def tag_outcome(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Tag each annotated sentence as training data, correctly classified, misclassified or unscored."""
    tagged = _tag_outcomes(
        load_table(spark, data_dir, "relation_sentences"), data_dir, model
    )
    return tagged.select("id", "label", "predicted", "outcome")


def errors_by_food(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Report each food's training class distribution and held-out error rate, to find names that bias the model."""
    tagged = _tag_outcomes(
        load_table(spark, data_dir, "relation_sentences"), data_dir, model
    )
    return outcomes.errors_by_entity(tagged, "food_entity", "food")


def word_counts_by_outcome(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Count each word per true class in training, correct and misclassified sentences, in total and per sentence."""
    return word_profiles.word_counts_by_outcome(_sentences(spark, data_dir, model))


def top_words(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, k: int = 15
) -> DataFrame:
    """Return the ``k`` most frequent words for each class and outcome."""
    return word_profiles.top_words(
        word_profiles.count_words(_sentences(spark, data_dir, model)), k
    )


def top_word_profiles(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, k: int = 15
) -> DataFrame:
    """Report the distribution of each class's top training and misclassified words across outcomes and classes."""
    return word_profiles.top_word_profiles(
        word_counts_by_outcome(spark, data_dir, model), k
    )


def sentence_word_profiles(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Report the per-class training frequency of the words in each held-out sentence."""
    evaluated, train = _load_evaluated_and_train(spark, data_dir, model)
    return word_profiles.sentence_word_profiles(
        evaluated, word_profiles.word_counts_by_outcome(train)
    )


def errors_by_unseen_words(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Report the error rate by class and number of out-of-vocabulary words (words not seen in training)."""
    return word_profiles.errors_by_unseen_words(
        *_load_evaluated_and_train(spark, data_dir, model)
    )
