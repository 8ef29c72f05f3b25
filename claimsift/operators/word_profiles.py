"""Word-level error analysis.

The input has one row per sentence with ``id``, its true ``label``, its ``outcome`` (train, correct or
misclassified) and its normalized text in ``sentence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from claimsift.functions.text import split_words
from claimsift.operators.lookup import Lookup
from claimsift.operators.vocabulary import distinct_vocabulary
from claimsift.runtime import materialize

# Splitting an empty string yields one empty token, so empty sentences still appear in the word counts.
_SPLIT_WORDS_SQL = "split(sentence, ' ')"


def count_words(sentences: DataFrame) -> DataFrame:
    """Count all ``occurrences`` and sentence-initial ones (``opens``) per ``outcome``, ``label`` and ``word``."""
    words_df = sentences.selectExpr(
        "outcome", "label", f"posexplode({_SPLIT_WORDS_SQL}) AS (place, word)"
    )
    return words_df.groupBy("outcome", "label", "word").agg(
        count("*").alias("occurrences"), expr("count_if(place = 0) AS opens")
    )


def word_counts_by_outcome(sentences: DataFrame) -> DataFrame:
    """Count words and add ``per_document``: occurrences divided by the label's training or held-out sentence count."""
    group_key = expr("concat(if(outcome = 'train', 'train:', 'held-out:'), label)")
    counts_df = materialize(count_words(sentences)).withColumn("pool", group_key)
    # Each sentence has exactly one first word, so summing "opens" gives sentence counts without rescanning the text.
    doc_count_lookup = Lookup.of(
        counts_df.groupBy("pool").agg(F.sum("opens").alias("documents")), "pool"
    )
    return doc_count_lookup.join(counts_df).selectExpr(
        "outcome",
        "label",
        "word",
        "occurrences",
        "occurrences / documents AS per_document",
    )


def pivot_word_counts(sentences: DataFrame) -> DataFrame:
    """Return one row per ``label`` and ``word``, with count columns for train, test and both test outcomes."""
    words_df = sentences.selectExpr(
        "outcome", "label", f"explode({_SPLIT_WORDS_SQL}) AS word"
    )
    return words_df.groupBy("label", "word").agg(
        expr("count_if(outcome = 'train') AS train_count"),
        expr("count_if(outcome != 'train') AS test_count"),
        expr("count_if(outcome = 'correct') AS correct_count"),
        expr("count_if(outcome NOT IN ('train', 'correct')) AS misclassified_count"),
    )


def top_words(counts: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent words per outcome and label. Spark shuffles only each task's top ``k``."""
    window = Window.partitionBy("outcome", "label").orderBy(desc("occurrences"), "word")
    ranked_df = counts.withColumn("position", row_number().over(window)).where(
        col("position") <= k
    )
    return ranked_df.select("outcome", "label", "position", "word", "occurrences")


def top_word_profiles(counts: DataFrame, k: int = 15) -> DataFrame:
    """Build three frequency views of each class's top words, identified by ``view_name``.

    ``across_outcomes`` compares a class's top training words across its own outcomes. ``across_classes`` compares
    them across the training rows of all classes. ``misclassified_words`` compares the top words of its misclassified
    sentences across the training rows of all classes.
    """
    focus_agg = expr(
        "collect_list(struct(label AS focus_label, outcome AS focus_outcome)) AS focus"
    )
    top_word_lookup = Lookup.of(
        top_words(counts.where("outcome != 'correct'"), k)
        .groupBy("word")
        .agg(focus_agg),
        "word",
    )
    joined_df = top_word_lookup.join(counts, "inner").select("*", inline("focus"))
    view_filters = {
        "across_outcomes": "focus_outcome = 'train' AND label = focus_label",
        "across_classes": "focus_outcome = 'train' AND outcome = 'train'",
        "misclassified_words": "focus_outcome = 'misclassified' AND outcome = 'train'",
    }
    matching_views = array_compact(
        array(
            *(when(expr(condition), name) for name, condition in view_filters.items())
        )
    )
    exploded_df = joined_df.withColumn("view_name", explode(matching_views))
    return exploded_df.select(
        "focus_label", "view_name", "word", "outcome", "label", "per_document"
    )


def sentence_word_profiles(sentences: DataFrame, train_counts: DataFrame) -> DataFrame:
    """Join each sentence's distinct words to their ``per_document`` count in every training class containing them."""
    classes_agg = expr(
        "collect_list(struct(label AS train_label, per_document)) AS classes"
    )
    profile_lookup = Lookup.of(
        train_counts.where("outcome = 'train'").groupBy("word").agg(classes_agg), "word"
    )
    projection = [
        "id",
        "outcome",
        expr(f"explode(array_distinct({_SPLIT_WORDS_SQL})) AS word"),
    ]
    joined_df = profile_lookup.join(sentences, "inner", projection).select(
        "id", "word", "outcome", inline("classes")
    )
    return joined_df.select("id", "word", "train_label", "outcome", "per_document")


def errors_by_unseen_words(eval_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the error rate of ``eval_df`` by label and each sentence's count of distinct words unseen in training."""
    train_vocabulary = Lookup.of(
        distinct_vocabulary(train_df, split_words("sentence")).withColumn(
            "seen", lit(True)
        ),
        "term",
    )
    terms = explode_outer(array_distinct(split_words("sentence")))
    per_sentence_df = (
        train_vocabulary.join(
            eval_df, select=["id", "label", "outcome", terms.alias("term")]
        )
        .groupBy("id", "label", "outcome")
        .agg(expr("int(count(term) - count(seen)) AS unseen_words"))
    )
    counts_df = per_sentence_df.groupBy("label", "unseen_words").agg(
        count("*").alias("sentences"),
        expr("count_if(outcome = 'misclassified') AS misclassified"),
    )
    return counts_df.withColumn("error_rate", expr("misclassified / sentences"))
