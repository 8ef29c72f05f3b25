"""Jobs that build vocabularies and sparse features, and estimate their size beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from claimsift.functions.text import tokenize
from claimsift.operators import features, sketches, vocabulary
from claimsift.operators.corpora import union_corpora
from claimsift.operators.lookup import Lookup
from claimsift.plans.inputs import (
    IN_TRAIN,
    build_holdout_corpus,
    load_normalizer,
    load_named_sentences,
    build_raw_word_corpus,
    build_term_corpus,
    with_network_tokens,
)
from claimsift.runtime import resolve_output_folder, repartition_if_small
from claimsift.sources.tables import load_table, write_table

__all__ = [
    "approx_frequent_ngrams",
    "approx_length_quantiles",
    "approx_vocabulary_size",
    "ngram_counts",
    "presence_features",
    "ranked_vocabulary",
    "tfidf",
]


def ranked_vocabulary(
    spark: SparkSession, data_dir: str, min_count: int = 3
) -> DataFrame:
    """Index the full normalized corpus's words by frequency, reserving the first ids for unknown and padding tokens."""
    docs = with_network_tokens(
        repartition_if_small(load_named_sentences(spark, data_dir), "id"),
        load_normalizer(spark, data_dir),
    )
    return vocabulary.ranked_vocabulary(docs, "tokens", min_count)


def presence_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training vocabulary and return the vocabulary words present in each sentence."""
    folder = resolve_output_folder(spark, out_dir, "presence_features")
    docs = build_raw_word_corpus(spark, data_dir)
    vocab_lookup = Lookup.of(
        vocabulary.distinct_vocabulary(docs.where(IN_TRAIN), "terms"), "term"
    )
    write_table(vocab_lookup.table, f"{folder}/vocabulary")
    return features.presence_features(docs, IN_TRAIN, vocab_lookup).selectExpr(
        "id", "term AS word", "split"
    )


def ngram_counts(spark: SparkSession, data_dir: str, max_n: int = 3) -> DataFrame:
    """Count each sentence's n-grams, keeping only those that occur in the training split."""
    docs = build_holdout_corpus(spark, data_dir)
    counts = features.ngram_counts(docs, IN_TRAIN, max_n)
    return counts.selectExpr("id", "term AS ngram", "split", "n", "occurrences")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each sentence, with IDF fitted on the training split."""
    docs = build_holdout_corpus(spark, data_dir)
    weights = features.tfidf(docs, features.fit_idf(docs.where(IN_TRAIN)))
    return weights.select("id", "term", "split", "occurrences", "weight")


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, max_n: int = 3
) -> DataFrame:
    """Estimate the number of distinct n-grams per class and overall, to size a feature space before building it."""
    return sketches.approx_vocabulary_size(build_term_corpus(spark, data_dir), max_n)


def approx_frequent_ngrams(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find each class's frequent bigrams, to identify phrases that discriminate between classes."""
    bigrams = sketches.approx_frequent_ngrams(
        build_term_corpus(spark, data_dir), 2, min_share
    )
    return bigrams.withColumnRenamed("ngram", "bigram")


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token-count quantiles of each corpus, to choose a sequence length for padding and truncation."""

    def count_tokens(table: str, text_column: str) -> DataFrame:
        return repartition_if_small(
            load_table(spark, data_dir, table).select(text_column)
        ).select(size(tokenize(text_column)).alias("length"))

    corpora = {
        "annotated": count_tokens("relation_sentences", "sentence"),
        "crowd": count_tokens("crowd_sentences", "sentence"),
        "reviews": count_tokens("reviews", "text"),
    }
    quantiles = sketches.length_quantiles(
        union_corpora(corpora), "corpus", (50, 90, 95, 99)
    )
    return quantiles.withColumnRenamed("length", "length_estimate")
