"""Input loaders and corpus builders shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.functions.entities import entity_window
from claimsift.functions.labels import label_by_precedence, label_code
from claimsift.functions.text import lowercase_words
from claimsift.models.classifier import Preparation
from claimsift.models.preparation import TextPreparation
from claimsift.operators.corpora import (
    filter_classes,
    get_latest_versions,
    project_corpus,
)
from claimsift.operators.normalize import Normalizer
from claimsift.operators.splits import (
    HOLDOUT_SEED,
    THREE_WAY_SEED,
    split_holdout,
    split_three_way,
    undersample,
)
from claimsift.operators.tagging import fit_tag_lexicon, build_tag_index
from claimsift.runtime import (
    map_concurrently,
    materialize,
    repartition_if_small,
    run_concurrently,
)
from claimsift.sources.tables import load_table

IN_TRAIN = "split = 'train'"
IN_TEST = "split = 'test'"


def load_normalizer(spark: SparkSession, data_dir: str) -> Normalizer:
    """Build a normalizer from the data folder's stop words and noun lemmas."""
    return Normalizer(
        load_table(spark, data_dir, "stop_words"),
        load_table(spark, data_dir, "lemma_lexicon"),
    )


def load_preparation(
    spark: SparkSession, data_dir: str, cleaned: bool = False, tagged: bool = False
) -> TextPreparation:
    """Build a preprocessor from a snapshot of the lexicon tables: normalization, then optional cleaning or tagging."""
    normalizer, tag_index = run_concurrently(
        spark,
        lambda: load_normalizer(spark, data_dir),
        lambda: (
            build_tag_index(
                fit_tag_lexicon(load_table(spark, data_dir, "tagged_sentences"))
            )
            if tagged
            else None
        ),
    )
    return TextPreparation(
        "tagged" if tagged else "tokens", normalizer, cleaned, tag_index
    )


def load_named_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the linear model corpus: ``id``, ``sentence`` and ``label`` (the class name, chosen by precedence)."""
    return project_corpus(
        load_table(spark, data_dir, "relation_sentences"),
        "id",
        "sentence",
        label_by_precedence(),
    )


def load_coded_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the neural network corpus: ``id``, ``sentence`` and ``label`` (the mutually exclusive class code)."""
    return project_corpus(
        load_table(spark, data_dir, "relation_sentences"),
        "id",
        "sentence",
        label_code(),
    )


def get_latest_sentences(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``sentence_id`` and the given columns from the most recently received record for each sentence."""
    versions = feed.select(*dict.fromkeys(["sentence_id", "received_at", *columns]))
    latest = get_latest_versions(versions, ["sentence_id"], "received_at")
    return repartition_if_small(latest.select("sentence_id", *columns), "sentence_id")


def with_raw_words(sentences: DataFrame) -> DataFrame:
    """Replace ``sentence`` with ``terms``: all its tokens, lowercased."""
    return Preparation().terms(sentences)


def with_word_terms(sentences: DataFrame, normalizer: Normalizer) -> DataFrame:
    """Replace ``sentence`` with ``terms``: the word terms of its lowercased, normalized text."""
    return Preparation(normalizer).terms(sentences)


def with_network_tokens(sentences: DataFrame, normalizer: Normalizer) -> DataFrame:
    """Replace ``sentence`` with ``tokens``: its words, normalized with case preserved and then lowercased."""
    return (
        normalizer.normalize(sentences)
        .withColumn("tokens", lowercase_words("sentence"))
        .drop("sentence")
    )


def build_raw_word_corpus(
    spark: SparkSession, data_dir: str, seed: int = THREE_WAY_SEED
) -> DataFrame:
    """Build the presence model's input: ``id``, ``label``, three-way ``split`` and raw words as ``terms``."""
    return with_raw_words(
        repartition_if_small(
            split_three_way(load_named_sentences(spark, data_dir), seed=seed), "id"
        )
    )


def build_term_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``id``, ``label`` and word ``terms`` for every annotated sentence."""
    return with_word_terms(
        repartition_if_small(load_named_sentences(spark, data_dir), "id"),
        load_normalizer(spark, data_dir),
    )


def build_holdout_corpus(
    spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Materialize the :func:`build_term_corpus` rows with a holdout ``split`` for the count and TF-IDF models."""
    sentences, normalizer = run_concurrently(
        spark,
        lambda: split_holdout(load_named_sentences(spark, data_dir), seed=seed),
        lambda: load_normalizer(spark, data_dir),
    )
    return materialize(
        with_word_terms(repartition_if_small(sentences, "id"), normalizer)
    )


def build_corpus_variants(
    spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED
) -> dict[str, DataFrame]:
    """Build four independently split variants of :func:`build_holdout_corpus` that may be easier to classify.

    ``all`` is unchanged, ``cause_treat`` excludes neutral rows, ``balanced`` is undersampled to equal class sizes, and
    ``window`` keeps only the words around each sentence's entities.
    """
    annotated = repartition_if_small(
        load_table(spark, data_dir, "relation_sentences"), "id"
    )
    normalizer = load_normalizer(spark, data_dir)

    def extract_terms(text: Column) -> DataFrame:
        return materialize(
            with_word_terms(
                project_corpus(annotated, "id", text, label_by_precedence()), normalizer
            )
        )

    window_text = entity_window("sentence", "food_entity", "disease_entity")["sentence"]
    full_corpus, window_corpus = map_concurrently(
        spark, extract_terms, [col("sentence"), window_text]
    )
    variants = {
        "all": full_corpus,
        "cause_treat": filter_classes(full_corpus, ["cause", "treat"]),
        "balanced": undersample(full_corpus).where("kept").drop("kept"),
        "window": window_corpus,
    }
    split_variants = map_concurrently(
        spark, lambda df: split_holdout(df, seed=seed), variants.values()
    )
    return dict(zip(variants, split_variants, strict=True))
