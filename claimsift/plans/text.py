"""Jobs that tokenize, normalize, mask and tag text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimsift.functions import entities, text
from claimsift.models.network import Network
from claimsift.models.tagger import tag_in_context, tag_with_tensors, train_tagger
from claimsift.operators import normalize, tagging
from claimsift.operators.metrics import confusion_counts
from claimsift.operators.splits import split_three_way
from claimsift.plans.inputs import IN_TEST, IN_TRAIN, load_normalizer
from claimsift.plans.reports import write_report
from claimsift.runtime import resolve_output_folder, repartition_if_small
from claimsift.sources.tables import load_table, write_table

__all__ = [
    "clean_text",
    "derive_plural_lexicon",
    "drop_punctuation_tokens",
    "fit_tag_lexicon",
    "lemmatize",
    "mask_entities",
    "normalize_text",
    "remove_stopwords",
    "tag_with_pretrained_model",
    "tokenize",
    "tokenize_terms",
    "train_context_tagger",
]


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load_table(spark, data_dir, "relation_sentences"), "id")


def _load_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sentences(spark, data_dir).select(
        "id", text.word_tokens("sentence").alias("tokens")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every annotated sentence into word and punctuation tokens, preserving case."""
    return _sentences(spark, data_dir).select(
        "id", text.tokenize("sentence").alias("tokens")
    )


def tokenize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every review into lowercase terms with each of the three tokenizers used by the feature builders."""
    return repartition_if_small(
        load_table(spark, data_dir, "reviews"), "review_id"
    ).select(
        "review_id",
        text.word_terms("text").alias("word_terms"),
        text.spaced_terms("text").alias("spaced_terms"),
        text.basic_terms("text").alias("basic_terms"),
    )


def drop_punctuation_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop punctuation tokens from every sentence. This runs only the first normalization step."""
    return tokenize(spark, data_dir).withColumn(
        "tokens", text.drop_punctuation_tokens("tokens")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from every sentence's word tokens, without lemmatizing."""
    return normalize.remove_stopwords(
        _load_word_tokens(spark, data_dir), load_table(spark, data_dir, "stop_words")
    )


def lemmatize(spark: SparkSession, data_dir: str, pos: str = "noun") -> DataFrame:
    """Lemmatize every sentence's words for one part of speech, keeping informative stop words such as ``not``."""
    return normalize.lemmatize(
        _load_word_tokens(spark, data_dir),
        load_table(spark, data_dir, "lemma_lexicon"),
        pos=pos,
    )


def derive_plural_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive plural-singular pairs from the corpus, for lemmatizing rare words missing from the lexicon."""
    return normalize.build_plural_lexicon(
        _sentences(spark, data_dir), text.lowercase_tokens("sentence", text.word_tokens)
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop punctuation and stop words and lemmatize nouns, returning both cased and lowercase versions."""
    normalizer = load_normalizer(spark, data_dir)
    cased = normalizer.normalize(_sentences(spark, data_dir), output="cased")
    return normalizer.normalize(cased, output="lowered", lowercase=True).select(
        "id", "cased", "lowered"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip digits, punctuation and single-letter words from every sentence and normalize case and whitespace."""
    return _sentences(spark, data_dir).select(
        "id", text.clean_text("sentence").alias("cleaned")
    )


def mask_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each sentence's food and disease entities with placeholders so a model cannot memorize the names."""
    mask = entities.mask_entities("sentence", "food_entity", "disease_entity")
    return (
        _sentences(spark, data_dir)
        .select("id", mask.alias("mask"))
        .select("id", "mask.*")
    )


def fit_tag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the most frequent part-of-speech tag of every token from the hand-tagged sentences."""
    return tagging.fit_tag_lexicon(load_table(spark, data_dir, "tagged_sentences"))


def tag_with_pretrained_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tag every token of the normalized sentences in context with the pretrained ``tagger_weights`` in ``data_dir``.

    If ``model_path`` is given, use the tagger saved there by :func:`train_context_tagger` instead.
    """
    normalized = load_normalizer(spark, data_dir).normalize(_sentences(spark, data_dir))
    docs = normalized.select("id", text.split_words("sentence").alias("tokens"))
    if model_path is None:
        return tag_with_tensors(docs, load_table(spark, data_dir, "tagger_weights"))
    indexed_docs = docs.withColumn(
        "tokens",
        expr("transform(tokens, (token, i) -> struct(i + 1 AS position, token))"),
    )
    return tag_in_context(
        indexed_docs, Network.load(spark, model_path)
    ).withColumnRenamed("predicted", "tag")


def train_context_tagger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    save_path: str | None = None,
) -> DataFrame:
    """Train and save a tagger using spelling and context features, then apply it to the hand-tagged test split."""
    folder = resolve_output_folder(spark, out_dir, "train_context_tagger")
    save_path = f"{folder}/model" if save_path is None else save_path
    sentences = repartition_if_small(
        split_three_way(load_table(spark, data_dir, "tagged_sentences"), "tagged_id"),
        "tagged_id",
    )
    indexed_tokens_sql = "transform(tokens, (entry, i) -> struct(i + 1 AS position, entry.token AS token, entry.tag AS tag))"
    sentences = sentences.withColumn(
        "tokens",
        expr(f"filter({indexed_tokens_sql}, entry -> entry.token IS NOT NULL)"),
    )
    train_dev_df = sentences.where(f"NOT {IN_TEST}").selectExpr(
        "tagged_id", "tokens", f"{IN_TRAIN} AS learn"
    )
    train_tagger(train_dev_df, f"{folder}/training").save_as(save_path)

    tagged = tag_in_context(
        sentences.where(IN_TEST).drop("split"), Network.load(spark, save_path)
    )
    predictions = write_table(tagged.drop("probability"), f"{folder}/predictions")
    write_report(
        confusion_counts(
            predictions.where("tag IS NOT NULL").withColumnRenamed("tag", "label")
        ),
        folder,
    )
    return predictions
