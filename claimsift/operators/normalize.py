"""Stop word removal and lemmatization using lookup tables."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
)

from claimsift.functions import ColumnOrName
from claimsift.functions.text import lowercase_tokens, word_tokens
from claimsift.operators.lookup import Lookup
from claimsift.operators.vocabulary import distinct_vocabulary
from claimsift.runtime import union_by_name

# Maps regular English plural suffixes to their singular suffixes.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "ies": "y",
    "men": "man",
}
_MIN_SINGULAR_LENGTH = 3


class Normalizer:
    """Removes stop words and lemmatizes tokens with a single lookup per token.

    ``stop_words`` has a ``word`` column and ``lexicon`` has ``form``, ``pos`` and ``lemma``; at least one is required.
    Matching is exact. If a form has several lemmas, the shortest is used. Lookups are not recursive.
    """

    def __init__(
        self,
        stop_words: DataFrame | None = None,
        lexicon: DataFrame | None = None,
        pos: str = "noun",
    ):
        rule_dfs = []
        if stop_words is not None:
            rule_dfs.append(
                stop_words.selectExpr("word AS form", "CAST(NULL AS string) AS lemma")
            )
        if lexicon is not None:
            rule_dfs.append(
                lexicon.where(col("pos") == pos)
                .where("lemma IS NOT NULL")
                .select("form", "lemma")
            )
        if not rule_dfs:
            raise ValueError("A normalizer needs stop words or a lexicon")
        # Stop words have a null lemma, which sorts first and so takes precedence over lexicon entries.
        shortest_lemma = expr("min(struct(length(lemma), lemma)).lemma AS lemma")
        self._rules = Lookup.of(
            union_by_name(rule_dfs).groupBy("form").agg(shortest_lemma), "form"
        )

    @property
    def rules(self) -> DataFrame:
        """The mapping from ``form`` to ``lemma``. Stop words have a null lemma."""
        return self._rules.table

    @classmethod
    def from_rules(cls, rules: DataFrame) -> Normalizer:
        """Create a normalizer from a :attr:`rules` table."""
        return cls(
            rules.where("lemma IS NULL").selectExpr("form AS word"),
            rules.withColumn("pos", lit("noun")),
        )

    def rewrite(self, docs: DataFrame, tokens: ColumnOrName, output: str) -> DataFrame:
        """Add an array aligned with ``tokens``: the lemma, the original token if unmatched, or null for a stop word."""
        return self._rules.translate(docs, tokens, output, keep_unknown=True)

    def normalize(
        self,
        docs: DataFrame,
        text_column: str = "sentence",
        output: str | None = None,
        lowercase: bool = False,
    ) -> DataFrame:
        """Write the normalized words, joined by single spaces, to ``output`` (``text_column`` by default).

        Matching is case-sensitive, so capitalized stop words are retained unless ``lowercase`` is set.
        """
        output = output or text_column
        tokens = (
            lowercase_tokens(text_column, word_tokens)
            if lowercase
            else word_tokens(text_column)
        )
        return self.rewrite(docs, tokens, output).withColumn(
            output, array_join(output, " ")
        )


def remove_stopwords(
    docs: DataFrame, stop_words: DataFrame, tokens_column: str = "tokens"
) -> DataFrame:
    """Remove stop words from the ``tokens_column`` array, preserving order and duplicates."""
    stop_word_lookup = Lookup.of(stop_words.select("word").dropna().distinct(), "word")
    if not stop_word_lookup.fits:
        return (
            Normalizer(stop_word_lookup.table)
            .rewrite(docs, tokens_column, tokens_column)
            .withColumn(tokens_column, array_compact(tokens_column))
        )
    words = stop_word_lookup.table.toArrow()["word"].to_pylist()
    remover = StopWordsRemover(
        inputCol=tokens_column, outputCol="_kept", stopWords=words, caseSensitive=True
    )
    filtered_df = remover.transform(
        docs.withColumn(tokens_column, coalesce(tokens_column, array()))
    )
    return filtered_df.withColumn(tokens_column, array_compact("_kept")).drop("_kept")


def lemmatize(
    docs: DataFrame,
    lexicon: DataFrame,
    tokens_column: str = "tokens",
    pos: str = "noun",
) -> DataFrame:
    """Lemmatize the ``tokens_column`` array using the lexicon entries for the part of speech ``pos``."""
    return Normalizer(lexicon=lexicon, pos=pos).rewrite(
        docs, tokens_column, tokens_column
    )


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's built-in stop words, as a fallback for corpora without their own list."""
    return spark.createDataFrame(
        [(word,) for word in StopWordsRemover.loadDefaultStopWords(language)],
        "word string",
    )


def build_plural_lexicon(docs: DataFrame, words: ColumnOrName) -> DataFrame:
    """Build a fallback noun lexicon from the regular plurals whose singular also occurs in the corpus."""
    vocabulary = Lookup.of(distinct_vocabulary(docs, words), "term")
    singular_exprs = (
        f"if(endswith(term, '{plural}'), left(term, length(term) - {len(plural)}) || '{singular}', NULL)"
        for plural, singular in PLURAL_ENDINGS.items()
    )
    candidates_df = vocabulary.table.selectExpr(
        "term AS form", f"explode(array({', '.join(singular_exprs)})) AS term"
    )
    matched_df = vocabulary.join(
        candidates_df.where(length("term") >= _MIN_SINGULAR_LENGTH), "inner"
    )
    return matched_df.selectExpr("form", "'noun' AS pos", "term AS lemma")
