"""Sparse features for documents with an array column of terms. Statistics are computed on the training rows only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    log,
    size,
    sqrt,
    transform,
)

from claimsift.functions import ColumnOrName, as_column
from claimsift.functions.sequences import bind, ngrams, term_counts
from claimsift.operators.lookup import Lookup
from claimsift.operators.vocabulary import count_terms


def passthrough_columns(docs_df: DataFrame, *excluded_cols: str) -> list[str]:
    """Return the columns that an operator passes through unchanged."""
    return [name for name in docs_df.columns if name not in excluded_cols]


def document_frequencies(
    docs_df: DataFrame, terms_col: ColumnOrName = "terms", label_col: str = "label"
) -> DataFrame:
    """Count the documents containing each ``word`` per ``label``, as ``label_docs``.

    Empty documents are counted under a null word so that their label is preserved.
    """
    words_df = docs_df.select(
        explode_outer(array_distinct(terms_col)).alias("word"),
        col(label_col).alias("label"),
    )
    return words_df.groupBy("word", "label").agg(count("*").alias("label_docs"))


def with_overall_frequency(frequencies_df: DataFrame) -> DataFrame:
    """Add ``all_docs``, the document count across all labels, to the non-null words of :func:`document_frequencies`."""
    words_df = frequencies_df.where("word IS NOT NULL")
    return words_df.withColumn(
        "all_docs", F.sum("label_docs").over(Window.partitionBy("word"))
    )


def _filter_to_train_vocabulary(
    docs_df: DataFrame,
    train_filter: str,
    vocabulary: Lookup,
    columns: list[ColumnOrName],
) -> DataFrame:
    """Select ``columns``, keeping rows whose ``term`` is in the training vocabulary. Only held-out rows need a join."""
    held_out_df = vocabulary.join(
        docs_df.where(f"({train_filter}) IS NOT TRUE"), "inner", columns
    )
    return docs_df.where(train_filter).select(*columns).unionByName(held_out_df)


def presence_features(
    docs_df: DataFrame, train_filter: str, vocabulary: Lookup, terms_col: str = "terms"
) -> DataFrame:
    """Return one row per document and distinct ``term``; absent terms have no row.

    Out-of-vocabulary terms are dropped. ``vocabulary`` must be built from the documents matching ``train_filter``.
    """
    term = explode(array_distinct(terms_col)).alias("term")
    return _filter_to_train_vocabulary(
        docs_df,
        train_filter,
        vocabulary,
        [*passthrough_columns(docs_df, terms_col), term],
    )


def explode_ngrams(
    docs_df: DataFrame, min_n: int, max_n: int, terms_col: str = "terms"
) -> DataFrame:
    """Explode ``terms_col`` into one row per n-gram occurrence, with its size ``n`` and text ``term``.

    Zipping the array with shifted slices of itself supports codegen, unlike building the n-grams with a lambda.
    """
    if not 1 <= min_n <= max_n:
        raise ValueError(f"Not an n-gram range: {min_n} to {max_n}")
    passthrough_cols = passthrough_columns(docs_df, terms_col)
    slice_names = [f"_term{k}" for k in range(max_n)]
    slices = (
        F.slice(terms_col, k + 1, size(terms_col)).alias(name)
        for k, name in enumerate(slice_names)
    )
    zipped_df = docs_df.select(*passthrough_cols, inline(arrays_zip(*slices)))
    stack_args = ", ".join(
        f"{n}, " + " || ' ' || ".join(slice_names[:n]) for n in range(min_n, max_n + 1)
    )
    ngrams_df = zipped_df.select(
        *passthrough_cols,
        expr(f"stack({max_n - min_n + 1}, {stack_args}) AS (n, term)"),
    )
    return ngrams_df.where("term IS NOT NULL")


def ngram_counts(
    docs_df: DataFrame, train_filter: str, max_n: int, terms_col: str = "terms"
) -> DataFrame:
    """Return ``term``, ``n`` and ``occurrences`` per document for n-grams seen in rows matching ``train_filter``."""
    vocabulary = Lookup.of(
        explode_ngrams(docs_df.where(train_filter), 1, max_n, terms_col)
        .select("term")
        .distinct(),
        "term",
    )
    counts = concat(
        *(term_counts(ngrams(terms_col, n, n)) for n in range(1, max_n + 1))
    )
    features_df = _filter_to_train_vocabulary(
        docs_df,
        train_filter,
        vocabulary,
        [*passthrough_columns(docs_df, terms_col), inline(counts)],
    )
    return features_df.withColumn(
        "n", expr("octet_length(term) - octet_length(replace(term, ' ', '')) + 1")
    )


def inverse_document_frequency(doc_frequency: ColumnOrName, num_docs: int) -> Column:
    """Compute the smoothed IDF, ``ln((1 + N) / (1 + df)) + 1``."""
    return log((1.0 + num_docs) / (as_column(doc_frequency) + 1)) + 1


def l2_normalize(values: ColumnOrName) -> Column:
    """Scale an array of positive numbers to unit L2 norm."""

    def normalize(vector: Column) -> Column:
        norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
        return bind(norm, lambda divisor: transform(vector, lambda x: x / divisor))

    return bind(values, normalize)


def fit_idf(
    train_df: DataFrame, terms_col: str = "terms", num_docs: int | None = None
) -> Lookup:
    """Compute the ``idf`` of every ``term`` in ``train_df``. Pass ``num_docs`` if the row count is already known."""
    num_docs = train_df.count() if num_docs is None else num_docs
    frequencies_df = count_terms(train_df, array_distinct(terms_col))
    idf = inverse_document_frequency("occurrences", num_docs)
    return Lookup.of(frequencies_df.select("term", idf.alias("idf")), "term")


def tfidf(docs_df: DataFrame, idf: Lookup, terms_col: str = "terms") -> DataFrame:
    """Return ``term``, ``occurrences``, ``idf`` and L2-normalized ``weight`` per document and in-vocabulary term.

    Counting and normalization happen within each row, so the features are never shuffled.
    """
    norm = expr(
        "sqrt(aggregate(_known, 0D, (total, item) -> total + pow(item.occurrences * item.idf, 2)))"
    )
    counts_df = idf.count_known(docs_df, terms_col, "_known").withColumn(
        "_length", norm
    )
    features_df = counts_df.select(
        *passthrough_columns(docs_df, terms_col), "_length", inline("_known")
    )
    return features_df.withColumn("weight", expr("occurrences * idf / _length")).drop(
        "_length"
    )
