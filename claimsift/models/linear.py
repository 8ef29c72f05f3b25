"""Scoring for linear classifiers, where each class score is a bias plus a sum over the document's terms.

The naive Bayes models, the support vector classifier and the bag-of-words network differ only in how they are fitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode_outer,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from claimsift.functions.scores import TIE_DECIMALS, argmax_class, argmax
from claimsift.functions.sequences import term_counts
from claimsift.operators.features import passthrough_columns
from claimsift.operators.lookup import Lookup

Weighting = Literal["count", "presence", "tfidf"]


def per_class_array(
    classes: Sequence, value_fn: Callable[[int, Any], Column]
) -> Column:
    """Build an array of doubles containing ``value_fn(index, label)`` for each class."""
    return array(*(value_fn(index, label) for index, label in enumerate(classes))).cast(
        "array<double>"
    )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A classifier whose ``table`` maps each ``term`` to ``weights`` in ``classes`` order, plus ``idf`` for TF-IDF.

    ``weighting`` selects the feature value that multiplies a term's weights: its count, binary presence, or its
    L2-normalized TF-IDF value. Out-of-vocabulary terms are ignored. When models share a table, ``prefix`` namespaces
    their table and output columns.
    """

    classes: Sequence
    bias: Sequence[float]
    table: Lookup
    weighting: Weighting = "count"
    prefix: str = ""

    def transform(self, docs: DataFrame, terms: str = "terms") -> DataFrame:
        """Replace ``terms`` with ``scores``, the ``predicted`` class, its ``score`` and the ``known_terms`` count.

        The other columns must uniquely identify a document. Ties go to the first class. Terms are aggregated
        map-side, so only one row per document is shuffled.
        """
        return score_models(docs, terms, self)

    def class_scores(self, docs: DataFrame, terms: str = "terms") -> DataFrame:
        """Return one row per document and class with ``label``, ``score`` and a ``chosen`` flag for the prediction."""
        id_cols = passthrough_columns(docs, terms)
        rows = self.transform(docs, terms).select(
            *id_cols, "predicted", self._by_class("scores", "score")
        )
        return rows.withColumn("chosen", expr("label = predicted")).drop("predicted")

    def explain(self, docs: DataFrame, terms: str = "terms") -> DataFrame:
        """Return the ``token``, its ``weight`` and a ``known`` flag per document, 1-based ``position`` and class."""
        id_cols = passthrough_columns(docs, terms)
        tokens = self.table.join(
            docs, select=[*id_cols, posexplode_outer(terms).alias("place", "term")]
        )
        rows = tokens.where("place IS NOT NULL").select(
            *id_cols, "place", "term", self._by_class("weights", "weight")
        )
        output_exprs = (
            "place + 1 AS position",
            "label",
            "term AS token",
            "weight IS NOT NULL AS known",
        )
        return rows.select(
            *id_cols, *map(expr, output_exprs), expr("coalesce(weight, 0D) AS weight")
        )

    def term_weights(self, *per_class_columns: str) -> DataFrame:
        """Return one row per ``term`` and class with ``label``, ``weight`` and its ``per_class_columns`` values."""
        rows = self.table.table.select(
            "term", *per_class_columns, posexplode("weights").alias("place", "weight")
        )
        extra_cols = (get(name, "place").alias(name) for name in per_class_columns)
        return rows.select(
            "term", get(self._labels, "place").alias("label"), *extra_cols, "weight"
        ).dropna()

    def biases(self) -> DataFrame:
        """Return one row per class with ``label`` and the bias as ``weight``."""
        bias = per_class_array(self.bias, lambda _, value: lit(value)).alias("bias")
        one_row = self.table.table.sparkSession.range(0, 1, numPartitions=1)
        return one_row.select(bias).select(self._by_class("bias", "weight"))

    @property
    def description(self) -> dict[str, Any]:
        """Serializable model metadata, covering every field except the table."""
        settings = {"weighting": self.weighting, "prefix": self.prefix}
        return {"classes": list(self.classes), "bias": list(self.bias), **settings}

    @property
    def _labels(self) -> Column:
        return (
            array(*map(lit, self.classes))
            if self.classes
            else array().cast("array<string>")
        )

    def _by_class(self, array_col: str, alias: str) -> Column:
        """Explode the nullable ``array_col`` into one row per class with its ``label`` and value."""
        return inline(
            F.transform(
                self._labels,
                lambda label, i: struct(
                    label.alias("label"), get(array_col, i).alias(alias)
                ),
            )
        )


def _sum_scores(model: LinearModel) -> Column:
    """Build the aggregate expression that computes a document's class scores from its term rows."""
    sql_template = "sum({prefix}weights[{i}])"
    if model.weighting == "tfidf":
        sql_template = "sum(occurrences * {prefix}idf * {prefix}weights[{i}]) / sqrt(sum(pow(occurrences * {prefix}idf, 2)))"
    sql_template = f"coalesce({sql_template}, 0D)"
    scores = per_class_array(
        model.bias,
        lambda i, bias: expr(sql_template.format(prefix=model.prefix, i=i)) + bias,
    )
    return scores.alias(f"{model.prefix}scores")


def score_models(docs: DataFrame, terms: str, *models: LinearModel) -> DataFrame:
    """Run :meth:`LinearModel.transform` for models sharing a table and weighting, in one lookup and one aggregation."""
    id_cols = passthrough_columns(docs, terms)
    table = models[0].table
    weighting = models[0].weighting
    if weighting == "tfidf":
        exploded_terms = inline_outer(term_counts(terms))
    else:
        exploded_terms = explode_outer(
            array_distinct(terms) if weighting == "presence" else terms
        ).alias("term")
    grouped = table.join(docs, select=[*id_cols, exploded_terms]).groupBy(*id_cols)
    scored = grouped.agg(
        *map(_sum_scores, models),
        expr(f"int(count({models[0].prefix}weights)) AS known_terms"),
    )
    for model in models:
        scores = f"{model.prefix}scores"
        rounded = scored.withColumn(
            "_rounded",
            expr(f"transform({scores}, score -> round(score, {TIE_DECIMALS}))"),
        )
        outputs = {
            "predicted": argmax_class("_rounded", model.classes),
            "score": get(scores, argmax("_rounded")),
        }
        scored = rounded.withColumns(
            {model.prefix + name: value for name, value in outputs.items()}
        ).drop("_rounded")
    return scored
