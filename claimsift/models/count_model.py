"""Word-count classifier with a smoothed log relative frequency per word and label, and no class prior."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, when

from claimsift.models.linear import LinearModel, per_class_array
from claimsift.operators.corpora import collect_class_sizes
from claimsift.operators.features import document_frequencies
from claimsift.operators.lookup import Lookup
from claimsift.runtime import materialize
from claimsift.sources.files import JsonFolder, atomic_overwrite
from claimsift.sources.weights_file import STORABLE_LABEL, read_weights, write_weights

_LABEL_ALIASES_FILE = "_labels.json"


def fit_count_model(train: DataFrame, terms: str = "terms") -> LinearModel:
    """Fit the model on documents with a ``terms`` array column and a ``label``."""
    return from_frequencies(
        document_frequencies(train, terms), list(collect_class_sizes(train))
    )


def from_frequencies(
    frequencies: DataFrame, classes: Sequence | None = None
) -> LinearModel:
    """Build a model from document frequencies, retaining them in its table's ``label_docs`` column.

    With V words, D documents containing a word and d of them in a class, the weight is ``ln((d + 1) / (D + V))``.
    The denominator is the same for all classes, so unlike textbook naive Bayes this favors large classes.
    """
    classes = list(collect_class_sizes(frequencies)) if classes is None else classes
    counts = per_class_array(
        classes,
        lambda _, label: F.sum(
            when(col("label") == label, col("label_docs")).otherwise(0)
        ),
    )
    by_term = frequencies.where("word IS NOT NULL").groupBy(col("word").alias("term"))
    table = Lookup.of(
        by_term.agg(counts.alias("label_docs")).withColumn(
            "weights", col("label_docs")
        ),
        "term",
    )
    denominator = expr(
        f"aggregate(label_docs, {table.rows}D, (total, docs) -> total + docs)"
    )
    weights = per_class_array(
        classes, lambda i, _: log(expr(f"label_docs[{i}] + 1") / denominator)
    )
    return LinearModel(
        classes, [0.0] * len(classes), table.rescaled("weights", weights)
    )


def from_weights(weights: DataFrame) -> LinearModel:
    """Build a model from ``word``, ``label`` and ``weight`` rows, using the distinct labels as classes."""
    weights = materialize(weights)
    classes = list(collect_class_sizes(weights))
    by_class = per_class_array(
        classes, lambda _, label: F.max(when(col("label") == label, col("weight")))
    )
    table = weights.groupBy(col("word").alias("term")).agg(by_class.alias("weights"))
    return LinearModel(classes, [0.0] * len(classes), Lookup.of(table, "term"))


def to_weights(model: LinearModel, *per_class_columns: str) -> DataFrame:
    """Return the model as ``word``, ``label`` and ``weight`` rows. Inverse of :func:`from_weights`."""
    return model.term_weights(*per_class_columns).withColumnRenamed("term", "word")


def save_count_model(model: LinearModel, path: str) -> None:
    """Save the model as TSV files, replacing any existing model only after the write completes.

    Labels that are empty or contain a tab or line break are written under aliases, recorded in a JSON sidecar file.
    """
    names = [
        name if re.fullmatch(STORABLE_LABEL, name) else f"label-{uuid.uuid4().hex}"
        for name in model.classes
    ]
    spark = model.table.table.sparkSession
    with atomic_overwrite(spark, path) as staging_path:
        write_weights(to_weights(replace(model, classes=names)), staging_path)
        if aliases := {
            name: label
            for name, label in zip(names, model.classes, strict=True)
            if name != label
        }:
            JsonFolder(spark, staging_path).add_json(_LABEL_ALIASES_FILE, aliases)


def load_count_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a model from a TSV file or a directory of TSV files."""
    weights = read_weights(spark, path)
    folder = JsonFolder(spark, path)
    if folder.has(_LABEL_ALIASES_FILE):
        weights = weights.replace(
            folder.read_json(_LABEL_ALIASES_FILE), subset=["label"]
        )
    return from_weights(weights)
