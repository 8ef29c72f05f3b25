"""Distributed inference and persistence for a neural classifier and its vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from claimsift.functions import ColumnOrName
from claimsift.functions.scores import argmax
from claimsift.models.architectures import Architecture
from claimsift.models.examples import Examples, split_by_tokens
from claimsift.models.parameters import (
    EMBEDDING,
    Layers,
    Parameters,
    VectorSource,
    to_lists,
)
from claimsift.models.preparation import TextPreparation
from claimsift.models.tensors import (
    check_shapes,
    infer_architecture,
    save_tensors,
    tensor_shapes,
)
from claimsift.operators.lookup import Lookup
from claimsift.operators.vocabulary import encode_tokens, term_index
from claimsift.runtime import union_by_name, run_concurrently
from claimsift.sources.model_store import load_model

# Tokens per forward pass: large enough for efficient matrix multiplication while bounding memory on long texts.
MAX_BATCH_TOKENS = 8192
# Unlike the embedding, the layers are always replicated to every executor.
_MAX_LAYER_WEIGHTS = 1 << 26


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to row-wise log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def log_probabilities(
    architecture: Architecture, layers: Layers, vectors: np.ndarray, examples: Examples
) -> np.ndarray:
    """Compute class log probabilities, batching examples of similar length. Requires at least one example."""
    order = np.argsort(examples.lengths, kind="stable")
    logits = []
    for batch in examples.batches(
        split_by_tokens(order, examples.lengths, MAX_BATCH_TOKENS)
    ):
        term_ids, compact_batch = batch.compact()
        logits.append(architecture.logits(layers, vectors[term_ids], compact_batch))
    return log_softmax(np.concatenate(logits))[np.argsort(order)]


def _score_rows(
    architecture: Architecture,
    dtype: type,
    rows: pa.Table,
    layers: Layers,
    source: VectorSource,
) -> pa.Table:
    term_ids, examples = Examples.from_arrow(rows).compact()
    layers = {name: matrix.astype(dtype) for name, matrix in layers.items()}
    log_p = log_probabilities(
        architecture, layers, source(term_ids).astype(dtype), examples
    )
    return rows.drop_columns("term_ids").append_column(
        "probabilities", to_lists(np.exp(log_p, dtype=np.float64))
    )


@dataclass(frozen=True, eq=False)
class Network:
    """An architecture with its weights, its ``classes`` in index order and a vocabulary of ``term_id`` and ``term``.

    ``preparation`` is the preprocessing used to tokenize the training sentences. It may be None for imported weights.
    """

    architecture: Architecture
    classes: Sequence
    vocabulary: DataFrame
    parameters: Parameters
    unknown_id: int = 0
    preparation: TextPreparation | None = None

    def term_index(self) -> Lookup:
        """Return a lookup from vocabulary term to term ID."""
        return term_index(self.vocabulary, unique=False)

    def classify(self, sentences: DataFrame) -> DataFrame:
        """Replace a raw ``sentence`` with its ``prepared`` text and the output of :meth:`transform_ids`."""
        if self.preparation is None:
            raise ValueError(
                "This network has no text preparation, so it can only be given tokens"
            )
        docs = self.preparation.with_tokens(sentences)
        return self.transform(docs, "tokens", docs.drop("tokens").columns)

    def transform(
        self,
        docs: DataFrame,
        tokens: ColumnOrName,
        keep: Sequence[str],
        double_precision: bool = True,
    ) -> DataFrame:
        """Encode ``tokens`` with the vocabulary and return the ``keep`` columns plus :meth:`transform_ids` output."""
        encoded = encode_tokens(
            docs, tokens, self.term_index(), "term_ids", self.unknown_id
        )
        return self.transform_ids(encoded.select(*keep, "term_ids"), double_precision)

    def transform_ids(
        self, docs: DataFrame, double_precision: bool = True
    ) -> DataFrame:
        """Replace ``term_ids`` with class ``probabilities`` and the ``predicted`` index. Ties go to the first class.

        Disabling ``double_precision`` uses float32, which is twice as fast and accurate to about six decimal places.
        """
        schema = StructType(
            [
                *docs.drop("term_ids").schema,
                StructField("probabilities", ArrayType(DoubleType())),
            ]
        )
        score_fn = partial(
            _score_rows,
            self.architecture,
            np.float64 if double_precision else np.float32,
        )
        scored = self.parameters.map_rows(docs, score_fn, schema)
        return scored.withColumn("predicted", argmax("probabilities"))

    def tensors(self) -> DataFrame:
        """Return the network as a single DataFrame of tensor rows."""
        embedding = self.parameters.attach(self.vocabulary).selectExpr(
            f"'{EMBEDDING}' AS tensor", "int(term_id) AS row_no", "term", "weights"
        )
        return union_by_name([embedding, self.parameters.layer_rows().coalesce(1)])

    @classmethod
    def from_tensors(
        cls,
        tensors: DataFrame,
        classes: Sequence,
        unknown_id: int = 0,
        preparation: TextPreparation | None = None,
    ) -> Network:
        """Rebuild a network from tensor rows, inferring its architecture from the shapes, which must be compatible."""
        shapes = tensor_shapes(tensors)
        architecture = infer_architecture(shapes)
        check_shapes(shapes, len(classes))
        if (
            sum(
                rows * columns
                for rows, columns in architecture.shapes(len(classes)).values()
            )
            > _MAX_LAYER_WEIGHTS
        ):
            raise ValueError(
                "The layers of this network are too large to run inside a task"
            )
        vocabulary = tensors.where(col("tensor") == EMBEDDING).selectExpr(
            "row_no AS term_id", "term"
        )
        parameters = Parameters.from_rows(tensors, *shapes[EMBEDDING])
        return cls(
            architecture, list(classes), vocabulary, parameters, unknown_id, preparation
        )

    def save(self, path: str) -> None:
        """Save the weights, vocabulary, class names and preprocessing, overwriting any existing model at ``path``."""
        save_tensors(
            self.tensors(), self.classes, path, self.unknown_id, self.preparation
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        """Load a network and any saved preprocessing from ``path``."""
        tensors, metadata, tables = load_model(spark, path)
        settings = metadata.pop("preparation")
        network, preparation = run_concurrently(
            spark,
            lambda: cls.from_tensors(tensors, **metadata),
            lambda: settings and TextPreparation.restore(settings, tables),
        )
        return replace(network, preparation=preparation)
