"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A line's label depends on its structural features and on the features and labels of its neighbors. A document's
score is the expected fraction of its characters that are in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline_outer, lit, xxhash64

from claimsift.llm import crf
from claimsift.llm.columns import to_valid_utf8
from claimsift.llm.line_features import (
    FEATURES,
    CONTEXT_FEATURE_COUNT,
    Lines,
    add_context_features,
)
from claimsift.llm.text_blocks import blockwise_udf
from claimsift.runtime import materialize
from claimsift.sources.files import JsonFolder

KEEP_THRESHOLD = 0.7
# Lines inherit their document's label, so label transitions only occur where documents are concatenated into a chain.
_DOCUMENTS_PER_CHAIN = 4
_MODEL_FILE = "line_quality.json"
_UNTRAINED_LOG_ODDS = 5.0


def _extract_line_features(texts: pa.Array) -> pa.Array:
    """Return one flattened list of line features per text."""
    lines = Lines.of(texts)
    offsets = np.searchsorted(lines.owners, np.arange(len(texts) + 1)) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), lines.features.ravel())


@dataclass(frozen=True, eq=False)
class LineQualityModel:
    """A CRF with context feature weights and a coupling term for how strongly adjacent labels tend to agree."""

    weights: np.ndarray
    coupling: float

    def _marginals(self, lines: Lines) -> np.ndarray:
        # Unlike a matrix product, this keeps each row's summation order independent of the other texts in the block.
        unary_scores = (
            add_context_features(lines.features, lines.opens) * self.weights
        ).sum(axis=1)
        return crf.forward_backward(unary_scores, lines.opens, self.coupling).good

    def _score_block(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        expected_good_chars = np.bincount(
            lines.owners, self._marginals(lines) * lines.lengths, len(texts)
        )
        return pa.array(
            expected_good_chars
            / np.maximum(np.bincount(lines.owners, lines.lengths, len(texts)), 1)
        )

    def _label_block(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        fields = {
            "line": lines.numbers,
            "length": lines.lengths,
            "p_good": self._marginals(lines),
        }
        offsets = np.searchsorted(lines.owners, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    def score(self, docs: DataFrame, threshold: float = KEEP_THRESHOLD) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) without a shuffle.

        Each score depends only on the row's full text, so duplicate rows and null ids are preserved. Null texts and
        texts without words score 0. Empty input produces empty output, and existing ``score`` and ``predicted``
        columns are overwritten.
        """
        scored = docs.withColumn(
            "score", blockwise_udf(self._score_block, "double")(to_valid_utf8())
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, 0-based ``line``, ``length``, ``p_good`` and ``good`` for each non-blank line."""
        label_udf = blockwise_udf(
            self._label_block, "array<struct<line: long, length: long, p_good: double>>"
        )
        lines = docs.select("doc_id", label_udf(to_valid_utf8()).alias("lines")).select(
            "doc_id", inline_outer("lines")
        )
        return lines.where(col("line").isNotNull()).withColumn(
            "good", col("p_good") >= 0.5
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        model_data = {
            "features": FEATURES,
            "weights": self.weights.tolist(),
            "coupling": self.coupling,
        }
        JsonFolder(spark, path).add_json(_MODEL_FILE, model_data)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineQualityModel:
        """Load a saved model."""
        model_data = JsonFolder(spark, path).read_json(_MODEL_FILE)
        if tuple(model_data["features"]) != FEATURES:
            raise ValueError(f"The model in {path} was fitted on other features")
        return cls(np.array(model_data["weights"]), model_data["coupling"])


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    penalty: float = 1e-4,
    seed: int = 42,
) -> LineQualityModel:
    """Fit the CRF on document-level ``labels`` with columns ``doc_id`` and ``quality`` (0 or 1).

    The model has fewer than 100 parameters, so it is fitted on a seeded sample of at most ``sample_size`` labeled
    documents, using all of their lines. The sample does not depend on partitioning.

    Labels with a null or unknown id or an invalid quality are ignored. If an id has several labels, the minimum is
    used. If there are no labeled lines, the model accepts every text that contains a word.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        valid_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(sample_size)
    )
    train_docs = docs.select("doc_id", to_valid_utf8().alias("text")).join(
        broadcast(materialize(sampled)), "doc_id"
    )
    featurized = train_docs.select(
        "draw",
        "quality",
        blockwise_udf(_extract_line_features, "array<double>")("text"),
    )
    featurized = featurized.toDF("draw", "quality", "features")
    sample = featurized.orderBy("draw", "features").limit(sample_size).toArrow()

    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    if not len(features):
        return LineQualityModel(
            np.append(np.zeros(CONTEXT_FEATURE_COUNT - 1), _UNTRAINED_LOG_ODDS), 0.0
        )
    text_indices = pc.list_parent_indices(sample["features"]).to_numpy()[
        :: len(FEATURES)
    ]
    is_chain_start = np.diff(text_indices // _DOCUMENTS_PER_CHAIN, prepend=-1) != 0
    targets = sample["quality"].to_numpy()[text_indices].astype(float)
    return LineQualityModel(
        *crf.fit(
            add_context_features(features, is_chain_start),
            is_chain_start,
            targets,
            penalty,
        )
    )
