"""Networks as DataFrames: one row per matrix row, with ``tensor``, ``row_no``, vocabulary ``term`` and ``weights``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from claimsift.models.architectures import Architecture, Pooled, Recurrent, Shapes
from claimsift.models.parameters import EMBEDDING
from claimsift.models.preparation import TextPreparation
from claimsift.runtime import collect_bounded
from claimsift.sources.model_store import load_model, save_model

# Tensor names of a bag-of-words network.
TERMS, BIAS = "terms", "bias"

_MAX_TENSORS = 1000


def tensor_shapes(tensors_df: DataFrame) -> Shapes:
    """Return each tensor's shape, validating that its rows have equal length and are numbered contiguously from 0."""
    summary_df = tensors_df.groupBy("tensor").agg(
        count("*"),
        F.max(size("weights")),
        expr(
            """min(size(weights)) = max(size(weights)) AND min(row_no) = 0 AND max(row_no) = count(*) - 1
               AND sum(row_no) = count(*) * (count(*) - 1) div 2"""
        ),
    )
    shapes = {}
    for name, num_rows, num_cols, is_valid in collect_bounded(
        summary_df, _MAX_TENSORS, "tensors in one network"
    ):
        if not is_valid:
            raise ValueError(f"The rows of tensor {name} do not form a matrix")
        shapes[name] = (num_rows, num_cols)
    return shapes


def infer_architecture(shapes: Shapes) -> Architecture:
    """Infer the network architecture from tensor names and shapes."""
    if EMBEDDING not in shapes or not {"hidden", "forward1"} & shapes.keys():
        raise ValueError(f"No known network has the tensors {sorted(shapes)}")
    width = shapes[EMBEDDING][1]
    if "hidden" in shapes:
        return Pooled(width, shapes["hidden"][0])
    num_rows, num_cols = shapes["forward1"]
    is_lstm = num_rows == 4 * (num_cols - width - 1)
    units = []
    while (layer_shape := shapes.get(f"forward{len(units) + 1}")) is not None:
        units.append(layer_shape[0] // 4 if is_lstm else layer_shape[0])
    return Recurrent(
        "lstm" if is_lstm else "tanh",
        width,
        tuple(units),
        bidirectional="backward1" in shapes,
    )


def check_shapes(shapes: Shapes, num_classes: int) -> None:
    """Raise ``ValueError`` unless the tensor shapes form a consistent network with ``num_classes`` classes."""
    if TERMS in shapes:
        expected = {TERMS: (shapes[TERMS][0], num_classes), BIAS: (1, num_classes)}
    else:
        expected = {
            **infer_architecture(shapes).shapes(num_classes),
            EMBEDDING: shapes[EMBEDDING],
        }
    if shapes != expected:
        raise ValueError(
            f"The tensor shapes do not fit together: found {shapes}, expected {expected}"
        )


def save_tensors(
    tensors_df: DataFrame,
    classes: Sequence,
    path: str,
    unknown_id: int = 0,
    preparation: TextPreparation | None = None,
) -> None:
    """Save a network with its vocabulary, class names, unknown-token id and text preprocessing pipeline."""
    output_df = tensors_df.select("tensor", "row_no", "term", "weights")
    settings, tables = (
        (preparation.settings, preparation.tables) if preparation else (None, {})
    )
    save_model(
        output_df,
        {"classes": list(classes), "unknown_id": unknown_id, "preparation": settings},
        path,
        tables,
    )


def load_tensors(spark: SparkSession, path: str) -> tuple[DataFrame, list]:
    """Load the tensors and class names of a saved network, validating the tensor shapes."""
    tensors_df, metadata, _ = load_model(spark, path)
    check_shapes(tensor_shapes(tensors_df), len(metadata["classes"]))
    return tensors_df, metadata["classes"]
