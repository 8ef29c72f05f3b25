"""Assign rows to mini-batches for training outside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from claimsift.functions import ColumnOrName
from claimsift.functions.sequences import pad_sequences
from claimsift.operators.lookup import Lookup
from claimsift.operators.ranking import with_position


def batch_in_order(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    batch_size: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based ``position`` and ``batch`` columns per ``within`` group; only the last batch may be partial."""
    if batch_size < 1:
        raise ValueError("A batch needs at least one row")
    return with_position(df, order_by, within).withColumn(
        "batch", expr(f"position div {batch_size:d}")
    )


def batch_shuffled(
    df: DataFrame, epochs: int, batch_size: int, seed: int, id_col: str = "id"
) -> DataFrame:
    """Repeat the rows for each ``epoch`` and batch each epoch in its own pseudo-random order."""
    if epochs < 1:
        raise ValueError("There must be at least one epoch")
    repeated_df = df.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    keyed_df = repeated_df.withColumn("_order", xxhash64(lit(seed), "epoch", id_col))
    return batch_in_order(
        keyed_df, ["_order", id_col], batch_size, within=["epoch"]
    ).drop("_order")


def batch_by_length(
    df: DataFrame,
    sequence_col: str,
    batch_size: int,
    pad_id: int,
    id_col: str = "id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Batch rows of similar ``length`` together and pad ``sequence_col`` to each batch's maximum length."""
    batched_df = batch_in_order(
        df.withColumn("length", size(sequence_col)),
        ["length", id_col],
        batch_size,
        within,
    )
    # A batch's maximum length is either the row's own or one first seen in that batch. There are few distinct lengths.
    first_batches_df = batched_df.groupBy(*within, "length").agg(
        F.min("batch").alias("batch")
    )
    join_key = struct(*within, "batch").alias("_batch")
    max_lengths = Lookup.of(
        first_batches_df.groupBy(join_key).agg(F.max("length").alias("_longest")),
        "_batch",
    )
    padded = pad_sequences(sequence_col, greatest("length", "_longest"), pad_id)
    return (
        max_lengths.join(batched_df, select=["*", join_key])
        .withColumn(sequence_col, padded)
        .drop("_batch", "_longest", "position")
    )
