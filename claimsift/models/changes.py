"""Distributed averaging of per-shard weight deltas.

Deltas are serialized as binary row blocks and summed with a tree aggregation keyed on shard ID. The fan-in is bounded
and the summation order is fixed, so the average does not depend on task placement.

Embeddings too large to collect after every training round are stored in blocks with the same row ranges. Each shard
looks up the vectors it needs, or receives a full copy if the embedding is small. Each stored block is updated with its
deltas at the final level of the aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from claimsift.models.parameters import EMBEDDING, Parameters, to_lists, to_matrix
from claimsift.runtime import cleanup_shuffle_files, materialize

# For each row in ``row_nos``, ``counts`` holds the number of shards that updated it and ``sums`` their summed deltas.
_BLOCK_SCHEMA = pa.schema(
    {
        "tensor": pa.string(),
        "first_row": pa.int32(),
        "shard": pa.int32(),
        "row_nos": pa.binary(),
        "counts": pa.binary(),
        "sums": pa.binary(),
    }
)
DELTA_SCHEMA = from_arrow_schema(_BLOCK_SCHEMA)
_WEIGHTS_PER_BLOCK = 1 << 17
FAN_IN = 64
# Sentinel shard ID for a stored block, which holds all its vectors in ``sums`` and leaves ``row_nos`` empty.
_STORED_SHARD_ID = -1
_REQUEST_SCHEMA = pa.schema(
    {"first_row": pa.int32(), "user": pa.int32(), "row_nos": pa.binary()}
)
_RESPONSE_SCHEMA = _REQUEST_SCHEMA.append(pa.field("vectors", pa.binary()))


def _rows_per_block(width: int) -> int:
    return max(_WEIGHTS_PER_BLOCK // width, 1)


def _split_by_block(row_nos: np.ndarray, width: int) -> Iterator[tuple[int, slice]]:
    """Group sorted ``row_nos`` by block, yielding each block's first row and its slice of ``row_nos``."""
    first_rows = row_nos - row_nos % _rows_per_block(width)
    for first_row, start, size in zip(
        *np.unique(first_rows, return_index=True, return_counts=True), strict=True
    ):
        yield first_row, slice(start, start + size)


def encode_delta(
    shard: int, tensor: str, delta: np.ndarray, row_nos: np.ndarray | None = None
) -> pa.Table:
    """Encode a shard's delta for a whole matrix, or for its sorted ``row_nos``, as :data:`DELTA_SCHEMA` rows."""
    row_nos = (np.arange(len(delta)) if row_nos is None else row_nos).astype(np.int32)
    blocks = []
    for first_row, row_slice in _split_by_block(row_nos, delta.shape[1]):
        arrays = (
            row_nos[row_slice],
            np.ones(row_slice.stop - row_slice.start, np.float32),
            delta[row_slice].astype("f4"),
        )
        blocks.append(
            (tensor, first_row, shard, *(array.tobytes() for array in arrays))
        )
    return pa.Table.from_struct_array(pa.array(blocks, pa.struct(_BLOCK_SCHEMA)))


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_nos = np.frombuffer(block["row_nos"], np.int32)
    counts = np.frombuffer(block["counts"], np.float32)
    return (
        row_nos,
        counts,
        np.frombuffer(block["sums"], np.float32).reshape(len(row_nos), -1),
    )


def _sum_blocks(blocks: pa.Table) -> pa.Table:
    sorted_blocks = blocks.sort_by("shard").to_pylist()
    decoded = [_decode_block(block) for block in sorted_blocks]
    row_nos = np.unique(
        np.concatenate([block_row_nos for block_row_nos, _, _ in decoded])
    )
    counts = np.zeros(len(row_nos), np.float32)
    sums = np.zeros((len(row_nos), decoded[0][2].shape[1]), np.float32)
    for block_row_nos, block_counts, block_sums in decoded:
        indices = np.searchsorted(row_nos, block_row_nos)
        counts[indices] += block_counts
        sums[indices] += block_sums
    total = {
        **sorted_blocks[0],
        "row_nos": row_nos.tobytes(),
        "counts": counts.tobytes(),
        "sums": sums.tobytes(),
    }
    return pa.Table.from_pylist([total], _BLOCK_SCHEMA)


def _repartition_and_group(
    rows: DataFrame, tasks: int | None, *keys: str
) -> GroupedData:
    """Group by ``keys`` across ``tasks`` partitions, or let Spark choose the partition count if unset."""
    return (rows.repartition(tasks, *keys) if tasks else rows).groupBy(*keys)


def sum_deltas(changes: DataFrame, shards: int, tasks: int | None = None) -> DataFrame:
    """Tree-aggregate deltas into one row per block, assuming shard IDs are below ``shards``."""
    shards_per_branch = 1
    while shards_per_branch < shards:
        shards_per_branch *= FAN_IN
        branches = changes.withColumn("branch", expr(f"shard DIV {shards_per_branch}"))
        changes = _repartition_and_group(
            branches, tasks, "tensor", "first_row", "branch"
        ).applyInArrow(_sum_blocks, DELTA_SCHEMA)
    return changes


def apply_deltas(start: Parameters, summed_deltas: DataFrame) -> Parameters:
    """Collect the summed deltas, one row per block, and add the mean delta to each layer and embedding head row."""
    matrices = {
        name: matrix.copy()
        for name, matrix in {**start.layers, EMBEDDING: start.head}.items()
    }
    for block in summed_deltas.toArrow().to_pylist():
        row_nos, counts, sums = _decode_block(block)
        matrices[block["tensor"]][row_nos] += sums / counts[:, None]
    cleanup_shuffle_files(summed_deltas)
    head = matrices.pop(EMBEDDING)
    return replace(start, layers=matrices, head=head)


def _encode_stored_block(first_row: int, vectors: np.ndarray) -> pa.Table:
    block = EMBEDDING, first_row, _STORED_SHARD_ID, b"", b"", vectors.tobytes()
    return pa.Table.from_struct_array(pa.array([block], pa.struct(_BLOCK_SCHEMA)))


def _decode_stored_block(block: dict, width: int) -> np.ndarray:
    return np.frombuffer(block["sums"], np.float32).reshape(-1, width)


def _pack_block(rows: pa.Table) -> pa.Table:
    return _encode_stored_block(
        rows["first_row"][0].as_py(), to_matrix(rows.sort_by("row_no")["weights"])
    )


def _unpack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            vectors = _decode_stored_block(block, width)
            row_nos = block["first_row"] + np.arange(len(vectors), dtype=np.int32)
            yield pa.record_batch({"row_no": row_nos, "weights": to_lists(vectors)})


def blocks_to_vectors(blocks: DataFrame, width: int) -> DataFrame:
    """Unpack stored blocks into one row of ``row_no`` and ``weights`` per term vector."""
    return blocks.mapInArrow(
        partial(_unpack_blocks, width), "row_no int, weights array<float>"
    )


def _with_blocks(start: Parameters, blocks: DataFrame) -> Parameters:
    width = start.head.shape[1]
    return replace(
        start,
        head=np.zeros((0, width), np.float32),
        tail=blocks_to_vectors(blocks, width),
        blocks=blocks,
    )


def materialize_vectors(start: Parameters) -> Parameters:
    """Return equivalent parameters with all term vectors stored in materialized blocks."""
    first_row = expr(f"row_no - row_no % {_rows_per_block(start.head.shape[1])}")
    rows = start.vector_rows().withColumn("first_row", first_row)
    materialized = _with_blocks(
        start,
        materialize(rows.groupBy("first_row").applyInArrow(_pack_block, DELTA_SCHEMA)),
    )
    start.release()
    return materialized


def _build_row_requests(width: int, shard: pa.Table) -> pa.Table:
    row_nos = np.sort(pc.unique(pc.list_flatten(shard["term_ids"])).to_numpy()).astype(
        np.int32
    )
    shard_id = shard["shard"][0].as_py()
    requests = [
        (first_row, shard_id, row_nos[row_slice].tobytes())
        for first_row, row_slice in _split_by_block(row_nos, width)
    ]
    return pa.Table.from_struct_array(pa.array(requests, pa.struct(_REQUEST_SCHEMA)))


def _lookup_block_vectors(width: int, stored: pa.Table, requests: pa.Table) -> pa.Table:
    (block,) = stored.to_pylist()
    vectors = _decode_stored_block(block, width)
    requested_rows = requests["row_nos"].to_pylist()
    buffers = [
        vectors[np.frombuffer(row_nos, np.int32) - block["first_row"]].tobytes()
        for row_nos in requested_rows
    ]
    return requests.select(_REQUEST_SCHEMA.names).append_column(
        "vectors", pa.array(buffers, pa.binary())
    )


def lookup_shard_vectors(
    start: Parameters, rows: DataFrame, shards: int, tasks: int | None = None
) -> DataFrame:
    """Look up the ``row_nos`` and ``vectors`` that ``rows`` needs, with one row per block and shard (``user``)."""
    width = start.head.shape[1]
    requests = rows.select("shard", "term_ids").groupBy("shard")
    requests = requests.applyInArrow(
        lambda shard: _build_row_requests(width, shard),
        from_arrow_schema(_REQUEST_SCHEMA),
    )
    # Every shard requests the frequent terms. Limit skew by capping the number of shards each block replica serves.
    requests = requests.withColumn("branch", expr(f"int(user DIV {FAN_IN})"))
    replicas = start.blocks.selectExpr(
        "first_row", "sums", f"explode(sequence(0, {(shards - 1) // FAN_IN})) AS branch"
    )
    cogrouped = _repartition_and_group(replicas, tasks, "first_row", "branch").cogroup(
        _repartition_and_group(requests, tasks, "first_row", "branch")
    )
    return cogrouped.applyInArrow(
        lambda stored, block_requests: _lookup_block_vectors(
            width, stored, block_requests
        ),
        from_arrow_schema(_RESPONSE_SCHEMA),
    )


def replicate_vectors(start: Parameters, shards: int) -> DataFrame:
    """Replicate each block's ``vectors`` to every shard (``user``). Saves two stages per round for small embeddings."""
    return start.blocks.selectExpr(
        "first_row", f"explode(sequence(0, {shards - 1})) AS user", "sums AS vectors"
    )


def _update_block(width: int, blocks: pa.Table) -> pa.Table:
    """Apply the mean delta to a stored block, or return the summed deltas for a layer block."""
    is_stored = pc.equal(blocks["shard"], _STORED_SHARD_ID)
    stored = blocks.filter(is_stored)
    deltas = blocks.filter(pc.invert(is_stored))
    if not len(stored) or not len(deltas):
        return _sum_blocks(deltas) if len(deltas) else stored
    (block,), (total,) = stored.to_pylist(), _sum_blocks(deltas).to_pylist()
    vectors, (row_nos, counts, sums) = _decode_stored_block(
        block, width
    ).copy(), _decode_block(total)
    vectors[row_nos - block["first_row"]] += sums / counts[:, None]
    return _encode_stored_block(block["first_row"], vectors)


def apply_deltas_to_blocks(
    start: Parameters, changes: DataFrame, shards: int, tasks: int | None = None
) -> Parameters:
    """Aggregate and apply deltas to parameters with stored blocks. Only layer deltas are collected to the driver."""
    width, shards_per_branch = start.head.shape[1], 1
    while shards_per_branch * FAN_IN < shards:
        shards_per_branch *= FAN_IN
    blocks = _repartition_and_group(
        sum_deltas(changes, shards_per_branch, tasks).unionByName(start.blocks),
        tasks,
        "tensor",
        "first_row",
    )
    updated = materialize(
        blocks.applyInArrow(lambda group: _update_block(width, group), DELTA_SCHEMA)
    )
    is_embedding = col("tensor") == EMBEDDING
    return _with_blocks(
        apply_deltas(start, updated.where(~is_embedding)), updated.where(is_embedding)
    )
