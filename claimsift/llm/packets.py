"""Batched shuffling of small fixed-width entries between NumPy kernels, using one row per block and group.

With one row per word in a corpus, row overhead far exceeds the few bytes of payload. Instead, a packet holds all
entries from one input block for one group. Entries are stored as byte planes (all first bytes, then all second bytes,
and so on) so that unused high bytes compress well during the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PACKETS_SCHEMA = "group int, packet binary"
_MIN_GROUPS = 16


def compute_group_count(total_size: float, group_size: int) -> int:
    """Return a group count that limits each group to roughly ``group_size``, independent of cluster size."""
    return max(math.ceil(total_size / group_size), _MIN_GROUPS)


def to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    entries = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        entries[name] = values
    return entries


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def pack(group_ids: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    """Serialize a structured array into one :data:`PACKETS_SCHEMA` row per group, given each entry's group id."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    group_ids = group_ids[order].astype(np.int32)
    starts = np.flatnonzero(run_starts(group_ids))
    offsets = pa.py_buffer(np.append(starts, len(group_ids)).astype(np.int32))
    planes = (
        entries.view(np.uint8)
        .reshape(len(entries), entries.itemsize)
        .take(order, axis=0)
        .T.copy()
    )
    parts = [
        pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(plane)]
        )
        for plane in planes
    ]
    return pa.record_batch(
        {"group": group_ids[starts], "packet": pc.binary_join_element_wise(*parts, b"")}
    )


def unpack(packets: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize one or more packets into a single array of entries."""
    planes = [
        np.frombuffer(packet, np.uint8).reshape(dtype.itemsize, -1).T
        for packet in packets.to_pylist()
    ]
    entry_bytes = np.empty((sum(map(len, planes)), dtype.itemsize), np.uint8)
    return np.concatenate(planes, out=entry_bytes).view(dtype).ravel()


def map_groups(
    packets: DataFrame,
    n_groups: int,
    dtype: np.dtype,
    kernel: Callable[[np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Shuffle packets by group and apply ``kernel`` to each group's entries. Group ids must be below ``n_groups``."""
    spark = packets.sparkSession
    # An explicit partition count prevents AQE from coalescing partitions that are small but expensive to process.
    n_tasks = min(
        n_groups,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        ),
    )

    def apply_kernel(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([kernel(unpack(group["packet"], dtype))])

    return (
        packets.repartitionById(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(apply_kernel, schema)
    )
