"""Split a corpus into contiguous shards of approximately equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, octet_length, xxhash64

from claimsift.llm.columns import nest_input_columns, release
from claimsift.llm.prefix_sums import array_literal, add_prefix_sums
from claimsift.sources.tables import write_table


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``size`` (text bytes plus a separator), ``shard`` and ``slot`` (zero-based row index within the shard).

    Documents are ordered by ``doc_id`` and their cumulative size is split into equal byte ranges. Each document is
    assigned to the range containing its midpoint. A shard therefore deviates from the mean size by at most the size
    of the largest document, and can be empty only next to a document larger than one range. No shard is collected
    into a single task.

    Every row is assigned, including duplicates. Null IDs sort first, and ties on ID are broken by text hash. A null
    text has size 1 and stays null. Empty input returns no rows, and existing columns with the same name as an output
    column are overwritten.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    rows = nest_input_columns(
        docs, doc_id=col("doc_id").cast("long"), size=size, tie=xxhash64("text")
    )
    rows, totals = add_prefix_sums(
        rows, ["doc_id", "tie", "size"], bytes_before=col("size"), rows_before=lit(1)
    )

    doubled_midpoint = "(2 * CAST(bytes_before AS DECIMAL(20)) + size)"
    shard = expr(
        f"CAST({doubled_midpoint} * {shards:d} DIV {2 * max(totals['bytes_before'], 1)} AS INT)"
    )
    rows = rows.withColumn("shard", shard)
    shard_offsets = dict(rows.groupBy("shard").agg(F.min("rows_before")).collect())
    shard_offset = get(
        array_literal([shard_offsets.get(shard_id, 0) for shard_id in range(shards)]),
        "shard",
    )
    return release(
        rows.withColumn("slot", col("rows_before") - shard_offset),
        "size",
        "shard",
        "slot",
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """Write one ``shard=N`` partition per shard, with file names in slot order, and return the table read back."""
    return write_table(
        assign_shards(docs, shards).sortWithinPartitions("shard", "slot"),
        path,
        ["shard"],
    )
