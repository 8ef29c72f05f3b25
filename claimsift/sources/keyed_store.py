"""A Parquet table with exactly-once batch upserts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators.corpora import get_latest_versions
from claimsift.runtime import require_path
from claimsift.sources.files import JsonFolder, CommitLog
from claimsift.sources.tables import Schema, conform_to_schema, to_ddl

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest(keys: Sequence[str], version_col: str) -> MergeFunction:
    """Return a merge function that keeps the entire row with the highest ``version_col`` for each key."""
    return lambda df: get_latest_versions(df, keys, version_col)


def sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the non-key columns for each key."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class KeyedStore:
    """A keyed table stored as immutable parts, with a commit log of the active parts and applied batches.

    Compaction is size-tiered: a batch is merged with the newest parts for as long as the next one holds no more
    batches than have been merged so far. Each row is therefore rewritten O(log n) times instead of once per batch,
    and a read merges O(log n) parts. A part becomes visible only once it is committed, so an interrupted load leaves
    the table unchanged and a replayed batch is skipped. Only one writer at a time is supported.

    Parts written by this instance are deleted once they are compacted, so the result of :meth:`read` must be
    consumed before the next :meth:`upsert`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, merge_fn: MergeFunction
    ):
        self._spark = spark
        self._path = require_path(path)
        self._schema = schema
        self._merge = merge_fn
        self._journal = CommitLog(spark, f"{self._path}/journal")
        self._written: set[str] = set()

    @property
    def _state(self) -> dict:
        return self._journal.latest or {"parts": [], "applied": []}

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch has already been applied."""
        return any(start <= batch_id <= end for start, end in self._state["applied"])

    @property
    def next_batch_id(self) -> int:
        """The highest applied batch ID plus one, or 0 if there is none."""
        return max((end + 1 for _, end in self._state["applied"]), default=0)

    def upsert(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table, skipping it if ``batch_id`` has already been applied.

        Without an ID the batch is always merged, which is safe if the merge function is idempotent.
        """
        if batch_id is not None and self.has_applied(batch_id):
            return
        parts = list(self._state["parts"])
        parts_to_compact = []
        batch_count = 1
        while parts and parts[-1]["batches"] <= batch_count:
            parts_to_compact.append(parts.pop())
            batch_count += parts_to_compact[-1]["batches"]
        df = conform_to_schema(batch_df, self._schema, "The batch")
        part_name = f"part-{uuid.uuid4().hex}"
        self._merge(
            df.unionByName(self._read(parts_to_compact)) if parts_to_compact else df
        ).write.parquet(f"{self._path}/{part_name}")
        applied_ranges = _merge_adjacent_ranges(
            self._state["applied"]
            + ([] if batch_id is None else [[batch_id, batch_id]])
        )
        self._journal.append(
            {
                "parts": [*parts, {"name": part_name, "batches": batch_count}],
                "applied": applied_ranges,
            }
        )
        superseded_names = self._written & {part["name"] for part in parts_to_compact}
        self._written = self._written - superseded_names | {part_name}
        for superseded_name in superseded_names:
            JsonFolder(self._spark, self._path).remove(superseded_name)

    def read(self, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Return one row per key. ``only`` filters keys before the parts are merged, to avoid merging unneeded rows."""
        parts = self._state["parts"]
        df = only(self._read(parts)) if only else self._read(parts)
        return (self._merge(df) if len(parts) > 1 else df).select(*self._schema)

    def stale_parts(self) -> list[str]:
        """Return the paths of unreferenced parts from earlier runs, which are kept because readers may still need them."""
        active_names = {part["name"] for part in self._state["parts"]}
        return [
            f"{self._path}/{name}"
            for name in JsonFolder(self._spark, self._path).names("part-*")
            if name not in active_names
        ]

    def _read(self, parts: list[dict]) -> DataFrame:
        return self._spark.read.schema(to_ddl(self._schema)).parquet(
            *(f"{self._path}/{part['name']}" for part in parts)
        )


def _merge_adjacent_ranges(ranges: list[list[int]]) -> list[list[int]]:
    """Merge adjacent batch ID ranges, so a long-running stream needs only one range in the commit log."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start == merged[-1][1] + 1:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
