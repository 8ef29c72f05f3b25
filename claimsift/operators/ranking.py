"""Exact global ranking without a single-partition sort of a table or class."""

from __future__ import annotations

import operator
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    shiftright,
    substring,
    xxhash64,
)

from claimsift.functions import ColumnOrName
from claimsift.runtime import collect_bounded, materialize_with_metrics

Stratum = tuple
Target = tuple[Stratum, int]

_BITS_PER_PASS = 10
_MAX_FETCHED_KEYS = 4096
_MAX_SUMMARY_ROWS = 1 << 20
# monotonically_increasing_id stores the partition id above its lowest 33 bits.
_PARTITION_SHIFT = 33


def with_position(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_columns: Sequence[str] = (),
    output: str = "position",
) -> DataFrame:
    """Add a zero-based row number ordered by ``order_by`` within each group of the low-cardinality ``group_columns``.

    Rows are range-partitioned on the full sort key, so a skewed group is spread over many tasks. Each partition is
    numbered locally and then offset by the row counts of the preceding partitions.
    """
    sort_keys = [*group_columns, *order_by]
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered_df, metrics = materialize_with_metrics(
        sorted_df.withColumn("_slot", monotonically_increasing_id()),
        gapless=expr("max(_slot) + 1 = count(*)"),
    )
    if metrics["gapless"] and not group_columns:
        return numbered_df.withColumnRenamed("_slot", output)

    partition_id = shiftright("_slot", _PARTITION_SHIFT)
    spans_df = numbered_df.groupBy(partition_id, *group_columns).agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_rows")
    )

    offsets = {"_first": [], "_last": [], "_offset": []}
    running_counts = Counter()
    for first_id, count, *group in sorted(
        collect_bounded(
            spans_df.select("_first", "_rows", *group_columns),
            _MAX_SUMMARY_ROWS,
            "partitions and groups",
        )
    ):
        offsets["_first"].append(first_id)
        offsets["_last"].append(first_id + count - 1)
        offsets["_offset"].append(running_counts[tuple(group)] - first_id)
        running_counts[tuple(group)] += count

    offset_table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in offsets.items()}
    )
    join_condition = (partition_id == shiftright("_first", _PARTITION_SHIFT)) & expr(
        "_slot BETWEEN _first AND _last"
    )
    joined_df = numbered_df.join(
        broadcast(rows.sparkSession.createDataFrame(offset_table)), join_condition
    )
    return joined_df.withColumn(output, expr("_slot + _offset")).drop("_slot", *offsets)


@dataclass(frozen=True, eq=False)
class RowOrder:
    """A total order on a unique sort ``key``. ``coarse`` is a ``bits``-bit integer, non-decreasing in the key."""

    key: Column
    coarse: Column
    bits: int

    @classmethod
    def shuffled(cls, id_column: str, seed: int) -> RowOrder:
        """Order by the MD5 digest of ``seed:id``: pseudo-random, but deterministic across engines and partitionings."""
        digest = md5(concat(lit(f"{seed}:"), col(id_column).cast("string")))
        return cls(digest, conv(substring(digest, 1, 12), 16, 10).cast("bigint"), 48)

    @classmethod
    def hashed(cls, id_column: str, seed: int) -> RowOrder:
        """Order by a seeded 64-bit hash, which is collision-free on integer ids and much cheaper than MD5."""
        id_hash = xxhash64(lit(seed).cast("bigint"), id_column)
        return cls(id_hash, id_hash, 64)

    @classmethod
    def ascending(cls, id_column: str) -> RowOrder:
        """Order by an integer id, ascending."""
        return cls(col(id_column), col(id_column).cast("bigint"), 64)


class _Range(NamedTuple):
    """A histogram bucket of one stratum: the inclusive bounds of its coarse values and its row count."""

    low: int
    high: int
    rows: int


def _find_rank_range(buckets: list[_Range], rank: int) -> tuple[_Range, int]:
    """Return the bucket containing the row at ``rank``, and the row's rank within that bucket."""
    for bucket in sorted(buckets):
        if rank <= bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise IndexError("The rank lies beyond the last row")


def in_stratum(strata: Sequence[str], values: Stratum) -> Column:
    """Build a null-safe predicate checking that the ``strata`` columns equal ``values``."""
    conditions = [
        col(name).eqNullSafe(value) for name, value in zip(strata, values, strict=True)
    ]
    return reduce(operator.and_, conditions) if conditions else lit(True)


class RankFinder:
    """Finds the key at a given rank in each stratum by refining histograms, without sorting or shuffling the rows.

    Each pass reads only the sort key and stratum columns and narrows the search about 1000x, so a few million rows
    take two passes and a trillion take four.
    """

    def __init__(self, rows: DataFrame, order: RowOrder, strata: Sequence[str] = ()):
        self._strata = list(strata)
        self._keys = rows.select(
            *strata, order.key.alias("_key"), order.coarse.alias("_coarse")
        )
        self._first_shift = order.bits - _BITS_PER_PASS
        self._overview = self._histogram(self._keys, self._first_shift)
        self.sizes = {
            stratum: sum(bucket.rows for bucket in buckets)
            for stratum, buckets in self._overview.items()
        }

    def keys_at(self, targets: Iterable[Target]) -> dict[Target, Any]:
        """Return the sort key for each ``(stratum, rank)`` target. Ranks are one-based."""
        searches = {
            (stratum, rank): _find_rank_range(self._overview[stratum], rank)
            for stratum, rank in targets
        }
        if not searches:
            return {}
        shift = self._first_shift
        while any(bucket.rows > _MAX_FETCHED_KEYS for bucket, _ in searches.values()):
            if shift == 0:
                raise ValueError("Rows with the same id cannot be ordered")
            candidates_df = self._inside(searches, shift)
            shift = max(
                0,
                *(
                    (bucket.low ^ bucket.high).bit_length() - _BITS_PER_PASS
                    for bucket, _ in searches.values()
                ),
            )
            refined_histogram = self._histogram(candidates_df, shift)
            for target, (bucket, rank) in searches.items():
                child_buckets = [
                    child
                    for child in refined_histogram[target[0]]
                    if bucket.low <= child.low <= bucket.high
                ]
                searches[target] = _find_rank_range(child_buckets, rank)

        keys_by_bucket = defaultdict(list)
        for *stratum, key, coarse in self._inside(searches, shift).collect():
            keys_by_bucket[tuple(stratum), coarse >> shift].append(key)
        return {
            target: sorted(keys_by_bucket[target[0], bucket.low >> shift])[rank - 1]
            for target, (bucket, rank) in searches.items()
        }

    def _inside(
        self, searches: dict[Target, tuple[_Range, int]], shift: int
    ) -> DataFrame:
        """Filter the keys to the buckets being searched."""
        bucket_ids_by_stratum = defaultdict(list)
        for (stratum, _), (bucket, _) in searches.items():
            bucket_ids_by_stratum[stratum].append(str(bucket.low >> shift))
        conditions = (
            in_stratum(self._strata, stratum)
            & expr(f"shiftright(_coarse, {shift}) IN ({', '.join(bucket_ids)})")
            for stratum, bucket_ids in bucket_ids_by_stratum.items()
        )
        return self._keys.where(reduce(operator.or_, conditions))

    def _histogram(self, keys: DataFrame, shift: int) -> dict[Stratum, list[_Range]]:
        grouped = keys.groupBy(*self._strata, shiftright("_coarse", shift))
        summary_df = grouped.agg(F.min("_coarse"), F.max("_coarse"), F.count("*"))
        histogram = defaultdict(list)
        for *stratum, bucket_id, low, high, count in collect_bounded(
            summary_df, _MAX_SUMMARY_ROWS, "buckets of classes"
        ):
            if bucket_id is None:
                raise ValueError("Rows without an id cannot be ordered")
            histogram[tuple(stratum)].append(_Range(low, high, count))
        return histogram
