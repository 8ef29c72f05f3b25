"""Range partitioning by key, and global prefix sums that avoid moving the table to a single partition."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    mode,
    when,
)


def array_literal(values: Sequence[float], item_type: str = "bigint") -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{item_type}>")


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive ranges of an integer key with roughly equal row counts, at most one per shuffle partition.

    Rows with the same key are ordered by a 64-bit hash tiebreaker. ``bounds`` holds the (key, tiebreaker) lower bound
    of each range after the first, so a skewed key, including null, is split across as many ranges as it needs.
    """

    bounds: tuple[tuple[int | None, int], ...]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyRanges:
        """Split at quantiles of ``key``, reading no other column. The bounds affect the plan but never the results."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys = df.select(
            key, coalesce(col(key).cast("double"), lit(-math.inf)).alias("rough")
        )
        quantile_counts = Counter(
            keys.approxQuantile(
                "rough",
                [i / n_partitions for i in range(n_partitions)],
                0.1 / n_partitions,
            )
        )
        key_by_quantile = {
            q: min(int(q), 2**63 - 1) for q in quantile_counts if q > -math.inf
        }
        # Quantiles are doubles and lose precision for large keys, so look up the exact value of any large skewed key.
        if rounded := [
            q for q in key_by_quantile if quantile_counts[q] > 1 and abs(q) >= 2**53
        ]:
            key_by_quantile.update(
                keys.where(col("rough").isin(rounded))
                .groupBy("rough")
                .agg(mode(key))
                .collect()
            )
        lower_bounds = [
            (key_by_quantile.get(q), 2**64 * step // n_ranges - 2**63)
            for q, n_ranges in sorted(quantile_counts.items())
            for step in range(n_ranges)
        ]
        return cls(tuple(lower_bounds[1:]))

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def part(self, key: str, tiebreaker: Column | int = 0) -> Column:
        """Return each row's range index using binary search. Null keys sort first."""
        keys, tiebreakers = (
            array_literal([bound[field] for bound in self.bounds]) for field in range(2)
        )
        steps = array_literal(
            [1 << bit for bit in reversed(range(len(self.bounds).bit_length()))], "int"
        )

        def advance(idx: Column, step: Column) -> Column:
            bound_key = get(keys, idx + step - 1)
            bound_tiebreaker = get(tiebreakers, idx + step - 1)
            exceeds_bound = bound_key.isNull() | (bound_key < col(key))
            meets_bound = when(
                bound_key.eqNullSafe(col(key)), bound_tiebreaker <= tiebreaker
            ).otherwise(exceeds_bound)
            return when((idx + step < len(self)) & meets_bound, idx + step).otherwise(
                idx
            )

        return aggregate(steps, lit(0), advance)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition so that each value of the ``part`` column has its own partition."""
        return df.repartitionById(len(self), "part")


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **weights: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column for each named integer weight; also return each weight's grand total.

    The first two columns of ``order_by`` are the key and tiebreaker of :class:`KeyRanges`. One pass totals each range;
    a row's prefix sum is then the total of the preceding ranges plus a running sum within its own. Also adds the
    helper column ``part``.
    """
    ranges = KeyRanges.of(df, order_by[0])
    df = df.withColumn("part", ranges.part(order_by[0], col(order_by[1])))
    summary = df.groupBy("part").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    by_part = {row["part"]: row for row in summary.collect()}

    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums, totals = {}, {}
    for name, weight in weights.items():
        range_totals = (
            by_part[part][name] if part in by_part else 0 for part in range(len(ranges))
        )
        *offsets, totals[name] = accumulate(range_totals, initial=0)
        prefix_sums[name] = (
            get(array_literal(offsets), "part") + F.sum(weight).over(window) - weight
        )
    return ranges.deal(df).withColumns(prefix_sums), totals
