"""Skew-aware lookups against a table that may be too large to broadcast.

Vocabularies, lexicons and model weights grow with the corpus, and the words used as join keys are heavily skewed.
A :class:`Lookup` measures its table once and broadcasts it if it is within the broadcast threshold. For a larger
table, only the entries for hot keys are broadcast, and the remaining, evenly distributed keys go through a
shuffle join. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any, Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from claimsift.functions import ColumnOrName, as_column
from claimsift.runtime import (
    get_broadcast_threshold,
    materialize,
    materialize_with_metrics,
)

Kernel = Callable[[pa.ListArray, pa.Table], pa.ListArray]

_ROW_OVERHEAD_BYTES = 16
# Fraction of documents sampled to detect hot keys. Affects only the query plan, never the result.
_HOT_KEY_SAMPLE_FRACTION = 0.02


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for the byte size of a value in Spark's row format."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(8L + coalesce(octet_length({value_sql}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("item", data_type.elementType)
        return f"(16L + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {element_size_sql}), 0))"
    return "8L"


def _locate_tokens(
    tokens: pa.Array, entries: pa.Table
) -> tuple[pa.Array, list[pa.Array]]:
    """Return each token's index into the matched entries (null if unmatched) and their columns, sorted by key."""
    encoded = tokens.dictionary_encode()
    matched = entries.filter(pc.is_in(entries.column(0), encoded.dictionary)).sort_by(
        entries.column_names[0]
    )
    columns = [column.combine_chunks() for column in matched.columns]
    return pc.index_in(encoded.dictionary, columns[0]).take(encoded.indices), columns


def _translate_batch(
    default: Any, keep_unknown: bool, tokens: pa.ListArray, entries: pa.Table
) -> pa.ListArray:
    flat_tokens = tokens.flatten()
    indices, (_, values) = _locate_tokens(flat_tokens, entries)
    mapped = values.take(indices)
    if keep_unknown or default is not None:
        mapped = pc.if_else(
            indices.is_valid(),
            mapped,
            flat_tokens if keep_unknown else pa.scalar(default, values.type),
        )
    return pa.ListArray.from_arrays(
        pc.subtract(tokens.offsets, tokens.offsets[0]), mapped
    )


def _count_batch(tokens: pa.ListArray, entries: pa.Table) -> pa.ListArray:
    entry_indices, entry_columns = _locate_tokens(tokens.flatten(), entries)
    doc_indices = (
        pc.list_parent_indices(tokens).filter(entry_indices.is_valid()).to_numpy()
    )
    packed_keys, counts = np.unique(
        doc_indices << 32 | entry_indices.drop_null().to_numpy(), return_counts=True
    )
    fields = [
        *(column.take(packed_keys & 0xFFFFFFFF) for column in entry_columns),
        counts,
    ]
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(tokens) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(fields, [*entries.column_names, "occurrences"]),
    )


def _broadcast_entries(entries: DataFrame) -> Broadcast:
    return entries.sparkSession.sparkContext.broadcast(
        entries.toArrow().combine_chunks()
    )


@dataclass(frozen=True, eq=False)
class Lookup:
    """A materialized lookup table with one row per ``key``, along with its measured size."""

    table: DataFrame
    key: str
    rows: int
    bytes: int
    totals: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, key: str, **totals: Column) -> Lookup:
        """Materialize ``df`` and measure its size. ``totals`` are extra aggregates computed in the same pass."""
        row_size_sql = " + ".join(
            _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
        total_bytes = expr(f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {row_size_sql}), 0)")
        materialized_df, metrics = materialize_with_metrics(
            df, rows=count(lit(1)), bytes=total_bytes, **totals
        )
        return cls(
            materialized_df, key, metrics.pop("rows"), metrics.pop("bytes"), metrics
        )

    @property
    def fits(self) -> bool:
        """Whether the whole table is within the broadcast threshold."""
        return self.bytes <= get_broadcast_threshold(self.table.sparkSession)

    def rescaled(self, col_name: str, values: Column) -> Lookup:
        """Return a copy with a numeric or numeric array column replaced. The size is not measured again."""
        return replace(self, table=self.table.withColumn(col_name, values))

    def join(
        self,
        docs_df: DataFrame,
        how: Literal["left", "inner"] = "left",
        select: Sequence[ColumnOrName] = ("*",),
    ) -> DataFrame:
        """Join the lookup table to ``docs_df.select(*select)``, which must include the join key.

        Passing the token array's explode in ``select`` lets hot key detection sample documents before exploding them.
        """
        probe_df = docs_df.select(*select)
        if self.fits:
            return probe_df.join(broadcast(self.table), self.key, how)
        hot_entries_df = self._hot_entries(docs_df, select).withColumnRenamed(
            self.key, "_hot_key"
        )
        is_hot = col(self.key).eqNullSafe(col("_hot_key"))
        hot_df = probe_df.join(
            broadcast(
                hot_entries_df if how == "left" else hot_entries_df.where("_known")
            ),
            is_hot,
        )
        rare_df = probe_df.join(
            broadcast(hot_entries_df.select("_hot_key")), is_hot, "left_anti"
        )
        return rare_df.join(self.table.hint("merge"), self.key, how).unionByName(
            hot_df.drop("_hot_key", "_known")
        )

    def translate(
        self,
        docs_df: DataFrame,
        tokens: ColumnOrName,
        output_col: str,
        default: Any = None,
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Add ``output_col`` by mapping each element of ``tokens`` to its value in this two-column table.

        Unmatched tokens are left unchanged if ``keep_unknown`` is set, and replaced with ``default`` otherwise.
        """
        _, value_field = self._entries.schema
        return self._map_lists(
            docs_df,
            tokens,
            output_col,
            partial(_translate_batch, default, keep_unknown),
            value_field.dataType,
        )

    def count_known(
        self, docs_df: DataFrame, tokens: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array of each distinct matched token's entry and ``occurrences``, sorted by key."""
        element_type = StructType(
            [*self._entries.schema.toNullable(), StructField("occurrences", LongType())]
        )
        return self._map_lists(docs_df, tokens, output_col, _count_batch, element_type)

    def _map_lists(
        self,
        docs_df: DataFrame,
        tokens: ColumnOrName,
        output_col: str,
        kernel: Kernel,
        element_type: DataType,
    ) -> DataFrame:
        """Transform the token array within each row using an Arrow kernel.

        Exploding, joining and regrouping would give the same result, but would shuffle and sort every token.
        """
        if self.fits:
            entries_broadcast, udf_args = self._shared_entries, [as_column(tokens)]
        else:
            indexed_df = docs_df.withColumns(
                {"_tokens": as_column(tokens), "_doc": monotonically_increasing_id()}
            )
            entries_broadcast, docs_df = self._with_rare_entries(
                materialize(indexed_df)
            )
            udf_args = ["_tokens", "_rare"]

        def look_up(*columns: pa.Array) -> pa.Array:
            entries = entries_broadcast.value
            for rare in columns[1:]:
                entries = pa.concat_tables(
                    [
                        entries,
                        pa.Table.from_struct_array(rare.flatten()).cast(entries.schema),
                    ]
                )
            return kernel(columns[0], entries)

        # Marked nondeterministic only to stop the optimizer from duplicating the UDF call during predicate pushdown.
        udf = arrow_udf(look_up, ArrayType(element_type)).asNondeterministic()
        return docs_df.withColumn(output_col, udf(*udf_args)).drop(
            "_tokens", "_doc", "_rare"
        )

    @cached_property
    def _entries(self) -> DataFrame:
        return self.table.select(
            self.key, *(name for name in self.table.columns if name != self.key)
        )

    @cached_property
    def _shared_entries(self) -> Broadcast:
        return _broadcast_entries(self._entries)

    def _with_rare_entries(self, docs_df: DataFrame) -> tuple[Broadcast, DataFrame]:
        """Broadcast the hot key entries and join each document to the entries for its remaining tokens."""
        token_cols = ["_doc", explode(array_distinct("_tokens")).alias(self.key)]
        hot_df = self._hot_entries(docs_df, token_cols)
        columns = self._entries.columns
        rare_df = (
            docs_df.select(*token_cols)
            .join(broadcast(hot_df.select(self.key)), self.key, "left_anti")
            .join(self.table.hint("merge"), self.key)
            # The join spreads each document's tokens across partitions, so partial aggregation would only add overhead.
            .repartition("_doc")
            .groupBy("_doc")
            .agg(collect_list(struct(*columns)).alias("_rare"))
        )
        return _broadcast_entries(
            hot_df.where("_known").select(*columns)
        ), docs_df.join(rare_df.hint("merge"), "_doc", "left")

    def _hot_entries(
        self, docs_df: DataFrame, select: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Return the most frequent join keys that fit the broadcast threshold; ``_known`` flags those in the table."""
        sample_df = docs_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).select(*select)
        counts_df = sample_df.groupBy(self.key).agg(count("*").alias("_probes"))
        # Bucket keys by log2 of their count, then take the highest buckets that fit.
        bucketed_df = materialize(
            counts_df.withColumn("_grade", expr("int(log2(_probes))")).drop("_probes")
        )
        bucket_sizes = dict(bucketed_df.groupBy("_grade").count().collect())
        max_keys = (
            get_broadcast_threshold(docs_df.sparkSession) * self.rows // self.bytes
        )
        known_df = self.table.withColumn("_known", lit(True))
        for min_bucket in sorted(bucket_sizes):
            if (
                sum(
                    num_keys
                    for bucket, num_keys in bucket_sizes.items()
                    if bucket >= min_bucket
                )
                <= max_keys
            ):
                hot_keys_df = bucketed_df.where(col("_grade") >= min_bucket).drop(
                    "_grade"
                )
                if (
                    hot_lookup := Lookup.of(
                        hot_keys_df.join(known_df.hint("merge"), self.key, "left"),
                        self.key,
                    )
                ).fits:
                    return hot_lookup.table
        return known_df.limit(0)
