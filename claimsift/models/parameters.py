"""Parameters of an iteratively trained model, and their distribution to the Spark tasks that need them.

A model has a few fixed-size layers and one embedding per vocabulary term. Term ids are ranked by frequency, so the
leading embeddings that fit within the broadcast threshold (the head) cover nearly all tokens and are broadcast with
the layers. The rest (the tail) stay in a DataFrame, and a join gives each task only those that its rows reference.
While a large model is training, all its embeddings stay on the executors, in blocks (see ``changes``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StructType

from claimsift.runtime import get_broadcast_threshold, materialize

EMBEDDING = "embedding"
TENSOR_SCHEMA = "tensor string, row_no int, weights array<float>"

Layers = dict[str, np.ndarray]
VectorSource = Callable[[np.ndarray], np.ndarray]
Task = Callable[[pa.Table, Layers, VectorSource], pa.Table]

# Rows to be scored are joined with their tail embeddings in blocks of 2^11 rows.
_BLOCK_BITS = 11


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix. Inverse of :func:`to_lists`."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def to_tensor_rows(
    name: str, matrix: np.ndarray, row_nos: np.ndarray | None = None
) -> pa.Table:
    """Convert a matrix, or a subset of its rows, to an Arrow table matching :data:`TENSOR_SCHEMA`."""
    row_nos = np.arange(len(matrix)) if row_nos is None else row_nos
    weights = to_lists(matrix.astype(np.float32, copy=False))
    return pa.table(
        {
            "tensor": pa.repeat(name, len(matrix)),
            "row_no": row_nos.astype(np.int32),
            "weights": weights,
        }
    )


def head_capacity(spark: SparkSession, width: int) -> int:
    """Return the number of embeddings of the given width that fit within the broadcast threshold."""
    return get_broadcast_threshold(spark) // (4 * width + 32)


def _random_vectors(
    term_ids: np.ndarray, width: int, scale: float, seed: int
) -> np.ndarray:
    """Generate uniform random vectors whose values depend only on the seed, term id and column index."""
    flat_indices = (term_ids[:, None] * width + np.arange(width)).astype(np.uint64)
    state = flat_indices + np.random.SeedSequence(seed).generate_state(1, np.uint64)
    # The multipliers and shifts of the SplitMix64 generator.
    for multiplier, shift in (
        (0x9E3779B97F4A7C15, 30),
        (0xBF58476D1CE4E5B9, 27),
        (0x94D049BB133111EB, 31),
    ):
        state *= np.uint64(multiplier)
        state ^= state >> shift
    return state.view(np.int64).astype(np.float32) * np.float32(scale / 2**63)


def _vector_source(head: np.ndarray, tail: pa.Table | None) -> VectorSource:
    """Build a lookup function that maps ascending term ids to a new matrix of their embeddings."""
    if tail is None or not len(tail):
        return lambda term_ids: head[term_ids]
    tail = tail.sort_by("row_no")
    tail_ids = tail["row_no"].to_numpy()
    tail_embeddings = to_matrix(tail["weights"])

    def lookup_embeddings(term_ids: np.ndarray) -> np.ndarray:
        frequent_ids, rare_ids = np.split(
            term_ids, [np.searchsorted(term_ids, len(head))]
        )
        return np.concatenate(
            [head[frequent_ids], tail_embeddings[np.searchsorted(tail_ids, rare_ids)]]
        )

    return lookup_embeddings


def _served_source(chunks: pa.Table, width: int) -> VectorSource:
    """Build an embedding lookup from binary chunks. Each has ascending ``row_nos`` unless all embeddings are sent."""
    chunks = chunks.sort_by("first_row")
    matrix = np.frombuffer(b"".join(chunks["vectors"].to_pylist()), np.float32).reshape(
        -1, width
    )
    if "row_nos" not in chunks.column_names:
        return _vector_source(matrix, None)
    row_nos = np.frombuffer(b"".join(chunks["row_nos"].to_pylist()), np.int32)
    return lambda term_ids: matrix[np.searchsorted(row_nos, term_ids)]


class Shards(NamedTuple):
    """A DataFrame partitioned by shard, with its number of ``partitions``."""

    rows: DataFrame
    partitions: int

    def where(self, condition: Column) -> Shards:
        """Filter the rows, preserving their partitioning."""
        return self._replace(rows=self.rows.where(condition))


@dataclass(frozen=True, eq=False)
class Parameters:
    """Model weights: named ``layers``, the ``head`` matrix, and an optional ``tail`` of ``row_no`` and ``weights``.

    During training the tail may be backed by ``blocks``, which are retained only while an instance references them.
    """

    spark: SparkSession
    layers: Layers
    head: np.ndarray
    tail: DataFrame | None = None
    blocks: DataFrame | None = None

    @classmethod
    def initial(
        cls,
        spark: SparkSession,
        layers: Layers,
        vocab_size: int,
        width: int,
        scale: float,
        seed: int,
    ) -> Parameters:
        """Initialize ``vocab_size`` embeddings uniformly at random between ``-scale`` and ``scale``."""
        head_size = min(vocab_size, head_capacity(spark, width))
        head = _random_vectors(np.arange(head_size), width, scale, seed)
        if head_size == vocab_size:
            return cls(spark, layers, head)

        def init_tail_embeddings(term_ids: pa.Array) -> pa.Array:
            return to_lists(_random_vectors(term_ids.to_numpy(), width, scale, seed))

        weights = arrow_udf(init_tail_embeddings, "array<float>")("id").alias("weights")
        return cls(
            spark,
            layers,
            head,
            spark.range(head_size, vocab_size).select(
                expr("int(id) AS row_no"), weights
            ),
        )

    @classmethod
    def from_rows(
        cls, tensors_df: DataFrame, vocab_size: int, width: int
    ) -> Parameters:
        """Load complete tensors from a DataFrame matching :data:`TENSOR_SCHEMA`, given the embedding shape."""
        head_size = min(vocab_size, head_capacity(tensors_df.sparkSession, width))
        in_tail = expr(f"tensor = '{EMBEDDING}' AND row_no >= {head_size}")
        collected = (
            tensors_df.where(~in_tail)
            .select("tensor", "row_no", "weights")
            .toArrow()
            .sort_by("row_no")
        )
        layers = {
            name: to_matrix(
                collected.filter(pc.equal(collected["tensor"], name))["weights"]
            )
            for name in collected["tensor"].unique().to_pylist()
        }
        head = layers.pop(EMBEDDING, np.zeros((0, width), np.float32))
        tail_df = (
            tensors_df.where(in_tail).select("row_no", "weights")
            if head_size < vocab_size
            else None
        )
        return cls(tensors_df.sparkSession, layers, head, tail_df)

    def resized(self, layers: Layers, width: int) -> Parameters:
        """Return parameters with the given ``layers`` and the embeddings truncated or zero-padded to ``width``."""
        pad_width = max(width - self.head.shape[1], 0)
        tail_df = self.tail
        if tail_df is not None:
            padded = concat("weights", array_repeat(expr("float(0)"), pad_width))
            tail_df = tail_df.withColumn("weights", F.slice(padded, 1, width))
        return Parameters(
            self.spark,
            layers,
            np.pad(self.head[:, :width], ((0, 0), (0, pad_width))),
            tail_df,
        )

    def vector_rows(self) -> DataFrame:
        """Return all embeddings as a DataFrame of ``row_no`` and ``weights``."""
        head_df = self.spark.range(len(self.head)).selectExpr("int(id) AS row_no", "id")
        head_df = head_df.select("row_no", self._head_vectors("id").alias("weights"))
        return head_df if self.tail is None else head_df.unionByName(self.tail)

    def layer_rows(self) -> DataFrame:
        """Return the layers as a DataFrame matching :data:`TENSOR_SCHEMA`."""
        return self.spark.createDataFrame(
            pa.concat_tables(to_tensor_rows(*layer) for layer in self.layers.items())
        )

    def attach(self, vocab_df: DataFrame) -> DataFrame:
        """Look up each ``term_id`` and add its embedding as a ``weights`` column."""
        head_df = vocab_df.where(col("term_id") < len(self.head))
        head_df = head_df.withColumn("weights", self._head_vectors("term_id"))
        if self.tail is None:
            return head_df
        return head_df.unionByName(
            vocab_df.join(self.tail.toDF("term_id", "weights").hint("merge"), "term_id")
        )

    @contextmanager
    def sharded(self, df: DataFrame, num_partitions: int) -> Iterator[Shards]:
        """Partition a materialized DataFrame by shard and cache it for :meth:`map_shards`.

        ``df`` must have ``term_ids``, ``shard`` and ``place`` (the row's position within its shard) columns.
        """
        # Unlike a checkpoint, a cache preserves partitioning, so the rows are shuffled once rather than on every pass.
        # Sorting by place also lets each pass skip cached batches outside the range that it reads.
        cached_df = (
            df.repartitionById(num_partitions, "shard")
            .sortWithinPartitions("place")
            .persist()
        )
        try:
            cached_df.write.format("noop").mode("append").save()
            yield Shards(cached_df, num_partitions)
        finally:
            cached_df.unpersist()

    def map_shards(
        self,
        shards: Shards,
        task: Task,
        schema: StructType | str,
        embeddings_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``task`` once per shard.

        ``embeddings_df`` supplies table-backed embeddings, as per-shard subsets or full copies (see ``changes``).
        """
        broadcast_params = self._shared

        def process_cogroup(shard: pa.Table, chunks: pa.Table) -> pa.Table:
            layers, head = broadcast_params.value
            return (
                task(shard, layers, _served_source(chunks, head.shape[1]))
                if len(shard)
                else pa.table({})
            )

        if embeddings_df is not None:
            embeddings_by_shard = embeddings_df.repartitionById(
                shards.partitions, "user"
            ).groupBy("user")
            return (
                shards.rows.groupBy("shard")
                .cogroup(embeddings_by_shard)
                .applyInArrow(process_cogroup, schema)
            )

        def process_shard(shard: pa.Table) -> pa.Table:
            layers, head = broadcast_params.value
            return task(shard, layers, _vector_source(head, None))

        return shards.rows.groupBy("shard").applyInArrow(process_shard, schema)

    def map_rows(
        self, df: DataFrame, task: Task, schema: StructType | str
    ) -> DataFrame:
        """Run ``task`` on bounded-size blocks of rows with ``term_ids``, regardless of the input partitioning."""
        if self.tail is not None:
            blocks_df = materialize(
                df.withColumn(
                    "shard", shiftright(monotonically_increasing_id(), _BLOCK_BITS)
                )
            )
            # An explicit partition count stops AQE from coalescing partitions that are small but slow to process.
            num_partitions = max(
                blocks_df.rdd.getNumPartitions(),
                self.spark.sparkContext.defaultParallelism,
            )
            return self._map_with_tail(
                blocks_df.repartition(num_partitions, "shard"),
                self._tail_vectors(self._rare_terms(blocks_df)).repartition(
                    num_partitions, "user"
                ),
                lambda block, *model_args: task(
                    block.drop_columns("shard"), *model_args
                ),
                schema,
            )
        broadcast_params = self._shared

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                layers, head = broadcast_params.value
                yield from task(
                    pa.Table.from_batches([batch]), layers, _vector_source(head, None)
                ).to_batches()

        return df.mapInArrow(process_batches, schema)

    def release(self) -> None:
        """Destroy the broadcast variable. DataFrames already derived from these parameters must not be recomputed."""
        if (broadcast_params := self.__dict__.pop("_shared", None)) is not None:
            broadcast_params.destroy()

    @cached_property
    def _shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast((self.layers, self.head))

    def _head_vectors(self, id_col: str) -> Column:
        broadcast_params = self._shared

        def lookup_head_embeddings(term_ids: pa.Array) -> pa.Array:
            return to_lists(broadcast_params.value[1][term_ids.to_numpy()])

        return arrow_udf(lookup_head_embeddings, "array<float>").asNondeterministic()(
            id_col
        )

    def _rare_terms(self, df: DataFrame) -> DataFrame:
        """Return the distinct pairs of a tail ``row_no`` and a shard that references it (``user``)."""
        terms_df = df.select(
            col("shard").alias("user"), explode("term_ids").alias("row_no")
        )
        return terms_df.where(col("row_no") >= len(self.head)).distinct()

    def _tail_vectors(self, rare_terms_df: DataFrame) -> DataFrame:
        return rare_terms_df.join(self.tail.hint("merge"), "row_no")

    def _map_with_tail(
        self, df: DataFrame, tail_df: DataFrame, task: Task, schema: StructType | str
    ) -> DataFrame:
        broadcast_params = self._shared

        def process_cogroup(shard: pa.Table, tail: pa.Table) -> pa.Table:
            layers, head = broadcast_params.value
            return task(shard, layers, _vector_source(head, tail))

        return (
            df.groupBy("shard")
            .cogroup(tail_df.groupBy("user"))
            .applyInArrow(process_cogroup, schema)
        )
