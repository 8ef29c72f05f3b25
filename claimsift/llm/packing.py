"""Bin packing of tokenized documents into as few training sequences as possible, splitting only oversized documents.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so each pool matches the corpus length
distribution. Each pool is packed by an island-model evolutionary search. Islands evolve independently in separate
tasks, and between epochs a shuffle migrates each island's best packing to the next island in the ring. The search
uses only piece lengths, never tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimsift.llm.columns import nest_input_columns, release, to_valid_utf8
from claimsift.llm.evolution import BIN_TYPE, Island
from claimsift.llm.prefix_sums import add_prefix_sums
from claimsift.llm.text_blocks import blocks
from claimsift.llm.tokenizing import ID_TYPE, Encoder
from claimsift.runtime import materialize, resolve_output_folder
from claimsift.sources.tables import write_table

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
# One row holds an island's population and the pool's piece lengths. A row with null lengths is an incoming migrant.
_POPULATION_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "packings": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings. Pools hold up to ``pool_size`` pieces; each island runs ``epochs * generations`` generations."""

    pool_size: int = 4096
    islands: int = 4
    population: int = 4
    epochs: int = 3
    generations: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.pool_size, self.islands, self.population, self.epochs) < 1
            or min(self.generations, self.seed) < 0
        ):
            raise ValueError(
                "Sizes and epochs must be at least 1, generations and the seed at least 0"
            )


def _iter_piece_batches(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_per_id = ID_TYPE.itemsize
    for block in blocks(batches):
        rows = []
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(),
            encoder.encode(block["text"].to_pylist()),
            strict=True,
        ):
            boundaries = [0, *reversed(range(len(ids) // bytes_per_id, 0, -capacity))]
            for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
                rows.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        stop - start,
                        ids[start * bytes_per_id : stop * bytes_per_id],
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text into rows of ``doc_id``, ``piece``, ``start`` (offset in the document), ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split; the first piece holds the remainder and the others are full.
    Each row is a separate document, including duplicates and rows with null ids. A null or empty text yields only the
    end-of-text token. Other columns are dropped, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
    )
    return texts.mapInArrow(
        partial(_iter_piece_batches, encoder, capacity),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def _load_population(
    table: pa.Table, capacity: int, seeds: list[int]
) -> tuple[Island, list[np.ndarray]]:
    """Load an island and its packings, sorted so that the result is independent of input row order."""
    lengths = table["lengths"].drop_null()[0].values.to_numpy().astype(np.int64)
    buffers = sorted(
        packing for packings in table["packings"].to_pylist() for packing in packings
    )
    return Island(lengths, capacity, np.random.default_rng(seeds)), [
        np.frombuffer(data, BIN_TYPE) for data in buffers
    ]


def _evolve_one_epoch(
    capacity: int, config: EvolutionConfig, epoch: int, table: pa.Table
) -> pa.Table:
    pool_id = table["pool"][0].as_py()
    island_id = table["island"][0].as_py()
    island, population = _load_population(
        table, capacity, [config.seed, pool_id, island_id, epoch]
    )
    population = population or island.settle(config.population)
    ranked = [
        packing.tobytes()
        for packing in island.evolve(population, config.population, config.generations)
    ]
    island_row = {
        "pool": pool_id,
        "island": island_id,
        "lengths": island.lengths.astype(np.int32),
        "packings": ranked,
    }
    migrant_row = {
        "pool": pool_id,
        "island": (island_id + 1) % config.islands,
        "packings": ranked[:1],
    }
    return pa.Table.from_pylist([island_row, migrant_row], _POPULATION_SCHEMA)


def _lay_out_best_packing(capacity: int, table: pa.Table) -> pa.Table:
    """Map each piece's index in the pool (``seat``) to its bin's longest piece (``head``) and its offset in the bin."""
    island, population = _load_population(table, capacity, [0])
    best_packing = min(population, key=island.cost)
    order = np.argsort(best_packing, kind="stable")
    bin_starts = np.searchsorted(best_packing[order], best_packing[order])
    offsets = np.cumsum(island.lengths[order]) - island.lengths[order]
    pool_ids = np.full(len(order), table["pool"][0].as_py())
    return pa.table(
        {
            "pool": pool_ids,
            "seat": order,
            "head": order[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def _search_packings(
    pooled: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    n_partitions = int(pooled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lengths = sort_array(collect_list(col("length").cast("int")), asc=False)
    populations = pooled.groupBy("pool").agg(lengths.alias("lengths"))
    populations = populations.withColumn(
        "island", explode(sequence(lit(0), lit(config.islands - 1)))
    )
    populations = populations.withColumn("packings", array().cast("array<binary>"))

    def run_epoch(df: DataFrame, epoch: int) -> DataFrame:
        # Rows are small but expensive to process, so set the partition count explicitly rather than by data size.
        islands = df.repartition(
            min(n_pools * config.islands, n_partitions), "pool", "island"
        )
        return islands.groupBy("pool", "island").applyInArrow(
            lambda table: _evolve_one_epoch(capacity, config, epoch, table),
            from_arrow_schema(_POPULATION_SCHEMA),
        )

    for epoch in range(config.epochs):
        populations = run_epoch(populations, epoch)
    elites = populations.where(col("lengths").isNotNull()).withColumn(
        "packings", F.slice("packings", 1, 1)
    )
    schema = "pool long, seat long, head long, offset long"
    return elites.groupBy("pool").applyInArrow(
        lambda table: _lay_out_best_packing(capacity, table), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Each sequence is filled contiguously from offset 0, longest piece first, and its id is that piece's global rank.
    No pool uses more sequences than best-fit decreasing would. Length ties are broken by a hash of ``doc_id`` and
    ``piece``, so the result does not depend on partitioning. Every row is assigned, including duplicates and rows
    with null ids. A null or out-of-range length raises an error. Empty input produces empty output, and output
    columns overwrite input columns of the same name.
    """
    length = col("length").cast("long")
    validated = when(length.between(1, capacity), length).otherwise(
        raise_error(f"Lengths must be 1 to {capacity}")
    )
    df = nest_input_columns(
        pieces,
        length=validated,
        tie=xxhash64("doc_id", "piece"),
        ticket=monotonically_increasing_id(),
    )
    staged = write_table(df, resolve_output_folder(pieces.sparkSession, None, "pieces"))

    piece_sizes = staged.drop("row").withColumn("room", capacity - col("length"))
    is_full = col("length") == capacity
    ranked, totals = add_prefix_sums(
        piece_sizes, ["room", "tie", "ticket"], rank=lit(1), full=is_full.cast("long")
    )
    ranked = materialize(ranked.select("ticket", "length", "rank"))
    n_full = totals["full"]
    n_pools = max(-(-(totals["rank"] - n_full) // config.pool_size), 1)

    round_robin_exprs = [
        f"(rank - {n_full}) % {n_pools} AS pool",
        f"(rank - {n_full}) DIV {n_pools} AS seat",
    ]
    pooled = ranked.where(~is_full).selectExpr("ticket", "length", *round_robin_exprs)
    packed_pieces = pooled.join(
        _search_packings(pooled, n_pools, capacity, config), ["pool", "seat"]
    )
    packed_pieces = packed_pieces.selectExpr(
        "ticket", f"{n_full} + head * {n_pools} + pool AS sequence_id", "offset"
    )
    full_pieces = ranked.where(is_full).selectExpr(
        "ticket", "rank AS sequence_id", "0L AS offset"
    )
    return release(
        staged.join(packed_pieces.union(full_pieces), "ticket"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    metadata_cols = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    ]
    return sequences.select("sequence_id", ids.alias("ids"), *metadata_cols)
