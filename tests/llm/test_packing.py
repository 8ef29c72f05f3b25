"""Test that sequence packing is valid, preserves all tokens, and improves on best-fit decreasing where possible."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest

from claimsift.llm import jobs
from claimsift.llm.evolution import BIN_TYPE, Island
from claimsift.llm.packing import (
    EvolutionConfig,
    _evolve_one_epoch,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from claimsift.llm.tokenizing import ID_TYPE
from tests.llm.corpus import make_edge_case_rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count by running next-fit on every permutation of the lengths."""

    def count_next_fit_bins(order: tuple) -> int:
        n_bins, remaining = 0, 0
        for length in order:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def make_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate lengths that exactly fill ``n_bins`` bins of capacity 1000, three per bin, a hard case for best-fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def group_by_sequence(rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


def test_initial_population_starts_with_best_fit_decreasing():
    island = Island(
        np.sort(np.random.default_rng(1).integers(1, 101, 300))[::-1],
        100,
        np.random.default_rng(0),
    )
    assert sorted(island.fills(island.settle(3)[0])) == best_fit_decreasing(
        island.lengths.tolist(), 100
    )


def test_offspring_are_valid_and_inherit_well_filled_bins_intact():
    island = Island(make_triplet_lengths(40), 1000, np.random.default_rng(0))

    def get_bins(packing: np.ndarray) -> set[tuple]:
        return {
            tuple(np.flatnonzero(packing == bin_id)) for bin_id in np.unique(packing)
        }

    recipient, donor = island.settle(2)
    well_filled = {
        items
        for items in get_bins(donor)
        if island.lengths[list(items)].sum() >= island.fills(donor).mean()
    }
    for _ in range(50):
        child = island.crossover(recipient, donor)
        assert get_bins(child) & well_filled
        for packing in (child, island.mutate(child)):
            assert (
                packing.min() == 0
                and 0
                < island.fills(packing).min()
                <= island.fills(packing).max()
                <= 1000
            )


def test_evolution_reduces_sequence_count_regardless_of_partitioning(spark, configure):
    lengths = make_triplet_lengths(60).tolist()
    layouts = []
    table = pa.table(
        {
            "doc_id": range(180),
            "piece": [0] * 180,
            "length": lengths,
            "rank": ["mine"] * 180,
        }
    )
    for partitions in (2, 7):
        configure("spark.sql.shuffle.partitions", partitions)
        pieces_df = spark.createDataFrame(table).repartition(partitions)
        layouts.append(
            sorted(
                pack_pieces(
                    pieces_df, 1000, EvolutionConfig(pool_size=90, generations=100)
                ).collect()
            )
        )
    assert layouts[0] == layouts[1] and [tuple(row)[:4] for row in layouts[0]] == list(
        zip(*table.to_pydict().values())
    )
    assert (
        len(group_by_sequence(layouts[0], 1000))
        <= 63
        < 68
        <= len(best_fit_decreasing(lengths, 1000))
    )


def test_small_pools_reach_brute_force_optimum():
    rng, n_improved = np.random.default_rng(2), 0
    for _ in range(150):
        lengths = np.sort(rng.integers(18, 48, 7))[::-1]
        island = Island(lengths, 100, rng)
        optimum = optimal_bin_count(lengths.tolist(), 100)
        assert island.cost(island.evolve(island.settle(4), 4, 240)[0])[0] == optimum
        n_improved += optimum < len(best_fit_decreasing(lengths.tolist(), 100))
    assert n_improved > 0


def test_elite_migrates_to_next_island_and_ranks_first():
    lengths = [40, 40, 30, 30, 30, 30]
    config = EvolutionConfig(islands=3, generations=0)
    optimal, suboptimal = (
        np.array(bins, BIN_TYPE).tobytes()
        for bins in ([0, 1, 0, 0, 1, 1], [0, 0, 1, 1, 1, 2])
    )
    initial_packings = enumerate([suboptimal, suboptimal, optimal])
    rows = [
        {"pool": 0, "island": i, "lengths": lengths, "packings": [packing]}
        for i, packing in initial_packings
    ]
    for epoch, expected in enumerate([{2}, {2, 0}, {2, 0, 1}]):
        islands = [
            pa.Table.from_pylist([row for row in rows if row["island"] == i])
            for i in range(3)
        ]
        rows = [
            row
            for island in islands
            for row in _evolve_one_epoch(100, config, epoch, island).to_pylist()
        ]
        assert {
            row["island"]
            for row in rows
            if row["lengths"] and row["packings"][0] == optimal
        } == expected


def test_edge_case_rows_are_split_and_packed_without_token_loss(
    odd_docs, encoder, plain_ids
):
    rows = pack_pieces(
        split_into_pieces(odd_docs, encoder, 128), 128, EvolutionConfig(pool_size=5)
    ).collect()
    group_by_sequence(rows, 128)
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = plain_ids(text)
        first_length = len(ids) % 128 or 128
        for piece, start in enumerate([0, *range(first_length, len(ids), 128)]):
            expected[
                doc_id, piece, start, tuple(ids[start : first_length + 128 * piece])
            ] += 1
    assert (
        Counter(
            (*tuple(row)[:3], tuple(np.frombuffer(row.ids, ID_TYPE).tolist()))
            for row in rows
        )
        == expected
    )


def test_job_writes_dense_sequences_that_round_trip_every_document(
    spark, medium_dir, plain_ids, tmp_path
):
    rows = (
        jobs.pack_sequences(spark, medium_dir, str(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    )
    assert (
        rows
        == jobs.pack_sequences(spark, medium_dir).orderBy("doc_id", "piece").collect()
    )
    lengths = [row.length for row in rows]
    assert len(group_by_sequence(rows, 2048)) <= min(
        len(best_fit_decreasing(lengths, 2048)), sum(lengths) / 2048 + 2
    )

    stored = {
        row.sequence_id: row.ids
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    }
    restored = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(stored[row.sequence_id], ID_TYPE)[
            row.offset : row.offset + row.length
        ]
        assert (row.start, row.ids_crc32) == (
            len(restored[row.doc_id]),
            zlib.crc32(ids.tobytes()),
        )
        restored[row.doc_id] += ids.tolist()
    assert restored == {
        doc.doc_id: plain_ids(doc.text)
        for doc in jobs.load_documents(spark, medium_dir).collect()
    }


def test_empty_input_returns_no_sequences(no_docs, encoder):
    assert (
        assemble_sequences(pack_pieces(split_into_pieces(no_docs, encoder))).count()
        == 0
    )


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(Exception, match="Lengths must be 1 to 10"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 11)], "doc_id long, piece int, length long"),
            10,
        )
