"""Select candidate chains for alignment from the anchors of a group of documents.

Anchors that are consecutive in both documents are merged into runs. To filter out chance matches, a chain must have
as many seeds as a maximally edited passage would. Chains are skipped where longer runs already cover all nearby
previously seen words. A single short line shared by several earlier documents, such as a header or footer, is treated
as boilerplate and cannot form a chain on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsift.llm.alignment import chain_anchors
from claimsift.llm.packets import run_starts
from claimsift.llm.seeds import RepeatConfig

BLOCK_WORDS = 64
# A chain is redundant if at most this fraction of its seeds falls outside a larger chain.
_REDUNDANCY_TOLERANCE = 0.05
# One row per document and source, holding the chains as anchor arrays and the surrounding source word blocks. An extra
# row has the document as its own source. Its ``suspects`` bitmap marks the positions where a minimum-length passage
# has so few first-seen seeds that copies of it are not guaranteed to be traced to this document.
CHAINS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "chains": pa.list_(pa.binary()),
        "blocks": pa.list_(pa.int32()),
        "suspects": pa.binary(),
    }
)


class _Runs(NamedTuple):
    """Exact matches from the seed at offset ``first`` to the one at ``last``, located ``shift`` earlier in ``source``.

    Offsets index words across all documents in the group, with padding between consecutive documents.
    """

    source: np.ndarray
    shift: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seeds: (
        np.ndarray
    )  # The run's seed count, or the nearby total on its diagonal if that is enough for a passage.
    is_oldest: (
        np.ndarray
    )  # Whether the source is the earliest document containing one of the run's seeds.

    def take(self, indices: np.ndarray | slice) -> _Runs:
        return _Runs(*(column[indices] for column in self))


class _Chain(NamedTuple):
    """A chain of ``anchors``, with ``covered`` as a bitmask of its seed positions in the document."""

    source: int
    anchors: np.ndarray
    covered: int
    is_oldest: bool


def get_source_block_range(chain: np.ndarray, repeats: RepeatConfig) -> range:
    """Return the range of source word blocks that may be needed to align a chain."""
    margin = repeats.min_words + int(repeats.error_rate * repeats.min_words)
    first = int(chain[0, 1]) - margin
    last = int(chain[-1, 1]) + repeats.short_words + margin
    return range(max(first, 0) // BLOCK_WORDS, last // BLOCK_WORDS + 1)


def _sum_by_segment(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the segment total for each value; ``is_start`` marks the first element of each segment."""
    segment_ids = np.cumsum(is_start) - 1
    return np.bincount(segment_ids, values).astype(np.int64)[segment_ids]


def _count_between(
    mask: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
    return prefix_sums.take(stops, mode="clip") - prefix_sums.take(starts, mode="clip")


def _merge_seeds_into_runs(
    repeats: RepeatConfig, source: np.ndarray, shift: np.ndarray, offsets: np.ndarray
) -> _Runs:
    oldest = np.full(offsets.max(initial=0) + 1, source.max(initial=0))
    np.minimum.at(oldest, offsets, source)
    order = np.lexsort((offsets, shift, source))
    source = source[order]
    shift = shift[order]
    offsets = offsets[order]
    is_new_diagonal = run_starts(source, shift)
    gaps = np.diff(offsets, prepend=0)
    is_start = is_new_diagonal | (gaps > repeats.short_words)
    first = offsets[is_start]
    last = offsets[np.roll(is_start, -1)]
    nearby_counts = _sum_by_segment(
        last - first + 1, (is_new_diagonal | (gaps > repeats.min_words))[is_start]
    )
    seed_counts = np.where(
        nearby_counts >= repeats.fewest_seeds, nearby_counts, last - first + 1
    )
    return _Runs(
        source[is_start],
        shift[is_start],
        first,
        last,
        seed_counts,
        _sum_by_segment(source == oldest[offsets], is_start)[is_start] > 0,
    )


def _is_relevant_run(
    repeats: RepeatConfig, runs: _Runs, is_seen: np.ndarray
) -> np.ndarray:
    """Flag runs that are needed to cover the passage-length matches or lie near a previously seen seed outside them."""
    long_runs = np.flatnonzero(
        runs.last - runs.first + repeats.short_words >= repeats.min_words
    )
    long_runs = long_runs[
        np.lexsort(
            (runs.source[long_runs], -runs.last[long_runs], runs.first[long_runs])
        )
    ]
    covering_runs = long_runs[run_starts(np.maximum.accumulate(runs.last[long_runs]))]
    is_uncovered = is_seen.copy()
    for first, last in zip(
        runs.first[covering_runs], runs.last[covering_runs], strict=True
    ):
        is_uncovered[first : last + 1] = False
    is_relevant = (
        _count_between(
            is_uncovered, runs.first - repeats.min_words, runs.last + repeats.min_words
        )
        > 0
    )
    is_relevant[covering_runs] = True
    return is_relevant


def _discount_boilerplate(
    repeats: RepeatConfig, runs: _Runs, is_common: np.ndarray, suspects: np.ndarray
) -> _Runs:
    """Cap the seed count of short, isolated runs of mostly common seeds just below the minimum for a chain.

    Runs that may be part of an exact repeat are left unchanged.
    """
    seed_counts = runs.last - runs.first + 1
    is_boilerplate = (runs.seeds == seed_counts) & (2 * seed_counts < repeats.min_words)
    is_boilerplate &= (
        2 * _count_between(is_common, runs.first, runs.last + 1) > seed_counts
    )
    is_boilerplate &= (
        _count_between(suspects, runs.first - repeats.min_words, runs.last + 1) == 0
    )
    return runs._replace(
        seeds=np.where(
            is_boilerplate,
            np.minimum(seed_counts, repeats.fewest_seeds - 1),
            runs.seeds,
        )
    )


def _cluster_runs(
    repeats: RepeatConfig, runs: _Runs, is_seen: np.ndarray
) -> Iterator[_Runs]:
    """Group nearby runs with the same document and source, and yield the clusters that could form a chain."""
    runs = runs.take(np.lexsort((runs.first, runs.source)))
    source_bases = np.cumsum(run_starts(runs.source)) * len(is_seen)
    max_ends = np.maximum.accumulate(source_bases + runs.last)
    cluster_ids = np.cumsum(
        source_bases + runs.first - np.append(0, max_ends)[:-1] > repeats.min_words
    )

    # Deduplicate by source position: a repeated word maps to the same one many times, but a chain can use it only once.
    source_starts = runs.first - runs.shift
    order = np.lexsort((source_starts, cluster_ids))
    order = order[
        run_starts(cluster_ids[order], source_starts[order])
        | (runs.seeds[order] >= repeats.fewest_seeds)
    ]
    runs, is_start = runs.take(order), run_starts(cluster_ids[order])
    is_candidate = _sum_by_segment(runs.seeds, is_start) >= repeats.fewest_seeds
    is_candidate &= (
        _sum_by_segment(_is_relevant_run(repeats, runs, is_seen), is_start) > 0
    )
    bounds = (
        np.flatnonzero(is_start & is_candidate),
        np.flatnonzero(np.roll(is_start, -1) & is_candidate) + 1,
    )
    return (runs.take(slice(start, stop)) for start, stop in zip(*bounds, strict=True))


def _build_chains(
    repeats: RepeatConfig, runs: _Runs, doc_start: int
) -> Iterator[_Chain]:
    """Yield the chains that meet the minimum seed count, for the document starting at offset ``doc_start``."""
    run_by_anchor = {}
    stride = max(repeats.min_words - 1, 1)
    for run in map(
        _Runs._make, zip(*(column.tolist() for column in runs), strict=True)
    ):
        offsets = (
            [*range(run.first, run.last, stride), run.last]
            if run.seeds >= repeats.fewest_seeds
            else [run.first]
        )
        run_by_anchor |= {
            (offset - doc_start, offset - run.shift): run for offset in offsets
        }
    # Each anchor's reward cancels the cost of a gap of one minimum-length passage in both documents.
    for anchors in chain_anchors(list(run_by_anchor), reward=2 * repeats.min_words):
        chain_runs = set(map(run_by_anchor.get, anchors))
        if sum(run.seeds for run in chain_runs) >= repeats.fewest_seeds:
            covered = reduce(
                or_,
                (
                    (2 << run.last - doc_start) - (1 << run.first - doc_start)
                    for run in chain_runs
                ),
            )
            is_oldest = any(
                run.is_oldest and run.seeds >= repeats.fewest_seeds
                for run in chain_runs
            )
            yield _Chain(
                int(runs.source[0]), np.array(anchors, np.int32), covered, is_oldest
            )


def _drop_redundant_chains(chains: list[_Chain]) -> list[_Chain]:
    """Drop near-duplicates of the previously retained chain unless their source is the oldest, then sort by source."""
    retained = []
    for chain in sorted(
        chains,
        key=lambda chain: (
            chain.anchors[0, 0] // BLOCK_WORDS,
            -chain.covered.bit_count(),
        ),
    ):
        num_new_seeds = (
            chain.covered & ~retained[-1].covered if retained else chain.covered
        ).bit_count()
        if (
            chain.is_oldest
            or num_new_seeds > _REDUNDANCY_TOLERANCE * chain.covered.bit_count()
        ):
            retained.append(chain)
    return sorted(retained, key=lambda chain: chain.source)


def build_group_chains(repeats: RepeatConfig, anchors: np.ndarray) -> pa.RecordBatch:
    """Build a :data:`CHAINS_SCHEMA` batch from all ``seeds.ANCHOR_TYPE`` records of a group of documents."""
    # Expand each long seed into the short seeds that cover its words.
    long_seeds = np.flatnonzero(anchors["place"] & 1)
    extra_words = repeats.seed_words - repeats.short_words
    steps = range(extra_words, 0, -repeats.short_words)
    positions = (anchors["place"] >> 1).astype(np.int64)
    positions = np.concatenate(
        [positions, *(positions[long_seeds] + step for step in steps)]
    )
    anchors = anchors.take(
        np.concatenate([np.arange(len(anchors)), *[long_seeds] * len(steps)])
    )

    doc_ids, doc_indices = np.unique(anchors["doc_id"], return_inverse=True)
    padded_lengths = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(padded_lengths, doc_indices, positions + repeats.min_words + 1)
    doc_starts = np.append(0, np.cumsum(padded_lengths))
    offsets = doc_starts[doc_indices] + positions
    is_seen = np.zeros(doc_starts[-1], bool)
    is_seen[offsets] = True
    span = repeats.min_words - repeats.short_words + 1
    prefix_sums = np.cumsum(np.append(False, is_seen), dtype=np.int32)
    suspects = span - (prefix_sums[span:] - prefix_sums[:-span]) < repeats.fewest_seeds

    is_cross_doc = anchors["source_id"] != anchors["doc_id"]
    chains_by_doc = defaultdict(list)
    shifts = doc_starts[doc_indices] + anchors["diagonal"]
    merged_runs = _merge_seeds_into_runs(
        repeats,
        anchors["source_id"][is_cross_doc],
        shifts[is_cross_doc],
        offsets[is_cross_doc],
    )
    is_common = (
        np.bincount(
            offsets[is_cross_doc & (anchors["place"] & 1 == 0)], minlength=len(is_seen)
        )
        > 1
    )
    for runs in _cluster_runs(
        repeats,
        _discount_boilerplate(repeats, merged_runs, is_common, suspects),
        is_seen,
    ):
        doc_index = np.searchsorted(doc_starts, runs.first[0], "right") - 1
        chains_by_doc[doc_index] += _build_chains(
            repeats, runs, int(doc_starts[doc_index])
        )
    rows = []
    for doc_index, candidates in chains_by_doc.items():
        for source_id, source_chains in groupby(
            _drop_redundant_chains(candidates), lambda chain: chain.source
        ):
            chains = [chain.anchors for chain in source_chains]
            blocks = sorted(
                {
                    block
                    for chain in chains
                    for block in get_source_block_range(chain, repeats)
                }
            )
            rows.append(
                (
                    doc_ids[doc_index],
                    source_id,
                    [chain.tobytes() for chain in chains],
                    blocks,
                    None,
                )
            )
    doc_ends = doc_starts[1:] - repeats.min_words
    for doc_index in np.flatnonzero(
        _count_between(suspects, doc_starts[:-1], doc_ends)
    ):
        bitmap = np.packbits(
            suspects[doc_starts[doc_index] : doc_ends[doc_index]]
        ).tobytes()
        rows.append((doc_ids[doc_index], doc_ids[doc_index], [], [], bitmap))
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(CHAINS_SCHEMA)))
