"""Find seeds (word n-grams) shared by documents and match each occurrence to up to two earlier ones.

Short seeds are all n-grams of a length guaranteed to survive the maximum number of edits. In a large corpus many of
these recur by chance, so longer n-grams, subsampled to sliding-window minimizers, are also used. Each occurrence is
matched to the seed's first occurrence in the corpus and its first in the nearest preceding document. A line repeated in
a million documents therefore yields two million anchors rather than a quadratic number, and a unique seed yields none.

Seeds are shuffled once, as packets, into groups of bounded size. Skewed seeds that would overflow their group get the
same two matches from window functions over document ID ranges instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lag,
    struct,
)

from claimsift.llm.packets import (
    PACKETS_SCHEMA,
    to_structured_array,
    compute_group_count,
    map_groups,
    pack,
    run_starts,
)
from claimsift.llm.prefix_sums import KeyRanges
from claimsift.llm.text_blocks import (
    Words,
    blocks,
    hash_runs,
    hash_strings,
    sliding_extrema,
)
from claimsift.runtime import get_broadcast_threshold, materialize

# ``place`` is twice the word position, plus one for a long seed. ``cell`` identifies a seed within its group.
_SEED_TYPE = np.dtype([("cell", "<u4"), ("doc_id", "<i8"), ("place", "<u4")])
# ``diagonal`` is the position in the document minus the position in the source, which may be the same document.
ANCHOR_TYPE = np.dtype(
    [("doc_id", "<i8"), ("place", "<u4"), ("source_id", "<i8"), ("diagonal", "<i4")]
)

_BYTES_PER_GROUP = 1 << 23
CROWD = 1 << 21
# Fraction of documents sampled to detect skewed seeds. Affects only the query plan, not the result.
_CROWD_PROBE = 0.01


@dataclass(frozen=True)
class RepeatConfig:
    """Criteria for a repeated passage: at least ``min_words`` words, with at most ``error_rate`` edits per word.

    Unrelated words cannot pad a shorter repeat: scanning from either end, edits never outnumber matching words.
    ``seed_words`` and ``window`` configure long seeds; short seeds are derived from ``min_words`` and ``error_rate``.
    """

    min_words: int = 50
    error_rate: float = 0.2
    seed_words: int = 7
    window: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError("A window of seeds must fit into the shortest passage")
        if not 0 <= self.error_rate < 1:
            raise ValueError("The error rate must be at least 0 and below 1")

    def _worst_cases(self) -> list[tuple[int, int]]:
        """Return (length, max edits) pairs. Any longer passage has a segment of such a length within the error rate."""
        return [
            (size, int(self.error_rate * size + 1e-9))
            for size in range(self.min_words, 2 * self.min_words)
        ]

    @cached_property
    def short_words(self) -> int:
        """The short seed length, chosen so that every passage shares a seed with its source."""
        # With k edits, the unchanged words form at most k + 1 runs.
        return min(
            self.seed_words,
            *(size // (edits + 1) for size, edits in self._worst_cases()),
        )

    @cached_property
    def fewest_seeds(self) -> int:
        """The minimum number of short seeds a passage shares with its source, assuming worst-case edit positions."""
        return min(
            size + 1 - self.short_words * (edits + 1)
            for size, edits in self._worst_cases()
        )


def _select_minimizers(
    seeds: np.ndarray, text_idx: np.ndarray, repeats: RepeatConfig
) -> np.ndarray:
    """Return the indices of long seeds that are window minima within a text, keeping the first of adjacent duplicates."""
    span = repeats.seed_words + repeats.window - 1
    if len(text_idx) < span:
        return np.zeros(0, np.int64)
    minima = sliding_extrema(np.minimum, seeds, repeats.window)
    minima[text_idx[: len(minima)] != text_idx[span - 1 :]] = 0
    selected = np.flatnonzero(
        seeds
        == sliding_extrema(
            np.maximum, np.pad(minima, repeats.window - 1), repeats.window
        )
    )
    return selected[run_starts(text_idx[selected], seeds[selected])]


def _iter_seed_occurrences(
    repeats: RepeatConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of seed hashes, document IDs and encoded positions for each block of texts."""
    for block in blocks(batches):
        words = Words.of(block["text"])
        text_idx = words.owners()
        hashes = hash_strings(words.terms)[words.codes]
        short_seeds = hash_runs(hashes, repeats.short_words)
        long_seeds = hash_runs(hashes, repeats.seed_words)
        is_seed = np.zeros((len(text_idx), 2), bool)
        seeds = np.empty((len(text_idx), 2), np.uint64)
        is_seed[: len(short_seeds), 0] = (
            text_idx[: len(short_seeds)] == text_idx[repeats.short_words - 1 :]
        )
        is_seed[_select_minimizers(long_seeds, text_idx, repeats), 1] = True
        seeds[: len(short_seeds), 0], seeds[: len(long_seeds), 1] = (
            short_seeds,
            long_seeds,
        )
        positions = np.flatnonzero(is_seed)
        text_idx = text_idx[positions >> 1]
        yield seeds.take(positions).view(np.int64), block["doc_id"].to_numpy()[
            text_idx
        ], positions - 2 * words.firsts[text_idx]


def _extract_seed_occurrences(
    texts: DataFrame, repeats: RepeatConfig, only: np.ndarray | None = None
) -> DataFrame:
    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _iter_seed_occurrences(repeats, batches):
            batch = pa.record_batch(list(columns), ["seed", "doc_id", "place"])
            yield (
                batch if only is None else batch.filter(_isin_sorted(only, columns[0]))
            )

    return texts.mapInArrow(extract_batches, "seed long, doc_id long, place long")


def _isin_sorted(sorted_hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return (
        sorted_hashes[np.searchsorted(sorted_hashes, seeds) % len(sorted_hashes)]
        == seeds
    )


def _hash_to_group(hashes: np.ndarray, groups: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> 32) * groups >> 32


def _iter_seed_batches(
    repeats: RepeatConfig,
    groups: int,
    crowded: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for columns in _iter_seed_occurrences(repeats, batches):
        non_skewed = ~_isin_sorted(crowded, columns[0]) if len(crowded) else slice(None)
        yield pack(
            _hash_to_group(columns[0][non_skewed], groups),
            to_structured_array(_SEED_TYPE, *columns)[non_skewed],
        )


def _pack_anchors(groups: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack anchors into groups by document ID, sorting them first for better compression."""
    doc_ids, positions, source_ids, source_positions = columns
    diagonals = (positions >> 1).astype(np.int32) - (source_positions >> 1).astype(
        np.int32
    )
    anchors = to_structured_array(
        ANCHOR_TYPE, doc_ids, positions, source_ids, diagonals
    ).take(np.lexsort((source_ids, doc_ids)))
    return pack(
        _hash_to_group(hash_runs(anchors["doc_id"].view(np.uint64), 1), groups), anchors
    )


def _join_seeds(groups: int, seeds: np.ndarray) -> pa.RecordBatch:
    """Match the seed occurrences in one group and return the packed anchors."""
    sort_keys = np.sort(
        seeds["cell"].astype(np.uint64) << 32 | np.arange(len(seeds), dtype=np.uint64)
    )
    is_run_start = run_starts(sort_keys >> 32)
    seeds = seeds.take(
        sort_keys[~(is_run_start & np.roll(is_run_start, -1))].astype(np.uint32)
    )
    seeds = seeds.take(np.lexsort([seeds[name] for name in reversed(_SEED_TYPE.names)]))
    distinct = run_starts(*(seeds[name] for name in _SEED_TYPE.names))
    seed_keys, doc_ids, positions = (seeds[name][distinct] for name in _SEED_TYPE.names)

    idx = np.arange(len(seed_keys))
    first, doc_first = (
        np.maximum.accumulate(idx * starts)
        for starts in (run_starts(seed_keys), run_starts(seed_keys, doc_ids))
    )
    previous = doc_first[np.maximum(doc_first - 1, first)]
    after_first = np.flatnonzero(idx > first)
    with_previous = np.flatnonzero(previous > first)
    rows = np.concatenate([after_first, with_previous])
    sources = np.concatenate([first[after_first], previous[with_previous]])
    return _pack_anchors(
        groups, doc_ids[rows], positions[rows], doc_ids[sources], positions[sources]
    )


def _find_skewed_seeds(texts: DataFrame, repeats: RepeatConfig) -> np.ndarray:
    """Return sorted hashes of seeds estimated to occur at least :data:`CROWD` times, capped to fit in a broadcast."""
    counts = (
        _extract_seed_occurrences(texts.sample(_CROWD_PROBE, seed=0), repeats)
        .groupBy("seed")
        .count()
    )
    skewed_seeds = materialize(counts.where(col("count") >= CROWD * _CROWD_PROBE))
    if skewed_seeds.count() > (
        max_seeds := get_broadcast_threshold(texts.sparkSession) // 8
    ):
        skewed_seeds = skewed_seeds.orderBy(desc("count")).limit(max_seeds)
    return np.sort(skewed_seeds.toArrow()["seed"].to_numpy())


def _join_skewed_seeds(occurrences: DataFrame, groups: int) -> DataFrame:
    """Build the same anchors as :func:`_join_seeds` without sending all of a seed's documents to one task."""
    postings = materialize(
        occurrences.groupBy("seed", "doc_id").agg(collect_set("place").alias("places"))
    )
    doc_first = struct(
        col("doc_id").alias("source_id"), array_min("places").alias("source_place")
    )
    postings = postings.withColumns(
        {"own": doc_first, "part": KeyRanges.of(postings, "doc_id").part("doc_id")}
    )
    seed_window = Window.partitionBy("seed").orderBy("part")
    part_window = Window.partitionBy("seed", "part").orderBy("doc_id")
    bounds = postings.groupBy("seed", "part").agg(
        F.min("own").alias("first"), F.max("own").alias("last")
    )
    bounds = bounds.withColumns(
        {
            "first": F.min("first").over(seed_window),
            "last": lag("last").over(seed_window),
        }
    )

    previous = coalesce(lag("own").over(part_window), "last", "first")
    rows = postings.join(bounds, ["seed", "part"]).withColumn(
        "partners", array_distinct(array("first", previous))
    )
    rows = rows.select("doc_id", explode("places").alias("place"), "partners")
    anchors = rows.select("doc_id", "place", inline("partners")).where(
        "source_id != doc_id OR source_place != place"
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_anchors(groups, *(column.to_numpy() for column in batch.columns))
            for batch in batches
        )

    return anchors.mapInArrow(pack_batches, PACKETS_SCHEMA)


def find_anchors(texts: DataFrame, repeats: RepeatConfig) -> tuple[DataFrame, int]:
    """Return :data:`ANCHOR_TYPE` packets grouped by document, and the group count, for ``(doc_id, text)`` rows."""
    total_bytes = texts.selectExpr("ifnull(sum(octet_length(text)), 0)").first()[0]
    groups = compute_group_count(total_bytes, _BYTES_PER_GROUP)
    # Skip skew detection for small corpora, where any seed fits in its group.
    skewed_seeds = (
        _find_skewed_seeds(texts, repeats)
        if total_bytes > 16 * CROWD
        else np.zeros(0, np.int64)
    )
    seeds = texts.mapInArrow(
        partial(_iter_seed_batches, repeats, groups, skewed_seeds), PACKETS_SCHEMA
    )
    anchors = map_groups(
        seeds, groups, _SEED_TYPE, partial(_join_seeds, groups), PACKETS_SCHEMA
    )
    if len(skewed_seeds):
        anchors = anchors.union(
            _join_skewed_seeds(
                _extract_seed_occurrences(texts, repeats, skewed_seeds), groups
            )
        )
    return anchors, groups
