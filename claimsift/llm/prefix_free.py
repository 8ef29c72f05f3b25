"""Compute exact counts of a corpus's frequent word n-grams using prefix-free parsing.

A window of words slides over each text, and wherever its hash is a multiple of a fixed number, one chunk ends with the
window and the next begins with it (Boucher et al., 2019, "Prefix-free parsing for building big BWTs"). Boundaries are
content-defined, so every occurrence of a passage produces the same chunks, and the dictionary of distinct chunks and
their frequencies stores it once. The window is one word shorter than the longest n-gram. Every n-gram is therefore
fully contained in the chunk where it starts before the trailing window, and is counted only in that chunk.

Most n-grams are rare, and shuffling them as text would dominate the cost. So their hashes are counted first: unigrams
and bigrams, then the longer n-grams that contain no rare bigram. Only n-grams with a frequent hash are then counted by
their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr

from claimsift.llm.packets import (
    PACKETS_SCHEMA,
    to_structured_array,
    compute_group_count,
    map_groups,
    pack,
    run_starts,
)
from claimsift.llm.text_blocks import blocks, hash_runs, hash_strings
from claimsift.runtime import get_broadcast_threshold

# In a chunk, every word is followed by a space, or by a period if it ends a segment (at punctuation or a line end).
_SPACE, _STOP = b" ."
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_NORMALIZATION_TABLE = bytes.maketrans(
    _UPPER + b"\t" + _PIECE_ENDS, _UPPER.lower() + b" " + b"." * len(_PIECE_ENDS)
)

_COUNTING_BLOCK_BYTES = 1 << 22
_WORDS_PER_GROUP = 1 << 21
_KEY_COUNT_TYPE = np.dtype([("key", "<i8"), ("count", "<u4")])


@dataclass(frozen=True)
class ParsingConfig:
    """Chunking settings for n-grams of up to ``max_words``, with a boundary every ``chunk_words`` on average."""

    max_words: int = 4
    chunk_words: int = 32

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.chunk_words < 1:
            raise ValueError("The longest n-gram needs two words, and a chunk one")


def _concat_texts(texts: pa.Array, suffix: str = "") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``suffix``, and return the bytes and the n + 1 boundary offsets."""
    suffixed = pc.binary_join_element_wise(texts.cast(pa.string()), "", suffix)
    bounds = np.concatenate(
        [[0], np.cumsum(pc.binary_length(suffixed).to_numpy(), dtype=np.int64)]
    )
    return suffixed.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _iter_chunk_batches(
    parsing: ParsingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    window = parsing.max_words - 1
    for block in blocks(batches):
        raw, bounds = _concat_texts(block["text"], ".")
        data = np.frombuffer(bytearray(raw.translate(_NORMALIZATION_TABLE)), np.uint8)
        keep_mask = (data != _SPACE) & (data != _STOP)
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        if not len(starts):
            continue
        segment_ends = np.searchsorted(ends, np.flatnonzero(data == _STOP), "right") - 1
        data[ends[segment_ends[segment_ends >= 0]]], keep_mask[ends] = _STOP, True
        data = data[keep_mask]
        offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        words, doc_starts = _to_string_array(data, offsets), np.searchsorted(
            starts, bounds
        )

        encoded = words.dictionary_encode()
        hashes = hash_runs(
            hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], window
        )
        triggers = np.flatnonzero(
            (hashes >> 32).astype(np.uint32) % parsing.chunk_words == 0
        )
        triggers = triggers[
            triggers + window
            <= doc_starts[np.searchsorted(doc_starts, triggers, "right")]
        ]
        splits = np.union1d(doc_starts, triggers)
        doc_indices = np.searchsorted(doc_starts, splits[:-1], "right") - 1
        overlap_indices = [splits[1:] + shift for shift in range(window)]
        overlap = [
            words.take(
                pa.array(idx, mask=idx >= doc_starts[doc_indices + 1])
            ).fill_null("")
            for idx in overlap_indices
        ]
        chunks = pc.binary_join_element_wise(
            _to_string_array(data, offsets[splits]), *overlap, ""
        )
        yield pa.record_batch(
            {
                "corpus": block["corpus"].take(doc_indices),
                "text": chunks,
                "owned": np.diff(splits),
            }
        )


def chunk_dictionary(
    texts: DataFrame, parsing: ParsingConfig = ParsingConfig()
) -> DataFrame:
    """Build the dictionary of distinct chunks from rows with a non-null ``corpus`` and ``text``.

    Each output row has the ``corpus``, the chunk's ``text``, its word count excluding the overlap (``owned``) and its
    ``frequency`` in the parse. Duplicates are combined map-side, before the shuffle.
    """
    schema = "corpus string, text string, owned long"
    chunks = texts.select("corpus", "text").mapInArrow(
        partial(_iter_chunk_batches, parsing), schema
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("frequency"))


@dataclass(frozen=True)
class _FrequentNgramFilter:
    """A bitmap filter for frequent n-grams of up to ``longest`` words, sized to fit the broadcast threshold.

    Colliding keys only sum their counts or share a bit, so false positives are possible but false negatives are not.
    """

    bitmap: Broadcast | None
    longest: int
    groups: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a key: its aggregation group id followed by 32 more bits of the hash."""
        return ((hashes >> 1) % (self.groups << 32)).view(np.int64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bitmap = self.bitmap.value
        return (bitmap[(keys >> 6) % len(bitmap)] >> (keys & 63)) & 1 == 1


@dataclass(frozen=True)
class _Tokens:
    """The words of a block of chunks, each with its chunk's corpus and frequency."""

    corpora: pa.Array
    terms: pa.Array
    corpus_codes: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray  # Combined hash of the word and its corpus.
    weights: np.ndarray
    owned: np.ndarray
    goes_on: np.ndarray  # Whether the next word is in the same segment.

    @classmethod
    def of(cls, chunks: pa.RecordBatch) -> _Tokens:
        raw, bounds = _concat_texts(chunks["text"])
        data = np.frombuffer(raw, np.uint8)
        in_word = (data != _SPACE) & (data != _STOP)
        ends = np.flatnonzero(~in_word)
        words = _to_string_array(
            data[in_word], np.concatenate([[0], ends - np.arange(len(ends))])
        ).dictionary_encode()
        corpora = chunks["corpus"].dictionary_encode()
        chunk_starts = np.searchsorted(ends, bounds)
        per_chunk = (
            corpora.indices.to_numpy(),
            chunks["frequency"].to_numpy(),
            chunk_starts[:-1] + chunks["owned"].to_numpy(),
        )
        corpus_codes, weights, overlap_starts = (
            np.repeat(values, np.diff(chunk_starts)) for values in per_chunk
        )
        codes = words.indices.to_numpy()
        hashes = (
            hash_strings(words.dictionary)[codes]
            ^ (hash_strings(corpora.dictionary) >> 1)[corpus_codes]
        )
        owned = np.arange(len(ends)) < overlap_starts
        has_next = data[ends] == _SPACE
        return cls(
            corpora.dictionary,
            words.dictionary,
            corpus_codes,
            codes,
            hashes,
            weights,
            owned,
            has_next,
        )

    def ngrams(
        self, sieve: _FrequentNgramFilter, longest: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(size, starts, keys)`` for n-grams that start before the overlap and contain no known rare n-gram."""
        is_candidate = np.ones(len(self.codes), bool)
        for size in range(1, longest + 1):
            if size > 1:
                is_candidate = (
                    is_candidate[:-1]
                    & is_candidate[1:]
                    & self.goes_on[: len(is_candidate[1:])]
                )
            starts = np.flatnonzero(is_candidate)
            keys = sieve.keys(hash_runs(self.hashes, size)[starts])
            if size <= sieve.longest:
                is_candidate[starts] = sieve.passes(keys)
            keep_mask = (is_candidate & self.owned[: len(is_candidate)])[starts]
            yield size, starts[keep_mask], keys[keep_mask]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    key_starts = np.flatnonzero(run_starts(keys[order]))
    return keys[order[key_starts]], np.add.reduceat(
        counts[order], key_starts, dtype=np.int64
    )


def _iter_count_batches(
    sieve: _FrequentNgramFilter,
    longest: int,
    min_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tokens in map(_Tokens.of, blocks(batches, _COUNTING_BLOCK_BYTES)):
        _, starts, keys = zip(
            *list(tokens.ngrams(sieve, longest))[sieve.longest :], strict=True
        )
        keys, counts = _sum_by_key(
            np.concatenate(keys), tokens.weights[np.concatenate(starts)]
        )
        yield pack(
            keys >> 32,
            to_structured_array(_KEY_COUNT_TYPE, keys, np.minimum(counts, min_count)),
        )


def _filter_frequent_keys(min_count: int, tallies: np.ndarray) -> pa.RecordBatch:
    keys, counts = _sum_by_key(tallies["key"].copy(), tallies["count"].copy())
    return pa.record_batch({"key": keys[counts >= min_count]})


def _extend_ngram_filter(
    dictionary: DataFrame,
    sieve: _FrequentNgramFilter,
    longest: int,
    min_count: int,
    n_cells: int,
) -> _FrequentNgramFilter:
    """Extend a filter of ``n_cells`` 64-bit cells to cover n-grams of up to ``longest`` words."""
    partial_counts = dictionary.mapInArrow(
        partial(_iter_count_batches, sieve, longest, min_count), PACKETS_SCHEMA
    )
    keys = map_groups(
        partial_counts,
        sieve.groups,
        _KEY_COUNT_TYPE,
        partial(_filter_frequent_keys, min_count),
        "key long",
    )
    cell = expr(f"int(shiftright(key, 6) % {n_cells})")
    bit = expr("shiftleft(1L, int(key & 63))")
    cell_indices, bits = keys.groupBy(cell).agg(bit_or(bit)).toArrow().columns
    bitmap = sieve.bitmap.value.copy() if sieve.bitmap else np.zeros(n_cells, np.int64)
    bitmap[cell_indices.to_numpy()] |= bits.to_numpy()
    return _FrequentNgramFilter(
        dictionary.sparkSession.sparkContext.broadcast(bitmap), longest, sieve.groups
    )


def _iter_ngram_batches(
    sieve: _FrequentNgramFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens in map(_Tokens.of, blocks(batches, _COUNTING_BLOCK_BYTES)):
        for size, starts, _ in tokens.ngrams(sieve, sieve.longest):
            codes = {
                f"word{shift}": tokens.codes[starts + shift] for shift in range(size)
            }
            ngrams = pa.table(
                {
                    "corpus": tokens.corpus_codes[starts],
                    **codes,
                    "weight": tokens.weights[starts],
                }
            )
            sums = ngrams.group_by(["corpus", *codes], use_threads=False).aggregate(
                [("weight", "sum")]
            )
            phrases = pc.binary_join_element_wise(
                *(tokens.terms.take(sums[name]) for name in codes), " "
            )
            columns = {
                "corpus": tokens.corpora.take(sums["corpus"]),
                "phrase": phrases,
                "count": sums["weight_sum"],
            }
            yield from pa.table(columns).to_batches()


def find_frequent_ngrams(
    dictionary: DataFrame, min_count: int, parsing: ParsingConfig = ParsingConfig()
) -> DataFrame:
    """Return ``corpus``, ``phrase`` and ``count`` for n-grams that occur at least ``min_count`` times.

    Expects a materialized chunk dictionary.
    """
    if not 0 < min_count < 2**32:
        raise ValueError("The least count must be positive and fit into 32 bits")
    dictionary_words, total_words = dictionary.selectExpr(
        "ifnull(sum(owned), 0)", "ifnull(sum(owned * frequency), 0)"
    ).first()
    # Allocate about one byte per potentially frequent unigram and bigram; far fewer n-grams are actually frequent.
    n_cells = max(
        min(
            2 * total_words // min_count,
            get_broadcast_threshold(dictionary.sparkSession),
        )
        // 8,
        1,
    )
    sieve = _FrequentNgramFilter(
        None, 0, compute_group_count(dictionary_words, _WORDS_PER_GROUP)
    )
    for longest in sorted({2, parsing.max_words}):
        sieve = _extend_ngram_filter(dictionary, sieve, longest, min_count, n_cells)
    counts = dictionary.mapInArrow(
        partial(_iter_ngram_batches, sieve), "corpus string, phrase string, count long"
    )
    return (
        counts.groupBy("corpus", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )
