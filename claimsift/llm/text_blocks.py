"""Helpers for Arrow text batches within a task: splitting them into size-bounded blocks and word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the text, so batches are processed in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    block_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // block_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the byte size of the ``text`` column. Individual texts are never split."""
    for batch in batches:
        for rows in _block_slices(batch["text"], block_bytes):
            yield batch[rows]


def blockwise_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` once per block. The UDF's first argument must be the text column."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[rows] for column in columns))
                for rows in _block_slices(columns[0])
            ]
        )

    return arrow_udf(apply, result_type)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string as an unsigned integer."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


def hash_runs(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values, in order of start position."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def sliding_extrema(
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``window_size`` values by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size = current_size + step
    return values


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, in order. Text ``i`` covers the word indices ``firsts[i]:firsts[i + 1]``."""

    data: np.ndarray  # Concatenated bytes of all texts, each followed by a newline.
    text_starts: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray  # Each word's index into ``terms``.
    terms: pa.Array  # Distinct lowercased words in the block.

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_non_whitespace,
    ) -> Words:
        """Split texts into words, defined as maximal runs of bytes that satisfy ``is_word_byte``."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        text_starts = np.concatenate(
            [[0], np.cumsum(pc.binary_length(terminated).to_numpy(), dtype=np.int64)]
        )
        data = np.frombuffer(terminated.buffers()[2], np.uint8, text_starts[-1])
        word_mask = is_word_byte(data)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]

        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        raw_words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data[word_mask])
        )
        encoded_words = raw_words.dictionary_encode()
        terms = pc.utf8_lower(encoded_words.dictionary).dictionary_encode()
        codes = terms.indices.to_numpy()[encoded_words.indices.to_numpy()]
        return cls(
            data,
            text_starts,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            codes,
            terms.dictionary,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def within(self, text_index: int) -> slice:
        """Return the slice of word indices for one text."""
        return slice(self.firsts[text_index], self.firsts[text_index + 1])

    def spans(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word within one text, in code points."""
        text_start, text_end = self.text_starts[text_index : text_index + 2]
        continuations = np.flatnonzero(self.data[text_start:text_end] & 0xC0 == 0x80)
        starts = self.starts[self.within(text_index)] - text_start
        ends = self.ends[self.within(text_index)] - text_start
        return starts - np.searchsorted(continuations, starts), ends - np.searchsorted(
            continuations, ends
        )
