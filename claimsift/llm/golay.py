"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

The code partitions all 23-bit words into 4,096 Hamming balls of radius 3, so nearby words decode to the same 12-bit
index unless a ball boundary separates them. Also decoding a word's neighbors covers those cases, and all 23 neighbors
fall into at most six balls (Berkovich and El-Qawasmeh, 2000, "Reversing the Error-Correction Scheme for a
Fault-Tolerant Indexing").
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_CHECK_BITS = 11
_INDEX_BITS = 12
# Bit offset and width of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def build_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


_PARITY_TABLE = _compute_syndromes(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
# In a perfect code, every syndrome maps to exactly one error pattern, here of up to three bits.
_ERROR_BY_SYNDROME = build_flip_masks(23, 3)[
    np.argsort(_compute_syndromes(build_flip_masks(23, 3)))
]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    syndromes = _PARITY_TABLE[words >> _CHECK_BITS] ^ (words & (1 << _CHECK_BITS) - 1)
    return (words ^ _ERROR_BY_SYNDROME[syndromes]) >> _CHECK_BITS


def build_midpoint_masks(max_distance: int) -> np.ndarray:
    """Return the XOR masks that map any two fingerprints within ``max_distance`` to a common midpoint."""
    return build_flip_masks(64, (max_distance + 1) // 2)


def _extract_segment(fingerprints: np.ndarray, segment_idx: int) -> np.ndarray:
    offset, width = _SEGMENTS[segment_idx]
    return fingerprints >> offset & (1 << width) - 1


def compute_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel fingerprint and key arrays such that any two fingerprints within ``max_distance`` share a key.

    A key concatenates the segment codeword indices of a midpoint between the fingerprint and a potential match. Up to
    Hamming distance 2 there are more segments than differing bits, so one segment must match exactly. Each segment in
    turn is treated as the exact match and included in the key verbatim. This yields at most 33 keys of 45 bits or more.
    """
    segment_indices = range(len(_SEGMENTS))
    masks = build_midpoint_masks(max_distance)
    keys = []
    for exact_idx in segment_indices if max_distance < len(_SEGMENTS) else [None]:
        midpoints = fingerprints[:, None] ^ (
            masks
            if exact_idx is None
            else masks[_extract_segment(masks, exact_idx) == 0]
        )
        key = (
            0
            if exact_idx is None
            else _extract_segment(midpoints, exact_idx) * len(_SEGMENTS) + exact_idx
        )
        for segment_idx in segment_indices:
            if segment_idx != exact_idx:
                key = key << _INDEX_BITS | decode(
                    _extract_segment(midpoints, segment_idx)
                )
        keys.append(key)
    sorted_keys = np.sort(np.hstack(keys))
    is_distinct = np.diff(sorted_keys, prepend=-1) != 0
    return np.repeat(fingerprints, is_distinct.sum(axis=1)), sorted_keys[is_distinct]
