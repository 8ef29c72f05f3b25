"""Structural, vocabulary-independent features for each line in a block of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimsift.llm.text_blocks import Words, hash_runs

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "word_length",
    "short_words",
    "symbol_words",
    "stuttered_words",
    "repeated_phrases",
    "starts_with_capital",
    "ends_sentence",
    "log_words",
)
# Raw and length-scaled features for a line and its two neighbors, plus first-line and last-line flags and a bias term.
CONTEXT_FEATURE_COUNT = 3 * 2 * len(FEATURES) + 3


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to its 1-based class id. UTF-8 continuation bytes get the next id, and unclassified bytes get 0."""
    table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        table[list(characters.encode())] = class_id
    table[0x80:0xC0] = len(_CHARACTER_CLASSES) + 1
    return table


_CLASS_BY_BYTE = _build_byte_class_table()


def _starts_repeated_phrase(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words that start a trigram occurring more than once in the same text."""
    valid_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_hashes = (
        hash_runs(words.codes.astype(np.uint64), 3)
        + text_indices[:-2].astype(np.uint64)
    )[valid_starts]
    order = np.argsort(trigram_hashes)
    duplicates = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[valid_starts[order[duplicates]]] = is_repeated[
        valid_starts[order[duplicates + 1]]
    ] = True
    return is_repeated


@dataclass(frozen=True)
class Lines:
    """Text index, 0-based line number, length (code points within words) and features of each non-blank line."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        """Extract line features from complete texts. A line's features depend only on the text that contains it."""
        words = Words.of(texts)
        text_indices = words.owners()
        newlines = np.flatnonzero(words.data == ord("\n"))
        cumulative_words = np.searchsorted(words.starts, newlines)
        nonblank_lines = np.flatnonzero(np.diff(cumulative_words, prepend=0))
        n_words = np.diff(cumulative_words[nonblank_lines], prepend=0)
        first_words = cumulative_words[nonblank_lines] - n_words
        last_words = cumulative_words[nonblank_lines] - 1

        def average_by_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first_words, dtype=np.int64) / n_words

        byte_classes = _CLASS_BY_BYTE[words.data]
        n_classes = len(_CHARACTER_CLASSES) + 2
        classified = np.flatnonzero(byte_classes)
        bin_indices = (
            np.searchsorted(newlines[nonblank_lines], classified) * n_classes
            + byte_classes[classified]
        )
        class_counts = np.bincount(
            bin_indices, minlength=len(nonblank_lines) * n_classes
        ).reshape(-1, n_classes)
        word_sizes = words.ends - words.starts
        lengths = np.add.reduceat(word_sizes, first_words) - class_counts[:, -1]
        features = [
            np.sqrt(class_counts[:, 1:-1] / lengths[:, None]),
            np.log(np.minimum(lengths / n_words, 40) / 5),
            average_by_line(word_sizes <= 3),
            average_by_line(byte_classes[words.ends - 1] == _CLASS_BY_BYTE[ord("#")]),
            average_by_line(
                (np.diff(words.codes, prepend=-1) == 0)
                & (np.diff(text_indices, prepend=-1) == 0)
            ),
            average_by_line(_starts_repeated_phrase(words, text_indices)),
            byte_classes[words.starts[first_words]] == _CLASS_BY_BYTE[ord("A")],
            np.isin(words.data[words.ends[last_words] - 1], list(b'.!?"')),
            np.log(np.minimum(n_words, 150)) / 5,
        ]
        line_numbers = (
            nonblank_lines
            - np.searchsorted(newlines, words.text_starts)[text_indices[first_words]]
        )
        return cls(
            text_indices[first_words], line_numbers, lengths, np.column_stack(features)
        )

    @property
    def opens(self) -> np.ndarray:
        """Boolean mask marking the first line of each text."""
        return np.diff(self.owners, prepend=-1) != 0


def add_context_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Expand each line to :data:`CONTEXT_FEATURE_COUNT` features using the previous and next lines in its chain."""
    current = np.hstack([features, features * features[:, -1:]])
    is_last = np.roll(is_first, -1)
    lag = np.roll(current, 1, axis=0) * ~is_first[:, None]
    lead = np.roll(current, -1, axis=0) * ~is_last[:, None]
    return np.column_stack(
        [current, lag, lead, is_first, is_last, np.ones(len(is_first))]
    )
