"""Text tokenization within Spark tasks, using a tokenizer file from the ``tokenizers`` library.

Token ids are represented in Spark as binary values of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, ID_TYPE)`` reads without a copy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

ID_TYPE = np.dtype("<u4")

# A byte-level tokenizer never merges across the space preceding a word, so texts can be split and concatenated there.
# These are the leading bytes of UTF-8 characters that cannot be whitespace.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_LENGTH = 24
_WORDS_PER_CALL = 200


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE tokenizer (50,257 tokens) in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass tokenizer_file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _bytes_per_token(tokenizer: Tokenizer, vocabulary_size: int) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    token_lengths = np.zeros(vocabulary_size, np.int64)
    vocabulary = tokenizer.get_vocab()
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_lengths[token_id] = len(token.content.encode())
    return token_lengths


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids,
        ID_TYPE,
    )


def _to_binary_array(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is broadcast to the executors, so only the driver needs the tokenizer file.

    When per-word encoding gives the same ids, each worker process caches the ids of up to ``cached_words`` words.
    """

    shared: Broadcast  # The tokenizer, token byte lengths and word cache; each worker reuses them across tasks.
    word_by_word: bool
    vocabulary_size: int
    end_id: int
    cached_words: int = _MAX_CACHED_WORDS

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_file: str | None = None, end_id: int = 0
    ) -> Encoder:
        """Load and broadcast a tokenizer with padding and truncation disabled. Only ``end_id`` is appended to texts."""
        tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer_file())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        broadcast_state = spark.sparkContext.broadcast(
            (tokenizer, _bytes_per_token(tokenizer, vocabulary_size), {})
        )
        return cls(
            broadcast_state,
            _supports_per_word_encoding(tokenizer),
            vocabulary_size,
            end_id,
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the token ids of each text as bytes, including the trailing ``end_id``."""
        # Each task has one core, so disable the tokenizer's own multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self.shared.value[0]
        end_token = np.array([self.end_id], ID_TYPE).tobytes()
        utf8_texts = [text.encode() for text in texts]
        if not self.word_by_word:
            return [
                _encode_text(tokenizer, text).tobytes() + end_token
                for text in utf8_texts
            ]

        joined = b"".join(utf8_texts)
        text_starts = np.cumsum([0, *map(len, utf8_texts)])
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _STARTS_WORD[data[1:]]
        is_word_start = is_boundary.copy()
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = _to_binary_array(joined, boundaries).dictionary_encode()
        leading_pieces = set(pieces.filter(~is_word_start[boundaries[:-1]]).to_pylist())

        encoded_pieces = self._encode_pieces(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), leading_pieces
        )
        _, offsets, ids = (
            pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices).buffers()
        )
        encoded_texts = _to_binary_array(
            ids or b"",
            np.frombuffer(offsets, np.int64)[np.searchsorted(boundaries, text_starts)],
        )
        return [token_ids + end_token for token_ids in encoded_texts.to_pylist()]

    def _encode_pieces(
        self, pieces: list[bytes], leading_pieces: set[bytes]
    ) -> list[bytes]:
        """Encode distinct pieces. Each is a space-prefixed word, except for the ``leading_pieces`` that start texts."""
        tokenizer, token_lengths, cache = self.shared.value
        cached_ids = list(map(cache.get, pieces))
        cache_misses = [
            piece
            for piece, ids in zip(pieces, cached_ids, strict=True)
            if ids is None and piece not in leading_pieces
        ]
        encoded = {
            piece: _encode_text(tokenizer, piece).tobytes() for piece in leading_pieces
        }
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            words = cache_misses[start : start + _WORDS_PER_CALL]
            ids = _encode_text(tokenizer, b"".join(words))
            offsets = (
                np.searchsorted(
                    np.cumsum(token_lengths[ids]),
                    np.cumsum([0, *map(len, words)]),
                    "right",
                )
                * ID_TYPE.itemsize
            )
            id_bytes = ids.tobytes()
            encoded.update(
                zip(
                    words,
                    [id_bytes[low:high] for low, high in pairwise(offsets.tolist())],
                    strict=True,
                )
            )
        if len(cache) + len(cache_misses) <= self.cached_words:
            cache.update(
                (word, encoded[word])
                for word in cache_misses
                if len(word) <= _MAX_CACHED_LENGTH
            )
        return [
            ids or encoded[piece] for piece, ids in zip(pieces, cached_ids, strict=True)
        ]
