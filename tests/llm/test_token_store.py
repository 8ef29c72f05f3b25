"""Round-trip tests for tokenization, bit packing and the token store."""

from __future__ import annotations

import os
import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from claimsift.llm import jobs
from claimsift.llm.token_store import TokenStore, pack_bits, unpack_bits
from claimsift.llm.tokenizing import ID_TYPE, Encoder
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import random_texts

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "a",
    "Zé",
    "'s",
    "'",
    "12",
    ".",
    "😀",
]


def decode_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


def sort_in_storage_order(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        tiebreaker = int.from_bytes(
            xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is not None, row[0] or 0, tiebreaker

    return sorted(rows, key=sort_key)


@pytest.mark.parametrize("cached_words", [0, 50, 10**6])
def test_per_word_encoding_matches_full_text_encoding(spark, plain_ids, cached_words):
    encoder = replace(Encoder.load(spark), cached_words=cached_words)
    texts = random_texts([*PIECES, "<|endoftext|>"], count=3000)
    assert encoder.word_by_word
    for start in range(0, len(texts), 10):
        batch = texts[start : start + 10]
        assert [decode_ids(ids) for ids in encoder.encode(batch)] == [
            plain_ids(text) for text in batch
        ]
    assert len(encoder.shared.value[2]) <= cached_words


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder.load(spark, path, end_id=7)
    tokenizer = Tokenizer.from_file(path)
    texts = random_texts(PIECES, 200)
    assert not encoder.word_by_word
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [decode_ids(ids) for ids in encoder.encode(texts)] == expected


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_contiguously_and_slices_round_trip(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 44), (1 << bits) - 1
    ).astype(ID_TYPE)
    payload = pack_bits(ids, bits)
    assert payload == sum(
        int(value) << i * bits for i, value in enumerate(ids)
    ).to_bytes(6 * bits, "little")
    for start, stop in [(0, 45), (0, 0), (7, 9), (8, 16), (13, 14), (44, 45)]:
        assert (
            unpack_bits(payload, bits, start, stop).tolist() == ids[start:stop].tolist()
        )


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], ID_TYPE), 3)


@pytest.mark.parametrize(("end_id", "bits"), [(0, 16), (70_000, 17)])
def test_edge_case_rows_round_trip_in_order_and_by_offset(
    spark, odd_docs, plain_ids, tmp_path, end_id, bits
):
    TokenStore.write(odd_docs, str(tmp_path), Encoder.load(spark, end_id=end_id))
    store = TokenStore(spark, str(tmp_path))
    rows = sort_in_storage_order(make_edge_case_rows())
    ids_per_doc = [[*plain_ids(row[1])[:-1], end_id] for row in rows]
    offsets = list(accumulate(map(len, ids_per_doc), initial=0))
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, ids_per_doc, strict=False)
    ]
    assert [
        (*row[:3], decode_ids(row.ids))
        for row in store.documents().orderBy("start").collect()
    ] == expected

    stream = [token_id for ids in ids_per_doc for token_id in ids]
    assert (store.bits, store.n_tokens) == (bits, len(stream))
    for start, stop in [
        (0, len(stream)),
        (5, 5),
        (offsets[4] - 1, offsets[9] + 3),
        (len(stream) - 1, len(stream)),
    ]:
        assert store.fetch(start, stop).tolist() == stream[start:stop]
    assert sorted(row.doc_id for row in store.documents([4, 7, 99]).collect()) == [
        4,
        7,
        7,
    ]
    with pytest.raises(IndexError):
        store.fetch(0, len(stream) + 1)


def test_skewed_doc_id_is_written_across_multiple_partitions(
    spark, encoder, plain_ids, tmp_path
):
    rows = [(i if i % 2 else 200, f"text {i}") for i in range(400)]
    store = TokenStore.write(documents(spark, rows), str(tmp_path), encoder)
    stream = [
        token_id
        for _, text in sort_in_storage_order(rows)
        for token_id in plain_ids(text)
    ]
    assert store.fetch(0, store.n_tokens).tolist() == stream
    assert store.documents([200]).count() == 200
    blocks = pq.read_table(tmp_path / "blocks").to_pylist()
    assert len({block["part"] for block in blocks if 200 in block["doc_ids"]}) > 2


def test_empty_store_round_trips_and_is_not_overwritten(no_docs, encoder, tmp_path):
    store = TokenStore.write(no_docs, str(tmp_path), encoder)
    assert (store.n_tokens, store.documents().count(), len(store.fetch(0, 0))) == (
        0,
        0,
        0,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(no_docs, str(tmp_path), encoder)


def test_token_store_job_output_matches_stored_data(
    spark, small_dir, plain_ids, tmp_path
):
    docs = jobs.load_documents(spark, small_dir).orderBy("doc_id").collect()
    expected = []
    start = 0
    for doc in docs:
        ids = np.array(plain_ids(doc.text), ID_TYPE)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(
            map(tuple, jobs.store_token_ids(spark, small_dir, str(tmp_path)).collect())
        )
        == expected
    )
    payloads = pq.read_table(tmp_path / "blocks")["payload"].to_pylist()
    assert 2 * start <= sum(map(len, payloads)) < 2 * (start + 8 * len(payloads))
