"""Tests for SimHash fingerprints, Golay keys and connected components against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import asc_nulls_first

from claimsift.llm import golay, jobs
from claimsift.llm.components import connected_components
from claimsift.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
    simhash,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    physical_plan,
    reference_connected_components,
    split_words,
    random_words,
)
from tests.support import evaluate, random_texts


def reference_fingerprint(text: str | None, length: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def flip_random_bits(
    rng: random.Random, value: int, count: int, positions=range(64)
) -> int:
    return (
        (value ^ sum(1 << bit for bit in rng.sample(positions, count))) + 2**63
    ) % 2**64 - 2**63


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(spark, length):
    texts = [
        None,
        *random_texts(
            ["a", "B", "É", "é", " ", " ", "\n", "\x0b", "\x1c", "\u00a0", "😀"],
            400,
            25,
        ),
    ]
    actual = evaluate(spark, simhash("text", length), text=texts)
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text, length) for text in texts
    ]


def test_every_word_decodes_to_a_codeword_within_three_bits():
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):
        codewords ^= (np.arange(4096) >> bit & 1) * (0xC75 << bit)
    codewords.sort()
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.arange(1 << 23)
    assert np.bitwise_count(words ^ codewords[golay.decode(words)]).max() == 3


@pytest.mark.parametrize("max_distance", range(5))
def test_fingerprints_within_max_distance_share_a_key(max_distance):
    rng = random.Random(max_distance)
    for _ in range(8):
        center = rng.randrange(-(2**63), 2**63)
        sampled = [flip_random_bits(rng, center, max_distance) for _ in range(300)]
        neighbors = np.unique(
            center ^ golay.build_flip_masks(64, max_distance)
            if max_distance < 3
            else sampled
        )
        center_keys = golay.compute_fuzzy_keys(np.array([center]), max_distance)[1]
        nodes, keys = golay.compute_fuzzy_keys(neighbors, max_distance)
        assert set(nodes[np.isin(keys, center_keys)]) == set(neighbors)
        assert max_distance > 2 or len(center_keys) <= 33


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_edges_yield_brute_force_components_in_sparse_and_dense_buckets(
    spark, max_distance
):
    rng, nodes = random.Random(1), set()
    for size, positions in [
        (400, rng.sample(range(64), 14)),
        (150, range(9)),
        *[(6, range(64))] * 40,
    ]:
        center = rng.randrange(-(2**63), 2**63)
        nodes |= {
            flip_random_bits(rng, center, rng.randrange(6), positions)
            for _ in range(size)
        }
    edges = build_fingerprint_edges(
        spark.createDataFrame(pa.table({"node": list(nodes)})), max_distance
    )
    assert all(distance(*edge) <= max_distance for edge in edges.collect())
    roots = dict(connected_components(edges).collect())
    expected = reference_connected_components(
        {node: node for node in nodes}, lambda *pair: distance(*pair) <= max_distance
    )
    assert {node: roots.get(node, node) for node in nodes} == expected


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(1000, 1500), 500)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(300)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1001, 1500), 1000) | dict.fromkeys(
        [*range(1, 300), 900], 0
    )


def test_simhash_job_matches_brute_force(spark, small_dir, tmp_path):
    rng = random.Random(2)
    original = random_words(rng, 1500)
    copies = documents(
        spark,
        [
            (-i, " ".join(apply_random_edits(rng, original, i % 7)))
            for i in range(1, 150)
        ],
    )
    jobs.load_documents(spark, small_dir).union(copies).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = {
        doc.doc_id: reference_fingerprint(doc.text)
        for doc in jobs.load_documents(spark, str(tmp_path)).collect()
    }
    groups = reference_connected_components(
        fingerprints, lambda *pair: distance(*pair) <= 2
    )
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        sorted(map(tuple, jobs.simhash_groups(spark, str(tmp_path)).collect()))
        == expected
    )


def test_groups_edge_case_rows(odd_docs):
    fingerprints = [
        (row[0], reference_fingerprint(row[1])) for row in make_edge_case_rows()
    ]
    ids = {
        value: [
            doc_id
            for doc_id, other in fingerprints
            if other == value and doc_id is not None
        ]
        for _, value in fingerprints
    }
    expected = [
        (doc_id, f"{value:016x}", min(ids[value], default=None))
        for doc_id, value in fingerprints
    ]
    assert sorted(
        map(tuple, find_near_duplicates(odd_docs).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group_and_shuffles_only_duplicates(
    odd_docs, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated = drop_near_duplicates(odd_docs)
    assert physical_plan(deduplicated).count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning" not in physical_plan(
        drop_near_duplicates(odd_docs.where("doc_id < 5"))
    )
    assert_passed_through(deduplicated)
    ids = [
        row.doc_id
        for row in deduplicated.select("doc_id")
        .orderBy(asc_nulls_first("doc_id"))
        .collect()
    ]
    assert ids == [None, -(2**63), 1, 4, 5, 7, 7, 8, 9, 10, 2**63 - 1]


def test_empty_input_has_no_groups(no_docs):
    assert (
        find_near_duplicates(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )
