"""Tests for spot signatures and the pruned similarity search against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import islice

import pytest
from pyspark.sql.functions import array, lit, sort_array, xxhash64

from claimsift.llm import jobs, spot_signatures
from claimsift.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint,
    jaccard,
    near_duplicates,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    reference_connected_components,
    random_words,
)
from tests.support import evaluate, random_texts


def reference_signatures(
    text: str | None, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> frozenset:
    terms = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    for i, term in enumerate(terms):
        if term in spots.anchors:
            content_terms = (
                terms[j]
                for j in range(i + 1, len(terms))
                if terms[j] not in spots.stop_words
            )
            if chain := list(
                islice(
                    content_terms,
                    spots.distance - 1,
                    spots.distance * spots.chain_length,
                    spots.distance,
                )
            ):
                signatures.add((term, *chain))
    return frozenset(signatures or {text or ""})


def reference_jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def test_signature_chains_skip_stop_words(spark):
    spots = SpotSignatureConfig(chain_length=2)
    chains = [("a", "rally", "kick"), ("a", "long", "campaign"), ("the", "south")]
    expected = sort_array(array(*(xxhash64(*map(lit, chain)) for chain in chains)))
    text = "At a rally to kick a long campaign for the South."
    assert (
        evaluate(
            spark,
            spots.signatures() == expected,
            text=[text, f"Home | Login | {text.upper()}"],
        )
        == [True] * 2
    )


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(distance=2, chain_length=2),
        SpotSignatureConfig(anchors=("a",), chain_length=1),
    ],
)
def test_jaccard_similarity_matches_reference(spark, spots):
    fragments = ["the ", "A ", "of ", "cat ", "dog, ", "Über ", "7 ", "\n"]
    left = [None, *random_texts(fragments, 500, 20)]
    right = ["", *random_texts(fragments, 500, 20, seed=1)]
    actual = evaluate(
        spark,
        jaccard(spots.signatures("left"), spots.signatures("right")),
        left=left,
        right=right,
    )
    signature_sets = [
        [reference_signatures(text, spots) for text in texts] for texts in (left, right)
    ]
    assert actual == pytest.approx(list(map(reference_jaccard, *signature_sets)))


def test_fingerprint_concatenates_hex_encoded_signatures(spark):
    assert evaluate(spark, fingerprint("signatures"), signatures=[[-1, 10]]) == [
        "f" * 16 + "0" * 15 + "a"
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_groups_match_brute_force(spark, threshold):
    rng, texts = random.Random(3), []
    for copies in [150, 30, *[4] * 30]:
        original = random_words(rng, rng.randrange(40, 300))
        for _ in range(copies):
            prefix = original[: int(len(original) * rng.choice([1, 1, 0.85, 0.6]))]
            texts.append(
                " ".join(
                    apply_random_edits(rng, prefix, rng.randrange(len(prefix) // 10))
                )
            )
            original = apply_random_edits(rng, original, rng.randrange(2))
    signature_sets = dict(enumerate(map(reference_signatures, texts)))
    expected = reference_connected_components(
        signature_sets, lambda *pair: reference_jaccard(*pair) >= threshold
    )
    actual = near_duplicates(documents(spark, enumerate(texts)), threshold).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert all(row.n_signatures == len(signature_sets[row.doc_id]) for row in actual)


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(spot_signatures, "CROWDED_PAIRS", 4)
    rng, word_sets = random.Random(4), []
    for cluster, size in enumerate([12, 20, 30, 45]):
        core, extras = (
            [f"{prefix}{cluster}x{i}" for i in range(size)] for prefix in "ce"
        )
        for _ in range(120):
            edit_counts = [
                rng.randrange(2 + int(size * (1 - threshold))) for _ in range(3)
            ]
            unique_words = (
                f"own{rng.randrange(10**9)}"
                for _ in range(edit_counts[2] // 2 + cluster % 2)
            )
            word_sets.append(
                frozenset(
                    [
                        *rng.sample(core, size - edit_counts[0]),
                        *rng.sample(extras, edit_counts[1] // 2),
                        *unique_words,
                    ]
                )
            )
    expected = reference_connected_components(
        dict(enumerate(word_sets)), lambda *pair: reference_jaccard(*pair) >= threshold
    )
    docs = documents(
        spark,
        enumerate(
            " ".join(f"the {word} b c" for word in sorted(words)) for words in word_sets
        ),
    )
    assert {
        row.doc_id: row.component_id
        for row in near_duplicates(docs, threshold).collect()
    } == expected
    assert 20 < len(set(expected.values())) < 400


@pytest.mark.parametrize("copies", [500, 1000, 2000])
def test_candidate_pairs_are_bounded_when_leader_similarity_is_just_below_threshold(
    spark, monkeypatch, record_property, copies
):
    rng = random.Random(5)
    original_with_sets = spot_signatures._with_sets
    pair_counts = []

    def spy_with_sets(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_with_sets(pairs, *args)

    monkeypatch.setattr(spot_signatures, "_with_sets", spy_with_sets)
    original = random_words(rng, 300)
    texts = dict(
        enumerate(
            " ".join(apply_random_edits(rng, original, 8 * bool(doc_id)))
            for doc_id in range(copies)
        )
    )
    actual = {
        row.doc_id: row.component_id
        for row in near_duplicates(documents(spark, texts.items())).collect()
    }
    signature_sets = {
        doc_id: reference_signatures(text) for doc_id, text in texts.items()
    }
    assert (
        sum(
            reference_jaccard(signature_sets[0], signatures) < 0.8
            for signatures in signature_sets.values()
        )
        > copies / 10
    )
    assert actual == reference_connected_components(
        signature_sets, lambda *pair: reference_jaccard(*pair) >= 0.8
    )
    record_property("compared", pair_counts)
    assert sum(pair_counts) <= 25 * copies


def test_pair_at_exact_threshold_matches_across_length_partitions(spark):
    def make_text(prefix: str, size: int) -> str:
        return " ".join(f"the {prefix}{i} b c" for i in range(size))

    sizes = {"p": (4, 5), "q": (28, 35), "r": (44, 55), "s": (43, 55)}
    docs = documents(
        spark,
        enumerate(
            make_text(prefix, size) for prefix, pair in sizes.items() for size in pair
        ),
    )
    assert [
        row.component_id for row in near_duplicates(docs).orderBy("doc_id").collect()
    ] == [0, 0, 2, 2, 4, 4, 6, 7]


def test_spot_signature_job_matches_brute_force(spark, medium_dir):
    signature_sets = {
        doc.doc_id: reference_signatures(doc.text)
        for doc in jobs.load_documents(spark, medium_dir).collect()
    }
    expected = reference_connected_components(
        signature_sets,
        lambda *pair: not pair[0].isdisjoint(pair[1])
        and reference_jaccard(*pair) >= 0.8,
    )
    assert {
        row.doc_id: row.component_id
        for row in jobs.spot_signature_groups(spark, medium_dir).collect()
    } == expected


def test_groups_edge_case_rows(odd_docs):
    actual = sorted(
        ((row.doc_id, row.component_id) for row in near_duplicates(odd_docs).collect()),
        key=repr,
    )
    expected = [
        (doc_id, {2: 1, 6: 5}.get(doc_id, doc_id) if text is not None else 1)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert actual == sorted(expected, key=repr)


def test_empty_input_has_no_groups(no_docs):
    assert near_duplicates(no_docs).count() == 0
