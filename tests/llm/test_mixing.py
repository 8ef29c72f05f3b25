"""Test token budgets against hand-computed and recursive references, and sampling against a prefix of each epoch."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from claimsift.llm import jobs
from claimsift.llm.mixing import MixtureConfig, plan_budgets, mix_documents
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    physical_plan,
    split_words,
)

WEIGHTS = {"lang": {"en": 3, "de": 1, "xx": 0}, "source": {"a": 2}}
AVAILABLE = {
    ("en", "a"): 100,
    ("en", "b"): 500,
    ("de", "a"): 1000,
    ("de", None): 1000,
    ("xx", "a"): 400,
}


def reference_budgets(
    available: dict[tuple, int],
    mixture: MixtureConfig,
    total_budget: float,
    level: int = 0,
) -> dict[tuple, int]:
    """Split the budget recursively by weight, capping each child at its capacity and redistributing the remainder."""
    if level == len(mixture.weights):
        return dict.fromkeys(available, round(total_budget))
    level_weights, children, shares = (
        list(mixture.weights.values())[level],
        defaultdict(dict),
        {},
    )
    for path, tokens in available.items():
        if level_weights.get(path[level], 1):
            children[path[level]][path] = tokens
    capacities = {
        name: mixture.max_epochs * sum(leaves.values())
        for name, leaves in children.items()
    }
    while weights := {
        name: level_weights.get(name, 1) for name in children if name not in shares
    }:
        rate = (total_budget - sum(shares.values())) / sum(weights.values())
        capped = {
            name: capacities[name]
            for name, weight in weights.items()
            if capacities[name] < rate * weight
        }
        shares |= capped or {name: rate * weight for name, weight in weights.items()}
    child_budgets = (
        reference_budgets(children[name], mixture, share, level + 1)
        for name, share in shares.items()
    )
    return {
        path: budget for budgets in child_budgets for path, budget in budgets.items()
    }


def reference_mixture(docs, mixture: MixtureConfig) -> list[tuple]:
    """Return the sorted (doc_id, epoch) pairs that the mixture should contain."""
    epochs_df = docs.withColumn("epoch", explode(expr("sequence(0L, 3L)")))
    rows = epochs_df.orderBy(
        "epoch", xxhash64(lit(mixture.seed), "epoch", xxhash64("doc_id", "text"))
    ).collect()
    candidates = [
        (
            row,
            tuple(row[level] for level in mixture.weights),
            len(split_words(row.text)),
        )
        for row in rows
    ]
    available, sampled = Counter(), []
    for row, path, size in candidates:
        available[path] += size * (row.epoch == 0)
    remaining = Counter(
        reference_budgets(available, mixture, mixture.corpus_share * available.total())
    )
    for row, path, size in candidates:
        sampled += [(row.doc_id, row.epoch)] * (remaining[path] >= size / 2 > 0)
        remaining[path] -= size
    return sorted(sampled)


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        pytest.param(120, 1, [60, 30, 20, 10, 0], id="no shortage"),
        pytest.param(600, 1, [100, 350, 100, 50, 0], id="a sibling makes up for it"),
        pytest.param(
            1200, 1, [100, 500, 400, 200, 0], id="then the sibling of the parent"
        ),
        pytest.param(1200, 2.5, [250, 650, 200, 100, 0], id="epochs add capacity"),
        pytest.param(9000, 1, [100, 500, 1000, 1000, 0], id="everything is not enough"),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    docs = documents(
        spark,
        [
            (doc_id, "w " * size, *leaf)
            for doc_id, (leaf, size) in enumerate(AVAILABLE.items())
        ],
    )
    plan = plan_budgets(
        docs, MixtureConfig(WEIGHTS, total, max_epochs=max_epochs)
    ).collect()
    assert {tuple(row.path): row.available for row in plan} == AVAILABLE
    assert {tuple(row.path): row.budget for row in plan} == dict(
        zip(AVAILABLE, expected, strict=True)
    )


def test_each_leaf_samples_seeded_prefix_closest_to_budget(spark, configure):
    rng = random.Random(0)
    leaves = rng.choices(list(AVAILABLE), [1, 3, 10, 2, 1], k=900)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), *leaf) for doc_id, leaf in enumerate(leaves)
    ]
    docs = documents(spark, rows)
    mixture = MixtureConfig(WEIGHTS, max_epochs=3.5, seed=5)
    expected = reference_mixture(docs, mixture)
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}

    for partitions in (1, 11):
        configure("spark.sql.shuffle.partitions", partitions)
        mixed_df = mix_documents(documents(spark, rows, partitions), mixture)
        assert sorted(
            map(tuple, mixed_df.select("doc_id", "epoch").collect())
        ) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_rows_are_sampled_unless_they_have_no_words(
    odd_docs, set_broadcast_budget, broadcast_bytes
):
    set_broadcast_budget(broadcast_bytes)
    mixed_df = mix_documents(
        odd_docs,
        MixtureConfig({"lang": {}, "source": {}}, corpus_share=2, max_epochs=2),
    )
    assert not re.search("Python|Arrow", physical_plan(mixed_df))
    assert_passed_through(mixed_df, "epoch", "draw")
    expected = Counter(
        (*row, epoch)
        for row in make_edge_case_rows()
        if split_words(row[1])
        for epoch in range(2)
    )
    assert (
        Counter(
            map(
                tuple,
                mixed_df.select("doc_id", "text", "lang", "source", "epoch").collect(),
            )
        )
        == expected
    )


def test_token_counts_can_come_from_a_column(spark):
    docs = documents(spark, [(doc_id, "x" * 10) for doc_id in range(50)])
    assert (
        mix_documents(
            docs, MixtureConfig({"source": {}}, total_tokens=204), tokens=col("n_chars")
        ).count()
        == 20
    )


def test_job_matches_three_level_recursive_reference(spark, medium_dir):
    docs = jobs.with_domain(jobs.load_documents(spark, medium_dir))
    sampled = jobs.mix_sources(spark, medium_dir).select("doc_id", "epoch").collect()
    assert sorted(map(tuple, sampled)) == reference_mixture(
        docs, MixtureConfig(jobs.MIXTURE_WEIGHTS, max_epochs=2)
    )


def test_job_token_counts_match_domain_weights(spark, medium_dir):
    tokens_by_domain = defaultdict(int)
    for row in jobs.mix_sources(spark, medium_dir, total_tokens=200_000).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    assert tokens_by_domain == pytest.approx(
        {"web": 90_000, "books": 40_000, "science": 40_000, "news": 30_000}, rel=0.06
    )


def test_empty_input_returns_empty_mixture(no_docs):
    assert mix_documents(no_docs, MixtureConfig(WEIGHTS, total_tokens=100)).count() == 0


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="finite weights"):
        MixtureConfig({"source": {"a": -1}})
