"""Test prefix-free parsing counts and collocation mining against brute-force n-gram counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from claimsift.llm import collocations, jobs
from claimsift.llm.collocations import mine_collocations
from claimsift.llm.jobs_sql import TOP_COLLOCATIONS
from claimsift.llm.prefix_free import (
    ParsingConfig,
    chunk_dictionary,
    find_frequent_ngrams,
)
from claimsift.runtime import materialize
from tests.llm.corpus import documents, make_edge_case_rows, random_sentence
from tests.support import assert_same_rows, random_texts, run_sql

COMMON = ["a ", "A ", "b ", "c\t", "É ", "é  "]
PIECES = [
    *COMMON * 4,
    "😀 ",
    "\uffee ",
    "a\u00a0b ",
    "\0 ",
    ".",
    " , ",
    "\n",
    "\x0b",
    "?!",
    "x",
]


def reference_counts(texts: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in texts:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            ngrams = (
                words[start : start + size]
                for size in range(1, max_words + 1)
                for start in range(len(words) - size + 1)
            )
            counts.update(("und" if lang is None else lang, ngram) for ngram in ngrams)
    return counts


def reference_collocations(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    rows = []
    for lang in sorted({lang for lang, _ in counts}):
        freqs = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        total_words, scored = (
            sum(count for words, count in freqs.items() if len(words) == 1),
            [],
        )
        candidates = {
            " ".join(words): words
            for words, count in freqs.items()
            if len(words) > 1 and count >= min_count
        }
        for phrase, words in candidates.items():
            phrase_count, containing_ngrams = freqs[words], (
                ngram
                for text, ngram in candidates.items()
                if f" {phrase} " in f" {text} "
            )
            if not any(
                len(ngram) > len(words) and 100 * freqs[ngram] >= 80 * phrase_count
                for ngram in containing_ngrams
            ):
                splits = (
                    (k, freqs[words[:k]], freqs[words[k:]])
                    for k in range(1, len(words))
                )
                score, _, left_count, right_count = min(
                    (2_000_000 * phrase_count // sum(part_counts), k, *part_counts)
                    for k, *part_counts in splits
                )
                scored.append(
                    (phrase, phrase_count, left_count, right_count, total_words, score)
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return rows


def random_corpus(seed: int) -> list[tuple]:
    rng, texts = random.Random(seed), random_texts(PIECES, 150, 120, seed)
    texts += (
        [f"{rng.choice(texts)}{rng.choice(texts)}" for _ in range(50)]
        + texts[:30]
        + ["ha " * 500]
    )
    texts += [
        "New York City Hall. new york city",
        "los angeles, los angeles times",
    ] * 8 + ["new york", "angeles"] * 4
    return [(rng.choice(["en", "en", "", "und", None]), text) for text in texts]


def as_documents(spark, texts: list[tuple]):
    return documents(
        spark, [(doc_id, text, lang, None) for doc_id, (lang, text) in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "parsing",
    [
        ParsingConfig(4, 1),
        ParsingConfig(4, 3),
        ParsingConfig(4, 10**6),
        ParsingConfig(2, 2),
        ParsingConfig(6, 5),
    ],
)
def test_counts_each_ngram_once_regardless_of_chunk_boundaries(spark, parsing):
    texts = [(lang or "und", text) for lang, text in random_corpus(0)]
    dictionary_df = materialize(
        chunk_dictionary(
            spark.createDataFrame(texts, "corpus string, text string"), parsing
        )
    )
    actual = {
        (lang, tuple(text.split(" "))): count
        for lang, text, count in find_frequent_ngrams(
            dictionary_df, 1, parsing
        ).collect()
    }
    assert actual == reference_counts(texts, parsing.max_words)


def test_chunk_dictionary_deduplicates_repeated_passages(spark):
    rng = random.Random(1)
    passage = random_sentence(rng, 3000)
    texts = [
        ("en", f"{random_sentence(rng, 1 + i % 7)} {passage} {random_sentence(rng, 3)}")
        for i in range(100)
    ]
    dictionary_df = chunk_dictionary(
        spark.createDataFrame(texts, "corpus string, text string"),
        ParsingConfig(chunk_words=8),
    )
    stored_words, parsed_words = dictionary_df.selectExpr(
        "sum(owned)", "sum(owned * frequency)"
    ).first()
    assert (
        parsed_words == sum(len(text.split()) for _, text in texts)
        and stored_words < 0.03 * parsed_words
    )


@pytest.mark.parametrize(
    ("budget", "min_count", "top"), [(1 << 20, 3, 2000), (1 << 20, 12, 7), (0, 5, 50)]
)
def test_collocations_match_reference(
    spark, set_broadcast_budget, budget, min_count, top
):
    set_broadcast_budget(budget)
    texts = random_corpus(min_count)
    actual = mine_collocations(as_documents(spark, texts), min_count, top).collect()
    assert (
        sorted(map(tuple, actual))
        == reference_collocations(reference_counts(texts), min_count, top)
        != []
    )


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    texts, scale_factor = random_corpus(2), 10**14 + 7

    def build_scaled_dictionary(*args):
        return chunk_dictionary(*args).withColumn(
            "frequency", col("frequency") * scale_factor
        )

    monkeypatch.setattr(collocations, "chunk_dictionary", build_scaled_dictionary)
    counts = Counter(
        {
            key: count * scale_factor
            for key, count in reference_counts(texts[:20]).items()
        }
    )
    actual = mine_collocations(as_documents(spark, texts[:20])).collect()
    assert sorted(map(tuple, actual)) == reference_collocations(counts, 30, 2000)


def test_edge_case_rows_match_reference(odd_docs):
    expected = reference_collocations(
        reference_counts([(lang, text) for _, text, lang, _ in make_edge_case_rows()]),
        3,
        2000,
    )
    conflicting_columns = dict.fromkeys(
        ["corpus", "phrase", "count", "key", "owned"], lit("mine")
    )
    assert (
        sorted(
            map(
                tuple,
                mine_collocations(
                    odd_docs.withColumns(conflicting_columns), 3
                ).collect(),
            )
        )
        == expected
    )


def test_input_without_words_returns_no_collocations(spark, no_docs):
    assert mine_collocations(no_docs).collect() == []
    assert (
        mine_collocations(documents(spark, [(1, None), (2, " .\n")]), 1).collect() == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.top_collocations(spark, medium_dir), run_sql(medium_dir, TOP_COLLOCATIONS)
    )
