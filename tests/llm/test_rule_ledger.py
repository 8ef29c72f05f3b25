"""Test ledger metrics against a Python reference, and policies and ablations against hand-computed cases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from claimsift.llm import jobs
from claimsift.llm.rule_ledger import (
    RULE_BITS,
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    build_ledger,
    build_rule_mask,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    physical_plan,
    random_sentence,
    split_words,
    random_words,
)
from tests.support import random_texts

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_measurements(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    texts = random_texts(
        ["a ", "a ", "b ", "B", "😀#", "|", "\n", "\n", "\r", "\u00a0", " ", "\x0c"],
        1500,
        30,
    )
    ledger = (
        build_ledger(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(*BASE_METRICS)
    )
    assert list(map(tuple, ledger.collect())) == [
        reference_measurements(text) for text in texts
    ]


def test_edge_case_metrics_are_computed_without_shuffle_or_python_udf(odd_docs):
    ledger = apply_policy(build_ledger(odd_docs))
    assert not re.search("Exchange|Python|Arrow", physical_plan(ledger))
    expected = Counter(
        (row[0], *reference_measurements(row[1])) for row in make_edge_case_rows()
    )
    assert (
        Counter(map(tuple, ledger.select("doc_id", *BASE_METRICS).collect()))
        == expected
    )


def test_each_rule_flags_its_target_violation(spark):
    # Synthetic texts designed to violate specific rules.
    rng = random.Random(0)
    lines = [random_sentence(rng, 12) for _ in range(10)]
    cases = {
        "": ("\n".join(lines), True),
        "too_short": (random_sentence(rng, 49), False),
        "repeated_phrases": (" ".join([lines[0]] * 10), False),
        "symbols": ("the of " + "### ".join(random_words(rng, 80)) + ".", False),
        "word_length": (
            "the of " + " ".join(word * 6 for word in random_words(rng, 80)) + ".",
            False,
        ),
        "few_letter_words": (
            " ".join(
                f"{word} {rng.randrange(10**5)}." for word in random_words(rng, 60)
            ),
            False,
        ),
        "shouting": ("the of " + random_sentence(rng, 80).upper(), False),
        "repeated_lines": ("\n".join([*lines, *["Menu."] * 6]), True),
        "few_stop_words": (
            " ".join(word + "x" for word in random_words(rng, 80)) + ".",
            True,
        ),
        "bullet_lines": ("\n".join("•" + line for line in lines), True),
        "trailing_ellipses": ("\n".join(line + ".. \r" for line in lines), True),
        "unfinished_lines": ("\n".join(line[:-1] for line in lines), True),
        "bullet_lines,unfinished_lines": (
            "\n".join("•" + line[:-1] for line in lines),
            False,
        ),
        "too_long": (random_sentence(rng, 100_001), True),
    }
    docs = documents(spark, enumerate(text for text, _ in cases.values()))
    rows = apply_policy(build_ledger(docs)).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (rules, kept) for rules, (_, kept) in cases.items()
    ]


def test_ablations_count_data_recovered_by_disabling_each_rule(spark):
    short = RULE_BITS["too_short"]
    symbols = RULE_BITS["symbols"]
    shouting = RULE_BITS["shouting"]
    rows = [
        (0, 1),
        (short, 10),
        (short, 20),
        (short | symbols, 40),
        (symbols, 80),
        (symbols | shouting, 160),
    ]
    ledger = spark.createDataFrame(
        [(*row, -1) for row in rows],
        "failed_bits long, n_words long, evaluated_bits long",
    )
    policy = Policy(
        9, fatal=["too_short", "too_long"], warnings=["symbols", "shouting"]
    )
    assert {
        row.rule: tuple(row)[2:]
        for row in compute_ablations(ledger, [policy]).collect()
    } == {
        "too_short": (2, 3, 3, 70, 0, symbols),
        "too_long": (2, 0, 0, 0, None, None),
        "symbols": (2, 3, 1, 160, 0, short | shouting),
        "shouting": (2, 1, 1, 160, symbols, symbols),
    }


def test_policy_rejects_ledger_missing_required_rules(spark):
    stale_ledger = spark.createDataFrame(
        [(0, build_rule_mask(list(RULES)[:2]))], "failed_bits long, evaluated_bits long"
    )
    assert apply_policy(stale_ledger, Policy(1, ["too_short"])).first().kept
    with pytest.raises(SparkRuntimeException, match="build the ledger again"):
        apply_policy(stale_ledger).collect()


def test_quality_job_matches_labels_and_ablation_report(spark, medium_dir, tmp_path):
    result = jobs.apply_quality_rules(spark, medium_dir, str(tmp_path))
    expected = {
        doc.doc_id: reference_measurements(doc.text)
        for doc in jobs.load_documents(spark, medium_dir).collect()
    }
    for row in result.collect():
        assert tuple(row)[1:6] == expected[row.doc_id]
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
    labeled_df = result.where("NOT base_failed").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    labeled_pdf = labeled_df.toPandas()
    assert (labeled_pdf.kept == (labeled_pdf.quality == 1)).mean() > 0.99

    report = jobs.quality_rule_ablations(spark, medium_dir, str(tmp_path)).where(
        "policy_version = 3"
    )
    assert {row.docs_kept for row in report.collect()} == {result.where("kept").count()}


def test_empty_input_returns_empty_ledger(no_docs):
    assert (
        apply_policy(build_ledger(no_docs)).count()
        == compute_ablations(build_ledger(no_docs)).count()
        == 0
    )
