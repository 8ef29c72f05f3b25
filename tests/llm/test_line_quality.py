"""Test the conditional random field (CRF) against brute-force enumeration, and the classifier on held-out labels."""

from __future__ import annotations

import math
import random
import string
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from claimsift.llm import crf, jobs
from claimsift.llm.line_features import FEATURES, Lines
from claimsift.llm.line_quality import LineQualityModel, fit_line_quality
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    random_sentence,
    split_words,
    random_words,
)

OPENS = np.array([1, 0, 0, 0, 1, 1, 0, 0], bool)


def reference_line_features(text: str) -> list[tuple[int, list[float]]]:
    """Return the non-whitespace length and feature vector of each non-blank line."""
    symbols = "#$%&*+/<=>@[\\]^_`{|}~"
    char_classes = string.ascii_uppercase, string.digits, ".,;:'\"()-", "!?", symbols
    lowercase_words = split_words(text.lower())
    lines = []
    word_offset = 0
    trigram_counts = Counter(
        tuple(lowercase_words[i : i + 3]) for i in range(len(lowercase_words) - 2)
    )
    for words in filter(None, map(split_words, text.split("\n"))):
        chars, word_indices, word_offset = (
            "".join(words),
            range(word_offset, word_offset + len(words)),
            word_offset + len(words),
        )
        word_counts = (
            sum(len(word.encode()) <= 3 for word in words),
            sum(word[-1] in symbols for word in words),
            sum(
                i > 0 and lowercase_words[i] == lowercase_words[i - 1]
                for i in word_indices
            ),
            sum(
                trigram_counts[tuple(lowercase_words[i : i + 3])] > 1
                for i in word_indices
            ),
        )
        features = [
            math.sqrt(sum(char in char_class for char in chars) / len(chars))
            for char_class in char_classes
        ]
        features += [
            math.log(min(len(chars) / len(words), 40) / 5),
            *(count / len(words) for count in word_counts),
        ]
        features += [
            chars[0] in char_classes[0],
            chars[-1] in '.!?"',
            math.log(min(len(words), 150)) / 5,
        ]
        lines.append(
            (len(chars), features + [value * features[-1] for value in features])
        )
    return lines


def reference_score(model: LineQualityModel, text: str) -> float:
    """Return the length-weighted mean of the line marginals, computed by forward-backward with 2x2 matrices."""
    lengths, rows = zip(*reference_line_features(text), strict=True)
    padded = [[0] * len(rows[0]), *rows, [0] * len(rows[0])]
    transitions = np.exp(model.coupling * np.eye(2))
    inputs = [
        [*row, *padded[i], *padded[i + 2], i == 0, i == len(rows) - 1, 1]
        for i, row in enumerate(rows)
    ]
    potentials = np.exp(
        np.outer(np.clip(np.array(inputs) @ model.weights, -60, 60), [0, 1])
    )

    def compute_messages(chain: np.ndarray) -> np.ndarray:
        messages = [np.ones(2)]
        for potential in chain[:-1]:
            message = (messages[-1] * potential) @ transitions
            messages.append(message / message.sum())
        return np.array(messages)

    beliefs = (
        compute_messages(potentials)
        * potentials
        * compute_messages(potentials[::-1])[::-1]
    )
    return np.average(beliefs[:, 1] / beliefs.sum(axis=1), weights=lengths)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return jobs.fit_quality_model(jobs.load_documents(spark, medium_dir), medium_dir)


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    unary_scores = np.random.default_rng(0).normal(0, 2, 8)
    labelings = np.array(list(product([0, 1], repeat=8)))
    agreements = ((labelings[:, 1:] == labelings[:, :-1]) & ~OPENS[1:]).sum(axis=1)
    weights = np.exp(labelings @ unary_scores + coupling * agreements)
    posterior = crf.forward_backward(unary_scores, OPENS, coupling)
    assert posterior.good == pytest.approx(weights @ labelings / weights.sum())
    assert posterior.agreements == pytest.approx(weights @ agreements / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_gradient_matches_finite_differences_and_is_zero_at_optimum():
    rng = np.random.default_rng(1)
    fit_args = (
        rng.normal(size=(8, 3)),
        OPENS,
        rng.integers(0, 2, 8).astype(float),
        0.1,
    )
    params = rng.normal(size=4)
    losses = [
        [crf.objective(params + sign * step, *fit_args)[0] for step in 1e-6 * np.eye(4)]
        for sign in (1, -1)
    ]
    assert crf.objective(params, *fit_args)[1] == pytest.approx(
        np.subtract(*losses) / 2e-6, abs=1e-6
    )
    assert crf.objective(np.append(*crf.fit(*fit_args)), *fit_args)[1] == pytest.approx(
        0, abs=1e-4
    )


def test_extracts_expected_line_features():
    lines = Lines.of(
        pa.array(["\nGo go go go go.\n \nAB## é 12", None, "x y z\nx y z"])
    )
    assert (lines.owners.tolist(), lines.numbers.tolist()) == (
        [0, 0, 2, 2],
        [1, 3, 0, 1],
    )
    assert lines.lengths.tolist() == [11, 7, 3, 3]
    features = dict(zip(FEATURES, lines.features.T, strict=True))
    assert features["capitals"] ** 2 == pytest.approx([1 / 11, 2 / 7, 0, 0])
    assert features["symbol_words"] == pytest.approx([0, 1 / 3, 0, 0])
    assert features["stuttered_words"] == pytest.approx([3 / 5, 0, 0, 0])
    assert features["repeated_phrases"] == pytest.approx([2 / 5, 0, 1 / 3, 1 / 3])
    assert features["ends_sentence"].tolist() == [1, 0, 0, 0]


def test_job_is_accurate_on_held_out_labels(spark, medium_dir):
    scored_pdf = jobs.score_quality(spark, medium_dir).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.95


def test_job_scores_match_reference(spark, medium_dir, model):
    expected = {
        doc.doc_id: reference_score(model, doc.text)
        for doc in jobs.load_documents(spark, medium_dir).collect()
    }
    assert dict(
        jobs.score_quality(spark, medium_dir).select("doc_id", "score").collect()
    ) == pytest.approx(expected)


def test_training_uses_first_and_last_lines_of_long_documents(spark):
    rng = random.Random(3)
    labels_df = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    lines = [random_sentence(rng, 10) for _ in range(500)]
    variants = lines, ["#1 #2", *lines[1:]], [*lines[:-1], "#1 #2"]
    corpora = (
        documents(spark, enumerate(["\n".join(variant), "### ###"]))
        for variant in variants
    )
    assert (
        len({fit_line_quality(docs, labels_df).weights.tobytes() for docs in corpora})
        == 3
    )


def test_held_out_labels_and_partitioning_do_not_change_the_model(
    spark, medium_dir, model, tmp_path
):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    flipped_labels_df = labels_df.withColumn(
        "quality", when(jobs.held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    retrained_model = jobs.fit_quality_model(
        jobs.load_documents(spark, medium_dir).repartition(5), str(tmp_path)
    )
    retrained_model.save(spark, str(tmp_path))
    loaded_model = LineQualityModel.load(spark, str(tmp_path))
    assert (loaded_model.weights.tolist(), loaded_model.coupling) == (
        model.weights.tolist(),
        model.coupling,
    )
    assert model.coupling > 0


def test_mixed_quality_document_is_labeled_per_line(spark, model):
    # Synthetic prose with a block of low-quality lines in the middle.
    rng = random.Random(2)
    expected_labels = [True] * 5 + [False] * 4 + [True] * 5
    text = "\n".join(
        random_sentence(rng, 40) if is_good else "### ".join(random_words(rng, 40))
        for is_good in expected_labels
    )
    docs = documents(spark, [(1, text)])
    lines_pdf = model.label_lines(docs).orderBy("line").toPandas()
    interior_indices = [
        i + 1
        for i, (a, b) in enumerate(pairwise(pairwise(expected_labels)))
        if len({*a, *b}) == 1
    ]
    assert lines_pdf.good[interior_indices].tolist() == [
        expected_labels[i] for i in interior_indices
    ]
    scored_row = model.score(docs).first()
    assert scored_row.score == pytest.approx(
        np.average(lines_pdf.p_good, weights=lines_pdf.length)
    )
    assert 0.5 < scored_row.score < 0.7 and scored_row.predicted == 0


def test_edge_case_scores_depend_only_on_text(odd_docs, model):
    scored_df = model.score(odd_docs)
    assert_passed_through(scored_df, "score")
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and len(
        {(row.text, row.score) for row in rows}
    ) == len({r.text for r in rows})
    assert all(
        0 < row.score <= 1 if split_words(row.text) else row.score == 0 for row in rows
    )
    assert model.label_lines(odd_docs).where("doc_id = 8").count() == 6000


def test_invalid_labels_are_ignored_and_untrained_model_accepts_non_blank_text(
    spark, odd_docs, no_docs
):
    invalid_labels = [(None, 0), (5, None), (6, 7), (404, 0)]
    valid_labels = [(7, 1), (7, 1), (8, 1), (9, 0), (9, 1), (1, 0)]
    labels_df = spark.createDataFrame(
        [*invalid_labels, *valid_labels], "doc_id long, quality int"
    )
    predictions = dict(
        fit_line_quality(odd_docs, labels_df)
        .score(odd_docs)
        .select("doc_id", "predicted")
        .collect()
    )
    assert (predictions[8], predictions[9]) == (1, 0)

    untrained_model = fit_line_quality(
        odd_docs, spark.createDataFrame(invalid_labels, labels_df.schema)
    )
    assert all(
        row.predicted == bool(split_words(row.text))
        for row in untrained_model.score(odd_docs).collect()
    )
    assert fit_line_quality(no_docs, labels_df).score(no_docs).count() == 0
