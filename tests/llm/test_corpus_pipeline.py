"""Test each corpus pipeline stage on the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from claimsift.llm import jobs
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_connected_components,
    split_words,
)
from tests.llm.test_line_quality import reference_score
from tests.llm.test_mixing import reference_budgets
from tests.llm.test_packing import group_by_sequence
from tests.llm.test_sanitizing import reference_spans
from tests.llm.test_simhash import distance, reference_fingerprint


def test_each_stage_processes_full_output_of_previous_stage(
    spark, medium_dir, plain_ids, tmp_path
):
    packed_rows = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == list(jobs.DOCUMENTS_SCHEMA.items()) for df in stage_dfs)
    filtered, deduplicated, masked, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )

    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    assert sum(
        (label.doc_id in filtered) == label.quality for label in labels
    ) >= 0.99 * len(labels)

    fingerprints = {
        doc_id: reference_fingerprint(row.text) for doc_id, row in filtered.items()
    }
    assert deduplicated.keys() == set(
        reference_connected_components(
            fingerprints, lambda *pair: distance(*pair) <= 2
        ).values()
    )
    assert len(deduplicated) < len(filtered)

    assert masked.keys() == deduplicated.keys() and any(
        reference_spans(row.text) for row in deduplicated.values()
    )
    assert all(
        not reference_spans(row.text) and row.n_chars == len(row.text)
        for row in masked.values()
    )

    word_counts = {doc_id: len(split_words(row.text)) for doc_id, row in masked.items()}
    assert mixed.items() < masked.items() and len(mixed) == stage_dfs[-1].count()
    assert sum(word_counts[doc_id] for doc_id in mixed) == pytest.approx(
        0.8 * sum(word_counts.values()), rel=0.02
    )

    group_by_sequence(packed_rows, corpus_pipeline.SEQUENCE_TOKENS)
    token_counts = Counter()
    for piece in packed_rows:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(plain_ids(row.text)) for doc_id, row in mixed.items()
    }


def test_run_resumes_only_from_completed_stage(spark, plain_ids, tmp_path):
    data_dir = str(tmp_path)
    documents(spark, [(4, "Left by an earlier run.")]).write.parquet(
        f"{data_dir}/mix_sources"
    )
    (piece,) = corpus_pipeline.run(
        spark, data_dir, data_dir, first_stage="best_fit_packing"
    ).collect()
    assert (piece.doc_id, piece.length) == (
        4,
        len(plain_ids("Left by an earlier run.")),
    )
    with pytest.raises(FileNotFoundError, match="no finished stage"):
        corpus_pipeline.run(spark, data_dir, data_dir, first_stage="mix_sources")
    with pytest.raises(ValueError, match="Unknown stage"):
        corpus_pipeline.run(spark, data_dir, data_dir, first_stage="packing")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, odd_docs, no_docs, name, stage
):
    edge_case_result_df = stage(spark, odd_docs, small_dir)
    empty_result_df = stage(spark, no_docs, small_dir)
    assert edge_case_result_df.collect() and not empty_result_df.collect()
    assert edge_case_result_df.dtypes == empty_result_df.dtypes
    assert name == corpus_pipeline.STAGES[-1][0] or edge_case_result_df.columns == list(
        jobs.DOCUMENTS_SCHEMA
    )


def count_input_rows(df) -> Counter:
    return Counter(tuple(row)[:4] for row in df.collect())


def test_quality_stage_filters_edge_case_rows_by_score(spark, small_dir, odd_docs):
    model = jobs.fit_quality_model(jobs.load_documents(spark, small_dir), small_dir)
    expected = Counter(
        row
        for row in make_edge_case_rows()
        if split_words(row[1]) and reference_score(model, row[1]) >= 0.7
    )
    assert (
        count_input_rows(corpus_pipeline.filter_by_quality(spark, odd_docs, small_dir))
        == expected
    )


def test_dedup_stage_keeps_smallest_id_per_fingerprint(spark, small_dir, odd_docs):
    rows_by_id_desc = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is None, row[0]), reverse=True
    )
    expected = Counter(
        {reference_fingerprint(row[1]): row for row in rows_by_id_desc}.values()
    )
    assert (
        count_input_rows(
            corpus_pipeline.drop_near_duplicates(spark, odd_docs, small_dir)
        )
        == expected
    )


def test_masking_stage_masks_pii_without_dropping_edge_case_rows(
    spark, small_dir, odd_docs
):
    # The email address is synthetic. Each text also appears without it, so no other word is masked for revealing it.
    with_email_df = odd_docs.withColumn("text", concat("text", lit(" a@example.org")))
    without_email_df = odd_docs.withColumn(
        "text", concat("text", lit(" a at example.org"))
    )
    masked_df = corpus_pipeline.mask_personal_data(
        spark, with_email_df.union(without_email_df), small_dir
    )
    expected = count_input_rows(
        odd_docs.withColumn("text", concat("text", lit(" [EMAIL]")))
    ) + count_input_rows(without_email_df)
    assert count_input_rows(masked_df) == expected


def test_mixing_stage_meets_word_budgets_on_edge_case_rows(spark, small_dir, odd_docs):
    def count_words_by_stratum(docs) -> Counter:
        rows = (
            jobs.with_domain(docs).select("text", "domain", "lang", "source").collect()
        )
        return Counter(
            tuple(stratum) for text, *stratum in rows for _ in split_words(text)
        )

    mixed_df = corpus_pipeline.sample_mixture(spark, odd_docs, small_dir)
    available_counts = count_words_by_stratum(odd_docs)
    budgets = reference_budgets(
        available_counts, corpus_pipeline.MIXTURE, 0.8 * available_counts.total()
    )
    sampled_counts = count_words_by_stratum(mixed_df)
    assert count_input_rows(mixed_df) <= Counter(
        row for row in make_edge_case_rows() if split_words(row[1])
    )
    # Only the stratum with the very long text is downsampled. It can miss its budget by up to half that text's words.
    assert (
        abs(
            sampled_counts.pop(("books", "en", "src1"))
            - budgets.pop(("books", "en", "src1"))
        )
        <= 90_000
    )
    assert sampled_counts == budgets


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(
    spark, small_dir, odd_docs, plain_ids
):
    packed_rows = corpus_pipeline.pack_into_sequences(
        spark, odd_docs, small_dir
    ).collect()
    group_by_sequence(packed_rows, corpus_pipeline.SEQUENCE_TOKENS)
    pieces = [
        (row.doc_id, enumerate(memoryview(row.ids).cast("I"), row.start))
        for row in packed_rows
    ]
    actual = Counter(
        (doc_id, *indexed_token)
        for doc_id, indexed_tokens in pieces
        for indexed_token in indexed_tokens
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text, *_ in make_edge_case_rows()
        for indexed_token in enumerate(plain_ids(text))
    )
