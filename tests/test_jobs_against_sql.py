"""Compare every job that can be expressed in SQL against its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimsift.plans import (
    bayes,
    bayes_sql,
    datasets,
    datasets_sql,
    error_analysis,
    error_analysis_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    sampling,
    sampling_sql,
    sentiment,
    sentiment_sql,
    sequences,
    sequences_sql,
    stores,
    stores_sql,
    text,
    text_sql,
)
from claimsift.streaming import jobs as streams
from claimsift.streaming import jobs_sql as streams_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.read_labeled_text: ingest_sql.LABELED_RECORDS,
    ingest.read_annotations: ingest_sql.ANNOTATION_RECORDS,
    ingest.read_splits: ingest_sql.SPLIT_RECORDS,
    ingest.audit_uploads: ingest_sql.UPLOAD_AUDIT,
    ingest.read_weights_tsv: ingest_sql.STORED_WEIGHTS,
    ingest.union_corpora: ingest_sql.STACKED_CORPORA,
    stores.write_splits: stores_sql.EXPORTED_SPLITS,
    stores.write_weights_tsv: stores_sql.EXPORTED_WEIGHTS,
    stores.model_store: stores_sql.NETWORK_ROWS,
    stores.history_store: stores_sql.LOSS_HISTORY,
    stores.merge_document_frequencies: stores_sql.DOCUMENT_FREQUENCIES,
    text.tokenize: text_sql.TOKENS,
    text.tokenize_terms: text_sql.TERMS,
    text.drop_punctuation_tokens: text_sql.WORD_TOKENS,
    text.remove_stopwords: text_sql.CONTENT_WORDS,
    text.lemmatize: text_sql.LEMMAS,
    text.derive_plural_lexicon: text_sql.PLURAL_LEXICON,
    text.normalize_text: text_sql.NORMALIZED_TEXT,
    text.clean_text: text_sql.CLEANED_TEXT,
    text.mask_entities: text_sql.MASKED_SENTENCES,
    text.fit_tag_lexicon: text_sql.TAG_LEXICON,
    sampling.label_relations: sampling_sql.RELATION_LABELS,
    sampling.class_distribution: sampling_sql.CLASS_DISTRIBUTION,
    sampling.split_three_way: sampling_sql.THREE_WAY_SPLIT,
    sampling.split_holdout: sampling_sql.HOLDOUT_SPLIT,
    sampling.split_stratified: sampling_sql.STRATIFIED_SPLIT,
    sampling.undersample: sampling_sql.UNDERSAMPLED,
    features.ranked_vocabulary: features_sql.RANKED_VOCABULARY,
    features.presence_features: features_sql.PRESENCE_FEATURES,
    features.ngram_counts: features_sql.NGRAM_COUNTS,
    features.tfidf: features_sql.TFIDF_WEIGHTS,
    datasets.prepare_multiclass: datasets_sql.MULTICLASS_DATASET,
    datasets.prepare_per_relation: datasets_sql.PER_RELATION_DATASET,
    datasets.prepare_crowd: datasets_sql.CROWD_DATASET,
    datasets.prepare_balanced_cause_treat: datasets_sql.CAUSE_TREAT_DATASET,
    datasets.prepare_balanced_neutral: datasets_sql.NEUTRAL_DATASET,
    datasets.prepare_tagged: datasets_sql.TAGGED_DATASET,
    datasets.prepare_cause_binary: datasets_sql.CAUSE_DATASET,
    datasets.prepare_entity_windows: datasets_sql.ENTITY_WINDOWS,
    sequences.prepare_sequences: sequences_sql.LENGTH_BATCHES,
    sequences.prepare_fixed_sequences: sequences_sql.FIXED_SEQUENCES,
    sequences.prepare_pooled_sequences: sequences_sql.POOLED_SEQUENCES,
    sentiment.train_count_model: sentiment_sql.TRAINED_WEIGHTS,
    sentiment.evaluate_count_model: sentiment_sql.TRAINED_MATCH_COUNTS,
    sentiment.evaluate_stored_count_model: sentiment_sql.STORED_MATCH_COUNTS,
    sentiment.count_nb_predict: sentiment_sql.LABEL_SCORES,
    sentiment.count_nb_explain: sentiment_sql.TOKEN_CONTRIBUTIONS,
    sentiment.document_language_report: sentiment_sql.LANGUAGE_REPORT,
    sentiment.evaluate_stored_bow_model: sentiment_sql.BAG_OF_WORDS_METRICS,
    bayes.presence_nb_experiment: bayes_sql.PRESENCE_PREDICTIONS,
    bayes.multinomial_nb_experiment: bayes_sql.MULTINOMIAL_PREDICTIONS,
    bayes.two_step_nb_experiment: bayes_sql.TWO_STEP_PREDICTIONS,
    bayes.informative_features: bayes_sql.INFORMATIVE_FEATURES,
    bayes.classify_new_sentences: bayes_sql.NEW_SENTENCE_LABELS,
    bayes.food_disease_evidence: bayes_sql.PAIR_EVIDENCE,
    bayes.nb_variant_comparison: bayes_sql.VARIANT_REPORTS,
    bayes.transfer_nb_report: bayes_sql.TRANSFER_REPORTS,
    experiments.run_experiment: experiments_sql.EXPERIMENT_REPORTS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.accuracy_and_loss: evaluation_sql.ACCURACY_AND_LOSS,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.loss_curve: evaluation_sql.LOSS_CURVE,
    evaluation.best_checkpoint: evaluation_sql.BEST_CHECKPOINTS,
    error_analysis.tag_outcome: error_analysis_sql.OUTCOMES,
    error_analysis.errors_by_food: error_analysis_sql.ERRORS_BY_FOOD,
    error_analysis.word_counts_by_outcome: error_analysis_sql.WORD_COUNTS,
    error_analysis.top_words: error_analysis_sql.TOP_WORDS,
    error_analysis.top_word_profiles: error_analysis_sql.TOP_WORD_PROFILES,
    error_analysis.sentence_word_profiles: error_analysis_sql.SENTENCE_WORD_PROFILES,
    error_analysis.errors_by_unseen_words: error_analysis_sql.ERRORS_BY_UNSEEN_WORDS,
    streams.stream_classify_sentences: streams_sql.FEED_PREDICTIONS,
    streams.stream_count_model: streams_sql.COUNT_MODEL,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
    streams.stream_best_checkpoint: streams_sql.RUN_PROGRESS,
    streams.stream_daily_unknown_words: streams_sql.DAILY_UNKNOWN_WORDS,
}

# The reference SQL for these jobs specifies the size of each split, but not which rows are assigned to it.
STRATIFIED_JOBS = {
    stores.write_splits,
    sampling.split_stratified,
    datasets.prepare_multiclass,
    datasets.prepare_per_relation,
    datasets.prepare_crowd,
    datasets.prepare_balanced_cause_treat,
    datasets.prepare_balanced_neutral,
    datasets.prepare_tagged,
}

# Together, these jobs cover every type of lookup.
JOBS_WITH_LOOKUPS = [
    ingest.read_splits,
    features.tfidf,
    features.ngram_counts,
    datasets.prepare_tagged,
    sequences.prepare_pooled_sequences,
    sentiment.count_nb_explain,
    bayes.classify_new_sentences,
    error_analysis.sentence_word_profiles,
    error_analysis.errors_by_unseen_words,
    streams.stream_daily_unknown_words,
]


def assert_matches(job, actual: pa.Table, expected: pa.Table) -> None:
    if job in STRATIFIED_JOBS:
        assert actual.column_names == expected.column_names
        strata = [
            name
            for name in ("relation", "label", "split")
            if name in expected.column_names
        ]
        assert_same_rows(
            *(
                table.group_by(strata).aggregate([([], "count_all")])
                for table in (actual, expected)
            )
        )
        actual, expected = actual.drop_columns("split"), expected.drop_columns("split")
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a completed future per selected case. Jobs run concurrently, as they mostly wait on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            (case["job"], case["folder"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_job_matches_its_sql(request, results, job, folder):
    expected = run_sql(request.getfixturevalue(folder), SQL_BY_JOB[job])
    assert len(expected) > 0
    assert_matches(job, results[job, folder].result(), expected)


@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_with_tables_too_large_to_broadcast(
    spark, small_dir, set_broadcast_budget, job
):
    set_broadcast_budget(100)
    assert_matches(
        job, job(spark, small_dir).toArrow(), run_sql(small_dir, SQL_BY_JOB[job])
    )


@pytest.mark.parametrize(
    "job",
    [ingest.read_splits, sentiment.count_nb_predict, evaluation.classification_report],
)
def test_job_with_ansi_mode_and_aqe_disabled(spark, small_dir, configure, job):
    configure("spark.sql.ansi.enabled", False)
    configure("spark.sql.adaptive.enabled", False)
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        experiments.run_experiment,
        features.ranked_vocabulary,
        streams.stream_count_model,
    ],
)
def test_job_on_empty_tables(spark, awkward_dir, tmp_path, job):
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tmp_path / table_path.name
        )
    assert_same_rows(job(spark, str(tmp_path)), run_sql(str(tmp_path), SQL_BY_JOB[job]))


def test_multiclass_jobs_produce_identical_splits(spark, small_dir):
    expected = (
        sampling.split_stratified(spark, small_dir).select("id", "split").toArrow()
    )
    for job in (
        stores.write_splits,
        datasets.prepare_multiclass,
        datasets.prepare_tagged,
    ):
        assert_same_rows(job(spark, small_dir).select("id", "split"), expected)


@pytest.mark.parametrize("job", [features.ngram_counts, features.presence_features])
def test_train_rows_skip_vocabulary_join(spark, awkward_dir, job):
    plan = job(spark, awkward_dir)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Union":
        plan = plan.children().head()
    assert [
        "Join" in branch.toString()
        for branch in (plan.children().head(), plan.children().last())
    ] == [False, True]
