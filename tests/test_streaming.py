"""Check that streaming jobs resume after a restart without data loss or duplicates."""

import os
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimsift.sources.keyed_store import KeyedStore
from claimsift.sources.tables import SCHEMAS, to_ddl, load_table, write_csv, write_table
from claimsift.streaming import jobs, jobs_sql
from claimsift.streaming.feeds import read_folder_stream, read_table_stream
from tests.support import assert_same_rows, to_sorted_rows, run_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.stream_classify_sentences, jobs_sql.FEED_PREDICTIONS),
        (jobs.stream_count_model, jobs_sql.COUNT_MODEL),
        (jobs.stream_daily_accuracy, jobs_sql.DAILY_ACCURACY),
        (jobs.stream_best_checkpoint, jobs_sql.RUN_PROGRESS),
        (jobs.stream_daily_unknown_words, jobs_sql.DAILY_UNKNOWN_WORDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_recovers_from_crash_between_upsert_and_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch, job, sql
):
    original_upsert = KeyedStore.upsert

    def upsert_then_crash(store, batch, batch_id):
        original_upsert(store, batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patched.setattr(KeyedStore, "upsert", upsert_then_crash)
        job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), run_sql(awkward_dir, sql))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3


def test_best_step_is_recomputed_on_update_and_ignores_stale_records(spark, tmp_path):
    schema = SCHEMAS["training_log"]
    input_dir = str(tmp_path / "inbox")

    def ingest(*steps):
        rows = [
            (1, step, "lstm", 1, 1.0, loss, datetime(2025, 1, day, tzinfo=UTC))
            for step, loss, day in steps
        ]
        spark.createDataFrame(rows, to_ddl(schema)).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        return to_sorted_rows(
            jobs.track_best_checkpoints(
                read_folder_stream(spark, input_dir, schema, 1), str(tmp_path / "out")
            )
        )

    assert ingest((5, 0.3, 2), (10, 0.4, 2)) == [(1, 10, 5, 0.3)]
    assert ingest((5, None, 3), (11, None, 3)) == [(1, 11, 10, 0.4)]
    assert ingest((5, 0.1, 1)) == [(1, 11, 10, 0.4)]


def test_multi_file_table_is_streamed_without_staging(spark, awkward_dir, tmp_path):
    outputs = pq.read_table(Path(awkward_dir) / "heldout_outputs.parquet")
    table_dir = tmp_path / "heldout_outputs.parquet"
    table_dir.mkdir()
    shutil.copy(Path(awkward_dir) / "relation_sentences.parquet", tmp_path)
    expected = run_sql(awkward_dir, jobs_sql.DAILY_ACCURACY)
    pq.write_table(outputs[:50], table_dir / "0.parquet")
    pq.write_table(outputs[50:], table_dir / "1.parquet")
    assert_same_rows(
        jobs.stream_daily_accuracy(spark, str(tmp_path), str(tmp_path / "out")),
        expected,
    )
    # Redeliver every record and restart the stream.
    pq.write_table(outputs, table_dir / "2.parquet")
    assert_same_rows(
        jobs.stream_daily_accuracy(spark, str(tmp_path), str(tmp_path / "out")),
        expected,
    )
    assert (
        len(list(tmp_path.glob("out/checkpoint/commits/[0-9]"))) == 3
        and not (tmp_path / "out/deliveries").exists()
    )


@pytest.mark.parametrize("layout", ["{}.parquet", "day={}/part.parquet"])
@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (
            jobs.stream_classify_sentences,
            "incoming_sentences",
            jobs_sql.FEED_PREDICTIONS,
        ),
        (jobs.stream_count_model, "reviews", jobs_sql.COUNT_MODEL),
        (jobs.stream_daily_accuracy, "heldout_outputs", jobs_sql.DAILY_ACCURACY),
        (jobs.stream_best_checkpoint, "training_log", jobs_sql.RUN_PROGRESS),
        (
            jobs.stream_daily_unknown_words,
            "incoming_sentences",
            jobs_sql.DAILY_UNKNOWN_WORDS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_discovers_files_added_to_single_file_directory(
    spark, awkward_dir, tmp_path, job, name, sql, layout
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
    )
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    for index, batch in enumerate([table[:25], table[25:]]):
        file_path = data_dir / f"{name}.parquet" / layout.format(index)
        file_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(batch, file_path)
        # Backdate the second file's modification time by a year to simulate a restored file.
        os.utime(file_path, (0, file_path.stat().st_mtime - index * 365 * 86400))
        result = job(spark, str(data_dir), str(output_dir))
    assert_same_rows(result, run_sql(awkward_dir, sql))
    assert not (output_dir / "deliveries").exists()


@pytest.mark.parametrize(
    ("write", "suffix"), [(write_table, "parquet"), (write_csv, "csv")]
)
def test_partition_column_is_read_from_directory_names(
    spark, awkward_dir, tmp_path, write, suffix
):
    reviews = (
        load_table(spark, awkward_dir, "reviews")
        .where("label IS DISTINCT FROM ''")
        .coalesce(1)
    )
    write(reviews, f"{tmp_path}/partitioned/reviews.{suffix}", ["label"])
    write_table(reviews, f"{tmp_path}/plain/reviews.parquet")
    streamed = jobs.stream_count_model(spark, f"{tmp_path}/partitioned", batches=1)
    assert_same_rows(streamed, run_sql(f"{tmp_path}/plain", jobs_sql.COUNT_MODEL))


def test_modified_single_file_source_is_rejected(spark, awkward_dir, tmp_path):
    reviews = pq.read_table(f"{awkward_dir}/reviews.parquet")
    pq.write_table(reviews[:25], tmp_path / "reviews.parquet")
    read_table_stream(spark, str(tmp_path), "reviews", f"{tmp_path}/staging")
    pq.write_table(reviews, tmp_path / "reviews.parquet")
    with pytest.raises(ValueError, match="has changed since"):
        read_table_stream(spark, str(tmp_path), "reviews", f"{tmp_path}/staging")
