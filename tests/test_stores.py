"""Check that stored tables are unaffected by batch boundaries, batch order, replays and interrupted writes."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimsift.plans import stores
from claimsift.sources.files import CommitLog
from claimsift.sources.keyed_store import KeyedStore, sum_by_key
from tests.support import assert_same_rows, to_sorted_rows


def open_count_store(spark, store_dir):
    return KeyedStore(
        spark, str(store_dir), {"word": "string", "n": "bigint"}, sum_by_key(["word"])
    )


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    rng = random.Random(0)
    batches = [rng.choices("abcde", k=9) for _ in range(7)]
    assert open_count_store(spark, tmp_path).read().count() == 0
    for batch_id in [3, 0, 3, 6, 1, 2, 0, 5, 4, 6]:
        batch = spark.createDataFrame(
            [(word, 1) for word in batches[batch_id]], "word string, n long"
        ).coalesce(1)
        open_count_store(spark, tmp_path).upsert(batch, batch_id)
    store = open_count_store(spark, tmp_path)
    assert dict(store.read().collect()) == Counter(
        word for batch in batches for word in batch
    )
    assert len(list(tmp_path.glob("part-*"))) - len(store.stale_parts()) == 3


def test_uncommitted_batch_is_not_visible(spark, tmp_path, monkeypatch):
    batch = spark.createDataFrame([("tea", 1)], "word string, n long")
    open_count_store(spark, tmp_path).upsert(batch, 0)

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(CommitLog, "append", simulate_crash)
        open_count_store(spark, tmp_path).upsert(batch, 1)
    assert to_sorted_rows(open_count_store(spark, tmp_path).read()) == [("tea", 1)]
    open_count_store(spark, tmp_path).upsert(batch, 1)
    assert to_sorted_rows(open_count_store(spark, tmp_path).read()) == [("tea", 2)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    first_writer.append("kept")
    with pytest.raises(FileExistsError):
        second_writer.append("lost")
    assert CommitLog(spark, str(tmp_path)).latest == "kept"


@pytest.mark.parametrize(
    "job", [stores.history_store, stores.merge_document_frequencies]
)
def test_job_is_idempotent_and_independent_of_batch_count(
    spark, awkward_dir, tmp_path, job
):
    expected = job(spark, awkward_dir, batches=1)
    for num_batches in (3, 3, 2):
        assert_same_rows(job(spark, awkward_dir, str(tmp_path), num_batches), expected)


def test_new_reviews_are_merged_exactly_once_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reviews = pq.read_table(f"{awkward_dir}/reviews.parquet")
    output_dir = str(tmp_path / "out")

    def ingest(batch):
        pq.write_table(batch, tmp_path / "reviews.parquet")
        return stores.merge_document_frequencies(spark, str(tmp_path), output_dir)

    def simulate_crash(*_):
        raise InterruptedError

    ingest(reviews[:25])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedStore, "upsert", simulate_crash)
        ingest(reviews[25:])
    ingest(reviews[25:50])
    ingest(reviews[25:50])
    assert_same_rows(
        ingest(reviews), stores.merge_document_frequencies(spark, awkward_dir)
    )


def test_writer_deletes_only_its_own_stale_parts(spark, tmp_path):
    batch = spark.range(1).selectExpr("'tea' AS word", "1 AS n")
    open_count_store(spark, tmp_path).upsert(batch, 0)
    store = open_count_store(spark, tmp_path)
    for batch_id in (1, 2, 3):
        store.upsert(batch, batch_id)
    assert to_sorted_rows(store.read()) == [("tea", 4)]
    assert (len(list(tmp_path.glob("part-*"))), len(store.stale_parts())) == (2, 1)


def test_commit_log_finds_latest_version_after_each_append(spark, tmp_path):
    for version in range(10):
        CommitLog(spark, str(tmp_path)).append(version)
        assert CommitLog(spark, str(tmp_path)).latest == version


def test_empty_path_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="must not be empty"):
        stores.history_store(spark, awkward_dir, "")
