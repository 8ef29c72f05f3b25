"""Test distributed prefix sums and the byte-balanced shard assignment built on them."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from claimsift.llm import jobs, jobs_sql
from claimsift.llm.prefix_sums import KeyRanges, add_prefix_sums
from claimsift.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    physical_plan,
)
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("partitions", [1, 2, 13])
def test_prefix_sums_match_running_total(spark, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    rng = random.Random(partitions)
    keys = [
        None,
        *sorted(rng.sample(range(-1000, 1000), 400)),
        *range(2**62, 2**62 + 100),
    ]
    weights = [rng.randrange(10**10) for _ in keys]
    df = spark.createDataFrame(pa.table({"key": keys, "weight": weights})).repartition(
        5
    )
    result, totals = add_prefix_sums(
        df.withColumn("tie", xxhash64("weight")), ["key", "tie"], before=col("weight")
    )
    *expected, total = accumulate(weights, initial=0)
    assert [row.before for row in result.orderBy("key").collect()] == expected
    assert totals == {"before": total}


@pytest.mark.parametrize("hot", [None, -(2**63), 1500, 2**62 + 1, 2**63 - 1])
def test_hot_key_is_split_across_ordered_range_partitions(spark, configure, hot):
    configure("spark.sql.shuffle.partitions", 12)
    keys = [*range(2990), *range(2**62 - 4, 2**62 + 5), None, *[hot] * 3000]
    df = spark.createDataFrame(
        pa.table({"key": keys, "number": range(6000)})
    ).withColumn("tie", xxhash64("number"))
    partitioned_df = df.withColumn(
        "part", KeyRanges.of(df, "key").part("key", col("tie"))
    )
    partition_ids = [row.part for row in partitioned_df.orderBy("key", "tie").collect()]
    assert partition_ids == sorted(partition_ids)
    assert max(Counter(partition_ids).values()) < 2.2 * 6000 / 12


def test_shard_assignment_with_skewed_ids_is_independent_of_partitioning(
    spark, configure
):
    rows = [(i if i % 3 else None, f"{i} " * (i % 7)) for i in range(600)]
    layouts = []
    for partitions in (1, 13):
        configure("spark.sql.shuffle.partitions", partitions)
        layouts.append(
            assign_shards(documents(spark, rows, partitions))
            .orderBy("shard", "slot")
            .collect()
        )
    assert layouts[0] == layouts[1]


def test_document_is_assigned_to_shard_containing_its_midpoint(spark):
    docs = documents(
        spark, [(1, "a" * 5), (2, "é" * 3), (3, None), (4, "b" * 9), (5, "c" * 5)]
    )
    sharded_df = (
        assign_shards(docs, shards=3).orderBy("doc_id").select("size", "shard", "slot")
    )
    assert list(map(tuple, sharded_df.collect())) == [
        (6, 0, 0),
        (7, 0, 1),
        (1, 1, 0),
        (10, 1, 1),
        (6, 2, 0),
    ]


def test_plan_has_one_shuffle_and_no_single_partition_exchange(spark, medium_dir):
    plan = physical_plan(
        assign_shards(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    )
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan


def test_job_matches_sql_and_writes_sorted_files(spark, medium_dir, tmp_path):
    result = jobs.shard_documents(spark, medium_dir, str(tmp_path))
    expected = run_sql(medium_dir, jobs_sql.BYTE_BALANCED_SHARDS)
    assert_same_rows(result.select(*expected.schema.names), expected)

    shards = [
        pq.read_table(sorted((tmp_path / f"shard={shard}").glob("*.parquet")))
        for shard in range(16)
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    sizes = [sum(shard["size"].to_pylist()) for shard in shards]
    max_doc_size = max(expected["size"].to_pylist())
    assert all(abs(size - sum(sizes) / 16) <= max_doc_size for size in sizes)
    checksums = {
        doc.doc_id: zlib.crc32(doc.text.encode())
        for doc in jobs.load_documents(spark, medium_dir).collect()
    }
    assert {row.doc_id: row.text_crc32 for row in result.collect()} == checksums


def test_job_shard_boundaries_match_sequential_reference(spark, medium_dir):
    sizes = sorted(
        (doc.doc_id, len(doc.text.encode()) + 1)
        for doc in jobs.load_documents(spark, medium_dir).collect()
    )
    target_size = Fraction(sum(size for _, size in sizes), 16)
    offset = 0
    shards = [[]]
    for doc_id, size in sizes:
        while offset + Fraction(size, 2) >= len(shards) * target_size:
            shards.append([])
        shards[-1].append(doc_id)
        offset += size
    expected = [
        (doc_id, shard, slot)
        for shard, ids in enumerate(shards)
        for slot, doc_id in enumerate(ids)
    ]
    assignments = (
        jobs.shard_documents(spark, medium_dir)
        .select("doc_id", "shard", "slot")
        .collect()
    )
    assert sorted(map(tuple, assignments)) == expected


def test_edge_case_rows_are_all_assigned_a_slot(odd_docs, tmp_path):
    sharded_df = write_shards(odd_docs, str(tmp_path), shards=40)
    assert_passed_through(sharded_df, "size", "shard")
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in make_edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row[0] for row in make_edge_case_rows() if row[0] is not None
    )
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for count in counts.values() for slot in range(count)
    ]


def test_empty_input_returns_no_shards(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path)).count() == 0
