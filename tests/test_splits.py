"""Check that splits, samples and batches have exact sizes and depend only on ids and seeds."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from claimsift.operators import splits
from claimsift.operators.ranking import RankFinder, RowOrder, with_position
from claimsift.plans.sampling import batch_shuffled
from tests.support import to_sorted_rows


def make_labeled_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id * 7 AS id", "int(least(id % 4, 2)) AS label"
    )


def sizes(df, *split_names):
    counts = dict(df.groupBy("split").count().collect())
    return tuple(counts.get(name, 0) for name in split_names)


@pytest.mark.parametrize(
    ("count", "three_way", "two_way", "stratified"),
    [
        (0, (0, 0, 0), (0, 0), (0, 0, 0)),
        (8, (6, 0, 2), (6, 2), (4, 2, 2)),
        (609, (487, 60, 62), (487, 122), (389, 98, 122)),
    ],
)
def test_split_sizes(spark, count, three_way, two_way, stratified):
    df = make_labeled_df(spark, count)
    assert sizes(splits.split_three_way(df), "train", "dev", "test") == three_way
    assert sizes(splits.split_holdout(df), "train", "test") == two_way
    assert sizes(splits.split_ordered(df), "train", "test") == two_way
    assert sizes(splits.split_stratified(df), "train", "valid", "test") == stratified


def test_holdout_takes_last_rows_in_hash_order(spark):
    ids = sorted(
        range(0, 700, 7),
        key=lambda row_id: hashlib.md5(f"5:{row_id}".encode()).hexdigest(),
    )
    held_out = splits.split_holdout(make_labeled_df(spark, 100), seed=5).where(
        "split = 'test'"
    )
    assert {row.id for row in held_out.collect()} == set(ids[80:])


@pytest.mark.parametrize("split", [splits.split_stratified, splits.undersample])
def test_assignment_depends_on_seed_not_partitioning(spark, split):
    df = make_labeled_df(spark, 500)
    assert to_sorted_rows(split(df)) == to_sorted_rows(
        split(df.repartition(5).sortWithinPartitions(desc("id")))
    )
    assert to_sorted_rows(split(df)) != to_sorted_rows(split(df, seed=1))


def test_stratified_assignment_is_uncorrelated_with_id(spark):
    df = splits.split_stratified(make_labeled_df(spark, 20_000)).selectExpr(
        "id", "int(split = 'test') AS held_out"
    )
    assert abs(df.corr("id", "held_out")) < 0.03


def test_rank_finder_handles_clustered_and_extreme_ids(spark):
    extreme_ids = spark.createDataFrame(
        [(-(2**63),), (2**63 - 1,), (2**45,)], "id long"
    )
    df = (
        spark.range(-30_000, 70_000)
        .union(extreme_ids)
        .withColumn("odd", expr("id % 2 != 0"))
    )
    even, odd = (False,), (True,)
    keys = RankFinder(df, RowOrder.ascending("id"), ["odd"]).keys_at(
        [(even, 1), (even, 2), (even, 40_002), (odd, 50_001)]
    )
    assert keys == {
        (even, 1): -(2**63),
        (even, 2): -30_000,
        (even, 40_002): 50_000,
        (odd, 50_001): 2**63 - 1,
    }


@given(st.dictionaries(st.integers(0, 9), st.integers(0, 10**13), min_size=1))
def test_quotas_sum_to_sample_size_and_are_proportional_within_one_row(class_sizes):
    total = sum(class_sizes.values())
    quotas = splits.apportion(class_sizes, 0.2)
    sample_size = -(-total // 5)
    assert sum(quotas.values()) == sample_size
    for label, size in class_sizes.items():
        assert (
            quotas[label] <= size
            and abs(quotas[label] * total - sample_size * size) <= total
        )


def test_tied_remainders_favor_the_smaller_label():
    assert splits.apportion({2: 3, 1: 3, 0: 3}, 0.2) == {0: 1, 1: 1, 2: 0}


def test_positions_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 'hot' WHEN id < 2010 THEN 'rare' END AS part"
    )
    group_positions = with_position(df, [desc("id")], ["part"])
    global_positions = with_position(df, ["id"])
    max_id_by_group = {"hot": 1999, "rare": 2009, None: 2999}
    assert [
        row.position == max_id_by_group[row.part] - row.id
        for row in group_positions.collect()
    ] == [True] * 3000
    assert global_positions.where("position = id").count() == 3000


def test_batches_are_reshuffled_each_epoch(spark, small_dir):
    batches = batch_shuffled(spark, small_dir).toPandas()
    assert (batches.batch == batches.position // 64).all()
    positions = batches.pivot(index="id", columns="epoch", values="position")
    assert list(positions.columns) == list(range(1, 11))
    assert (np.sort(positions, axis=0) == np.arange(len(positions))[:, None]).all()
    correlations = positions.reset_index().corr().to_numpy()
    assert np.abs(correlations - np.eye(11)).max() < 0.2
    assert to_sorted_rows(batch_shuffled(spark, small_dir, epochs=2)) == to_sorted_rows(
        batch_shuffled(spark, small_dir).where("epoch <= 2")
    )


def test_split_fractions_summing_above_one_are_rejected(spark):
    with pytest.raises(ValueError, match="exceed"):
        splits.split_three_way(make_labeled_df(spark, 5), train=0.8, dev=0.3)
