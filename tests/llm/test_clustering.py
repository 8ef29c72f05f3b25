"""Test k-means with distance bounds against a naive reference that uses arbitrary-precision integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsift.llm import jobs
from claimsift.llm.clustering import (
    DistanceBounds,
    cluster_vectors,
    compute_centroid_displacements,
    squared_distances,
)


def reference_kmeans(
    rows: list[tuple], dimensions: int, num_clusters: int, rounds: int
) -> tuple[list[tuple], list[list[int]]]:
    """Return ``(id, cluster, squared distance)`` for each valid row, along with the final centroids."""
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates = sorted(
        (
            (
                "z"
                if vec_id is None
                else hashlib.sha256(f"3:{vec_id}".encode()).hexdigest()
            ),
            p,
        )
        for vec_id, p in valid_rows
    )
    centroids = [point for _, point in candidates[:num_clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        points_by_cluster = {}
        for _, point in valid_rows:
            points_by_cluster.setdefault(find_nearest_centroid(point)[1], []).append(
                point
            )
        for cluster, points in points_by_cluster.items():
            centroids[cluster] = [
                sum(column) // len(points) for column in zip(*points, strict=True)
            ]
    return [
        (vec_id, *reversed(find_nearest_centroid(point)))
        for vec_id, point in valid_rows
    ], centroids


def table(spark, rows: list[tuple], num_partitions: int = 3):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(num_partitions)


def assert_matches_reference(
    vectors_df, rows: list[tuple], dimensions: int, num_clusters: int, rounds: int
):
    result = cluster_vectors(vectors_df, dimensions, num_clusters, rounds)
    expected_assignments, expected_centroids = reference_kmeans(
        rows, dimensions, num_clusters, rounds
    )
    assert Counter(map(tuple, result.assignments.collect())) == Counter(
        expected_assignments
    )
    assert result.centroids.tolist() == expected_centroids
    return result


def make_blobs(num_points: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    centers = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(9)]
    return [
        (vec_id, [rng.gauss(x, 0.15) for x in rng.choice(centers)])
        for vec_id in range(num_points)
    ]


def test_bounds_prune_most_distance_computations_without_changing_results(spark):
    rows = make_blobs(1500)
    result = assert_matches_reference(table(spark, rows), rows, 4, 12, 8)
    assert (
        result.evaluations[0] == 1500 * 12
        and sum(result.evaluations[1:]) < 0.15 * 1500 * 12 * 8
    )


def test_net_displacement_prunes_more_than_cumulative_drift():
    points = np.floor(
        1024 * np.array([vector for _, vector in make_blobs(2000)])
    ).astype(np.int32)
    rng = np.random.default_rng(0)
    history = [points[:9].astype(np.int64)]
    displacement_bounds = DistanceBounds.first(points, history[0])
    drift_bounds = DistanceBounds.first(points, history[0])
    evaluations = []
    for _ in range(30):
        history.append(history[0] + rng.integers(-25, 26, history[0].shape))
        drifts = [
            np.sqrt(squared_distances(*pair))
            for pair in pairwise([*history, history[-1]])
        ]
        strategies = (displacement_bounds, compute_centroid_displacements(history)), (
            drift_bounds,
            np.cumsum(drifts[::-1], axis=0)[::-1],
        )
        evaluations.append(
            [
                bounds.reassign(points, history[-1], shifts)
                for bounds, shifts in strategies
            ]
        )
        assert (
            displacement_bounds.cluster
            == DistanceBounds.first(points, history[-1]).cluster
        ).all()
    displacement_evaluations, drift_evaluations = np.sum(evaluations, axis=0)
    assert displacement_evaluations < 0.7 * drift_evaluations


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_ties_resolve_to_first_centroid_and_empty_clusters_keep_centroids(
    spark, rounds
):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) / 1024 for _ in range(2)]) for vec_id in range(200)
    ]
    rows += [(vec_id, [0.0, 0.0]) for vec_id in range(200, 400)]
    assert_matches_reference(table(spark, rows, 5), rows, 2, 10, rounds)


def test_distances_are_exact_beyond_double_precision(spark):
    rng = random.Random(2)
    rows = [
        (
            vec_id,
            [
                rng.choice([-1, 0, 1]) * 2.0**18 + rng.randint(0, 3) / 1024
                for _ in range(3)
            ],
        )
        for vec_id in range(90)
    ]
    assert_matches_reference(table(spark, rows), rows, 3, 4, 3)


def test_drops_invalid_vectors_and_keeps_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [None, 1.0],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [0.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [3.0, 3.0]),
        (20, [1.0, -0.0]),
        (20, [1.0, -0.0]),
        (20, [-1.0, -1e-9]),
    ]
    rows += [(-(2**63), [0.5, 0.5]), (2**63 - 1, [-0.5, 0.25])]
    conflicting_columns = dict.fromkeys(
        ["vector", "draw", "cluster", "distance", "point"], lit("mine")
    )
    for num_clusters in (2, 8):
        result = assert_matches_reference(
            table(spark, rows).withColumns(conflicting_columns),
            rows,
            2,
            num_clusters,
            3,
        )
    assert len(result.centroids) == 6


def test_empty_input_returns_no_clusters(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.cluster_embeddings(spark, str(tmp_path)).collect() == []


def test_raises_when_vector_norm_is_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too long"):
        cluster_vectors(table(spark, [(1, [1e30, 0.0])]), 2, 1)


def test_job_matches_reference_kmeans(spark, medium_dir):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{medium_dir}/embeddings.parquet")
        .drop("label")
        .collect()
    ]
    assignments, centroids = reference_kmeans(rows, 64, 8, 10)
    inertia = [
        sum(
            distance
            for _, assigned_cluster, distance in assignments
            if assigned_cluster == cluster
        )
        for cluster in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    result_df = jobs.cluster_embeddings(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
