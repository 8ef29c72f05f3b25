"""Exact k-means on integer vectors, using timestamped distance bounds to skip most distance computations.

Each vector caches its distance to every centroid along with the round in which it was last computed. That distance can
change by at most the norm of the centroid's net displacement since that round, derived from the centroid history. This
never exceeds the sum of the per-round displacements, and is much smaller for a centroid that changes direction
(Newling and Fleuret, 2016, "Fast k-means with accurate bounds"). Distances are recomputed, in exact integer
arithmetic, only for centroids that the bounds cannot prune, so the result matches standard k-means.

Each round is a single pass that rewrites the vectors' state without shuffling them. Only vectors that changed cluster
update the cluster sums, and only centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimsift.llm.prefix_sums import array_literal
from claimsift.runtime import get_broadcast_threshold, resolve_output_folder
from claimsift.sources.files import JsonFolder

# Squared norms below this limit guarantee that squared distances fit in 63 bits.
_MAX_SQUARED_NORM = 2.0**60
# Cached distances are float32. Bounds are widened by this relative margin so rounding cannot affect assignments.
_BOUND_TOLERANCE = 1e-5
_MAX_ROUNDS = np.iinfo(np.uint16).max

# The first row of each batch also holds the batch statistics: the number of distances computed and, for each cluster
# that gained or lost a vector, the deltas of its sums followed by the delta of its size.
_STATE_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "point": pa.binary(),
        "cluster": pa.int32(),
        "distances": pa.binary(),
        "evaluated_in": pa.binary(),
        "distance": pa.int64(),
        "evaluations": pa.int64(),
        "changes": pa.list_(
            pa.struct({"cluster": pa.int32(), "values": pa.list_(pa.int64())})
        ),
    }
)
# Skip dictionary encoding and column statistics: vectors and distances rarely repeat and are never filtered on.
_STATE_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def _to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(rows)], rows.cast(pa.binary())), b""
    )[0]
    return np.frombuffer(bytearray(joined.as_buffer()), dtype).reshape(len(rows), -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to a single centroid, or to the centroid in the matching row."""
    differences = points - centroids
    return np.einsum("ij,ij->i", differences, differences)


def compute_centroid_displacements(history: list[np.ndarray]) -> np.ndarray:
    """Return the distance between each centroid's current and past positions, indexed by round and centroid."""
    return np.array(
        [
            np.sqrt(squared_distances(history[-1], past_centroids))
            for past_centroids in history
        ]
    )


@dataclass
class DistanceBounds:
    """Each point's ``cluster``, cached ``distances`` to all centroids, and the round each was last ``evaluated_in``."""

    cluster: np.ndarray
    distances: np.ndarray
    evaluated_in: np.ndarray

    @classmethod
    def first(cls, points: np.ndarray, centroids: np.ndarray) -> DistanceBounds:
        """Initialize the bounds for round 0 by computing every point-to-centroid distance."""
        sq_dists = np.column_stack(
            [squared_distances(points, centroid) for centroid in centroids]
        )
        return cls(
            sq_dists.argmin(axis=1),
            np.sqrt(sq_dists).astype(np.float32),
            np.zeros(sq_dists.shape, np.uint16),
        )

    def reassign(
        self, points: np.ndarray, centroids: np.ndarray, moved: np.ndarray
    ) -> int:
        """Assign each point to its nearest centroid and return the number of distances computed.

        ``moved`` is the output of :func:`compute_centroid_displacements`, so its last row is the current round.
        """
        shifts = moved[self.evaluated_in, np.arange(len(centroids))]
        assigned = (np.arange(len(points)), self.cluster)
        upper = (self.distances[assigned] + shifts[assigned]) * (1 + _BOUND_TOLERANCE)
        lower = self.distances * (1 - _BOUND_TOLERANCE) - shifts
        lower[assigned] = np.inf
        recheck_rows = np.flatnonzero(lower.min(axis=1) <= upper)

        # The exact distance to the assigned centroid is a tighter upper bound, which prunes more candidates.
        points = points[recheck_rows]
        assigned = (np.arange(len(recheck_rows)), self.cluster[recheck_rows])
        not_computed = np.iinfo(np.int64).max
        sq_dists = np.full((len(recheck_rows), len(centroids)), not_computed)
        sq_dists[assigned] = squared_distances(points, centroids[assigned[1]])
        is_candidate = lower[recheck_rows] <= np.sqrt(sq_dists[assigned])[:, None] * (
            1 + _BOUND_TOLERANCE
        )
        for idx in np.flatnonzero(is_candidate.any(axis=0)):
            sq_dists[is_candidate[:, idx], idx] = squared_distances(
                points[is_candidate[:, idx]], centroids[idx]
            )

        rows, columns = np.nonzero(sq_dists != not_computed)
        self.cluster[recheck_rows] = sq_dists.argmin(axis=1)
        self.distances[recheck_rows[rows], columns] = np.sqrt(sq_dists[rows, columns])
        self.evaluated_in[recheck_rows[rows], columns] = len(moved) - 1
        return len(rows)


def _state(
    ids: pa.Array,
    points: np.ndarray,
    bounds: DistanceBounds,
    prev_clusters: np.ndarray,
    evaluations: int,
    final_centroids: np.ndarray | None,
) -> pa.RecordBatch:
    """Build a state batch. ``prev_clusters`` uses -1 for unassigned; ``final_centroids`` is set on the last pass."""
    changed = prev_clusters != bounds.cluster
    reassigned_points = points[changed]
    new_clusters = bounds.cluster[changed]
    old_clusters = prev_clusters[changed]
    deltas = np.column_stack(
        [reassigned_points, np.ones(len(reassigned_points), np.int64)]
    )
    changes = [
        (
            cluster,
            deltas[new_clusters == cluster].sum(axis=0)
            - deltas[old_clusters == cluster].sum(axis=0),
        )
        for cluster in np.union1d(
            new_clusters, old_clusters[old_clusters >= 0]
        ).tolist()
    ]
    distance = (
        pa.nulls(len(ids), pa.int64())
        if final_centroids is None
        else squared_distances(points, final_centroids[bounds.cluster])
    )
    bound_cols = [
        bounds.cluster.astype(np.int32),
        _to_binary_rows(bounds.distances),
        _to_binary_rows(bounds.evaluated_in),
    ]
    stats_cols = [[value] + [None] * (len(ids) - 1) for value in (evaluations, changes)]
    return pa.record_batch(
        [ids, _to_binary_rows(points), *bound_cols, distance, *stats_cols],
        schema=_STATE_SCHEMA,
    )


def _run_first_round(
    scale: float,
    centroids: np.ndarray,
    is_last: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = _quantize(batch["vector"], scale)
        bounds = DistanceBounds.first(points, centroids)
        unassigned = np.full(len(batch), -1)
        yield _state(
            batch["vec_id"],
            points,
            bounds,
            unassigned,
            bounds.distances.size,
            centroids if is_last else None,
        )


def _run_next_round(
    moved: np.ndarray,
    centroids: np.ndarray,
    is_last: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = _to_matrix(batch["point"], np.int32)
        prev_clusters = batch["cluster"].to_numpy()
        cached_bounds = _to_matrix(batch["distances"], np.float32), _to_matrix(
            batch["evaluated_in"], np.uint16
        )
        bounds = DistanceBounds(prev_clusters.copy(), *cached_bounds)
        evaluations = bounds.reassign(points, centroids, moved)
        yield _state(
            batch["vec_id"],
            points,
            bounds,
            prev_clusters,
            evaluations,
            centroids if is_last else None,
        )


def _quantize(vectors: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
    points = np.floor(
        scale * pc.list_flatten(vectors).to_numpy().astype(np.float64)
    ).reshape(len(vectors), -1)
    if not np.square(points).sum(axis=1).max() < _MAX_SQUARED_NORM:
        raise ValueError(
            f"At the scale {scale}, a vector is too long for distances of 64 bits; choose a smaller one"
        )
    return points.astype(np.int32)


def _is_valid_vector(vector: Column, dimensions: int) -> Column:
    # Spark orders NaN above infinity.
    is_finite = (array_min(vector) > -np.inf) & (array_max(vector) < np.inf)
    return (
        (size(vector) == dimensions)
        & (size(array_compact(vector)) == dimensions)
        & is_finite
    )


def _collect_round_stats(
    state_df: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, int]:
    """Collect a round's cluster sum and size deltas, as arbitrary-precision integers, and its evaluation count."""
    count_entry = struct(
        lit(shape[0]).alias("cluster"), array("evaluations").alias("values")
    )
    stats_df = state_df.where("evaluations IS NOT NULL").select(
        inline(concat("changes", array(count_entry)))
    )
    grouped = stats_df.select("cluster", posexplode("values")).groupBy("cluster", "pos")
    sums = grouped.agg(F.sum(col("col").cast("decimal(38, 0)"))).toArrow()
    totals = np.zeros((shape[0] + 1, shape[1]), object)
    totals[sums[0].to_numpy(), sums[1].to_numpy()] = [
        int(total) for total in sums[2].to_pylist()
    ]
    return totals[:-1], totals[-1, 0]


@dataclass(frozen=True, eq=False)
class Clustering:
    """A k-means result. ``assignments`` has ``vec_id``, ``cluster`` and squared ``distance`` for each valid vector.

    ``history`` holds the centroids used in each pass, and ``evaluations`` the number of distances computed per pass.
    """

    assignments: DataFrame
    history: list[np.ndarray]
    evaluations: list[int]

    @property
    def centroids(self) -> np.ndarray:
        """The final centroids, one per row."""
        return self.history[-1]

    def with_inertia(self) -> DataFrame:
        """Return the assignments with squared distance sums: ``cluster_inertia`` and overall ``inertia``."""
        sums = dict(
            self.assignments.groupBy("cluster").agg(F.sum("distance")).collect()
        )
        cluster_inertia = get(
            array_literal(
                [sums.get(cluster, 0) for cluster in range(len(self.centroids))]
            ),
            "cluster",
        )
        return self.assignments.withColumns(
            {
                "cluster_inertia": cluster_inertia,
                "inertia": lit(sum(sums.values())).cast("long"),
            }
        )


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = 10,
    scale: float = 1024,
    seed: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Run k-means on the vectors after quantizing each component ``x`` to the integer ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:id``. Each round assigns every vector to
    its nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the floor of
    its mean. A final assignment pass follows. Iteration stops early once the centroids stop changing.

    Vectors that are null, have the wrong length or contain a null or non-finite component are dropped, as are all other
    columns. Duplicate rows are counted separately. During initialization, null ids sort last and rows sharing an id are
    ordered by vector. The number of centroids is capped at the number of vectors; empty input yields no centroids
    and no assignments. Fails if a vector's norm is 2^30 or more after scaling.
    """
    spark = vectors.sparkSession
    if min(dimensions, clusters) < 1 or not 0 <= rounds <= _MAX_ROUNDS:
        raise ValueError(
            f"Clustering needs a dimension, a cluster and from 0 to {_MAX_ROUNDS} rounds"
        )
    if 8 * clusters * (dimensions + rounds + 1) > get_broadcast_threshold(spark):
        raise ValueError(
            "The centroids and their displacements exceed the broadcast budget"
        )
    valid_df = vectors.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    )
    valid_df = valid_df.where(_is_valid_vector(col("vector"), dimensions))
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seeds = (
        valid_df.withColumn("draw", id_hash)
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(clusters)
        .toArrow()
    )
    if not len(seeds):
        empty_df = spark.createDataFrame([], "vec_id long, cluster int, distance long")
        return Clustering(empty_df, [np.zeros((0, dimensions), np.int64)], [0])

    folder = JsonFolder(spark, resolve_output_folder(spark, None, "clustering"))
    schema = from_arrow_schema(_STATE_SCHEMA)
    history = [_quantize(seeds["vector"], scale).astype(np.int64)]
    evaluations = []
    totals = np.zeros((len(seeds), dimensions + 1), object)
    input_df = valid_df
    round_fn = partial(_run_first_round, scale)
    is_last = rounds == 0
    while True:
        round_idx = len(evaluations)
        writer = input_df.mapInArrow(
            partial(round_fn, history[-1], is_last), schema
        ).write
        writer.options(**_STATE_WRITE_OPTIONS).parquet(f"{folder.path}/{round_idx}")
        if round_idx:
            folder.remove(str(round_idx - 1))
        state_df = spark.read.schema(schema).parquet(f"{folder.path}/{round_idx}")
        changes, num_evaluations = _collect_round_stats(state_df, totals.shape)
        evaluations.append(num_evaluations)
        if is_last:
            return Clustering(
                state_df.select("vec_id", "cluster", "distance"), history, evaluations
            )

        totals += changes
        centroids = history[-1].copy()
        non_empty = totals[:, -1] > 0
        centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
        is_last = len(history) == rounds or np.array_equal(centroids, history[-1])
        history.append(centroids)
        input_df = state_df.select(
            "vec_id", "point", "cluster", "distances", "evaluated_in"
        )
        round_fn = partial(_run_next_round, compute_centroid_displacements(history))
