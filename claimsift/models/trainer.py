"""Data-parallel training with local SGD and model averaging.

Examples are hash-partitioned into shards once. Training runs in sync rounds, one Spark job each: every shard starts
from the same weights and takes a bounded number of mini-batch steps over its next rows, then the per-shard deltas are
averaged (McMahan et al., 2017, "Communication-Efficient Learning of Deep Networks from Decentralized Data"). Early
rounds are short because shards starting from random weights quickly diverge too far to be averaged
(Lin et al., 2020, "Don't Use Large Mini-Batches, Use Local SGD").

Shards and rounds depend only on the data and the learner; the cluster only determines how many shards share a task.
The weights are therefore identical regardless of core count, broadcast threshold or task retries.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from claimsift.models.changes import (
    DELTA_SCHEMA,
    sum_deltas,
    apply_deltas,
    replicate_vectors,
    encode_delta,
    apply_deltas_to_blocks,
    lookup_shard_vectors,
    materialize_vectors,
)
from claimsift.models.examples import Examples
from claimsift.models.parameters import (
    EMBEDDING,
    Layers,
    Parameters,
    Shards,
    VectorSource,
)
from claimsift.runtime import CheckpointTracker, get_broadcast_threshold

# Approximate maximum number of terms a shard processes at once, to bound task memory.
MAX_SHARD_TERMS = 2_000_000
# Sentinel ``place`` value for validation rows.
VALIDATION_POSITION = -1
_POSITION_BITS = 24
_METRICS_TENSOR = "tallies"
# Never collect term vectors that would cumulatively exceed the broadcast threshold in fewer epochs than this.
_MIN_COLLECTED_EPOCHS = 16
# Up to this size, replicating all materialized vectors to every shard is cheaper than a per-shard lookup.
_MAX_REPLICATED_VECTOR_BYTES = 4 << 20
# At or above this size, vector lookups and delta aggregation are distributed across all cores.
_DISTRIBUTED_VECTOR_BYTES = 16 << 20


class MetricTotals(NamedTuple):
    """Example count, total loss and number of correct predictions."""

    examples: float = 0.0
    loss_sum: float = 0.0
    hits: float = 0.0

    @property
    def loss(self) -> float | None:
        """Mean loss, or None if there are no examples."""
        return self.loss_sum / self.examples if self.examples else None

    @property
    def accuracy(self) -> float | None:
        """Fraction of correct predictions, or None if there are no examples."""
        return self.hits / self.examples if self.examples else None


class EpochResult(NamedTuple):
    """An epoch's final weights, running training metrics and end-of-epoch validation metrics."""

    number: int
    parameters: Parameters
    train: MetricTotals
    valid: MetricTotals


class Learner(Protocol):
    """Training and evaluation logic for a single shard. ``examples.terms`` are row indices into ``vectors``.

    ``leg_rows`` holds the initial and maximum number of rows a shard trains on per sync round. ``shard_growth`` is the
    default ratio of rows per shard to the number of shards.
    """

    seed: int
    leg_rows: tuple[int, int]
    shard_growth: int
    per_term: tuple[str, ...]

    def fit(
        self,
        layers: Layers,
        vectors: np.ndarray,
        examples: Examples,
        lr_scale: float,
        rng: np.random.Generator,
    ) -> MetricTotals:
        """Train one round, updating ``layers`` and ``vectors`` in place; ``lr_scale`` scales the learning rate."""

    def evaluate(
        self, layers: Layers, vectors: np.ndarray, examples: Examples
    ) -> MetricTotals:
        """Compute metrics without updating the weights."""


# Trains on one shard's examples, also passed as an Arrow table, and returns a fixed number of metric totals.
FitFn = Callable[[Layers, np.ndarray, Examples, pa.Table], list[MetricTotals]]


class _SyncRound(NamedTuple):
    """A sync round over the rows whose ``place`` is in ``[low, high)``."""

    epoch: int
    low: int
    high: int
    pace: float


def default_num_shards(train_rows: int, learner: Learner) -> int:
    """Choose a shard count so that both count and shard size grow with the square root of the corpus size."""
    return max(round(math.sqrt(train_rows / learner.shard_growth)), 1)


def compute_round_boundaries(
    epoch: int, shard_rows: float, min_rows: float, max_rows: float
) -> list[int]:
    """Return the ``place`` boundaries of an epoch's rounds. Each is about as long as all earlier rounds combined."""
    rows_seen, ends = (epoch - 1) * shard_rows, [0.0]
    while len(ends) == 1 or ends[-1] < shard_rows:
        ends.append(ends[-1] + min(max(rows_seen + ends[-1], min_rows), max_rows))
    return [round(end / ends[-1] * 2**_POSITION_BITS) for end in ends]


def task_count(spark: SparkSession, shards: int, num_rounds: int = 1) -> int:
    """Return the number of tasks to run the shards in: one per shard, or else a multiple of the core count.

    A round waits for its last task, so a partial wave of multi-shard tasks would leave most cores idle.
    Each task also sends kilobytes of metrics to the driver, so the shuffle partition count is divided by
    ``num_rounds``: a long fit uses one task per core, and its driver traffic does not grow with the shard count.
    """
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions")) // max(num_rounds, 1)
    )
    return shards if shards <= max_tasks else max_tasks - max_tasks % cores


def _block_task_count(spark: SparkSession, vector_bytes: float) -> int | None:
    """Return a reduced task count for the blocks of a small embedding, or None to let Spark decide."""
    size_ratio = vector_bytes / _DISTRIBUTED_VECTOR_BYTES
    return (
        max(round(size_ratio * spark.sparkContext.defaultParallelism), 2)
        if size_ratio < 1
        else None
    )


def _fit_round(
    learner: Learner,
    leg: _SyncRound,
    layers: Layers,
    vectors: np.ndarray,
    examples: Examples,
    rows: pa.Table,
) -> list[MetricTotals]:
    rng = np.random.default_rng(
        [learner.seed, leg.epoch, leg.high, rows["shard"][0].as_py()]
    )
    return [learner.fit(layers, vectors, examples, leg.pace, rng)]


def _run_shard(
    learner: Learner,
    fit: FitFn,
    tallies: int,
    rows: pa.Table,
    layers: Layers,
    source: VectorSource,
) -> pa.Table:
    """Evaluate the incoming weights on a shard's validation rows, then train on its remaining rows."""
    rows, shard = rows.sort_by("order"), rows["shard"][0].as_py()
    ids, held_out = Examples.from_arrow(
        rows.filter(pc.invert(rows["learn"])), "label", learner.per_term
    ).compact()
    valid_metrics = (
        learner.evaluate(layers, source(ids), held_out)
        if len(held_out)
        else MetricTotals()
    )

    train_metrics = [MetricTotals()] * tallies
    deltas = []
    if len(held_out) < len(rows):
        rows = rows.filter(rows["learn"])
        ids, examples = Examples.from_arrow(rows, "label", learner.per_term).compact()
        local_layers = {name: matrix.copy() for name, matrix in layers.items()}
        vectors = source(ids)
        train_metrics = fit(local_layers, vectors, examples, rows)
        deltas = [
            encode_delta(shard, name, local_layers[name] - layers[name])
            for name in layers
        ]
        deltas.append(encode_delta(shard, EMBEDDING, vectors - source(ids), ids))
    # Metric totals are averaged across shards like any other tensor, which preserves their ratios.
    return pa.concat_tables(
        [
            *deltas,
            encode_delta(
                shard, _METRICS_TENSOR, np.array([*train_metrics, valid_metrics])
            ),
        ]
    )


class SyncRoundRunner:
    """Runs the sync rounds of one fit and deletes vector checkpoints that are no longer referenced.

    For a small embedding it is fastest to collect and broadcast the term vectors after every round. The total collected
    across rounds is capped at the broadcast threshold; beyond that the vectors stay on the executors, so a longer fit
    sends only its layers to the driver. On a large corpus with many ``rounds_per_epoch``, they are never collected.
    """

    def __init__(self, learner: Learner, shard_count: int, rounds_per_epoch: int):
        self._learner = learner
        self._shard_count = shard_count
        self._legs = 0
        self._expected_legs = _MIN_COLLECTED_EPOCHS * rounds_per_epoch
        self._stored: list[tuple[weakref.ref, CheckpointTracker]] = []
        self._vector_bytes = math.inf

    def run(
        self, fit: FitFn, tallies: int, params: Parameters, shards: Shards
    ) -> tuple[Parameters, list[MetricTotals], MetricTotals]:
        """Run one round; return the averaged weights, training metrics and the validation metrics of ``params``."""
        self._delete_unused()
        self._legs += 1
        total_bytes = params.head.nbytes * max(self._legs, self._expected_legs)
        if params.blocks is None and (
            params.tail is not None
            or total_bytes > get_broadcast_threshold(params.spark)
        ):
            self._vector_bytes = params.head.nbytes if params.tail is None else math.inf
            params = self._keep(params, materialize_vectors)
        shard_fn = partial(_run_shard, self._learner, fit, tallies)
        base = replace(
            params,
            layers={
                **params.layers,
                _METRICS_TENSOR: np.zeros((tallies + 1, len(MetricTotals._fields))),
            },
        )
        if params.blocks is None:
            result = apply_deltas(
                base,
                sum_deltas(
                    params.map_shards(shards, shard_fn, DELTA_SCHEMA), self._shard_count
                ),
            )
        else:
            num_tasks = _block_task_count(params.spark, self._vector_bytes)
            if self._vector_bytes <= _MAX_REPLICATED_VECTOR_BYTES:
                shard_vectors = replicate_vectors(params, self._shard_count)
            else:
                shard_vectors = lookup_shard_vectors(
                    params, shards.rows, self._shard_count, num_tasks
                )
            deltas = params.map_shards(shards, shard_fn, DELTA_SCHEMA, shard_vectors)
            result = self._keep(
                base,
                partial(
                    apply_deltas_to_blocks,
                    changes=deltas,
                    shards=self._shard_count,
                    tasks=num_tasks,
                ),
            )
        params.release()
        *train_metrics, valid_metrics = (
            MetricTotals(*sums) for sums in result.layers.pop(_METRICS_TENSOR).tolist()
        )
        return result, train_metrics, valid_metrics

    def _keep(
        self, params: Parameters, materialize_fn: Callable[[Parameters], Parameters]
    ) -> Parameters:
        checkpoints = CheckpointTracker(params.spark)
        with checkpoints.recording():
            result = materialize_fn(params)
        self._stored.append((weakref.ref(result.blocks), checkpoints))
        return result

    def _delete_unused(self) -> None:
        for unused in [entry for entry in self._stored if entry[0]() is None]:
            unused[1].delete()
            self._stored.remove(unused)


class Trainer:
    """Fits a learner on materialized examples with columns ``id``, ``label`` (encoded), ``term_ids`` and ``learn``.

    Examples where ``learn`` is false are used only for validation.
    """

    def __init__(
        self, examples: DataFrame, learner: Learner, shards: int | None = None
    ):
        if shards is not None and shards < 1:
            raise ValueError("There must be at least one shard")
        self._learner = learner
        train_rows, train_terms, valid_terms = examples.selectExpr(
            "count_if(learn)",
            "coalesce(sum(if(learn, size(term_ids) + 1, 0)), 0)",
            "coalesce(sum(if(learn, 0, size(term_ids) + 1)), 0)",
        ).first()
        self.shards = shards or default_num_shards(train_rows, learner)
        self._shard_rows = max(train_rows / self.shards, 1)
        self._validates = valid_terms > 0
        max_rows_in_memory = max(MAX_SHARD_TERMS * train_rows / max(train_terms, 1), 1)
        self._leg_rows = [min(rows, max_rows_in_memory) for rows in learner.leg_rows]

        # Validation rows may need extra shards, but must not affect how the training rows are sharded.
        self._all_shards = max(self.shards, math.ceil(valid_terms / MAX_SHARD_TERMS))
        rows = examples.select(xxhash64(lit(learner.seed), "id").alias("order"), "*")
        self._rows = rows.selectExpr(
            f"int(pmod(order, if(learn, {self.shards}, {self._all_shards}))) AS shard",
            f"int(if(learn, shiftrightunsigned(order, {64 - _POSITION_BITS}), {VALIDATION_POSITION})) AS place",
            *("order", "label", "learn", "term_ids", *learner.per_term),
        )

    def epochs(
        self,
        params: Parameters,
        first_epoch: int,
        last_epoch: int,
        get_lr_scale: Callable[[], float] = lambda: 1.0,
    ) -> Iterator[EpochResult]:
        """Train from ``first_epoch`` to ``last_epoch`` inclusive, calling ``get_lr_scale`` before each epoch.

        The job that validates an epoch also trains the first round of the next one.
        """

        def plan_rounds(epoch: int) -> list[_SyncRound]:
            bounds = compute_round_boundaries(epoch, self._shard_rows, *self._leg_rows)
            return [
                _SyncRound(epoch, low or VALIDATION_POSITION, high, get_lr_scale())
                for low, high in pairwise(bounds)
            ]

        rounds_per_epoch = len(plan_rounds(last_epoch))
        num_tasks = task_count(
            params.spark,
            self._all_shards,
            rounds_per_epoch * (last_epoch - first_epoch + 1),
        )
        with params.sharded(self._rows, num_tasks) as shards:
            run_round, pending_result = (
                partial(
                    self._run,
                    SyncRoundRunner(self._learner, self._all_shards, rounds_per_epoch),
                    shards,
                ),
                None,
            )
            for epoch in range(first_epoch, last_epoch + 1):
                train_metrics = valid_metrics = MetricTotals()
                for leg in plan_rounds(epoch):
                    params, round_metrics, _ = pending_result or run_round(params, leg)
                    train_metrics, pending_result = (
                        MetricTotals(*np.add(train_metrics, round_metrics).tolist()),
                        None,
                    )
                if self._validates:
                    next_round = plan_rounds(epoch + 1)[0]
                    pending_result = run_round(
                        params,
                        (
                            next_round._replace(high=0)
                            if epoch == last_epoch
                            else next_round
                        ),
                    )
                    valid_metrics = pending_result[2]
                yield EpochResult(epoch, params, train_metrics, valid_metrics)

    def _run(
        self,
        runner: SyncRoundRunner,
        shards: Shards,
        params: Parameters,
        leg: _SyncRound,
    ) -> tuple[Parameters, MetricTotals, MetricTotals]:
        rows = shards.where(col("place").between(leg.low, leg.high - 1))
        fit = partial(_fit_round, self._learner, leg)
        result, (train_metrics,), valid_metrics = runner.run(fit, 1, params, rows)
        return result, train_metrics, valid_metrics
