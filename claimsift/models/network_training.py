"""Epoch-based network training with validation, checkpointing and a resumable training history."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import ClassVar, Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.models.architectures import Architecture
from claimsift.models.changes import blocks_to_vectors
from claimsift.models.examples import Examples
from claimsift.models.network import (
    MAX_BATCH_TOKENS,
    Network,
    log_probabilities,
    log_softmax,
)
from claimsift.models.parameters import EMBEDDING, Layers, Parameters
from claimsift.models.preparation import TextPreparation
from claimsift.models.tensors import tensor_shapes
from claimsift.models.trainer import EpochResult, MetricTotals, Trainer
from claimsift.operators.lookup import Lookup
from claimsift.runtime import require_path, union_by_name, submit
from claimsift.sources.files import CommitLog
from claimsift.sources.model_store import has_model, load_model, save_model

log = logging.getLogger(__name__)

NETWORK_SEED = 1234

_FIRST_ROUND_STEPS = 8
_MAX_GRADIENT_NORM = 5.0
# Decay rates for the moving averages of the gradient and the squared gradient (Adam's beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
# Keys of the optimizer state stored with the layers: each layer's second moment, and the shared bias correction.
_SQUARES, _SEEN = "{}:squares", "seen"
_HISTORY_SCHEMA = pa.schema(
    [
        ("epoch", pa.int32()),
        ("train_loss", pa.float64()),
        ("train_accuracy", pa.float64()),
        ("valid_loss", pa.float64()),
        ("valid_accuracy", pa.float64()),
        ("saved", pa.bool_()),
    ]
)


class _Adam:
    """Adam (Kingma and Ba, 2015) for one training round. Second moments are averaged and saved with the weights.

    Embedding gradients are sparse, so each embedding has no momentum and a single second moment in an extra column.
    """

    def __init__(self, layers: Layers, embeddings: np.ndarray, rate: float):
        self._layers = layers
        self._vectors = embeddings
        self._rate = rate
        self._means, self._steps = {}, 0

    def step(self, grads: Layers, rows: np.ndarray, emb_grads: np.ndarray) -> None:
        norm = math.sqrt(
            sum(float(np.vdot(g, g)) for g in (emb_grads, *grads.values()))
        )
        clip = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        batch_emb = self._vectors[rows]
        emb_avg_sq = np.square(emb_grads if clip == 1 else clip * emb_grads).mean(
            axis=1
        )
        emb_avg_sq += (
            _SQUARE_DECAY * (batch_emb[:, -1] - emb_avg_sq) * (batch_emb[:, -1] > 0)
        )
        batch_emb[:, -1] = emb_avg_sq
        batch_emb[:, :-1] -= (
            emb_grads
            * (self._rate * clip / (np.sqrt(np.abs(emb_avg_sq)) + 1e-8))[:, None]
        )
        self._vectors[rows] = batch_emb

        self._steps += 1
        self._layers[_SEEN] = bias_correction = _SQUARE_DECAY * self._layers[_SEEN] + (
            1 - _SQUARE_DECAY
        )
        step_size = (
            self._rate
            * math.sqrt(bias_correction.item())
            / (1 - _MEAN_DECAY**self._steps)
        )
        for name, grad in grads.items():
            # Reuse two buffers for all intermediate results so that a layer's update stays in the CPU cache.
            buffer = (1 - _MEAN_DECAY) * clip * grad
            exp_avg_sq = self._layers[_SQUARES.format(name)]
            if name not in self._means:
                self._means[name] = np.zeros_like(buffer)
            exp_avg = self._means[name]
            exp_avg *= _MEAN_DECAY
            exp_avg += buffer
            np.square(
                grad if clip == 1 else np.multiply(grad, clip, out=buffer), out=buffer
            )
            buffer -= exp_avg_sq
            buffer *= 1 - _SQUARE_DECAY
            exp_avg_sq += buffer
            np.sqrt(np.abs(exp_avg_sq, out=buffer), out=buffer)
            buffer += 1e-8
            self._layers[name] -= np.divide(step_size * exp_avg, buffer, out=buffer)


def _make_training_batches(
    lengths: np.ndarray, size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Bucket examples by length and return the indices of each batch, with the batches shuffled."""
    batches = np.array_split(
        np.lexsort((rng.random(len(lengths)), lengths)), math.ceil(len(lengths) / size)
    )
    rng.shuffle(batches)
    return batches


@dataclass(frozen=True)
class TrainingConfig:
    """Architecture and hyperparameters for minimizing cross-entropy. Acts as the learner for the sharded trainer.

    ``keep`` selects the final weights: those with the lowest validation loss, or those from the last epoch. Each shard
    runs at most ``local_steps`` steps of ``batch_size`` rows before the shards are averaged. If ``validate_every`` is
    set, training is step-based (see ``step_training``) and validates at that step interval instead of once per epoch.
    """

    architecture: Architecture
    epochs: int
    learning_rate: float
    seed: int = NETWORK_SEED
    keep: Literal["best", "last"] = "best"
    shards: int | None = None
    batch_size: int = 32
    local_steps: int = 160
    validate_every: int | None = None
    shard_growth: ClassVar[int] = 500
    per_term: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self):
        counts = self.epochs, self.batch_size, self.local_steps, self.validate_every
        if (
            any(count is not None and count < 1 for count in counts)
            or self.learning_rate <= 0
        ):
            raise ValueError(
                "The numbers of epochs, rows and steps and the learning rate must be positive"
            )

    @property
    def leg_rows(self) -> tuple[int, int]:
        """The number of rows per shard in the first training round and in the longest one."""
        return (
            self.batch_size * min(_FIRST_ROUND_STEPS, self.local_steps),
            self.batch_size * self.local_steps,
        )

    def with_optimizer(self, weights: Parameters) -> Parameters:
        """Return the initial training state: ``weights`` plus zero-initialized optimizer state."""
        second_moments = {
            _SQUARES.format(name): np.zeros_like(matrix)
            for name, matrix in weights.layers.items()
        }
        layers = {
            **weights.layers,
            **second_moments,
            _SEEN: np.zeros((1, 1), np.float32),
        }
        return weights.resized(layers, self.architecture.width + 1)

    def without_optimizer(self, state: Parameters, classes: int) -> Parameters:
        """Extract the model weights from a training state, dropping the optimizer state."""
        layers = {
            name: state.layers[name] for name in self.architecture.shapes(classes)
        }
        return state.resized(layers, self.architecture.width)

    def fit(
        self,
        layers: Layers,
        embeddings: np.ndarray,
        examples: Examples,
        lr_scale: float,
        rng: np.random.Generator,
    ) -> MetricTotals:
        """Run one Adam step per length-bucketed batch and return the summed metrics."""
        batches = _make_training_batches(examples.lengths, self.batch_size, rng)
        return MetricTotals(
            *np.sum(
                self.take_steps(layers, embeddings, examples, batches, lr_scale, rng),
                axis=0,
            ).tolist()
        )

    def take_steps(
        self,
        layers: Layers,
        embeddings: np.ndarray,
        examples: Examples,
        batches: list[np.ndarray],
        lr_scale: float,
        rng: np.random.Generator,
    ) -> list[MetricTotals]:
        """Run one step per non-empty batch of indices, accumulating gradients over micro-batches for long texts."""
        optimizer = _Adam(layers, embeddings, lr_scale * self.learning_rate)
        step_metrics = []
        for term_ids, batch in examples.compact_batches(batches):
            if not len(batch):
                step_metrics.append(MetricTotals())
                continue
            batch_emb, acc_grads, acc_emb_grads, loss, num_correct = (
                embeddings[term_ids, :-1],
                {},
                0,
                0.0,
                0.0,
            )
            for micro_batch in batch.pieces(MAX_BATCH_TOKENS):
                logits, backward = self.architecture.forward(
                    layers, batch_emb, micro_batch, rng
                )
                log_probs = log_softmax(logits)
                one_hot = micro_batch.labels[:, None] == np.arange(logits.shape[1])
                loss -= float(log_probs[one_hot].sum())
                num_correct += float((logits.argmax(1) == micro_batch.labels).sum())
                grads, emb_grads = backward((np.exp(log_probs) - one_hot) / len(batch))
                if acc_grads:
                    grads, emb_grads = {
                        name: acc_grads[name] + grads[name] for name in acc_grads
                    }, acc_emb_grads + emb_grads
                acc_grads, acc_emb_grads = grads, emb_grads
            optimizer.step(acc_grads, term_ids, acc_emb_grads)
            step_metrics.append(MetricTotals(len(batch), loss, num_correct))
        return step_metrics

    def evaluate(
        self, layers: Layers, embeddings: np.ndarray, examples: Examples
    ) -> MetricTotals:
        """Compute the total cross-entropy loss and the number of correct predictions, with dropout disabled."""
        log_probs = log_probabilities(
            self.architecture, layers, embeddings[:, :-1], examples
        )
        loss = -log_probs[np.arange(len(examples)), examples.labels].sum(
            dtype=np.float64
        )
        return MetricTotals(
            len(examples), loss, (log_probs.argmax(1) == examples.labels).sum()
        )


def init_network(
    config: TrainingConfig,
    vocabulary: Lookup,
    classes: Sequence,
    unknown_id: int = 0,
    preparation: TextPreparation | None = None,
) -> Network:
    """Initialize a network with seeded random weights. The vocabulary's ``term_id`` must be contiguous from 0."""
    if len(classes) < 2:
        raise ValueError("A network needs at least two classes")
    architecture = config.architecture
    spark = vocabulary.table.sparkSession
    layers = architecture.initial_layers(
        len(classes), np.random.default_rng(config.seed)
    )
    parameters = Parameters.initial(
        spark,
        layers,
        vocabulary.rows,
        architecture.width,
        architecture.embedding_scale,
        config.seed,
    )
    return Network(
        architecture,
        list(classes),
        vocabulary.table,
        parameters,
        unknown_id,
        preparation,
    )


def _save(network: Network, parameters: Parameters, path: str) -> None:
    replace(network, parameters=parameters).save(path)
    parameters.release()


def save_weights(
    path: str, start: Network, config: TrainingConfig, state: Parameters
) -> None:
    """Save the model weights from a training state as a complete network."""
    _save(start, config.without_optimizer(state, len(start.classes)), path)


def save_state(path: str, start: Network, state: Parameters) -> None:
    """Save the weights and optimizer state for :func:`load_state`.

    State is written often and rarely read, so embeddings held in blocks are written as is, and the join with their
    terms is deferred until load time.
    """
    if state.blocks is None:
        # Save from a copy, because the trainer may release the broadcast of its own parameters at any time.
        _save(replace(start, preparation=None), replace(state), path)
    else:
        terms_df = start.vocabulary.selectExpr("int(term_id) AS row_no", "term")
        tables = {"blocks": state.blocks.select("first_row", "sums"), "terms": terms_df}
        save_model(
            state.layer_rows().coalesce(1), {"width": state.head.shape[1]}, path, tables
        )


def _load_state_tensors(spark: SparkSession, path: str) -> DataFrame:
    tensors_df, metadata, tables = load_model(spark, path)
    if "blocks" not in tables:
        return tensors_df
    embeddings_df = blocks_to_vectors(tables["blocks"], metadata["width"]).join(
        tables["terms"], "row_no"
    )
    return union_by_name(
        [tensors_df, embeddings_df.withColumn("tensor", lit(EMBEDDING))]
    )


def load_state(path: str, start: Network, config: TrainingConfig) -> Parameters:
    """Load a saved training state, validating that it matches the architecture and vocabulary of ``start``."""
    tensors_df = _load_state_tensors(start.parameters.spark, path)
    shapes = tensor_shapes(tensors_df)
    initial_state = config.with_optimizer(start.parameters)
    embedding_shape = shapes.pop(EMBEDDING)
    saved_vocab_df = tensors_df.where(col("tensor") == EMBEDDING).selectExpr(
        "row_no AS term_id", "term"
    )
    unmatched_df = (
        saved_vocab_df.unionByName(start.vocabulary)
        .groupBy("term_id", "term")
        .count()
        .where("count != 2")
    )
    if (
        shapes != {name: matrix.shape for name, matrix in initial_state.layers.items()}
        or not unmatched_df.isEmpty()
    ):
        raise ValueError(f"The run in {path} has another architecture or vocabulary")
    return Parameters.from_rows(tensors_df, *embedding_shape)


def _folder_name(kind: str, epoch: int) -> str:
    return f"{kind}-{epoch:04d}-{uuid.uuid4().hex[:8]}"


class TrainingRun:
    """A training run directory, holding checkpoints and a commit log with one entry per completed epoch.

    Each checkpoint is written before its log entry, so the log never references incomplete weights.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = require_path(path)
        self._journal = CommitLog(spark, f"{self._path}/epochs")

    def train(
        self,
        start: Network,
        examples_df: DataFrame,
        config: TrainingConfig,
        resumable: bool = False,
        stop_after: int | None = None,
        baseline_loss: float | None = None,
    ) -> None:
        """Train ``start`` on examples in :class:`Trainer` format until the last configured epoch or ``stop_after``.

        A ``resumable`` run resumes from the last completed epoch in the directory and saves its full state after every
        epoch. Other runs start from scratch and save only candidates for the final weights. If ``baseline_loss`` gives
        the validation loss of the initial weights, they are included as the candidate for epoch 0.
        """
        if has_model(self._spark, self._path):
            raise FileExistsError(
                f"{self._path} holds a saved model, which would hide the one that is trained now"
            )
        entries = list(self._journal.latest or []) if resumable else []
        completed_epochs = entries[-1]["epoch"] if entries else 0
        last_epoch = min(
            config.epochs, config.epochs if stop_after is None else stop_after
        )
        if completed_epochs >= last_epoch:
            return
        state = (
            self._resume(entries[-1], start, config)
            if completed_epochs
            else config.with_optimizer(start.parameters)
        )
        if baseline_loss is not None and not entries:
            entries = [
                {
                    "epoch": 0,
                    "valid_loss": baseline_loss,
                    "saved": True,
                    "checkpoint": _folder_name("epoch", 0),
                }
            ]
            self._commit(start, config, state, entries)
        trainer = Trainer(examples_df, config, config.shards)

        # Save each epoch in the background while the next one trains.
        with ThreadPoolExecutor(1) as writer_pool:
            pending_commit = None
            for epoch in trainer.epochs(state, completed_epochs + 1, last_epoch):
                entries = [
                    *entries,
                    self._entry(
                        epoch, entries, config, resumable, epoch.number == last_epoch
                    ),
                ]
                log.info("%s: %s", self._path, entries[-1])
                if pending_commit:
                    pending_commit.result()
                pending_commit = submit(
                    self._spark,
                    writer_pool,
                    self._commit,
                    start,
                    config,
                    epoch.parameters,
                    entries,
                )
            pending_commit.result()

    def history(self) -> DataFrame:
        """Return each completed epoch's losses, accuracies, and whether its weights were ``saved`` as the model."""
        return self._spark.createDataFrame(
            pa.Table.from_pylist(self._journal.latest or [], _HISTORY_SCHEMA)
        ).coalesce(1)

    @property
    def model_path(self) -> str:
        """The path of the latest checkpoint saved as the model."""
        checkpoints = [
            entry["checkpoint"]
            for entry in self._journal.latest or []
            if entry["saved"]
        ]
        if not checkpoints:
            raise FileNotFoundError(f"{self._path} holds no finished training")
        return f"{self._path}/{checkpoints[-1]}"

    def model(self) -> Network:
        """Reload the model from its checkpoint."""
        return Network.load(self._spark, self.model_path)

    def save_as(self, path: str) -> None:
        """Copy the model to ``path``, overwriting any existing model. The weights stay on the executors."""
        weights_df, metadata, tables = load_model(self._spark, self.model_path)
        save_model(weights_df, metadata, path, tables)

    @staticmethod
    def _entry(
        epoch: EpochResult,
        history: list[dict],
        config: TrainingConfig,
        resumable: bool,
        is_last: bool,
    ) -> dict:
        if config.keep == "last" or epoch.valid.loss is None:
            should_save = is_last
        else:
            should_save = all(
                epoch.valid.loss < entry["valid_loss"] for entry in history
            )
        return {
            "epoch": epoch.number,
            "train_loss": epoch.train.loss,
            "train_accuracy": epoch.train.accuracy,
            "valid_loss": epoch.valid.loss,
            "valid_accuracy": epoch.valid.accuracy,
            "saved": should_save,
            "checkpoint": _folder_name("epoch", epoch.number) if should_save else None,
            "state": _folder_name("state", epoch.number) if resumable else None,
        }

    def _commit(
        self,
        start: Network,
        config: TrainingConfig,
        state: Parameters,
        entries: list[dict],
    ) -> None:
        if name := entries[-1].get("checkpoint"):
            save_weights(f"{self._path}/{name}", start, config, state)
        if name := entries[-1].get("state"):
            save_state(f"{self._path}/{name}", start, state)
        self._journal.append(entries)

    def _resume(
        self, entry: dict, start: Network, config: TrainingConfig
    ) -> Parameters:
        if not entry.get("state"):
            raise ValueError(f"The run in {self._path} was not started as resumable")
        return load_state(f"{self._path}/{entry['state']}", start, config)
