"""The arithmetic of the two network families on one mini-batch, as it runs inside a task.

Every layer is one matrix whose last column is the bias. ``forward`` returns the logits and a function that turns
their gradient into the gradients of the layers and of the term vectors. It reuses the memory of the forward pass, so
it can be called only once. ``logits`` returns the same logits without dropout, and keeps nothing for a gradient.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import ClassVar, Literal

import numpy as np

from claimsift.models.examples import Examples, sum_by_group
from claimsift.models.parameters import Layers

Shapes = dict[str, tuple[int, int]]
Backward = Callable[[np.ndarray], tuple[Layers, np.ndarray]]

# Over thousands of tokens a gradient can grow without bound, so what one step hands to the step before is clipped.
_MAX_RECURRENT_GRADIENT = 1e3
# The gates of about this many positions, with their gradients, fit the processor's cache.
_CACHED_POSITIONS = 96
_CACHE_LINE_BYTES = 64
# So many timelines are remembered, each of at most so many examples and positions together.
_REMEMBERED_TIMELINES = 128
_REMEMBERED_SIZE = 2048


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """An empty array whose rows begin at cache lines if their width allows, which suits vector instructions."""
    if shape[-1] * dtype.itemsize % _CACHE_LINE_BYTES:
        return np.empty(shape, dtype)
    memory = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, memory, -memory.ctypes.data % _CACHE_LINE_BYTES)


def _affine(matrix: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ matrix[:, :-1].T + matrix[:, -1]


def _affine_gradient(d_outputs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([d_outputs.T @ inputs, d_outputs.sum(0)])


def _init_random_layers(shapes: Shapes, rng: np.random.Generator) -> Layers:
    layers = {
        name: rng.uniform(-1, 1, shape).astype(np.float32) / shape[1] ** 0.5
        for name, shape in shapes.items()
    }
    for matrix in layers.values():
        matrix[:, -1] = 0
    return layers


def _dropout_mask(
    shape: tuple[int, ...], rate: float, rng: np.random.Generator | None
) -> np.ndarray | int:
    if not (rng and rate):
        return 1
    mask = (rng.random(shape, np.float32) >= rate).astype(np.float32)
    mask *= 1 / np.float32(1 - rate)
    return mask


class _Timeline:
    """A batch laid out step by step without padding: longest example first, so each step holds a prefix of them."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        firsts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        starts = np.cumsum(active) - active
        step = np.repeat(np.arange(len(active)), active)
        row = np.arange(len(step)) - starts[step]
        self.steps = [
            slice(start, start + size)
            for start, size in zip(starts.tolist(), active.tolist(), strict=True)
        ]
        # Each position's token, counted through the examples as they were given.
        self.tokens = firsts[row] + step
        # For each position: that of the same example read backwards, and that of the step before (if it has one).
        self.mirror = starts[lengths[row] - 1 - step] + row
        self.before = starts[step - 1] + row
        self.nonempty = order[lengths > 0]
        self.last = starts[lengths[lengths > 0] - 1] + np.arange(len(self.nonempty))
        self._mirrored = self.rows(2, np.arange(len(step)))

    def rows(self, directions: int, reads: np.ndarray | None = None) -> np.ndarray:
        """For each position and direction, its row in a table with one row for each token and direction.

        With ``reads``, the token at position p is number ``reads[p]`` of the table, and not number p.
        """
        if reads is None:
            return (
                self._mirrored
                if directions == 2
                else np.arange(len(self.tokens))[:, None]
            )
        if directions == 1:
            return reads[:, None]
        rows = np.empty((len(reads), 2), np.intp)
        rows[:, 0], rows[:, 1] = 2 * reads, 2 * reads[self.mirror] + 1
        return rows

    def mirrored(self, values: np.ndarray) -> np.ndarray:
        """Values of shape (positions, directions, width), with those of the backward direction in the other order."""
        return (
            values
            if values.shape[1] == 1
            else values.reshape(-1, values.shape[2]).take(self._mirrored, axis=0)
        )

    def shifted(
        self, states: np.ndarray, positions: slice, out: np.ndarray
    ) -> np.ndarray:
        """Write the preceding state of some whole steps' positions, zero at the first step. They are the first axis."""
        states.take(self.before[positions], 0, out, "clip")
        if not positions.start:
            out[: len(self.nonempty)] = 0
        return out

    def stretches(self) -> Iterator[tuple[slice, list[slice]]]:
        """The steps, a few at a time: their positions, and each step's place among those."""
        for _, run in groupby(self.steps, lambda step: step.start // _CACHED_POSITIONS):
            steps = list(run)
            start = steps[0].start
            yield slice(start, steps[-1].stop), [
                slice(step.start - start, step.stop - start) for step in steps
            ]


@lru_cache(_REMEMBERED_TIMELINES)
def _get_cached_timeline(lengths: tuple[int, ...]) -> _Timeline:
    return _Timeline(np.array(lengths, np.int64))


def _get_timeline(lengths: np.ndarray) -> _Timeline:
    """Training batches hold examples of similar length, so most of them are laid out like an earlier one."""
    if len(lengths) + lengths.sum() > _REMEMBERED_SIZE:
        return _Timeline(lengths)
    return _get_cached_timeline(tuple(lengths.tolist()))


class _RecurrentMatmul:
    """Multiplies the rows of one step, of shape (examples, directions, size), by each direction's matrix."""

    def __init__(self, matrices: np.ndarray, timeline: _Timeline):
        directions, _, width = matrices.shape
        self._matrices = _empty_aligned(matrices.shape, matrices.dtype)
        self._matrices[...] = matrices
        self._buffer = _empty_aligned(
            (len(timeline.nonempty), directions, width), matrices.dtype
        )
        self._size = None

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """The products, which the next call overwrites."""
        if self._size != len(rows):
            self._size, self._products = len(rows), self._buffer[: len(rows)]
            self._by_direction = self._products.swapaxes(0, 1)
        np.matmul(rows.swapaxes(0, 1), self._matrices, self._by_direction)
        return self._products

    def clipped(self, rows: np.ndarray) -> np.ndarray:
        """The same, within the bounds for a carried gradient. Their norm nearly always shows that they are."""
        products = self(rows)
        if np.vdot(products, products) < _MAX_RECURRENT_GRADIENT**2:
            return products
        return np.clip(
            products, -_MAX_RECURRENT_GRADIENT, _MAX_RECURRENT_GRADIENT, out=products
        )


def _tanh_cell(
    sums: np.ndarray,
    reads: np.ndarray,
    recurrent: np.ndarray,
    timeline: _Timeline,
    learning: bool,
) -> tuple[np.ndarray, Callable | None]:
    """The states, of shape (positions, directions, units), for the rows of input ``sums`` that ``reads`` names.

    In this layout a step is one stretch of memory, on which NumPy's small operations are several times as fast.
    """
    states = sums.take(reads, axis=0)
    onward = _RecurrentMatmul(recurrent.transpose(0, 2, 1), timeline)
    state = None
    for step in timeline.steps:
        total = states[step]
        if state is not None:
            total += onward(state[: len(total)])
        state = np.tanh(total, out=total)

    def backward(d_states: np.ndarray) -> np.ndarray:
        slope = np.square(states)
        back = _RecurrentMatmul(recurrent, timeline)
        carried = d_states[:0]
        np.subtract(1, slope, out=slope)
        for step in reversed(timeline.steps):
            d_total = d_states[step]
            continuing = (
                d_total if len(carried) == len(d_total) else d_total[: len(carried)]
            )
            continuing += carried
            d_total *= slope[step]
            if step.start:
                carried = back.clipped(d_total)
        return d_states

    return states, backward if learning else None


def _lstm_cell(
    sums: np.ndarray,
    reads: np.ndarray,
    recurrent: np.ndarray,
    timeline: _Timeline,
    learning: bool,
) -> tuple[np.ndarray, Callable | None]:
    """Like :func:`_tanh_cell`, for sums in four blocks: input gate, forget gate, candidate, output gate.

    A step's sums are formed in one small buffer, and ``sums`` is overwritten. The gradients of the sums take the place
    of the gates, which are in the cache just then. Unless ``learning``, all stretches share one place for their gates.
    """
    directions, width, units = recurrent.shape
    # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one call serves all four blocks and cannot overflow. Halving is exact,
    # so it is done once to the parts of the sums, and not in every step.
    halves = np.repeat([0.5, 0.5, 1, 0.5], units).astype(sums.dtype)
    sums *= halves
    onward = _RecurrentMatmul(recurrent.transpose(0, 2, 1) * halves, timeline)
    stretches = list(timeline.stretches())
    totals = _empty_aligned((len(timeline.nonempty), directions, width), sums.dtype)
    longest = max((steps[-1].stop for _, steps in stretches), default=0)
    kept = len(reads) if learning else longest
    # The matrix products want the four blocks side by side, and everything else wants each in one piece.
    blocks = _gate_blocks(totals)
    gates = _empty_aligned((kept, directions, width), sums.dtype)
    cells, squashed = _empty_aligned((2, kept, directions, units), sums.dtype)
    states = _empty_aligned((*reads.shape, units), sums.dtype)
    half = np.array(0.5, sums.dtype)
    cell = None
    state = None
    for stretch, steps in stretches:
        place = stretch if learning else slice(steps[-1].stop)
        own_gates = _contiguous_gate_blocks(gates[place])
        own_cells = cells[place]
        own_squashed = squashed[place]
        own_reads = reads[stretch]
        own_states = states[stretch]
        for step in steps:
            size = step.stop - step.start
            total, own = (
                sums.take(own_reads[step], 0, totals[:size], "clip"),
                own_gates[:, step],
            )
            if state is not None:
                total += onward(state[:size])
            np.tanh(total, total)
            own[...] = blocks[:, :size]
            admit, forget, candidate, emit = own[0], own[1], own[2], own[3]
            for gate in (admit, forget, emit):
                gate *= half
                gate += half
            remembered = None if cell is None else forget * cell[:size]
            cell = np.multiply(admit, candidate, own_cells[step])
            if remembered is not None:
                cell += remembered
            state = np.multiply(
                emit, np.tanh(cell, own_squashed[step]), own_states[step]
            )

    def backward(d_states: np.ndarray) -> np.ndarray:
        back = _RecurrentMatmul(recurrent, timeline)
        carried_state = d_states[:0]
        carried_cell = d_states[:0]
        buffer = _empty_aligned((7, longest, directions, units), gates.dtype)
        for stretch, steps in reversed(stretches):
            d_outputs = d_states[stretch]
            d_totals = gates[stretch]
            work = buffer[:, : len(d_totals)]
            d_blocks = _gate_blocks(d_totals)
            d_gates = work[:4]
            through = work[4]
            forget = work[5]
            _compute_gate_derivatives(
                _contiguous_gate_blocks(d_totals),
                timeline.shifted(cells, stretch, work[6]),
                squashed[stretch],
                work,
            )
            for step in reversed(steps):
                d_state = d_outputs[step]
                d_cell = through[step]
                own = d_gates[:, step]
                continuing = d_state[: len(carried_state)]
                continuing += carried_state
                d_cell *= d_state
                continuing = d_cell[: len(carried_cell)]
                continuing += carried_cell
                for block, factor in enumerate((d_cell, d_cell, d_cell, d_state)):
                    d_gate = own[block]
                    d_gate *= factor
                d_blocks[:, step] = own
                if stretch.start + step.start:
                    carried_state = back.clipped(d_totals[step])
                    carried_cell = d_cell * forget[step]
        return gates

    return states, backward if learning else None


def _gate_blocks(sums: np.ndarray) -> np.ndarray:
    """A view of sums with their four blocks as the first axis."""
    return sums.reshape(*sums.shape[:2], 4, sums.shape[2] // 4).transpose(2, 0, 1, 3)


def _contiguous_gate_blocks(sums: np.ndarray) -> np.ndarray:
    """The memory of sums in the shape of :func:`_gate_blocks`, but with each block in one piece."""
    return sums.reshape(4, *sums.shape[:2], sums.shape[2] // 4)


def _compute_gate_derivatives(
    gates: np.ndarray, earlier: np.ndarray, squashed: np.ndarray, out: np.ndarray
) -> None:
    """Write the slopes of the cell by the first three sums, and of the state by the fourth and by the cell.

    The slope of the cell by the ``earlier`` cell follows as the sixth, and the gates are used up.
    """
    admit = gates[0]
    forget = gates[1]
    candidate = gates[2]
    emit = gates[3]
    pairs = (admit, candidate), (forget, earlier), (candidate, admit), (emit, squashed)
    through, one = out[4], np.array(1, gates.dtype)
    for block, (gate, partner) in enumerate(pairs):
        slope = np.subtract(one, gate, out[block])
        slope *= np.add(gate, one, gate) if gate is candidate else gate
        slope *= partner
    np.subtract(one, np.multiply(squashed, squashed, through), through)
    through *= emit
    out[5] = forget


def _concat_directions(states: np.ndarray, timeline: _Timeline) -> np.ndarray:
    """One row per position, with the states that each direction had at its token."""
    return timeline.mirrored(states).reshape(len(states), math.prod(states.shape[1:]))


def _final_states(states: np.ndarray, timeline: _Timeline, examples: int) -> np.ndarray:
    """One row per example, with the last state of each direction, or zeros if it is empty."""
    summary = np.zeros((examples, *states.shape[1:]), states.dtype)
    summary[timeline.nonempty] = states[timeline.last]
    return summary.reshape(examples, math.prod(states.shape[1:]))


@dataclass(frozen=True)
class Recurrent:
    """Embeddings, recurrent layers of ``units`` units per direction, and a linear output on the final states.

    States start at zero and each direction is read at its last real token, so no other example affects a result.
    """

    cell: Literal["tanh", "lstm"]
    width: int
    units: tuple[int, ...]
    bidirectional: bool = False
    input_dropout: float = 0.0
    output_dropout: float = 0.0
    embedding_scale: ClassVar[float] = 0.2

    @property
    def _directions(self) -> tuple[str, ...]:
        return ("forward", "backward") if self.bidirectional else ("forward",)

    def shapes(self, classes: int) -> Shapes:
        """The layer matrices. A recurrent one has columns for the input, the previous state and the bias."""
        shapes, inputs = {}, self.width
        for depth, units in enumerate(self.units, 1):
            for direction in self._directions:
                shapes[f"{direction}{depth}"] = (
                    units * (4 if self.cell == "lstm" else 1),
                    inputs + units + 1,
                )
            inputs = units * len(self._directions)
        return {**shapes, "output": (classes, inputs + 1)}

    def initial_layers(self, classes: int, rng: np.random.Generator) -> Layers:
        """Random layers that start out remembering, so that a cue in mid-sentence reaches the output from the start.

        An LSTM gets open forget gates (Jozefowicz et al., 2015), and a tanh layer nearly the identity as its
        recurrence (Le et al., 2015) and weak inputs, which keep it from saturating.
        """
        layers = _init_random_layers(self.shapes(classes), rng)
        for depth, units in enumerate(self.units, 1):
            for matrix in (
                layers[f"{direction}{depth}"] for direction in self._directions
            ):
                if self.cell == "lstm":
                    matrix[units : 2 * units, -1] = 2
                else:
                    matrix *= 0.3
                    matrix[:, -units - 1 : -1] = 0.95 * np.eye(units)
        return layers

    def forward(
        self,
        layers: Layers,
        vectors: np.ndarray,
        batch: Examples,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, Backward]:
        """The logits of a batch. Dropout applies only if ``rng`` is given."""
        timeline = _get_timeline(batch.lengths)
        terms = batch.terms[timeline.tokens]
        inputs, reads, input_mask, backwards = vectors, terms, None, []
        if rng and self.input_dropout:
            input_mask = _dropout_mask(
                (len(reads), self.width), self.input_dropout, rng
            )
            inputs, reads = vectors[reads] * input_mask, None
        for depth in range(1, len(self.units) + 1):
            states, layer_backward = self._layer(layers, depth, inputs, reads, timeline)
            backwards.append(layer_backward)
            if depth < len(self.units):
                inputs = _concat_directions(states, timeline)
                reads = None
        (_, directions, units), summary = states.shape, _final_states(
            states, timeline, len(batch)
        )
        output_mask = _dropout_mask(summary.shape, self.output_dropout, rng)
        summary *= output_mask

        def backward(d_logits: np.ndarray) -> tuple[Layers, np.ndarray]:
            gradients = {"output": _affine_gradient(d_logits, summary)}
            d_summary = (d_logits @ layers["output"][:, :-1] * output_mask)[
                timeline.nonempty
            ]
            d_states = np.zeros_like(states)
            d_states[timeline.last] = d_summary.reshape(-1, directions, units)
            for layer_backward, below in zip(
                backwards[:0:-1], self.units[-2::-1], strict=True
            ):
                d_states = timeline.mirrored(
                    layer_backward(d_states, gradients).reshape(-1, directions, below)
                )
            d_inputs = backwards[0](d_states, gradients)
            if input_mask is not None:
                d_inputs = sum_by_group(d_inputs * input_mask, terms, len(vectors))
            return gradients, d_inputs

        return _affine(layers["output"], summary), backward

    def logits(
        self, layers: Layers, vectors: np.ndarray, batch: Examples
    ) -> np.ndarray:
        """The logits of a batch that is only scored."""
        timeline = _Timeline(batch.lengths)
        states = self._top_states(
            layers, vectors, batch.terms[timeline.tokens], timeline
        )
        return _affine(layers["output"], _final_states(states, timeline, len(batch)))

    def token_logits(
        self, layers: Layers, inputs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """The output layer applied to the states at every token, for one input per token of consecutive sequences."""
        timeline = _Timeline(lengths)
        states = self._top_states(layers, inputs[timeline.tokens], None, timeline)
        return _affine(layers["output"], _concat_directions(states, timeline))[
            np.argsort(timeline.tokens)
        ]

    def _top_states(
        self,
        layers: Layers,
        inputs: np.ndarray,
        reads: np.ndarray | None,
        timeline: _Timeline,
    ) -> np.ndarray:
        states = self._layer(layers, 1, inputs, reads, timeline, learning=False)[0]
        for depth in range(2, len(self.units) + 1):
            states = self._layer(
                layers,
                depth,
                _concat_directions(states, timeline),
                None,
                timeline,
                learning=False,
            )[0]
        return states

    def _layer(
        self,
        layers: Layers,
        depth: int,
        inputs: np.ndarray,
        reads: np.ndarray | None,
        timeline: _Timeline,
        learning: bool = True,
    ) -> tuple[np.ndarray, Callable | None]:
        """Run all directions of a layer at once, on one input per position.

        With ``reads``, position p takes ``inputs[reads[p]]`` instead, so that a repeated word is projected only once.
        """
        names = [f"{direction}{depth}" for direction in self._directions]
        matrices = [layers[name] for name in names]
        size = inputs.shape[1]
        recurrent = np.array(
            [matrix[:, size:-1] for matrix in matrices],
            np.result_type(inputs, *matrices),
        )
        directions, width, _ = recurrent.shape
        sums = _empty_aligned((len(inputs), directions, width), recurrent.dtype)
        for direction, matrix in enumerate(matrices):
            np.matmul(inputs, matrix[:, :size].T, out=sums[:, direction])
        sums += np.array([matrix[:, -1] for matrix in matrices])
        rows = timeline.rows(directions, reads)
        cell = _lstm_cell if self.cell == "lstm" else _tanh_cell
        states, cell_backward = cell(
            sums.reshape(-1, width), rows, recurrent, timeline, learning
        )

        def backward(d_states: np.ndarray, gradients: Layers) -> np.ndarray:
            d_sums, d_inputs = cell_backward(d_states), []
            earlier = timeline.shifted(states, slice(None), np.empty_like(states))
            if reads is None:
                d_projected = timeline.mirrored(d_sums)
            else:
                d_projected = sum_by_group(
                    d_sums.reshape(-1, width), rows.ravel(), len(inputs) * directions
                )
                d_projected = d_projected.reshape(-1, directions, width)
            d_biases = d_projected.sum(0)
            for direction, (name, matrix) in enumerate(
                zip(names, matrices, strict=True)
            ):
                gradients[name] = gradient = np.empty(matrix.shape, d_sums.dtype)
                np.matmul(d_projected[:, direction].T, inputs, out=gradient[:, :size])
                np.matmul(
                    d_sums[:, direction].T,
                    earlier[:, direction],
                    out=gradient[:, size:-1],
                )
                gradient[:, -1] = d_biases[direction]
                d_inputs.append(d_projected[:, direction] @ matrix[:, :size])
            return (
                np.add(*d_inputs, out=d_inputs[0])
                if self.bidirectional
                else d_inputs[0]
            )

        return states, backward if learning else None


@dataclass(frozen=True)
class Pooled:
    """The mean of the embeddings, one layer of rectified units and a linear output.

    For two classes the output is a single logit, that of the second class.
    """

    width: int
    hidden: int
    embedding_scale: ClassVar[float] = 0.05

    def shapes(self, classes: int) -> Shapes:
        """The layer matrices."""
        return {
            "hidden": (self.hidden, self.width + 1),
            "output": (1 if classes == 2 else classes, self.hidden + 1),
        }

    def initial_layers(self, classes: int, rng: np.random.Generator) -> Layers:
        """Random layers; a positive bias starts all the rectified units in their active range."""
        layers = _init_random_layers(self.shapes(classes), rng)
        layers["hidden"][:, -1] = 0.1
        return layers

    def forward(
        self,
        layers: Layers,
        vectors: np.ndarray,
        batch: Examples,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, Backward]:
        """The logits of a batch."""
        owners = batch.owners
        lengths = np.maximum(batch.lengths, 1).astype(vectors.dtype)[:, None]
        means = sum_by_group(vectors[batch.terms], owners, len(batch)) / lengths
        hidden = np.maximum(_affine(layers["hidden"], means), 0)
        outputs = _affine(layers["output"], hidden)

        def backward(d_logits: np.ndarray) -> tuple[Layers, np.ndarray]:
            d_outputs = d_logits[:, -outputs.shape[1] :]
            d_hidden = d_outputs @ layers["output"][:, :-1] * (hidden > 0)
            d_means = d_hidden @ layers["hidden"][:, :-1] / lengths
            gradients = {
                "output": _affine_gradient(d_outputs, hidden),
                "hidden": _affine_gradient(d_hidden, means),
            }
            return gradients, sum_by_group(d_means[owners], batch.terms, len(vectors))

        return (
            np.hstack([np.zeros_like(outputs), outputs])
            if outputs.shape[1] == 1
            else outputs
        ), backward

    def logits(
        self, layers: Layers, vectors: np.ndarray, batch: Examples
    ) -> np.ndarray:
        """The logits of a batch that is only scored."""
        return self.forward(layers, vectors, batch)[0]


Architecture = Recurrent | Pooled
