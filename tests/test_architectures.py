"""Tests for batched forward and backward passes against an unbatched reference and finite differences."""

import tracemalloc

import numpy as np
import pytest

from claimsift.models import architectures
from claimsift.models.architectures import Pooled, Recurrent
from claimsift.models.examples import Examples, sum_by_group
from claimsift.models.network import log_probabilities
from claimsift.models.tensors import check_shapes, infer_architecture
from tests.plain_network import reference_logits

SENTENCES = [[1, 2, 1], [], [4], [0, 3, 3, 2, 1, 4], [2, 2, 0]]
RECURRENT = [
    Recurrent("tanh", 3, (4,)),
    Recurrent("tanh", 3, (2, 3, 4)),
    Recurrent("tanh", 3, (2, 3, 2), bidirectional=True),
    Recurrent("lstm", 3, (4,), input_dropout=0.3),
    Recurrent("lstm", 3, (2, 3), bidirectional=True, output_dropout=0.5),
]


def make_batch(sentences):
    terms = np.array([term for sentence in sentences for term in sentence], dtype=int)
    return Examples(
        np.array([len(sentence) for sentence in sentences]),
        terms,
        np.zeros(len(sentences), int),
    )


def random_weights(architecture, classes):
    rng = np.random.default_rng(0)
    layers = {
        name: rng.normal(0, 0.6, shape)
        for name, shape in architecture.shapes(classes).items()
    }
    return layers, rng.normal(0, 1, (5, architecture.width))


@pytest.mark.parametrize("architecture", RECURRENT)
def test_batched_logits_match_unbatched_reference(architecture):
    layers, embeddings = random_weights(architecture, 3)
    logits, _ = architecture.forward(layers, embeddings, make_batch(SENTENCES))
    np.testing.assert_allclose(
        logits,
        [reference_logits(layers, embeddings[sentence]) for sentence in SENTENCES],
        atol=1e-12,
    )


@pytest.mark.parametrize("sentences", [SENTENCES, [[], []]], ids=["mixed", "all empty"])
@pytest.mark.parametrize("classes", [2, 3])
@pytest.mark.parametrize("architecture", [*RECURRENT, Pooled(3, 4)])
def test_gradients_match_finite_differences(architecture, classes, sentences):
    layers, embeddings = random_weights(architecture, classes)
    d_logits = np.random.default_rng(1).normal(size=(len(sentences), classes))

    def forward():
        return architecture.forward(
            layers, embeddings, make_batch(sentences), np.random.default_rng(2)
        )

    gradients, d_embeddings = forward()[1](d_logits)
    for matrix, gradient in [
        (embeddings, d_embeddings),
        *((layers[name], gradients[name]) for name in layers),
    ]:
        for index in np.ndindex(matrix.shape):
            original, losses = matrix[index], []
            for delta in (1e-6, -1e-6):
                matrix[index] = original + delta
                losses.append((forward()[0] * d_logits).sum())
            matrix[index] = original
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("architecture", [*RECURRENT, Pooled(3, 4)])
def test_infers_architecture_from_shapes(architecture):
    shapes = {**architecture.shapes(3), "embedding": (9, 3)}
    assert infer_architecture(shapes).shapes(3) == architecture.shapes(3)
    check_shapes(shapes, 3)
    with pytest.raises(ValueError, match="do not fit"):
        check_shapes({**shapes, "embedding": (9, 4)}, 3)


@pytest.mark.parametrize("rows", [0, 1, 300])
@pytest.mark.parametrize("width", [3, 256])
def test_sum_by_group_accumulates_in_row_order_for_any_width(rows, width):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(rows, width)).astype(np.float32)
    groups = rng.zipf(1.5, rows) % 40
    expected = np.zeros((50, width), np.float32)
    for group, row in zip(groups, values, strict=True):
        expected[group] += row
    np.testing.assert_array_equal(sum_by_group(values, groups, 50), expected)


@pytest.mark.parametrize("architecture", RECURRENT)
def test_float32_weights_do_not_downcast_float64_states(architecture):
    layers, inputs = random_weights(architecture, 3)
    layers_f32 = {name: matrix.astype(np.float32) for name, matrix in layers.items()}
    layers_f64 = {
        name: matrix.astype(np.float64) for name, matrix in layers_f32.items()
    }
    logits, expected = (
        architecture.token_logits(weights, inputs, np.array([2, 3]))
        for weights in (layers_f32, layers_f64)
    )
    np.testing.assert_allclose(logits, expected, rtol=0, atol=1e-13)


@pytest.mark.parametrize("architecture", RECURRENT[-2:])
def test_lstm_gradients_are_independent_of_timestep_chunk_size(
    architecture, monkeypatch
):
    layers, embeddings = random_weights(architecture, 3)

    def compute_gradients(cached_positions: int) -> tuple:
        monkeypatch.setattr(architectures, "_CACHED_POSITIONS", cached_positions)
        logits, backward = architecture.forward(
            layers, embeddings, make_batch(SENTENCES)
        )
        return backward(np.ones_like(logits))

    for cached_positions in (1, 5):
        np.testing.assert_equal(
            compute_gradients(cached_positions), compute_gradients(1000)
        )


def test_lstm_backward_pass_does_not_copy_all_gates():
    architecture = Recurrent("lstm", 3, (32,), bidirectional=True)
    n_tokens = 20 * 200
    logits, backward = architecture.forward(
        *random_weights(architecture, 3), make_batch([[0, 1, 2, 3] * 50] * 20)
    )
    tracemalloc.start()
    backward(np.ones_like(logits))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * (n_tokens * 2 * 4 * 32 * logits.itemsize)


def peak_bytes(func) -> int:
    tracemalloc.start()
    func()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_lstm_gradients_reuse_gate_buffers():
    architecture = Recurrent("lstm", 3, (32,), bidirectional=True)
    n_tokens = 20 * 200
    logits, backward = architecture.forward(
        *random_weights(architecture, 3), make_batch([[0, 1, 2, 3] * 50] * 20)
    )
    assert (
        peak_bytes(lambda: backward(np.ones_like(logits)))
        < n_tokens * 2 * 4 * 32 * logits.itemsize
    )


@pytest.mark.parametrize(
    ("given", "carried"), [(300.0, 900.0), (400.0, 1000.0), (-1e30, -1000.0)]
)
def test_recurrent_gradient_is_clipped_only_beyond_threshold(given, carried):
    layers = {
        "forward1": np.array([[1, 3, 0]], np.float32),
        "output": np.array([[1, 0]], np.float32),
    }
    _, backward = Recurrent("tanh", 1, (1,)).forward(
        layers, np.zeros((2, 1), np.float32), make_batch([[0, 1]])
    )
    assert backward(np.array([[given]], np.float32))[1][0, 0] == carried


@pytest.mark.parametrize(
    "sentences", [SENTENCES * 30, SENTENCES, [[], []]], ids=["many", "few", "all empty"]
)
@pytest.mark.parametrize("architecture", [*RECURRENT, Pooled(3, 4)])
def test_inference_logits_match_forward_pass(architecture, sentences):
    args = *random_weights(architecture, 3), make_batch(sentences)
    np.testing.assert_array_equal(
        architecture.logits(*args), architecture.forward(*args)[0]
    )


def test_inference_does_not_retain_lstm_gates():
    architecture = Recurrent("lstm", 3, (32,), bidirectional=True)
    n_tokens = 20 * 200
    args = *random_weights(architecture, 3), make_batch([[0, 1, 2, 3] * 50] * 20)
    assert (
        peak_bytes(lambda: log_probabilities(architecture, *args))
        < n_tokens * 2 * 4 * 32 * 8 / 2
    )


@pytest.mark.parametrize("architecture", RECURRENT)
def test_batches_with_equal_lengths_reuse_cached_layout_but_not_terms(
    architecture, monkeypatch
):
    (layers, embeddings), layout_calls, timeline_cls = (
        random_weights(architecture, 3),
        [],
        architectures._Timeline,
    )
    monkeypatch.setattr(
        architectures,
        "_Timeline",
        lambda batch: layout_calls.append(batch) or timeline_cls(batch),
    )
    for shift in range(4):
        sentences = [
            [(term + shift) % 5 for term in sentence] for sentence in SENTENCES
        ]
        logits, backward = architecture.forward(
            layers, embeddings, make_batch(sentences)
        )
        backward(np.ones_like(logits))
        np.testing.assert_allclose(
            logits,
            [reference_logits(layers, embeddings[terms]) for terms in sentences],
            atol=1e-12,
        )
    assert len(layout_calls) <= 1
