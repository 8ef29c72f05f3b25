"""Unbatched reference implementation of a recurrent classifier that processes one token at a time."""

import numpy as np


def _sigmoid(values):
    return 1 / (1 + np.exp(-values))


def reference_states(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the initial zero state followed by the hidden state after each input."""
    hidden_size = weights.shape[1] - inputs.shape[1] - 1
    states = [np.zeros(hidden_size)]
    cell = np.zeros(hidden_size)
    for vector in inputs:
        preactivations = weights @ np.concatenate([vector, states[-1], [1]])
        if len(preactivations) == hidden_size:
            states.append(np.tanh(preactivations))
        else:
            input_gate, forget_gate, candidate, output_gate = np.split(
                preactivations, 4
            )
            cell = _sigmoid(forget_gate) * cell + _sigmoid(input_gate) * np.tanh(
                candidate
            )
            states.append(_sigmoid(output_gate) * np.tanh(cell))
    return np.array(states)


def reference_logits(layers: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Compute the logits for one sentence, given one input vector per token."""
    depth = 1
    while f"forward{depth}" in layers:
        forward = reference_states(layers[f"forward{depth}"], inputs)
        final_states = [forward[-1]]
        outputs = [forward[1:]]
        if f"backward{depth}" in layers:
            backward = reference_states(layers[f"backward{depth}"], inputs[::-1])
            final_states = [*final_states, backward[-1]]
            outputs = [*outputs, backward[:0:-1]]
        inputs, depth = np.hstack(outputs), depth + 1
    return layers["output"] @ np.concatenate([*final_states, [1]])
