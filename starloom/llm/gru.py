"""A bidirectional gated recurrent unit (GRU) network that classifies each byte (Cho et al., 2014).

Sequences are processed in batches, so each time step is a few large numpy operations.
Byte arrays have shape (time, batch), and probabilities have shape (time, class, batch).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CROP_BYTES = 48
CROPS_PER_STEP = 128
LEARNING_RATE = 0.03
# Typical decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.99


class Network(NamedTuple):
    """GRU weights for both directions. The gate order is update, reset, candidate."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1

    @classmethod
    def random(
        cls, num_classes: int, units: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights, biasing the update gates low so the hidden state persists."""
        inputs = rng.normal(0, 0.1, (2, 3, 256, units))
        inputs[:, 0] -= 1
        recurrent = rng.normal(0, 0.5 / units**0.5, (2, 3, units, units))
        output = rng.normal(0, 1 / units**0.5, (2, num_classes, units))
        weights = inputs, recurrent, output, np.zeros((num_classes, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return per-byte class probabilities, zero for padding. `lengths` must be descending."""
        mask = np.arange(len(data))[:, None] < lengths
        batch_sizes = mask.sum(axis=1)
        logits = np.tile(self.bias, (len(data), 1, len(lengths)))
        for direction, timesteps in enumerate(_bidirectional_ranges(len(data))):
            state = self._blank_state(len(lengths))
            for t in timesteps:
                batch_size = batch_sizes[t]
                self._step(direction, data[t, :batch_size], state[:batch_size])
                logits[t, :, :batch_size] += (
                    self.output[direction] @ state[:batch_size].T
                )
        probabilities = _softmax(logits)
        probabilities *= mask[:, None]
        return probabilities

    def gradient(self, data: np.ndarray, labels: np.ndarray) -> "Network":
        """Backpropagate the mean per-byte cross-entropy through time, for unpadded sequences."""
        seq_len, batch_size = data.shape
        logits = np.tile(self.bias, (seq_len, 1, batch_size))
        history = [], []
        for direction, timesteps in enumerate(_bidirectional_ranges(seq_len)):
            state = self._blank_state(batch_size)
            for t in timesteps:
                prev_state, state = state, state.copy()
                gates, candidate_proj = self._step(direction, data[t], state)
                logits[t] += self.output[direction] @ state.T
                history[direction].append((t, prev_state, gates, candidate_proj, state))

        d_logits = _softmax(logits)
        d_logits[:, labels, np.arange(batch_size)] -= 1
        d_logits /= data.size
        gradient = Network(*map(np.zeros_like, self))
        gradient.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction in range(2):
            d_state = self._blank_state(batch_size)
            d_gates = np.empty((3, seq_len, *d_state.shape), d_state.dtype)
            recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
            for t, prev_state, gates, candidate_proj, state in reversed(
                history[direction]
            ):
                update, reset, candidate = gates
                gradient.output[direction] += d_logits[t] @ state
                d_state += d_logits[t].T @ self.output[direction]
                d_state_gated = d_state * update
                d_candidate = d_state_gated * (1 - candidate**2)
                d_candidate_proj = d_candidate * reset
                d_update = 2 * d_state_gated * (candidate - prev_state) * (1 - update)
                d_reset = 2 * d_candidate_proj * candidate_proj * (1 - reset)
                d_gates[:, t] = d_update, d_reset, d_candidate
                d_recurrent_proj = np.array([d_update, d_reset, d_candidate_proj])
                gradient.recurrent[direction] += prev_state.T @ d_recurrent_proj
                d_state += (d_recurrent_proj @ recurrent_transposed).sum(
                    axis=0
                ) - d_state_gated
            for gate, unit in np.ndindex(3, d_state.shape[1]):
                d_inputs = np.bincount(
                    data.ravel(), d_gates[gate, ..., unit].ravel(), 256
                )
                gradient.inputs[direction, gate, :, unit] = d_inputs
        return gradient

    def _blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((batch_size, self.output.shape[2]), self.output.dtype)

    def _step(
        self, direction: int, data: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance `state` in place by one byte.

        Return the gate activations and the candidate's recurrent projection before the reset gate.
        """
        gates = self.inputs[direction].take(data, axis=1)
        recurrent_proj = state @ self.recurrent[direction]
        # (1 + tanh x) / 2 equals sigmoid(2x), but is faster and cannot overflow.
        sigmoid_gates = gates[:2]
        sigmoid_gates += recurrent_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        update, reset, candidate = gates
        candidate += reset * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        state += update * (candidate - state)
        return gates, recurrent_proj[2]


def train(texts: Sequence[bytes], units: int, steps: int, seed: int = 0) -> Network:
    """Train with Adam on random crops of one text per class, sampling classes uniformly."""
    rng = np.random.default_rng(seed)
    network = Network.random(len(texts), units, rng)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    offsets = np.cumsum(lengths) - lengths
    first_moments, second_moments = (
        Network(*map(np.zeros_like, network)) for _ in _ADAM_BETAS
    )
    for step in range(1, steps + 1):
        labels = rng.integers(len(texts), size=CROPS_PER_STEP)
        positions = rng.integers(lengths[labels]) + np.arange(CROP_BYTES)[:, None]
        gradient = network.gradient(
            data[offsets[labels] + positions % lengths[labels]], labels
        )

        bias_correction = (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (
            1 - _ADAM_BETAS[0] ** step
        )
        step_size = (
            LEARNING_RATE * bias_correction * min(1, 2 * (steps - step + 1) / steps)
        )
        for weights, grad, m, v in zip(
            network, gradient, first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_BETAS[0]) * (grad - m)
            v += (1 - _ADAM_BETAS[1]) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _bidirectional_ranges(seq_len: int) -> tuple[range, range]:
    return range(seq_len), range(seq_len)[::-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
