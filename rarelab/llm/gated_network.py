"""NumPy gated recurrent unit (GRU) with a class-factored softmax, run by each task on its own documents.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014), and Mikolov et al.,
"Extensions of Recurrent Neural Network Language Model" (2011). Documents are symbol sequences
terminated by ``END`` and are processed in parallel along a batch dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rarelab.llm.batches import lengths_to_offsets

END = 0
TOKENS_PER_WINDOW = 8192
# Adam's beta1, beta2 and epsilon. Epsilon prevents full-size steps on vanishing gradients.
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-5


class Weights(NamedTuple):
    """Per-layer views into a flat parameter vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    inward: np.ndarray
    gate_bias: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations of one window, cached for the backward pass. The first axis is the time step."""

    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class GatedNetwork:
    """GRU architecture: the hidden size, and each class's start offset followed by the vocabulary size."""

    hidden: int
    class_offsets: np.ndarray

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, hidden: int, n_classes: int
    ) -> GatedNetwork:
        """Bin consecutive symbols into classes of equal total sqrt(count), so frequent symbols get small classes."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        boundaries = np.searchsorted(
            cumulative_mass, cumulative_mass[-1] * np.arange(1, n_classes) / n_classes
        )
        return cls(hidden, np.unique([0, *boundaries, len(counts)]))

    def unpack(self, vector: np.ndarray) -> Weights:
        """Split a flat parameter or gradient vector into per-layer views."""
        parts = np.split(
            vector, lengths_to_offsets(list(map(math.prod, self._shapes())))[1:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def initial(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution, with random embedding and GRU weights."""
        params = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self.unpack(params)
        rng = np.random.default_rng(seed)
        for layer in (weights.embedding, weights.inward, weights.recurrent):
            layer[:] = rng.normal(0, self.hidden**-0.5, layer.shape)
        # Spread the update gate biases so that hidden units retain state over a range of time scales.
        weights.gate_bias[: self.hidden, 0] = np.linspace(-1, 2, self.hidden)
        weights.classes[:, -1] = np.log(
            np.add.reduceat(counts, self.class_offsets[:-1])
        )
        weights.symbols[:, -1] = np.log(counts)
        return params

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss of a (steps, batch) window, its gradient truncated to the window, and the last state."""
        grad = np.zeros_like(params)
        weights = self.unpack(params)
        grads = self.unpack(grad)
        cache = _forward(weights, inputs, state)
        log_probs, state_grads = self._predict(weights, cache.after, targets, grads)
        _backward(weights, inputs, cache, state_grads, grads)
        return -float(log_probs.mean()), grad / inputs.size, cache.after[-1]

    def train(
        self,
        params: np.ndarray,
        symbols: np.ndarray,
        bptt_steps: int,
        learning_rates: np.ndarray,
    ) -> np.ndarray:
        """Return the parameters after one epoch of truncated BPTT, taking at most one Adam step per learning rate.

        Learning rates assume ``TOKENS_PER_WINDOW`` symbols per step and are scaled down for smaller, noisier batches.
        """
        batch_size = math.ceil(len(symbols) / (bptt_steps * len(learning_rates)))
        # Pad the last sequence by wrapping around to the start, so that no symbol is dropped.
        targets = np.resize(
            symbols, (batch_size, math.ceil(len(symbols) / batch_size))
        ).T
        inputs = np.resize(np.roll(symbols, 1), targets.T.shape).T
        params, state = params.copy(), np.zeros((self.hidden, batch_size), params.dtype)
        exp_avg = np.zeros_like(params)
        exp_avg_sq = np.zeros_like(params)
        for step, start in enumerate(range(0, len(targets), bptt_steps), 1):
            window = slice(start, start + bptt_steps)
            _, grad, state = self.gradient(
                params, inputs[window], targets[window], state
            )
            grad /= max(1.0, np.linalg.norm(grad))
            exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - _SMOOTHING) * (grad * grad - exp_avg_sq)
            lr = (
                float(learning_rates[step - 1])
                * min(1.0, targets[window].size / TOKENS_PER_WINDOW) ** 0.5
            )
            params -= (
                lr
                / (1 - _MOMENTUM**step)
                * exp_avg
                / (np.sqrt(exp_avg_sq / (1 - _SMOOTHING**step)) + _EPSILON)
            )
        return params

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-likelihood of each document, carrying the hidden state across windows."""
        weights = self.unpack(params)
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), params.dtype)
        position = 0
        while batch_size := np.count_nonzero(lengths > position):
            steps = np.arange(
                position,
                min(position + math.ceil(TOKENS_PER_WINDOW / batch_size), lengths[0]),
            )[:, None]
            indices = np.minimum(starts[:batch_size] + steps, len(symbols) - 1)
            states = _forward(weights, inputs[indices], state[:, :batch_size]).after
            log_probs, _ = self._predict(weights, states, symbols[indices])
            totals[order[:batch_size]] += log_probs.sum(
                axis=0, where=steps < lengths[:batch_size], dtype=np.float64
            )
            state = states[-1]
            position = position + len(steps)
        return totals

    def _shapes(self) -> list[tuple[int, int]]:
        hidden = self.hidden
        n_classes = len(self.class_offsets) - 1
        n_symbols = int(self.class_offsets[-1])
        gru_shapes = [
            (n_symbols, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
            (3 * hidden, hidden),
        ]
        return [*gru_shapes, (n_classes, hidden + 1), (n_symbols, hidden + 1)]

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(target | class) per target, and the state gradients if ``grads`` is given."""
        order = np.argsort(targets, axis=None, kind="stable")
        labels = targets.ravel()[order].astype(np.intp)
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        rows = np.ones((*targets.shape, self.hidden + 1), states.dtype)
        rows[..., :-1] = states.transpose(0, 2, 1)
        rows = rows.reshape(len(order), -1).take(order, axis=0)
        row_grads = grads and np.zeros_like(rows)

        row_offsets = np.searchsorted(labels, self.class_offsets)
        classes = np.repeat(np.arange(len(row_offsets) - 1), np.diff(row_offsets))
        log_probs = _log_softmax(
            weights.classes, rows, classes, grads and (grads.classes, row_grads)
        )
        for (start, end), (low, high) in zip(
            pairwise(row_offsets.tolist()), pairwise(self.class_offsets.tolist())
        ):
            if end > start and high - low > 1:
                row_slice = slice(start, end)
                vocab_slice = slice(low, high)
                grad_views = grads and (
                    grads.symbols[vocab_slice],
                    row_grads[row_slice],
                )
                log_probs[row_slice] += _log_softmax(
                    weights.symbols[vocab_slice],
                    rows[row_slice],
                    labels[row_slice] - low,
                    grad_views,
                )
        state_grads = (
            grads
            and row_grads.take(inverse, axis=0)
            .reshape(*targets.shape, -1)
            .transpose(0, 2, 1)[:, :-1]
        )
        return log_probs[inverse].reshape(targets.shape), state_grads


def _log_softmax(
    layer: np.ndarray, rows: np.ndarray, targets: np.ndarray, grads: tuple | None
) -> np.ndarray:
    """Return each row's target log-probability. Accumulate layer and row loss gradients into ``grads`` if given."""
    logits = layer @ rows.T
    logits -= logits.max(axis=0)
    target_indices = targets * len(rows) + np.arange(len(rows))
    target_logits = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if grads:
        layer_grads, row_grads = grads
        logits /= sum_exp
        logits.ravel()[target_indices] -= 1
        layer_grads += logits @ rows
        row_grads += logits.T @ layer
    return target_logits - np.log(sum_exp)


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    """Run the GRU forward pass over a window, resetting a sequence's hidden state wherever its input is ``END``."""
    hidden = len(state)
    embedded = weights.embedding.take(inputs, axis=0)
    gates = weights.inward @ embedded.transpose(0, 2, 1)
    gates += weights.gate_bias
    cache = _ForwardCache(
        embedded,
        gates,
        np.empty_like(gates),
        *np.empty((2, len(inputs), *state.shape), state.dtype),
    )
    for mask, gate, state_proj, prev_state, next_state in zip(
        (inputs != END).astype(state.dtype), *cache[1:]
    ):
        np.matmul(
            weights.recurrent, np.multiply(state, mask, out=prev_state), out=state_proj
        )
        update_and_reset = gate[: 2 * hidden]
        candidate = gate[2 * hidden :]
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and is cheaper to compute.
        update_and_reset += state_proj[: 2 * hidden]
        np.multiply(np.tanh(update_and_reset) + 1, 0.5, out=update_and_reset)
        np.tanh(
            candidate + update_and_reset[hidden:] * state_proj[2 * hidden :],
            out=candidate,
        )
        state = np.add(
            candidate,
            update_and_reset[:hidden] * (prev_state - candidate),
            out=next_state,
        )
    return cache


def _backward(
    weights: Weights,
    inputs: np.ndarray,
    cache: _ForwardCache,
    state_grads: np.ndarray,
    grads: Weights,
) -> None:
    """Backpropagate through the window and write the embedding and GRU gradients into ``grads``."""
    hidden = cache.after.shape[1]
    mask = (inputs != END).astype(cache.after.dtype)
    update, reset, candidate = (slice(i * hidden, (i + 1) * hidden) for i in range(3))
    gate_grads = np.empty_like(cache.gates)
    state_proj_grads = np.empty_like(cache.gates)
    d_next_state = 0
    for step in reversed(range(len(inputs))):
        gate = cache.gates[step]
        d_gate = gate_grads[step]
        d_state_proj = state_proj_grads[step]
        d_state = state_grads[step] + d_next_state
        d_direct = d_state * gate[update]
        d_gate[candidate] = (d_state - d_direct) * (1 - gate[candidate] ** 2)
        d_state_proj[candidate] = d_gate[candidate] * gate[reset]
        d_gate[update] = d_direct * (cache.before[step] - gate[candidate])
        d_gate[reset] = d_state_proj[candidate] * cache.recalled[step, candidate]
        d_gate[: 2 * hidden] *= 2 - 2 * gate[: 2 * hidden]
        d_state_proj[: 2 * hidden] = d_gate[: 2 * hidden]
        d_next_state = (d_direct + weights.recurrent.T @ d_state_proj) * mask[step]
    grads.recurrent[:] = (state_proj_grads @ cache.before.transpose(0, 2, 1)).sum(
        axis=0
    )
    grads.inward[:] = (gate_grads @ cache.embedded).sum(axis=0)
    grads.gate_bias[:, 0] = gate_grads.sum(axis=0).sum(axis=1)
    flat_indices = inputs.astype(np.intp)[..., None] * hidden + np.arange(hidden)
    np.add.at(
        grads.embedding.ravel(),
        flat_indices.ravel(),
        (gate_grads.transpose(0, 2, 1) @ weights.inward).ravel(),
    )
