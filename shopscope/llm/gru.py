"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of T steps with one input vector per step and gives one logit
per window. Arrays are time-major: (steps, windows, channels).
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def new_weights(inputs: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    weights = {}
    for way in "fb":
        weights[f"{way}_in"] = draw.normal(0, 0.3, (inputs, 3 * hidden))
        weights[f"{way}_state"] = draw.normal(0, 0.3, (hidden, 3 * hidden))
        weights[f"{way}_bias"] = np.zeros(3 * hidden)
    weights["attend"] = draw.normal(0, 0.3, 2 * hidden)
    weights["out"] = draw.normal(0, 0.3, 2 * hidden)
    weights["out_bias"] = np.zeros(1)
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _run(x: np.ndarray, mask: np.ndarray, weights: dict, way: str, trace: list | None) -> np.ndarray:
    """Hidden states of one direction; steps without a word leave the state as it is."""
    state = weights[f"{way}_state"]
    size = len(state)
    gates_in = x @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    states = np.zeros((*x.shape[:2], size), np.float32)
    h = np.zeros((x.shape[1], size), np.float32)
    for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
        from_state = h @ state
        both = sigmoid(gates_in[t, :, : 2 * size] + from_state[:, : 2 * size])
        reset, keep = both[:, :size], both[:, size:]
        fresh = np.tanh(gates_in[t, :, 2 * size :] + reset * from_state[:, 2 * size :])
        following = h + mask[t][:, None] * (1 - keep) * (fresh - h)
        if trace is not None:
            trace.append((t, h, from_state[:, 2 * size :], reset, keep, fresh))
        states[t] = h = following
    return states


def _pool(states: np.ndarray, mask: np.ndarray, weights: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = np.where(mask > 0, states @ weights["attend"], -1e9)
    share = np.exp(scores - scores.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[..., None] * states).sum(axis=0)
    return pooled @ weights["out"] + weights["out_bias"], pooled, share


def logits(x: np.ndarray, mask: np.ndarray, weights: dict) -> np.ndarray:
    states = np.concatenate([_run(x, mask, weights, way, None) for way in "fb"], axis=2)
    return _pool(states, mask, weights)[0]


def gradients(x: np.ndarray, mask: np.ndarray, target: np.ndarray, weights: dict) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss for all weights."""
    traces = {"f": [], "b": []}
    states = np.concatenate([_run(x, mask, weights, way, traces[way]) for way in "fb"], axis=2)
    logit, pooled, share = _pool(states, mask, weights)
    error = (sigmoid(logit) - target) / len(target)
    grads = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["out"]
    to_share = (states * to_pooled).sum(axis=2)
    to_score = share * (to_share - (share * to_share).sum(axis=0))
    grads["attend"] = np.einsum("tn,tnh->h", to_score, states)
    to_states = share[..., None] * to_pooled + to_score[..., None] * weights["attend"]
    size = states.shape[2] // 2
    for i, way in enumerate("fb"):
        state = weights[f"{way}_state"]
        to_gates = np.zeros((*x.shape[:2], 3 * size), np.float32)
        grads[f"{way}_state"] = np.zeros_like(state)
        carried = np.zeros((x.shape[1], size), np.float32)
        for t, h, candidate, reset, keep, fresh in reversed(traces[way]):
            total = carried + to_states[t, :, i * size : (i + 1) * size]
            used = mask[t][:, None]
            to_fresh = total * used * (1 - keep) * (1 - fresh**2)
            to_keep = -total * used * (fresh - h) * keep * (1 - keep)
            to_reset = to_fresh * candidate * reset * (1 - reset)
            to_gates[t] = np.concatenate([to_reset, to_keep, to_fresh], axis=1)
            from_state = np.concatenate([to_reset, to_keep, to_fresh * reset], axis=1)
            grads[f"{way}_state"] += h.T @ from_state
            carried = total * (1 - used * (1 - keep)) + from_state @ state.T
        grads[f"{way}_in"] = np.einsum("tni,tng->ig", x, to_gates)
        grads[f"{way}_bias"] = to_gates.sum(axis=(0, 1))
    return grads


class Adam:
    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in grads.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            mean, square = self.mean[k] / (1 - 0.9**self.turn), self.square[k] / (1 - 0.999**self.turn)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
