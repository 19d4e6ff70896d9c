"""Bidirectional recurrent networks over symbol codes, trained by backpropagation through time.

Both networks read windows of codes, shape (length, batch), and keep states as (features,
batch), so that every step is one small matrix product and a few operations over whole rows.
Weights are plain dictionaries of numpy arrays, small enough to travel with a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(rng: np.random.Generator, symbols: int, hidden: int, gates: int, outputs: int) -> Weights:
    """Random weights of both directions (``f`` and ``b``) and of the output layer."""
    weights = {"out": rng.normal(0, 0.1, (outputs, 2 * hidden)), "bias": np.zeros((outputs, 1))}
    for way in "fb":
        weights["in_" + way] = rng.normal(0, 0.3, (gates * hidden, symbols))
        weights["re_" + way] = rng.normal(0, hidden**-0.5 / 2, (gates * hidden, hidden))
    return {name: w.astype(np.float32) for name, w in weights.items()}


def outputs_of(weights: Weights, codes: np.ndarray, cell: Callable) -> np.ndarray:
    """The output layer at every position, shape (length, outputs, batch)."""
    forward, _ = cell(weights["in_f"], weights["re_f"], codes, False)
    backward, _ = cell(weights["in_b"], weights["re_b"], codes[::-1], False)
    half = forward.shape[1]
    return weights["out"][:, :half] @ forward + weights["out"][:, half:] @ backward[::-1] + weights["bias"]


def train(weights: Weights, codes: np.ndarray, loss: Callable, cell: Callable, cell_back: Callable, rng: np.random.Generator, steps: int, batch: int = 128, rate: float = 0.01) -> Weights:
    """Fit by Adam in so many steps. ``loss(out, chosen)`` gives the gradient by the outputs for the
    chosen windows and may add gradients of further weights under their names."""
    means = {name: np.zeros_like(w) for name, w in weights.items()}
    squares = {name: np.zeros_like(w) for name, w in weights.items()}
    order = np.concatenate([rng.permutation(codes.shape[1]) for _ in range(1 + steps * batch // codes.shape[1])])
    for step in range(1, steps + 1):
        chosen = order[(step - 1) * batch : step * batch]
        for name, gradient in _gradients(weights, codes[:, chosen], lambda out: loss(out, chosen), cell, cell_back).items():
            gradient = np.clip(gradient, -1, 1)
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient**2 - squares[name])
            size = rate * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights[name] -= (size * means[name] / (np.sqrt(squares[name]) + 1e-6)).astype(np.float32)
    return weights


def _gradients(weights: Weights, codes: np.ndarray, loss: Callable, cell: Callable, cell_back: Callable) -> Weights:
    forward, kept_f = cell(weights["in_f"], weights["re_f"], codes, True)
    backward, kept_b = cell(weights["in_b"], weights["re_b"], codes[::-1], True)
    states = np.concatenate([forward, backward[::-1]], axis=1)
    by_out, found = loss(weights["out"] @ states + weights["bias"])
    found["out"] = np.einsum("tkb,thb->kh", by_out, states, optimize=True)
    found["bias"] = by_out.sum(axis=(0, 2))[:, None]
    by_state = weights["out"].T @ by_out
    half = forward.shape[1]
    for way, read, kept, part in (("f", codes, kept_f, by_state[:, :half]), ("b", codes[::-1], kept_b, by_state[::-1, half:])):
        by_in, found["re_" + way] = cell_back(weights["re_" + way], part, kept)
        flat = read.ravel()
        found["in_" + way] = np.stack([np.bincount(flat, by_in[:, g].ravel(), weights["in_" + way].shape[1]) for g in range(by_in.shape[1])])
    return found


def gru(into: np.ndarray, back: np.ndarray, codes: np.ndarray, keep: bool):
    """States of a gated recurrent unit at every position, and what its gradient needs."""
    hidden = back.shape[1]
    state = np.zeros((hidden, codes.shape[1]), np.float32)
    states, kept = np.empty((len(codes), *state.shape), np.float32), []
    for t, read in enumerate(codes):
        given, past = np.take(into, read, axis=1), back @ state
        gates = sigmoid(given[: 2 * hidden] + past[: 2 * hidden])
        update, reset = gates[:hidden], gates[hidden:]
        new = np.tanh(given[2 * hidden :] + reset * past[2 * hidden :])
        if keep:
            kept.append((state, update, reset, new, past[2 * hidden :]))
        state = new + update * (state - new)
        states[t] = state
    return states, kept


def gru_back(back: np.ndarray, by_state: np.ndarray, kept: list):
    """Gradients by the inputs of the gates at every position and by the recurrent weights."""
    by_in = np.empty((len(kept), back.shape[0], by_state.shape[2]), np.float32)
    by_back, carried = np.zeros_like(back), 0
    for t in reversed(range(len(kept))):
        before, update, reset, new, past = kept[t]
        here = by_state[t] + carried
        by_new = here * (1 - update) * (1 - new**2)
        by_update = here * (before - new) * update * (1 - update)
        by_reset = by_new * past * reset * (1 - reset)
        by_in[t] = np.concatenate([by_update, by_reset, by_new])
        by_past = np.concatenate([by_update, by_reset, by_new * reset])
        by_back += by_past @ before.T
        carried = here * update + back.T @ by_past
    return by_in, by_back


def lstm(into: np.ndarray, back: np.ndarray, codes: np.ndarray, keep: bool):
    """States of a long short-term memory at every position, and what its gradient needs."""
    hidden = back.shape[1]
    state = np.zeros((hidden, codes.shape[1]), np.float32)
    memory = np.zeros_like(state)
    states, kept = np.empty((len(codes), *state.shape), np.float32), []
    for t, read in enumerate(codes):
        given = np.take(into, read, axis=1)
        given += back @ state
        gates, new = sigmoid(given[: 3 * hidden]), np.tanh(given[3 * hidden :])
        enter, stay, leave = gates[:hidden], gates[hidden : 2 * hidden], gates[2 * hidden :]
        before, memory = (state, memory), stay * memory + enter * new
        shown = np.tanh(memory)
        state = leave * shown
        if keep:
            kept.append((*before, enter, stay, leave, new, shown))
        states[t] = state
    return states, kept


def lstm_back(back: np.ndarray, by_state: np.ndarray, kept: list):
    """Gradients by the inputs of the gates at every position and by the recurrent weights."""
    by_in = np.empty((len(kept), back.shape[0], by_state.shape[2]), np.float32)
    by_back, carried, by_memory = np.zeros_like(back), 0, 0
    for t in reversed(range(len(kept))):
        state, memory, enter, stay, leave, new, shown = kept[t]
        here = by_state[t] + carried
        by_memory = by_memory + here * leave * (1 - shown**2)
        by_in[t] = np.concatenate([
            by_memory * new * enter * (1 - enter),
            by_memory * memory * stay * (1 - stay),
            here * shown * leave * (1 - leave),
            by_memory * enter * (1 - new**2),
        ])
        by_memory = by_memory * stay
        by_back += by_in[t] @ state.T
        carried = back.T @ by_in[t]
    return by_in, by_back
