"""Recurrent layers and their gradients in numpy.

Inputs are laid out as (time, batch, ...). A mask marks real steps; at padded
steps the state is carried on unchanged, so short sequences may share a batch
with long ones.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adam steps for a dict of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)


def gru(x: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: bool = False):
    """Gated recurrent unit. ``x``: gate inputs (T, B, 3H) for update, reset
    and candidate; ``u``: (H, 3H). Returns states (T, B, H) and, with
    ``keep``, what the backward pass needs."""
    steps, batch, width = x.shape
    size = width // 3
    h = np.zeros((batch, size), dtype=x.dtype)
    out, kept = np.empty((steps, batch, size), dtype=x.dtype), []
    for t in range(steps):
        a = h @ u
        gates = sigmoid(x[t, :, : 2 * size] + a[:, : 2 * size])
        z, r = gates[:, :size], gates[:, size:]
        n = np.tanh(x[t, :, 2 * size :] + r * a[:, 2 * size :])
        if keep:
            kept.append((h, z, r, n, a[:, 2 * size :]))
        h = h + mask[t] * (1 - z) * (n - h)
        out[t] = h
    return out, kept


def gru_backward(d_out: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of ``u``."""
    steps, batch, size = d_out.shape
    dx, du = np.empty((steps, batch, 3 * size), dtype=d_out.dtype), np.zeros_like(u)
    dh = np.zeros((batch, size), dtype=d_out.dtype)
    for t in range(steps - 1, -1, -1):
        h, z, r, n, an = kept[t]
        dh = dh + d_out[t]
        step = mask[t] * dh
        da_n = step * (1 - z) * (1 - n * n)
        da_z = step * (h - n) * z * (1 - z)
        da_r = da_n * an * r * (1 - r)
        dx[t] = np.concatenate([da_z, da_r, da_n], axis=1)
        back = np.concatenate([da_z, da_r, da_n * r], axis=1)
        du += h.T @ back
        dh = dh - step * (1 - z) + back @ u.T
    return dx, du


def lstm(x: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: bool = False):
    """Long short-term memory. ``x``: gate inputs (T, B, 4H) for input,
    forget, output and candidate; ``u``: (H, 4H)."""
    steps, batch, width = x.shape
    size = width // 4
    h, c = np.zeros((batch, size), dtype=x.dtype), np.zeros((batch, size), dtype=x.dtype)
    out, kept = np.empty((steps, batch, size), dtype=x.dtype), []
    for t in range(steps):
        a = x[t] + h @ u
        gates = sigmoid(a[:, : 3 * size])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        g = np.tanh(a[:, 3 * size :])
        new = f * c + i * g
        squashed = np.tanh(new)
        if keep:
            kept.append((h, c, i, f, o, g, squashed))
        c = c + mask[t] * (new - c)
        h = h + mask[t] * (o * squashed - h)
        out[t] = h
    return out, kept


def lstm_backward(d_out: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of ``u``."""
    steps, batch, size = d_out.shape
    dx, du = np.empty((steps, batch, 4 * size), dtype=d_out.dtype), np.zeros_like(u)
    dh, dc = np.zeros((batch, size), dtype=d_out.dtype), np.zeros((batch, size), dtype=d_out.dtype)
    for t in range(steps - 1, -1, -1):
        h, c, i, f, o, g, squashed = kept[t]
        dh = dh + d_out[t]
        step = mask[t] * dh
        new = mask[t] * dc + step * o * (1 - squashed * squashed)
        a = np.concatenate([new * g * i * (1 - i), new * c * f * (1 - f), step * squashed * o * (1 - o), new * i * (1 - g * g)], axis=1)
        dx[t] = a
        du += h.T @ a
        dh = dh - step + a @ u.T
        dc = dc - mask[t] * dc + new * f
    return dx, du
