"""A small bidirectional gated recurrent network in numpy, trained by backpropagation through time.

Arrays are ordered (step, sequence, feature). ``gates`` hold the projected input
of the update gate, the reset gate and the new state, side by side. A padded step
has ``PAD`` in its update gate, which carries the state over unchanged.
"""

from __future__ import annotations

import numpy as np

PAD = np.float32(40)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def scan(gates: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step, and what :func:`scan_back` needs."""
    steps, n, wide = gates.shape
    size = wide // 3
    h = np.zeros((n, size), np.float32)
    states, kept = np.empty((steps, n, size), np.float32), []
    for t in range(steps):
        a = h @ u
        zr = sigmoid(gates[t, :, :2 * size] + a[:, :2 * size])
        z, r = zr[:, :size], zr[:, size:]
        new = np.tanh(gates[t, :, 2 * size:] + r * a[:, 2 * size:])
        kept.append((h, z, r, new, a[:, 2 * size:]))
        h = new + z * (h - new)
        states[t] = h
    return states, kept


def scan_back(d_states: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of ``u``."""
    steps, n, size = d_states.shape
    d_gates, d_u, d_h = np.empty((steps, n, 3 * size), np.float32), np.zeros_like(u), np.zeros((n, size), np.float32)
    for t in reversed(range(steps)):
        h, z, r, new, a_new = kept[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (h - new) * z * (1 - z)
        d_r = d_new * a_new * r * (1 - r)
        d_gates[t] = np.concatenate([d_z, d_r, d_new], axis=1)
        d_a = np.concatenate([d_z, d_r, d_new * r], axis=1)
        d_u += h.T @ d_a
        d_h = d_h * z + d_a @ u.T
    return d_gates, d_u


def both_ways(forward: np.ndarray, backward: np.ndarray, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, tuple]:
    """States of both directions side by side for each step."""
    a, kept_a = scan(forward, u)
    b, kept_b = scan(backward[::-1], v)
    return np.concatenate([a, b[::-1]], axis=2), (kept_a, kept_b)


def both_ways_back(d: np.ndarray, kept: tuple, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    size = d.shape[2] // 2
    d_forward, d_u = scan_back(d[:, :, :size], kept[0], u)
    d_backward, d_v = scan_back(d[::-1, :, size:], kept[1], v)
    return d_forward, d_backward[::-1], d_u, d_v


class Adam:
    """Adam steps over a dictionary of arrays, changed in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float) -> None:
        self.params, self.rate, self.steps = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            g = np.clip(g, -1, 1)
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.params[k] -= (scale * self.m[k] / (np.sqrt(self.v[k]) + 1e-8)).astype(np.float32)


def sum_rows(rows: np.ndarray, to: np.ndarray, n: int) -> np.ndarray:
    """Sums ``rows`` into ``n`` rows, row ``i`` into row ``to[i]``."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(to):
        order = np.argsort(to, kind="stable")
        ordered = to[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        out[ordered[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out
