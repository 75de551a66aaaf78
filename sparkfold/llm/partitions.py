"""Balanced parts of a neighbour graph, and a classifier that tells where a vector belongs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def nearest_rows(queries: np.ndarray, vectors: np.ndarray, k: int, itself: bool = False) -> np.ndarray:
    """Rows of ``vectors`` with the ``k`` largest inner products with each query; ``itself``: queries are the vectors."""
    found = []
    for at in range(0, len(queries), 1024):
        score = queries[at:at + 1024] @ vectors.T
        if itself:
            score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        found.append(np.argpartition(-score, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def _halves(a: np.ndarray, b: np.ndarray, n: int, left: int, draw: np.random.Generator) -> np.ndarray:
    """True for ``left`` of ``n`` nodes, chosen so that few of the links a-b are cut.

    Nodes are ordered by how they swing in the graph's slowest motion, which
    keeps linked ones close, and the order is cut.  Then nodes with more links
    to the other half than to their own change places in pairs.
    """
    degree = np.bincount(a, minlength=n) + 1.0
    x = draw.standard_normal(n)
    for _ in range(60):
        x = (x + (np.bincount(a, x[b], n) + x) / degree) / 2
        x -= (x * degree).sum() / degree.sum()
        x /= max(np.abs(x).max(), 1e-300)
    side = np.zeros(n, bool)
    side[np.argsort(x, kind="stable")[:left]] = True
    for _ in range(10):
        across = side[a] != side[b]
        gain = np.bincount(a, np.where(across, 1.0, -1.0), n)
        one, two = (group[np.argsort(-gain[group], kind="stable")] for group in (np.flatnonzero(side), np.flatnonzero(~side)))
        pairs = min(len(one), len(two))
        # half of the pairs that gain, since two linked nodes may both change
        change = int(np.count_nonzero(gain[one[:pairs]] + gain[two[:pairs]] > 0) + 1) // 2
        new = side.copy()
        new[one[:change]], new[two[:change]] = False, True
        if np.count_nonzero(new[a] != new[b]) >= np.count_nonzero(across):
            break
        side = new
    return side


def balanced_parts(neighbours: np.ndarray, parts: int, seed: int = 7) -> np.ndarray:
    """Part of each node of a neighbour graph; sizes differ by a few nodes at most.

    ``neighbours`` has one row for each node.  The graph is halved again and again.
    """
    n, draw = len(neighbours), np.random.default_rng(seed)
    a, b = np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()
    part = np.zeros(n, np.int64)
    todo = [(np.arange(n), np.concatenate([a, b]), np.concatenate([b, a]), 0, parts)]
    place = np.zeros(n, np.int64)
    while todo:
        nodes, a, b, first, count = todo.pop()
        if count == 1:
            part[nodes] = first
            continue
        side = _halves(a, b, len(nodes), len(nodes) * (count // 2) // count, draw)
        for chosen, low, some in ((side, first, count // 2), (~side, first + count // 2, count - count // 2)):
            inside = chosen[a] & chosen[b]
            place[:len(nodes)] = np.cumsum(chosen) - 1
            todo.append((nodes[chosen], place[a[inside]], place[b[inside]], low, some))
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's share of a vector's neighbours."""

    scale: float
    weights: list[np.ndarray]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.maximum(vectors * self.scale @ w + b, 0) @ v + c


def train_router(vectors: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 30, seed: int = 7) -> Router:
    """Fit ``shares`` (rows add up to one) by cross-entropy, with Adam's steps."""
    draw = np.random.default_rng(seed)
    n, width, parts = len(vectors), vectors.shape[1], shares.shape[1]
    scale = np.sqrt(width) / max(np.sqrt((vectors ** 2).sum(axis=1).mean()), 1e-300)
    weights = [draw.standard_normal((width, hidden)) * np.sqrt(2 / width), np.zeros(hidden),
               draw.standard_normal((hidden, parts)) / np.sqrt(hidden), np.zeros(parts)]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    x, step = vectors * scale, 0
    for epoch in range(epochs):
        rate = 2e-3 * (1 - epoch / epochs)
        order = draw.permutation(n)
        for at in range(0, n, 256):
            rows = order[at:at + 256]
            inner = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            out = inner @ weights[2] + weights[3]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - shares[rows]) / len(rows)
            back = (error @ weights[2].T) * (inner > 0)
            step += 1
            for i, slope in enumerate((x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope * slope - square[i])
                weights[i] -= rate * mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return Router(float(scale), weights)
