"""Gradient-boosted trees for two classes, kept as flat numpy node arrays.

Trees are complete binary trees: the children of node ``i`` are ``2i+1`` and
``2i+2``, so a model is four arrays and scoring is one gather per level for
all rows and trees at once.  A feature can be declared monotonic; the score
then never falls (``+1``) or never rises (``-1``) as the feature grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` have one row per tree and one column per inner node."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        n_trees, n_inner = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(x), n_trees), dtype=np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range((n_inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.bias + self.leaf[tree, node - n_inner].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(np.asarray(x, dtype=np.float64)))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def fit_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotonic: Sequence[int] | None = None,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    l2: float = 1.0,
    min_weight: float = 1.0,
) -> BoostedTrees:
    """Fit trees on histogram bins by second-order boosting of the log loss.

    With one class only (or no rows) the model is a constant.
    """
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n_features = x.shape[1]
    n_inner = 2**depth - 1
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, n_inner), dtype=np.int32)
    threshold = np.full((trees, n_inner), np.inf)
    leaf = np.zeros((trees, n_inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(feature, threshold, leaf, bias)

    sign = np.zeros(n_features) if monotonic is None else np.asarray(monotonic, dtype=np.float64)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    codes = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    margin = np.full(len(y), bias)
    for t in range(trees):
        p = sigmoid(margin)
        gradient, weight = p - y, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            feature[t, first:first + width], cut, low, high = _best_splits(
                codes, node - first, gradient, weight, width, bins, sign, low, high, l2, min_weight)
            for k in range(width):
                if cut[k] >= 0:
                    threshold[t, first + k] = cuts[feature[t, first + k]][cut[k]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        at = node - n_inner
        total_g = np.bincount(at, gradient, n_inner + 1)
        total_w = np.bincount(at, weight, n_inner + 1)
        leaf[t] = rate * np.clip(-total_g / (total_w + l2), low, high)
        margin += leaf[t, at]
    return BoostedTrees(feature, threshold, leaf, bias)


def _best_splits(codes, at, gradient, weight, width, bins, sign, low, high, l2, min_weight):
    """The best split of each node of a level: feature, bin (-1: none), and bounds of its children."""
    n_features = codes.shape[1]
    keys = [at * bins + codes[:, f] for f in range(n_features)]
    g = np.stack([np.bincount(k, gradient, width * bins).reshape(width, bins) for k in keys], axis=1)
    w = np.stack([np.bincount(k, weight, width * bins).reshape(width, bins) for k in keys], axis=1)
    gl, wl = g.cumsum(axis=2), w.cumsum(axis=2)
    gt, wt = gl[:, :, -1:], wl[:, :, -1:]
    gr, wr = gt - gl, wt - wl
    lo, hi = low[:, None, None], high[:, None, None]

    def value(gs, ws):
        return np.clip(-gs / (ws + l2), lo, hi)

    def loss(gs, ws, v):
        return gs * v + 0.5 * (ws + l2) * v * v

    vl, vr = value(gl, wl), value(gr, wr)
    gain = loss(gt, wt, value(gt, wt)) - loss(gl, wl, vl) - loss(gr, wr, vr)
    allowed = (wl >= min_weight) & (wr >= min_weight) & (sign[None, :, None] * (vr - vl) >= 0)
    gain = np.where(allowed, gain, 0.0).reshape(width, -1)
    best = gain.argmax(axis=1)
    split = gain[np.arange(width), best] > 1e-9
    feature, cut = best // bins, np.where(split, best % bins, -1)
    feature = np.where(split, feature, 0)

    child_low, child_high = np.repeat(low, 2), np.repeat(high, 2)
    middle = (vl + vr).reshape(width, -1)[np.arange(width), best] / 2
    for k in np.flatnonzero(split & (sign[feature] != 0)):
        upper_child = 2 * k + (1 if sign[feature[k]] > 0 else 0)
        lower_child = 4 * k + 1 - upper_child
        child_low[upper_child] = middle[k]
        child_high[lower_child] = middle[k]
    return feature, cut, child_low, child_high
