"""Histogram gradient boosting for two classes, with trees stored as flat arrays.

Features are cut into a few dozen bins by their quantiles; each tree level sums
gradients per node, feature and bin and takes the best cut. All trees have the same
depth and lie in arrays, node ``i`` having children ``2i+1`` and ``2i+2``, so a
batch of rows walks every tree with one array operation per level. Fitting happens
in memory on a bounded sample; scoring runs wherever the arrays are sent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Feature, cut and leaf value per tree and node; a row goes right above the cut."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 48,
              rate: float = 0.15, ridge: float = 1.0, least: float = 5.0) -> Trees:
    """Boost ``trees`` trees on a logistic loss.

    ``ridge`` shrinks leaf values; ``least`` is the smallest weight (sum of
    p(1-p)) on either side of a cut. With one class only, every score is near it.
    """
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    count, width = rows.shape
    share = (labels.sum() + 0.5) / (count + 1)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if count else np.zeros(0)
            for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)], axis=1)
    inner = 2 ** depth - 1
    shape = (trees, inner)
    out = Trees(base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((trees, inner + 1)), depth)
    total = np.full(count, base)
    place = binned + np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + place).ravel()
            sums = [np.bincount(at, np.repeat(w, width), nodes * width * bins)
                    .reshape(nodes, width, bins).cumsum(axis=2) for w in (slope, curve)]
            (left, lw), (whole, ww) = sums, [s[:, :1, -1:] for s in sums]
            gain = (left ** 2 / (lw + ridge) + (whole - left) ** 2 / (ww - lw + ridge)
                    - whole ** 2 / (ww + ridge))
            gain[(lw < least) | (ww - lw < least)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for n in np.flatnonzero(gain.reshape(nodes, -1).max(axis=1) > 1e-9):
                f, b = divmod(int(best[n]), bins)
                if b < len(cuts[f]):
                    out.feature[t, first + n], out.cut[t, first + n] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(count), out.feature[t, node]] > out.cut[t, node])
        leaf = node - inner
        out.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (
            np.bincount(leaf, curve, inner + 1) + ridge)
        total += out.value[t, leaf]
    return out
