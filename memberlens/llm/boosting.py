"""Small gradient-boosted trees with monotonic constraints, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Nodes of complete trees: row t of each array is a tree, node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for every row of ``x``."""
        total = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, directions: list[int], rounds: int = 60, depth: int = 3, rate: float = 0.2, least: int = 20
) -> Trees:
    """Fit trees for the log-odds of ``y``.

    ``directions`` has 1, -1 or 0 per feature: the score may only rise with it, only fall, or do
    either.  A split that breaks its feature's direction is not made, and the leaves below a split on
    such a feature stay on their side of the middle between its two sides.
    """
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) for f in x.T]
    binned = np.column_stack([np.searchsorted(e, f, side="left") for e, f in zip(edges, x.T, strict=True)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(len(x), base), 2**depth - 1
    features, thresholds, values = [], [], []

    def leaf(g: np.ndarray, h: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip(g / (h + 1.0), low, high)

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        members = {0: (np.arange(len(x)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = members.pop(node)
            best = (1e-6, 0, np.inf, low, high)
            g_all, h_all = gradient[rows].sum(), weight[rows].sum()
            for j, edge in enumerate(edges):
                if not len(edge) or len(rows) < 2 * least:
                    continue
                sums = [np.bincount(binned[rows, j], w, len(edge) + 1).cumsum()[:-1] for w in (gradient[rows], weight[rows], None)]
                g, h, n = sums
                left, right = leaf(g, h, low, high), leaf(g_all - g, h_all - h, low, high)
                gain = g * left - 0.5 * (h + 1) * left**2 + (g_all - g) * right - 0.5 * (h_all - h + 1) * right**2
                v = leaf(g_all, h_all, low, high)
                gain -= g_all * v - 0.5 * (h_all + 1) * v**2
                gain[(n < least) | (len(rows) - n < least) | (directions[j] * (right - left) < 0)] = -np.inf
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    middle = (left[k] + right[k]) / 2
                    best = (gain[k], j, edge[k], middle if directions[j] else None, directions[j])
            _, j, at, middle, way = best
            feature[node], threshold[node] = j, at
            go = x[rows, j] > at
            bounds = [(low, high), (low, high)]
            if at < np.inf and way:
                bounds = [(low, middle), (middle, high)] if way > 0 else [(middle, high), (low, middle)]
            members[2 * node + 1] = rows[~go], *bounds[0]
            members[2 * node + 2] = rows[go], *bounds[1]
        value = np.zeros(inner + 1)
        for node, (rows, low, high) in members.items():
            value[node - inner] = rate * leaf(gradient[rows].sum(), weight[rows].sum(), low, high)
            total[rows] += value[node - inner]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), base)
