"""Gradient-boosted regression trees for one series, in numpy.

Squared-error boosting as in MLlib's ``GBTRegressor``: the first tree is
fitted to the labels with weight 1, each later tree to the negative gradient
of the squared error, ``2 (label - prediction)``, with weight ``step``.  Trees are grown level by level to
``max_depth`` with splits chosen among at most ``max_bins`` quantile cuts per
feature, scoring every node of a level at once with ``bincount`` histograms.

A model is stored as flat arrays over complete binary trees (node ``i`` has
children ``2i+1`` and ``2i+2``), which Spark SQL higher-order functions can
walk without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class TreeEnsemble:
    max_depth: int
    feature: np.ndarray  # int, n_trees x nodes, -1 marks a leaf
    threshold: np.ndarray  # float, go left when x[feature] <= threshold
    value: np.ndarray  # float, node prediction
    weight: np.ndarray  # float, n_trees

    @property
    def n_trees(self) -> int:
        return len(self.weight)

    @property
    def nodes(self) -> int:
        return 2 ** (self.max_depth + 1) - 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        rows = np.arange(len(x))
        for t in range(self.n_trees):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.max_depth):
                f = self.feature[t][node]
                inner = f >= 0
                goes_left = x[rows, np.where(inner, f, 0)] <= self.threshold[t][node]
                node = np.where(inner, np.where(goes_left, 2 * node + 1, 2 * node + 2), node)
            out += self.weight[t] * self.value[t][node]
        return out


def _cuts(col: np.ndarray, max_bins: int) -> np.ndarray:
    uniq = np.unique(col)
    if len(uniq) <= max_bins:
        return (uniq[:-1] + uniq[1:]) / 2.0
    qs = np.quantile(col, np.linspace(0.0, 1.0, max_bins + 1)[1:-1])
    return np.unique(qs)


def _grow_tree(bins: np.ndarray, cuts: list[np.ndarray], target: np.ndarray, max_depth: int,
               min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree as ``feature``, ``threshold`` and ``value`` of its nodes, and the node that every row ends in.

    Histograms hold only the nodes of the level that is split, for all features at once.
    """
    n, d = bins.shape
    nodes = 2 ** (max_depth + 1) - 1
    widest = max(len(c) for c in cuts) + 1
    feature = np.full(nodes, -1, dtype=np.int64)
    threshold = np.zeros(nodes)
    value = np.zeros(nodes)
    node_of = np.zeros(n, dtype=np.int64)
    cells = bins + np.arange(d) * widest
    for depth in range(max_depth + 1):
        first, width = 2**depth - 1, 2**depth
        # Rows that stopped in a leaf further up take no part.
        inside = np.flatnonzero(node_of >= first)
        everywhere = len(inside) == n
        here = node_of - first if everywhere else node_of[inside] - first
        wanted = target if everywhere else target[inside]
        count = np.bincount(here, minlength=width).astype(float)
        total = np.bincount(here, weights=wanted, minlength=width)
        present = count > 0
        value[first : first + width][present] = total[present] / count[present]
        if depth == max_depth or widest < 2:
            break
        cell = ((cells if everywhere else cells[inside]) + (here * (d * widest))[:, None]).ravel()
        shape = (width, d, widest)
        hc = np.bincount(cell, minlength=width * d * widest).reshape(shape)
        hs = np.bincount(cell, weights=np.repeat(wanted, d), minlength=width * d * widest).reshape(shape)
        lc, ls = np.cumsum(hc, axis=2)[..., :-1], np.cumsum(hs, axis=2)[..., :-1]
        rc, rs = count[:, None, None] - lc, total[:, None, None] - ls
        with np.errstate(divide="ignore", invalid="ignore"):
            parent = np.where(present, total**2 / count, 0.0)
            gain = np.where(
                (lc >= min_leaf) & (rc >= min_leaf), ls**2 / lc + rs**2 / rc - parent[:, None, None], -np.inf
            )
        cut = np.argmax(gain, axis=2)
        gains = np.take_along_axis(gain, cut[..., None], axis=2)[..., 0]
        best_gain = np.zeros(width)
        best_feature = np.full(width, -1, dtype=np.int64)
        for j in range(d):
            better = gains[:, j] > best_gain + 1e-15
            best_gain[better] = gains[better, j]
            best_feature[better] = j
        best_bin = cut[np.arange(width), np.maximum(best_feature, 0)]
        split = np.flatnonzero(best_feature >= 0)
        if len(split) == 0:
            break
        feature[first + split] = best_feature[split]
        threshold[first + split] = [cuts[best_feature[k]][best_bin[k]] for k in split]
        chosen = best_feature[here]
        left = bins[inside, np.maximum(chosen, 0)] <= best_bin[here]
        node_of[inside] = np.where(chosen >= 0, 2 * node_of[inside] + np.where(left, 1, 2), node_of[inside])
    return feature, threshold, value, node_of


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 50, max_depth: int = 5,
                      step: float = 0.1, max_bins: int = 64, min_leaf: int = 1) -> TreeEnsemble:
    """Fit ``n_trees`` squared-error regression trees to ``(x, y)``."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    cuts = [_cuts(x[:, j], max_bins) for j in range(x.shape[1])]
    bins = np.column_stack([np.searchsorted(cuts[j], x[:, j], side="left") for j in range(x.shape[1])])
    features, thresholds, values, weights = [], [], [], []
    prediction = np.zeros(len(y))
    for t in range(n_trees):
        w = 1.0 if t == 0 else step
        target = y if t == 0 else 2.0 * (y - prediction)
        f, th, v, node_of = _grow_tree(bins, cuts, target, max_depth, min_leaf)
        features.append(f)
        thresholds.append(th)
        values.append(v)
        weights.append(w)
        prediction += w * v[node_of]
    return TreeEnsemble(max_depth, np.array(features), np.array(thresholds), np.array(values), np.array(weights))
