"""Path-dependent TreeSHAP for boosted tree ensembles, vectorised over row batches.

Implements the polynomial-time algorithm of Lundberg, Erion and Lee (2018,
"Consistent Individualized Feature Attribution for Tree Ensembles").  The
recursion over a tree's nodes is the same for every row; only which child a
row follows differs.  So one recursion handles a whole batch: the "one"
fractions and path weights are arrays over the batch's rows, and both
children are visited with the row-wise indicator of following each.

Trees arrive as flat arrays (``Tree``); ``ensemble_shap`` sums the weighted
trees.  Spark runs it per Arrow batch with ``mapInPandas`` (see
``clinlake.operators.ml.model.shap_values``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    left: np.ndarray       # child index or -1 for a leaf
    right: np.ndarray
    feature: np.ndarray    # split feature index
    threshold: np.ndarray  # rows with x <= threshold go left
    value: np.ndarray      # node prediction (leaf value)
    cover: np.ndarray      # training weight reaching the node

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        while True:
            leaf = self.left[node] < 0
            if leaf.all():
                return self.value[node]
            go_left = x[np.arange(x.shape[0]), np.maximum(self.feature[node], 0)] <= self.threshold[node]
            nxt = np.where(go_left, self.left[node], self.right[node])
            node = np.where(leaf, node, nxt)

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.cover[leaves] * self.value[leaves]) / self.cover[0])


def _extend(feats, zeros, ones, weights, depth, zero_fraction, one_fraction, feature, n):
    feats = feats[:depth] + [feature]
    zeros = zeros[:depth] + [zero_fraction]
    ones = ones[:depth] + [one_fraction]
    weights = [w.copy() for w in weights[:depth]] + [np.ones(n) if depth == 0 else np.zeros(n)]
    for i in range(depth - 1, -1, -1):
        weights[i + 1] = weights[i + 1] + one_fraction * weights[i] * (i + 1) / (depth + 1)
        weights[i] = zero_fraction * weights[i] * (depth - i) / (depth + 1)
    return feats, zeros, ones, weights


def _unwind(feats, zeros, ones, weights, depth, k):
    one, zero = ones[k], zeros[k]
    nonzero = one != 0
    safe_one = np.where(nonzero, one, 1.0)
    nxt = weights[depth].copy()
    weights = [w.copy() for w in weights[:depth]]
    for i in range(depth - 1, -1, -1):
        tmp = weights[i]
        hot = nxt * (depth + 1) / ((i + 1) * safe_one)
        cold = tmp * (depth + 1) / (zero * (depth - i)) if zero != 0 else np.zeros_like(tmp)
        weights[i] = np.where(nonzero, hot, cold)
        nxt = np.where(nonzero, tmp - hot * zero * (depth - i) / (depth + 1), nxt)
    feats = feats[:k] + feats[k + 1:depth + 1]
    zeros = zeros[:k] + zeros[k + 1:depth + 1]
    ones = ones[:k] + ones[k + 1:depth + 1]
    return feats, zeros, ones, weights


def _unwound_sums(zeros, ones, weights, depth):
    """Path weight sums with each element 1..depth unwound, for all elements at once.

    Returns an array (depth, rows); row ``k`` is the sum for path element ``k + 1``.
    "One" fractions are products of branch indicators, so they are exactly 0
    or 1 and the two unwinding branches combine arithmetically.
    """
    one = np.stack(ones[1:depth + 1])
    cold_rows = 1.0 - one
    zero = np.asarray(zeros[1:depth + 1], dtype=np.float64)[:, None]
    safe_zero = np.where(zero != 0, zero, np.inf)
    nxt = np.broadcast_to(weights[depth], one.shape).copy()
    total = np.zeros_like(one)
    for i in range(depth - 1, -1, -1):
        hot = nxt * ((depth + 1) / (i + 1))
        cold = weights[i] * ((depth + 1) / (depth - i) / safe_zero)
        total += one * hot + cold_rows * cold
        nxt = one * (weights[i] - hot * (zero * ((depth - i) / (depth + 1)))) + cold_rows * nxt
    return total


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add ``scale`` times this tree's SHAP values for rows ``x`` into ``phi`` (rows x features)."""
    n = x.shape[0]

    def recurse(node, feats, zeros, ones, weights, depth, zero_fraction, one_fraction, feature):
        feats, zeros, ones, weights = _extend(feats, zeros, ones, weights, depth, zero_fraction, one_fraction,
                                              feature, n)
        if tree.left[node] < 0:
            if depth > 0:
                sums = _unwound_sums(zeros, ones, weights, depth)
                gain = np.stack(ones[1:depth + 1]) - np.asarray(zeros[1:depth + 1])[:, None]
                # Features on a unique path are distinct, so one fancy-indexed add is exact.
                phi[:, feats[1:depth + 1]] += (scale * tree.value[node] * sums * gain).T
            return
        split = int(tree.feature[node])
        go_left = (x[:, split] <= tree.threshold[node]).astype(np.float64)
        incoming_zero, incoming_one = 1.0, np.ones(n)
        for k in range(1, depth + 1):
            if feats[k] == split:
                incoming_zero, incoming_one = zeros[k], ones[k]
                feats, zeros, ones, weights = _unwind(feats, zeros, ones, weights, depth, k)
                depth -= 1
                break
        cover = tree.cover[node]
        left, right = int(tree.left[node]), int(tree.right[node])
        recurse(left, feats, zeros, ones, weights, depth + 1, tree.cover[left] / cover * incoming_zero,
                incoming_one * go_left, split)
        recurse(right, feats, zeros, ones, weights, depth + 1, tree.cover[right] / cover * incoming_zero,
                incoming_one * (1.0 - go_left), split)

    recurse(0, [], [], [], [], 0, 1.0, np.ones(n), -1)


def ensemble_shap(trees: list[Tree], weights: list[float], x: np.ndarray, scale: float = 1.0):
    """(base value, contributions rows x features, margin) of ``scale * sum(w_t * tree_t(x))``."""
    phi = np.zeros((x.shape[0], x.shape[1]))
    margin = np.zeros(x.shape[0])
    base = 0.0
    for tree, w in zip(trees, weights):
        tree_shap(tree, x, phi, scale * w)
        margin += scale * w * tree.predict(x)
        base += scale * w * tree.expected_value()
    return base, phi, margin


def brute_force_shap(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Exact Shapley values of the path-dependent conditional expectation, by subset enumeration.

    Exponential in the number of features; a reference for small trees.
    """
    from itertools import combinations
    from math import factorial

    m = x.shape[0]

    def cond_exp(subset: frozenset) -> float:
        def walk(node):
            if tree.left[node] < 0:
                return tree.value[node]
            f = int(tree.feature[node])
            left, right = int(tree.left[node]), int(tree.right[node])
            if f in subset:
                return walk(left if x[f] <= tree.threshold[node] else right)
            return (tree.cover[left] * walk(left) + tree.cover[right] * walk(right)) / tree.cover[node]
        return walk(0)

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(len(others) + 1):
            for s in combinations(others, size):
                weight = factorial(size) * factorial(m - size - 1) / factorial(m)
                phi[i] += weight * (cond_exp(frozenset(s) | {i}) - cond_exp(frozenset(s)))
    return phi
