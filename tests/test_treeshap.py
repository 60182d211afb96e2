"""TreeSHAP against brute-force Shapley values, and additivity over an ensemble."""

import numpy as np

from clinlake.operators.ml.treeshap import Tree, brute_force_shap, ensemble_shap, tree_shap


def _random_tree(rng, depth, features):
    left, right, feat, thr, val, cov = [], [], [], [], [], []

    def node(d, cover):
        i = len(left)
        left.append(-1), right.append(-1), feat.append(-1), thr.append(0.0), val.append(rng.normal()), cov.append(cover)
        if d < depth:
            feat[i] = int(rng.integers(0, features))
            thr[i] = float(rng.normal())
            part = cover * rng.uniform(0.2, 0.8)
            left[i] = node(d + 1, part)
            right[i] = node(d + 1, cover - part)
        return i

    node(0, 100.0)
    return Tree(*(np.array(a) for a in (left, right, feat, thr, val, cov)))


def test_matches_brute_force_with_repeated_features():
    rng = np.random.default_rng(3)
    for _ in range(6):
        tree = _random_tree(rng, 4, 4)
        x = rng.normal(size=(8, 4))
        phi = np.zeros_like(x)
        tree_shap(tree, x, phi)
        expected = np.array([brute_force_shap(tree, row) for row in x])
        assert np.allclose(phi, expected, atol=1e-12)


def test_ensemble_is_additive_and_unused_features_get_zero():
    rng = np.random.default_rng(5)
    trees = [_random_tree(rng, 3, 3) for _ in range(10)]
    x = np.hstack([rng.normal(size=(20, 3)), np.zeros((20, 2))])
    base, phi, margin = ensemble_shap(trees, [1.0] + [0.1] * 9, x, scale=2.0)
    assert np.allclose(base + phi.sum(axis=1), margin, atol=1e-9)
    assert np.all(phi[:, 3:] == 0)
