"""L1-penalized least squares against an exhaustive solve, and cross-validation bookkeeping."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from dealscope.operators import lasso as L


def brute_force_minimum(g, c, alpha):
    """Smallest objective over every support and sign pattern solving the stationarity equations."""
    p = len(c)
    best = 0.0
    for k in range(1, p + 1):
        for support in itertools.combinations(range(p), k):
            idx = list(support)
            for signs in itertools.product([-1.0, 1.0], repeat=k):
                s = np.array(signs)
                w_a, *_ = np.linalg.lstsq(g[np.ix_(idx, idx)], c[idx] - alpha * s, rcond=None)
                if np.any(w_a * s < 0):
                    continue
                w = np.zeros(p)
                w[idx] = w_a
                best = min(best, 0.5 * w @ g @ w - c @ w + alpha * np.abs(w).sum())
    return best


def _problem(seed, collinear):
    rng = np.random.default_rng(seed)
    n, p = 12, 6
    x = rng.normal(size=(n, p))
    if collinear:
        # indicator-like columns that add up to another column
        x[:, 3] = (rng.random(n) < 0.4).astype(float)
        x[:, 4] = 1.0 - x[:, 3]
        x[:, 5] = x[:, 0] + x[:, 1]
    y = x[:, 0] - 0.5 * x[:, 2] + rng.normal(size=n) * 0.3
    return x.T @ x / n, x.T @ y / n, float(y @ y / n)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("collinear", [False, True])
def test_solver_reaches_the_exact_minimum(seed, collinear):
    g, c, a = _problem(seed, collinear)
    amax = float(np.max(np.abs(c)))
    w = np.zeros(len(c))
    for alpha in np.logspace(np.log10(amax), np.log10(amax * 1e-3), 15):
        w = L.lasso_solve(g, c, alpha, w, a=a)
        got = 0.5 * w @ g @ w - c @ w + alpha * np.abs(w).sum()
        want = brute_force_minimum(g, c, alpha)
        assert got <= want + 1e-9 * max(1.0, abs(want)), (alpha, got, want)
        assert L.duality_gap(g, c, a, alpha, w, g @ w) <= 1e-9 * a


def test_active_set_from_cold_start_matches_coordinate_descent():
    g, c, a = _problem(42, True)
    alpha = 0.05
    exact = L.active_set_solve(g, c, alpha)
    slow = L.coordinate_descent(g, c, alpha, tol=1e-14, a=a, max_sweeps=200000)
    obj = lambda w: 0.5 * w @ g @ w - c @ w + alpha * np.abs(w).sum()
    assert exact is not None
    assert abs(obj(exact) - obj(slow)) <= 1e-9


def test_moments_from_folds_add_up():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(20, 3)), rng.normal(size=20)
    total = L.moments_of(x, y)
    parts = L.moments_of(x[:7], y[:7]) + L.moments_of(x[7:], y[7:])
    assert np.allclose(L.flatten(total), L.flatten(parts))
    assert np.allclose(L.flatten(L.unflatten(L.flatten(total), 3)), L.flatten(total))


def test_held_out_error_from_moments():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(15, 4)), rng.normal(size=15)
    w, b = rng.normal(size=4), 0.3
    assert np.isclose(L.held_out_sse(L.moments_of(x, y), w, b), float(((y - b - x @ w) ** 2).sum()))


def test_contiguous_folds_put_larger_folds_first():
    folds = L.fold_of(np.arange(23), 23, 10)
    sizes = np.bincount(folds)
    assert sizes.tolist() == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert np.all(np.diff(folds) >= 0)


def test_cross_validation_refits_on_all_rows():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 3))
    y = 2 * x[:, 0] + rng.normal(size=40) * 0.1
    fit = L.cross_validated_lasso([L.moments_of(x[i::10], y[i::10]) for i in range(10)], intercept=True)
    assert fit is not None and fit.n_rows == 40
    assert abs(fit.coef[0] - 2) < 0.1 and abs(fit.coef[1]) < 0.1
    assert L.cross_validated_lasso([L.moments_of(x[:0], y[:0])], intercept=False) is None
