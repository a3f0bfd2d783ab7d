"""LASSO attribution on sf0.01, checked from the deal rows rather than the moment matrices.

The penalty grid, the contiguous folds and the held-out errors are rebuilt
from the standardized rows with NumPy; the reported coefficients must be
optimal at the chosen penalty (duality gap), and the chosen penalty must have
the lowest mean held-out error.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from dealscope.functions import columns as C
from dealscope.operators import lasso as L
from dealscope.plans import attribution
from dealscope.plans.mart import cohort, load_mart
from dealscope.plans.shared import forget


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    forget()
    coefs = attribution.lasso_grouped_scaled(spark, base).toPandas()
    long = attribution.standardize_features(spark, base).toPandas()
    return coefs, long


@pytest.fixture(scope="module")
def cohort_rows(small_dir, spark):
    return cohort(load_mart(spark, small_dir)).toPandas()


def _raw_features(rows, features):
    """Features by name and target of each deal, nulls as 0."""
    numbers = {"discount_return": 1 / rows.price_ratio.replace(0.0, np.nan) - 1, "bench_csi300": rows.csi300_nav - 1, "bench_chinext": rows.chinext_nav - 1}
    levels = {f"{c}_{v}": (rows[c] == v).astype(float) for c in attribution.CATEGORY_FEATURES for v in rows[c].dropna().unique()}
    assert set(features) == numbers.keys() | levels.keys()
    x = np.column_stack([(numbers | levels)[f].fillna(0.0) for f in features]).astype(float)
    return x, (rows.nav - 1).fillna(0.0).to_numpy(dtype=float)


def _assert_optimal(x, y, w, alpha):
    n = len(y)
    g, b, a = x.T @ x / n, x.T @ y / n, float(y @ y / n)
    objective = 0.5 * w @ g @ w - b @ w + 0.5 * a + alpha * np.abs(w).sum()
    assert L.duality_gap(g, b, a, alpha, w, g @ w) <= 1e-6 * objective


def _group_rows(long, board, features):
    g = long[long.board == board].copy()
    # Deals with a missing amount or date are fitted too; keep their keys as sortable text.
    g["amount"] = g["amount"].map(lambda v: "~" if v != v or v is None else f"{v:020.6f}")
    g["issue_date"] = g["issue_date"].map(lambda v: "~" if v is None else str(v))
    wide = g.pivot_table(index=["issue_date", "code", "amount"], columns="feature", values="value", aggfunc="first")
    wide = wide.sort_index()
    return wide[features].to_numpy(dtype=float), wide["target"].to_numpy(dtype=float)


def test_each_board_is_optimal_and_its_penalty_wins_validation(fitted, spark, small_dir):
    coefs, long = fitted
    selected = {r.board: r for r in attribution.lasso_select_alpha(spark, small_dir).collect()}
    assert len(coefs) and selected.keys() == set(coefs.board)
    for board, c in coefs.groupby("board"):
        features = list(c.feature)
        w = c.coef.to_numpy(dtype=float)
        alpha = float(c.alpha.iloc[0])
        x, y = _group_rows(long, board, features)
        n = len(y)
        g, b, a = x.T @ x / n, x.T @ y / n, float(y @ y / n)
        objective = 0.5 * w @ g @ w - b @ w + 0.5 * a + alpha * np.abs(w).sum()
        assert L.duality_gap(g, b, a, alpha, w, g @ w) <= 1e-6 * objective

        amax = np.max(np.abs(b))
        grid = np.logspace(np.log10(amax), np.log10(amax * 1e-3), 100)
        assert np.min(np.abs(grid - alpha)) <= 1e-9 * alpha

        folds = np.array_split(np.arange(n), 10)
        errors = np.zeros(len(grid))
        for held in folds:
            train = np.setdiff1d(np.arange(n), held)
            gt, bt = x[train].T @ x[train] / len(train), x[train].T @ y[train] / len(train)
            wk = np.zeros(len(features))
            for i, al in enumerate(grid):
                wk = L.lasso_solve(gt, bt, al, wk, tol=1e-10, a=float(y[train] @ y[train] / len(train)))
                errors[i] += np.mean((y[held] - x[held] @ wk) ** 2) / len(folds)
        chosen = errors[int(np.argmin(np.abs(grid - alpha)))]
        assert chosen <= errors.min() * (1 + 1e-6)
        assert (selected[board].alpha, selected[board].n_rows) == (alpha, n)
        assert np.isclose(selected[board].cv_mse, chosen, rtol=1e-4)


def test_raw_models_are_optimal_with_their_intercept(spark, small_dir, cohort_rows):
    coefs = attribution.lasso_grouped_raw(spark, small_dir).toPandas()
    assert set(coefs.board) == {b for b, n in cohort_rows.board.value_counts().items() if n >= 20}
    for board, c in coefs.groupby("board"):
        intercept, c = c[c.feature == "intercept"].coef.item(), c[c.feature != "intercept"]
        x, y = _raw_features(cohort_rows, list(c.feature))
        x, y = x[cohort_rows.board == board], y[cohort_rows.board == board]
        w = c.coef.to_numpy(dtype=float)
        assert np.isclose(intercept, y.mean() - x.mean(axis=0) @ w, atol=1e-9)
        _assert_optimal(x - x.mean(axis=0), y - y.mean(), w, c.alpha.iloc[0])


def test_pooled_model_is_optimal(spark, small_dir, cohort_rows):
    c = attribution.lasso_pooled(spark, small_dir).toPandas()
    z = lambda v: np.divide(v - v.mean(axis=0), v.std(axis=0), out=np.zeros_like(v), where=v.std(axis=0) > 1e-12)
    x, y = _raw_features(cohort_rows, list(c.feature))
    _assert_optimal(z(x), z(y), c.coef.to_numpy(dtype=float), c.alpha.iloc[0])


def test_fitted_values_and_matrix_follow_from_the_coefficients(spark, small_dir, fitted):
    coefs, long = fitted
    matrix = attribution.lasso_coefficient_matrix(spark, small_dir).toPandas().set_index("feature")
    for board, c in coefs.groupby("board"):
        assert np.allclose(matrix[C.BOARD_COLUMNS[board]][c.feature], c.coef)
    keys = ["code", "amount", "issue_date"]
    known = long.dropna(subset=keys).merge(coefs[["board", "feature", "coef"]], how="left")
    known["part"] = (known.value * known.coef).where(known.feature != "target", 0.0)
    known["actual"] = known.value.where(known.feature == "target", 0.0)
    expected = known[known.board.isin(coefs.board)].groupby([*keys, "board"])[["actual", "part"]].sum()
    got = attribution.lasso_fitted(spark, small_dir).toPandas().dropna(subset=keys).groupby([*keys, "board"])[["actual", "fitted"]].sum()
    assert len(got) == len(expected) > 50
    assert np.allclose(got.sort_index().to_numpy(), expected.sort_index().to_numpy())


def test_a_pooled_fit_that_fails_gives_no_rows(spark, small_dir, monkeypatch):
    def no_progress(*_):
        raise ArithmeticError("no more progress")

    moments = attribution.fold_moments(spark.createDataFrame([("all", i % 2, [1.0 * i], 2.0) for i in range(8)], "grp string, fold int, x array<double>, y double"), 1)
    rows = moments.toPandas()
    monkeypatch.setattr(attribution.L, "cross_validated_lasso", no_progress)
    solve = lambda **options: attribution.solver(["x"], 2, False, **options)(rows)
    assert solve(skip_failed=True).empty
    with pytest.raises(ArithmeticError):
        solve()
