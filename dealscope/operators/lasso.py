"""L1-penalized least squares from moment matrices, with k-fold choice of the penalty.

Spark reduces the rows of each (group, fold) to their moments: row count, sums
of features and target, XᵀX, Xᵀy and yᵀy. Everything here works on those small
matrices, so its cost depends on the number of features and folds, never on
the number of rows.

The objective is (1/2n)·|y - Xw|² + α·|w|₁, minimized along the penalty path
with warm starts by cyclic coordinate descent on the Gram matrix (Friedman,
Hastie and Tibshirani, 2010), finished by an exact solve on the support. With an
intercept, features and target are centred by the training rows' means and
the intercept is ȳ - x̄ᵀw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Moments:
    """Sufficient statistics of a set of rows for least squares."""

    n: float
    sx: np.ndarray
    sy: float
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.xtx + o.xtx, self.xty + o.xty, self.yty + o.yty)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.xtx - o.xtx, self.xty - o.xty, self.yty - o.yty)


def layout_size(p: int) -> int:
    """Length of a flattened moment vector: n, sx, sy, xtx, xty, yty."""
    return 1 + p + 1 + p * p + p + 1


def flatten(m: Moments) -> np.ndarray:
    return np.concatenate([[m.n], m.sx, [m.sy], m.xtx.ravel(), m.xty, [m.yty]])


def unflatten(v: np.ndarray, p: int) -> Moments:
    i = 0
    n = v[i]; i += 1
    sx = v[i:i + p]; i += p
    sy = v[i]; i += 1
    xtx = v[i:i + p * p].reshape(p, p); i += p * p
    xty = v[i:i + p]; i += p
    yty = v[i]
    return Moments(float(n), sx.copy(), float(sy), xtx.copy(), xty.copy(), float(yty))


def moments_of(x: np.ndarray, y: np.ndarray) -> Moments:
    """Moments of a block of rows (x: n × p, y: n)."""
    return Moments(float(len(y)), x.sum(axis=0), float(y.sum()), x.T @ x, x.T @ y, float(y @ y))


def quadratic(m: Moments, intercept: bool) -> tuple[np.ndarray, np.ndarray, float, np.ndarray, float]:
    """Gram matrix G, vector c and constant a with (1/2n)|y - Xw|² = ½wᵀGw - cᵀw + ½a.

    Also returns the means used for centring (zeros without an intercept).
    """
    n = m.n
    if intercept:
        mx, my = m.sx / n, m.sy / n
        g = (m.xtx - n * np.outer(mx, mx)) / n
        c = (m.xty - n * mx * my) / n
        a = (m.yty - n * my * my) / n
    else:
        mx, my = np.zeros_like(m.sx), 0.0
        g, c, a = m.xtx / n, m.xty / n, m.yty / n
    return g, c, a, mx, my


def duality_gap(g: np.ndarray, c: np.ndarray, a: float, alpha: float, w: np.ndarray, gw: np.ndarray) -> float:
    """Duality gap of ½wᵀGw - cᵀw + ½a + α|w|₁, divided by n; zero exactly at the optimum.

    With residual R = y - Xw: RᵀR/n = a - 2cᵀw + wᵀGw, Rᵀy/n = a - cᵀw and
    XᵀR/n = c - Gw, so the gap needs only the moment matrices.
    """
    rr = max(a - 2.0 * (c @ w) + w @ gw, 0.0)
    ry = a - c @ w
    dual_norm = float(np.max(np.abs(c - gw))) if len(c) else 0.0
    scale = 1.0 if dual_norm <= alpha else alpha / dual_norm
    return float(0.5 * rr * (1.0 + scale * scale) + alpha * np.abs(w).sum() - scale * ry)


def coordinate_descent(
    g: np.ndarray, c: np.ndarray, alpha: float, w0: np.ndarray | None = None,
    tol: float = 1e-10, a: float = 1.0, max_sweeps: int = 20000,
) -> np.ndarray:
    """Minimize ½wᵀGw - cᵀw + α|w|₁ by cyclic coordinate descent.

    Sweeps run over the non-zero coefficients until they settle, then a sweep
    over all coefficients follows; the run stops when the duality gap after a
    full sweep is at most ``tol * a`` (``a`` = yᵀy/n, the objective's scale),
    or after ``max_sweeps`` sweeps.
    """
    p = len(c)
    w = np.zeros(p) if w0 is None else w0.copy()
    diag = [float(v) for v in np.diag(g)]
    root = [np.sqrt(v) if v > 0.0 else 0.0 for v in diag]
    cl = [float(v) for v in c]
    gw = g @ w
    full = True
    bound = tol * max(a, 1e-300)
    for _ in range(max_sweeps):
        idx = range(p) if full else np.flatnonzero(w).tolist()
        max_step = 0.0
        for j in idx:
            djj = diag[j]
            wj = float(w[j])
            if djj <= 0.0:
                if wj != 0.0:
                    gw -= g[j] * wj
                    w[j] = 0.0
                continue
            rho = cl[j] - float(gw[j]) + djj * wj
            if rho > alpha:
                new = (rho - alpha) / djj
            elif rho < -alpha:
                new = (rho + alpha) / djj
            else:
                new = 0.0
            step = new - wj
            if step != 0.0:
                gw += g[j] * step
                w[j] = new
                max_step = max(max_step, abs(step) * root[j])
        if full:
            if duality_gap(g, c, a, alpha, w, gw) <= bound:
                break
            full = max_step == 0.0
        elif max_step <= 1e-12:
            full = True
    return w


def polish(g: np.ndarray, c: np.ndarray, alpha: float, w: np.ndarray) -> np.ndarray | None:
    """Solve the optimality conditions exactly on the support and signs of ``w``.

    On the support A with signs s, the minimizer satisfies G_AA w_A = c_A - α·s.
    The solution nearest ``w`` is taken (least-squares step, so collinear
    features keep the coefficients ``w`` already has). Returns None when that
    solution flips a sign; the caller checks the duality gap of the result.
    """
    active = np.flatnonzero(w)
    out = np.zeros_like(w)
    if len(active) == 0:
        return out
    s = np.sign(w[active])
    gaa = g[np.ix_(active, active)]
    rhs = c[active] - alpha * s - gaa @ w[active]
    step, *_ = np.linalg.lstsq(gaa, rhs, rcond=None)
    cand = w[active] + step
    if np.any(cand * s < 0):
        return None
    out[active] = cand
    return out


def active_set_solve(
    g: np.ndarray, c: np.ndarray, alpha: float, w0: np.ndarray | None = None, max_steps: int | None = None,
) -> np.ndarray | None:
    """Minimize ½wᵀGw - cᵀw + α|w|₁ by an active-set method (Osborne, Presnell and Turlach, 2000).

    On the active set A with signs s the objective is a quadratic; each step
    moves towards its minimizer, stopping where a coefficient reaches zero
    (which then leaves A). At the minimizer on A, the inactive coefficient
    whose gradient most exceeds α joins A. When G_AA is singular and the
    quadratic falls without bound along a null direction (collinear indicator
    columns), the step follows that direction to the next zero instead.
    Warm-started from the previous penalty's solution, a few steps suffice.
    Returns None when it has not settled within ``max_steps``.
    """
    p = len(c)
    w = np.zeros(p) if w0 is None else w0.copy()
    signs = np.sign(w)
    max_steps = max_steps or 20 * p + 100
    eps = 1e-12 * max(float(np.max(np.abs(c))) if p else 0.0, alpha, 1e-300)
    for _ in range(max_steps):
        active = np.flatnonzero(signs)
        if len(active):
            s = signs[active]
            gaa = g[np.ix_(active, active)]
            r = c[active] - alpha * s - gaa @ w[active]
            d, *_ = np.linalg.lstsq(gaa, r, rcond=None)
            off = r - gaa @ d
            full = 1.0
            if float(np.linalg.norm(off)) > 1e-9 * max(float(np.linalg.norm(r)), eps):
                d, full = off, np.inf
            shrinking = d * s < 0
            steps = np.where(shrinking, -w[active] / np.where(shrinking, d, 1.0), np.inf)
            i = int(np.argmin(steps))
            if steps[i] < full:
                w[active] += steps[i] * d
                w[active[i]] = 0.0
                signs[active[i]] = 0.0
                continue
            if not np.isfinite(full):
                return None
            w[active] += d
        grad = c - g @ w
        free = np.abs(grad) * (signs == 0)
        j = int(np.argmax(free)) if p else 0
        if p == 0 or free[j] <= alpha + eps:
            return w
        signs[j] = np.sign(grad[j])
    return None


def lasso_solve(
    g: np.ndarray, c: np.ndarray, alpha: float, w0: np.ndarray | None = None,
    tol: float = 1e-10, a: float = 1.0, exact_tol: float = 1e-13,
) -> np.ndarray:
    """The L1-penalized least-squares minimizer for one penalty, warm-started at ``w0``.

    The active-set method gives the exact minimizer in a few linear solves;
    its result is kept when its duality gap is at the level of rounding error.
    Otherwise coordinate descent takes over. It finds the support and signs
    quickly but crawls along the flat directions that collinear indicator
    columns create, so short descent runs alternate with an exact solve on the
    current support, kept as soon as its duality gap is small enough. Descent
    goes on, in longer and longer runs, until the gap is at most ``tol`` times
    the scale; an ArithmeticError reports the gap if it stops shrinking.
    """
    w = np.zeros(len(c)) if w0 is None else w0.copy()
    if len(c) == 0:
        return w
    scale = max(a, 1e-300)
    exact = active_set_solve(g, c, alpha, w)
    if exact is not None and duality_gap(g, c, a, alpha, exact, g @ exact) <= exact_tol * scale:
        return exact
    sweeps, before = 2, np.inf
    while True:
        w = coordinate_descent(g, c, alpha, w, tol=tol, a=a, max_sweeps=sweeps)
        cand = polish(g, c, alpha, w)
        if cand is not None and duality_gap(g, c, a, alpha, cand, g @ cand) <= exact_tol * scale:
            return cand
        gap = duality_gap(g, c, a, alpha, w, g @ w)
        if gap <= tol * scale:
            return w
        if sweeps >= 1000 and gap > 0.99 * before:
            raise ArithmeticError(f"LASSO solver made no more progress: duality gap {gap:.3g}, asked for {tol * scale:.3g}")
        sweeps, before = 5 * sweeps, gap


def objective(m: Moments, w: np.ndarray, alpha: float, intercept: bool) -> float:
    """(1/2n)|y - b - Xw|² + α|w|₁ at the best intercept b (or b = 0)."""
    g, c, a, _, _ = quadratic(m, intercept)
    return float(0.5 * w @ g @ w - c @ w + 0.5 * a + alpha * np.abs(w).sum())


def held_out_sse(m: Moments, w: np.ndarray, b: float) -> float:
    """Σ(y - b - Xw)² over the rows summarized by m."""
    return float(
        m.yty - 2 * b * m.sy - 2 * w @ m.xty + m.n * b * b + 2 * b * (w @ m.sx) + w @ m.xtx @ w
    )


def alpha_grid(total: Moments, intercept: bool, n_alphas: int = 100, ratio: float = 1e-3) -> np.ndarray:
    """n_alphas log-spaced penalties from max|Xᵀy|/n down to ratio times it."""
    _, c, _, _, _ = quadratic(total, intercept)
    amax = float(np.max(np.abs(c))) if len(c) else 0.0
    if amax <= 0.0:
        return np.zeros(1)
    return np.logspace(np.log10(amax), np.log10(amax * ratio), n_alphas)


@dataclass
class Fit:
    alpha: float
    coef: np.ndarray
    intercept: float
    cv_mse: float
    n_rows: int


def cross_validated_lasso(folds: list[Moments], intercept: bool, n_alphas: int = 100, cv_tol: float = 1e-8) -> Fit | None:
    """Choose α by k-fold validation over the grid, then refit on all rows.

    ``folds`` are the moments of each held-out fold. Returns None when some
    fold is empty (fewer rows than folds).
    """
    if not folds or any(f.n <= 0 for f in folds):
        return None
    total = folds[0]
    for f in folds[1:]:
        total = total + f
    alphas = alpha_grid(total, intercept, n_alphas)
    mse = np.zeros((len(folds), len(alphas)))
    for k, held in enumerate(folds):
        train = total - held
        g, c, aa, mx, my = quadratic(train, intercept)
        w = np.zeros(len(c))
        for i, a in enumerate(alphas):
            w = lasso_solve(g, c, a, w, tol=cv_tol, a=aa)
            b = my - mx @ w if intercept else 0.0
            mse[k, i] = held_out_sse(held, w, b) / held.n
    mean = mse.mean(axis=0)
    best = int(np.argmin(mean))
    g, c, aa, mx, my = quadratic(total, intercept)
    w = np.zeros(len(c))
    for a in alphas[: best + 1]:
        w = lasso_solve(g, c, a, w, tol=cv_tol, a=aa)
    w = lasso_solve(g, c, alphas[best], w, tol=1e-12, a=aa)
    b = my - mx @ w if intercept else 0.0
    return Fit(float(alphas[best]), w, float(b), float(mean[best]), int(round(total.n)))


def fold_of(seq: np.ndarray, n: int, k: int) -> np.ndarray:
    """Contiguous folds of sizes n // k + 1 for the first n % k, then n // k (as ``ntile``)."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    return np.where(seq < big, seq // (q + 1), r + (seq - big) // max(q, 1))
