"""Least-squares and elastic-net fits from sufficient statistics.

One distributed pass builds the Gram matrix of ``z = (x, y)``
(:mod:`tarmac.models.gram`); every iterative method below then runs on its
P^2 numbers, so 99 sweeps of coordinate descent or 299 gradient steps cost no
further pass over the data. The per-pass variants
(:func:`coordinate_descent_passes`) exist for designs too wide for a Gram
matrix: each update is one aggregate over a persisted DataFrame.

Exact rules, with G = X'X, h = X'y and r = y - Xb:

* normal equations: G b = h (minimum-norm solution when G is singular);
* coordinate descent: b_j += x_j'r / x_j'x_j, cyclic, latest b;
* gradient descent: b -= rate * (G b - h) / n;
* elastic net sweep: b_j = S(z_j'r / n + b_j, lambda * alpha) / (1 + lambda * (1 - alpha)),
  S(v, g) = sign(v) * max(|v| - g, 0).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.models.gram import gram


@dataclass
class GramStats:
    """Sufficient statistics of a least-squares problem."""

    xtx: np.ndarray  # P x P
    xty: np.ndarray  # P
    yty: float
    n: int

    @classmethod
    def from_augmented(cls, zz: np.ndarray, n: int) -> "GramStats":
        """Split the Gram matrix of (x, y) (y last) into its parts."""
        return cls(zz[:-1, :-1].copy(), zz[:-1, -1].copy(), float(zz[-1, -1]), n)

    @classmethod
    def from_data(cls, df: DataFrame, x: Sequence[Column], y: Column,
                  method: str = "auto") -> "GramStats":
        zz, n = gram(df, list(x) + [y], method=method)
        return cls.from_augmented(zz, n)

    def rss(self, b: np.ndarray) -> float:
        """Residual sum of squares y'y - 2 b'h + b'Gb (never below 0)."""
        return max(self.yty - 2.0 * b @ self.xty + b @ self.xtx @ b, 0.0)

    def rmse(self, b: np.ndarray) -> float:
        return float(np.sqrt(self.rss(b) / self.n)) if self.n else float("nan")


def soft_threshold(v: float, g: float) -> float:
    """S(v, g) = sign(v) * max(|v| - g, 0)."""
    return float(np.sign(v) * max(abs(v) - g, 0.0))


def ols(stats: GramStats) -> np.ndarray:
    """Least-squares coefficients; the minimum-norm solution if singular."""
    try:
        if np.linalg.matrix_rank(stats.xtx) == stats.xtx.shape[0]:
            return np.linalg.solve(stats.xtx, stats.xty)
    except np.linalg.LinAlgError:
        pass
    return np.linalg.lstsq(stats.xtx, stats.xty, rcond=None)[0]


def standard_errors(stats: GramStats, b: np.ndarray) -> np.ndarray:
    """sqrt(diag(RSS / (n - P) * inverse(X'X))); NaN where undefined."""
    p = stats.xtx.shape[0]
    dof = stats.n - p
    if dof <= 0:
        return np.full(p, np.nan)
    cov = stats.rss(b) / dof * np.linalg.pinv(stats.xtx)
    return np.sqrt(np.clip(np.diag(cov), 0.0, None))


@dataclass
class Step:
    """Coefficients after one sweep or step, with its total absolute change."""

    iteration: int
    b: np.ndarray
    l1_change: float
    rmse: float


def coordinate_descent(stats: GramStats, sweeps: int = 99,
                       b0: np.ndarray | None = None) -> list[Step]:
    """Cyclic single-coefficient least-squares updates; one Step per sweep."""
    g, h = stats.xtx, stats.xty
    b = np.zeros(len(h)) if b0 is None else b0.astype(float).copy()
    history = []
    for sweep in range(1, sweeps + 1):
        before = b.copy()
        for j in range(len(b)):
            if g[j, j] > 0:
                b[j] += (h[j] - g[j] @ b) / g[j, j]
        history.append(Step(sweep, b.copy(), float(np.abs(b - before).sum()), stats.rmse(b)))
    return history


def gradient_descent(stats: GramStats, steps: int = 299, rate: float = 0.4,
                     b0: np.ndarray | None = None) -> list[Step]:
    """Fixed-step full-batch gradient descent on the mean squared error.

    Starts (by default) with the intercept at the mean response and the other
    coefficients at 0, assuming column 0 is the intercept.
    """
    g, h, n = stats.xtx, stats.xty, stats.n
    if n == 0:
        return []
    if b0 is None:
        b = np.zeros(len(h))
        b[0] = h[0] / n if n else 0.0
    else:
        b = b0.astype(float).copy()
    history = []
    for step in range(1, steps + 1):
        before = b.copy()
        b = b - rate * (g @ b - h) / n
        if not np.all(np.isfinite(b)):
            raise FloatingPointError(
                f"gradient descent diverged at step {step}; lower the rate below "
                f"{2.0 / np.linalg.eigvalsh(g / n).max():.4f}")
        history.append(Step(step, b.copy(), float(np.abs(b - before).sum()), stats.rmse(b)))
    return history


@dataclass
class ConvergedFit:
    """Coefficients of a fit run to convergence, with its loss after each sweep."""
    b: np.ndarray
    iterations: int
    converged: bool
    loss_history: list[float]


def fit_until_converged(stats: GramStats, tol: float = 1e-10,
                        max_iter: int = 10000) -> ConvergedFit:
    """Coordinate descent run until a full sweep changes the coefficients by
    less than ``tol`` in total.

    Moving b_j by d changes the loss by d^2 G_jj - 2 d g_j, with g_j the
    current x_j'r; the exact coordinate minimiser makes this -g_j^2 / G_jj,
    never positive. The change is evaluated in that form (free of the
    cancellation in y'y - 2b'h + b'Gb) and an update that would raise the
    loss is refused. The loss after every sweep is kept.
    """
    g, h = stats.xtx, stats.xty
    b = np.zeros(len(h))
    loss = stats.rss(b)
    history = [loss]
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        before = b.copy()
        for j in range(len(b)):
            if g[j, j] <= 0:
                continue
            grad_j = h[j] - g[j] @ b
            step = grad_j / g[j, j]
            change = step * step * g[j, j] - 2.0 * step * grad_j
            if change <= 0.0:
                b[j] += step
                loss += change
        history.append(max(loss, 0.0))
        if np.abs(b - before).sum() < tol:
            converged = True
            break
    return ConvergedFit(b, it, converged, history)


def elastic_net_sweeps(zz: np.ndarray, zy: np.ndarray, yy: float, n: int,
                       lam: float = 0.5, alpha: float = 0.99, sweeps: int = 6,
                       b0: np.ndarray | None = None) -> list[Step]:
    """Soft-thresholded coordinate updates from covariances (Z'Z, Z'y).

    The update assumes standardised columns: b_j = S(z_j'r / n + b_j,
    lambda * alpha) / (1 + lambda * (1 - alpha)).
    """
    if n == 0:
        return []
    b = np.zeros(len(zy)) if b0 is None else b0.astype(float).copy()
    stats = GramStats(zz, zy, yy, n)
    gamma, shrink = lam * alpha, 1.0 + lam * (1.0 - alpha)
    history = []
    for sweep in range(1, sweeps + 1):
        before = b.copy()
        for j in range(len(b)):
            zr = zy[j] - zz[j] @ b
            b[j] = soft_threshold(zr / n + b[j], gamma) / shrink
        history.append(Step(sweep, b.copy(), float(np.abs(b - before).sum()), stats.rmse(b)))
    return history


def elastic_net_converged(zz: np.ndarray, zy: np.ndarray, n: int, lam: float,
                          alpha: float = 0.99, b0: np.ndarray | None = None,
                          tol: float = 1e-13, max_sweeps: int = 100000) -> np.ndarray:
    """Minimiser of ||y - Zb||^2 / (2n) + lambda * (alpha |b|_1 + (1 - alpha) / 2 ||b||^2)
    by exact coordinate minimisation until the largest change is below ``tol``."""
    b = np.zeros(len(zy)) if b0 is None else b0.astype(float).copy()
    gamma = lam * alpha
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(len(b)):
            cjj = zz[j, j] / n
            if cjj <= 0:
                new = 0.0
            else:
                partial = (zy[j] - zz[j] @ b + zz[j, j] * b[j]) / n
                new = soft_threshold(partial, gamma) / (cjj + lam * (1.0 - alpha))
            biggest = max(biggest, abs(new - b[j]))
            b[j] = new
        if biggest < tol:
            return b
    raise RuntimeError(f"the fit still moved by {biggest} after {max_sweeps} sweeps")


def elastic_net_path(zz: np.ndarray, zy: np.ndarray, n: int, penalties: Sequence[float],
                     alpha: float = 0.99) -> list[tuple[float, np.ndarray]]:
    """Converged fits for decreasing penalties, each warm-started from the last."""
    b = None
    out = []
    for lam in penalties:
        b = elastic_net_converged(zz, zy, n, lam, alpha, b0=b)
        out.append((float(lam), b.copy()))
    return out


def residual_expr(x: Sequence[Column], y: Column, b: np.ndarray) -> Column:
    """y - x'b as a native expression; zero coefficients are left out."""
    fitted = None
    for xi, bi in zip(x, b):
        if bi != 0.0:
            term = xi * F.lit(float(bi))
            fitted = term if fitted is None else fitted + term
    return y - fitted if fitted is not None else y


def coordinate_descent_passes(df: DataFrame, x: Sequence[Column], y: Column, sweeps: int,
                              update, b0: np.ndarray | None = None,
                              weight: Column | None = None, y2: Column | None = None) -> list[Step]:
    """Coordinate descent with one aggregate over ``df`` per update.

    ``update(j, xr, b, n)`` returns the new b_j from x_j'r (computed on the
    data with the latest coefficients). The residual sum of squares after a
    sweep is taken in the same pass as the next sweep's first update (both
    use the same coefficients), so a sweep costs P passes plus one at the
    very end. Persist ``df`` first: it is read that many times.

    Rows may stand for groups of identical design rows: ``weight`` is the
    group size, ``y`` the sum of the responses and ``y2`` the sum of their
    squares. The passes then read one row per distinct design row.
    """
    if weight is None:
        n = df.count()
    else:
        n = int(df.agg(F.sum(weight).alias("n")).first()["n"] or 0)
    if n == 0:
        return []
    b = np.zeros(len(x)) if b0 is None else b0.astype(float).copy()
    history = []
    before = b.copy()

    def fitted(coef):
        # Built directly: y - (y - fitted) would round at the size of y, a group's sum.
        return sum((xi * F.lit(float(bi)) for xi, bi in zip(x, coef) if bi != 0.0), F.lit(0.0))

    def score(j, coef):
        if weight is None:
            return F.sum(x[j] * residual_expr(x, y, coef))
        return F.sum(x[j] * (y - weight * fitted(coef)))

    def rss(coef):
        if weight is None:
            r = residual_expr(x, y, coef)
            return F.sum(r * r)
        f = fitted(coef)
        return F.sum(y2 - F.lit(2.0) * f * y + weight * f * f)

    def finish(sweep: int, total: float) -> None:
        history.append(Step(sweep, b.copy(), float(np.abs(b - before).sum()),
                            float(np.sqrt(max(total, 0.0) / n))))

    for sweep in range(1, sweeps + 1):
        for j in range(len(b)):
            exprs = [score(j, b).alias("s")]
            if j == 0 and sweep > 1:
                exprs.append(rss(b).alias("rss"))
            row = df.agg(*exprs).first()
            if j == 0 and sweep > 1:
                finish(sweep - 1, row["rss"] or 0.0)
                before = b.copy()
            b[j] = update(j, row["s"] or 0.0, b, n)
    if sweeps >= 1:
        finish(sweeps, df.agg(rss(b).alias("rss")).first()["rss"] or 0.0)
    return history
