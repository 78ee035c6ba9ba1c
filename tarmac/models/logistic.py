"""Logistic regression by iteratively reweighted least squares.

Each iteration is one pass that returns X'WX and X'(y - p) at the current
coefficients: every task reduces its Arrow batches to those P^2 + P numbers
with NumPy, and the partial sums are added by (i, j). The P x P solve
happens on the driver. Rows may carry a frequency weight, so a table can first be
compressed to its distinct (predictors, label) combinations: for the delay
model that is a few thousand rows however many flights there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LogisticFit:
    """Logistic coefficients, their standard errors and the IRLS steps used."""
    b: np.ndarray
    std_error: np.ndarray
    iterations: int
    converged: bool


def _irls_partials(b: np.ndarray):
    """Per task: X'WX and X'(y - p) at ``b``, accumulated over Arrow batches
    and emitted as (i, j, value) rows (j = -1 for the gradient)."""
    p = len(b)

    def run(batches):
        import pyarrow as pa

        hess = np.zeros((p, p))
        grad = np.zeros(p)
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            seen = True
            cols = [batch.column(k).to_numpy(zero_copy_only=False).astype(np.float64)
                    for k in range(p + 2)]
            x = np.column_stack(cols[:p])
            y, w = cols[p], cols[p + 1]
            prob = 1.0 / (1.0 + np.exp(-(x @ b)))
            hess += (x * (w * prob * (1.0 - prob))[:, None]).T @ x
            grad += x.T @ (w * (y - prob))
        if not seen:
            return
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ii.ravel(), np.arange(p)]), type=pa.int32()),
             pa.array(np.concatenate([jj.ravel(), np.full(p, -1)]), type=pa.int32()),
             pa.array(np.concatenate([hess.ravel(), grad]), type=pa.float64())],
            names=["i", "j", "value"])
    return run


def _irls_pass(df: DataFrame, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass: the Hessian X'WX and the score X'(y - p) at ``b``. Each task
    reduces its rows to P^2 + P numbers in NumPy; only those are shuffled.
    The plan is the same at every step (b travels with the function), so no
    code is generated anew per iteration."""
    p = len(b)
    sums = (df.mapInArrow(_irls_partials(b), "i int, j int, value double")
            .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
    hess = np.zeros((p, p))
    grad = np.zeros(p)
    for row in sums:
        if row["j"] < 0:
            grad[row["i"]] = row["value"]
        else:
            hess[row["i"], row["j"]] = row["value"]
    return hess, grad


def logistic_irls(df: DataFrame, x: Sequence[Column], label: Column,
                  weight: Column | None = None, tol: float = 1e-10,
                  max_iter: int = 50) -> LogisticFit:
    """Maximum-likelihood logistic fit from b = 0 until the largest change is
    below ``tol``; standard errors from inverse(X'WX) at the final b."""
    staged = df.select(*[c.cast("double").alias(f"_x{i}") for i, c in enumerate(x)],
                       label.cast("double").alias("_y"),
                       (weight if weight is not None else F.lit(1.0)).cast("double").alias("_w"))
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    b = np.zeros(len(x))
    converged = False
    it = 0
    try:
        for it in range(1, max_iter + 1):
            hess, grad = _irls_pass(staged, b)
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            b = b + step
            if np.max(np.abs(step)) < tol:
                # The step is below tol, so X'WX at the new b equals the one
                # just computed to within rounding: no further pass needed.
                converged = True
                break
        if not converged:
            raise RuntimeError(f"the fit still moved after {max_iter} steps; the labels may be separable")
    finally:
        staged.unpersist()
    se = np.sqrt(np.clip(np.diag(np.linalg.pinv(hess)), 0.0, None))
    return LogisticFit(b, se, it, converged)
