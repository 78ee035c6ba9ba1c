"""Least squares by gradient steps on random subsets of rows, in one pass.

Step s uses the rows whose draw ``u(seed, s, row)`` is below ``fraction``.
Which rows a step uses does not depend on the coefficients, so the subset
statistics of every step (its X'X, X'y and size) are gathered in a single
pass: each row is routed to the steps that include it and the sums are
aggregated per step, partially on each task before the shuffle. The steps
themselves then run on those small matrices, and each gradient is exactly
the gradient over that step's subset. The same seed and settings give the
same estimates on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.random import TWO_POW_53


def subset_grams(df: DataFrame, x: Sequence[Column], y: Column, identity: Sequence[str],
                 steps: int, fraction: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per step: X'X (steps x P x P), X'y (steps x P) and the subset size."""
    p = len(x)
    ident = [F.col(c) for c in identity]

    def included(s: Column) -> Column:
        h = F.xxhash64(F.lit(int(seed)), s, *ident)
        u = (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_53)
        return u < F.lit(float(fraction))

    staged = df.select(*[c.cast("double").alias(f"_x{i}") for i, c in enumerate(x)],
                       y.cast("double").alias("_y"), *ident)
    routed = staged.select(
        "*", F.explode(F.filter(F.sequence(F.lit(0), F.lit(steps - 1)), included)).alias("_step"))
    exprs = [F.count(F.lit(1)).alias("_n")]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"g{i}_{j}"))
        exprs.append(F.sum(F.col(f"_x{i}") * F.col("_y")).alias(f"h{i}"))
    rows = routed.groupBy("_step").agg(*exprs).collect()
    g = np.zeros((steps, p, p))
    h = np.zeros((steps, p))
    n = np.zeros(steps)
    for row in rows:
        s = row["_step"]
        n[s] = row["_n"]
        for i in range(p):
            h[s, i] = row[f"h{i}"]
            for j in range(i, p):
                g[s, i, j] = g[s, j, i] = row[f"g{i}_{j}"]
    return g, h, n


def sgd_fit(df: DataFrame, x: Sequence[Column], y: Column, identity: Sequence[str],
            steps: int = 100, fraction: float = 0.05, rate: float = 0.4, seed: int = 7,
            b0: np.ndarray | None = None) -> np.ndarray:
    """Mini-batch gradient descent; returns the average of the second half of
    the iterates (averaging damps the subset noise)."""
    g, h, n = subset_grams(df, x, y, identity, steps, fraction, seed)
    b = np.zeros(len(x)) if b0 is None else b0.astype(float).copy()
    if b0 is None and n.sum() > 0:
        b[0] = h[:, 0].sum() / n.sum()
    tail = []
    for s in range(steps):
        if n[s] > 0:
            b = b - rate * (g[s] @ b - h[s]) / n[s]
        if s >= steps // 2:
            tail.append(b.copy())
    return np.mean(tail, axis=0) if tail else b
