"""Least squares by a tall-skinny QR factorisation.

Normal equations square the condition number of the columns, so nearly
collinear ones lose all their digits. Here each task factors its own rows,
``Z = Q R``, and keeps only the small triangle R; triangles are stacked and
factored again in a tree until one is left. Q is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN, LEVELS = 64, 4  # enough for 16 million tasks
_SCHEMA = "node bigint, n bigint, r array<double>"


def _triangle(node: int, n: int, r: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([n]), pa.array([r.ravel().tolist()])], names=["node", "n", "r"])


def _factor_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r, n = np.zeros((0, width)), 0
        for batch in batches:
            rows = np.asarray(batch.column(0).flatten()).reshape(-1, width)
            r, n = np.linalg.qr(np.vstack((r, rows)), mode="r"), n + len(rows)
        if n:
            yield _triangle(0, n, r)
    return run


def _merge(width: int):
    def run(group: pa.Table) -> pa.Table:
        stacked = np.vstack([np.array(r).reshape(-1, width) for r in group["r"].to_pylist()])
        return pa.Table.from_batches([_triangle(group["node"][0].as_py(), sum(group["n"].to_pylist()), np.linalg.qr(stacked, mode="r"))])
    return run


def triangle(df: DataFrame, cols: Sequence[Column]) -> tuple[np.ndarray, int]:
    """R of the rows' QR factorisation, and the number of rows. Rows must have
    no nulls. R has fewer rows than columns if the data has."""
    width = len(cols)
    rows = df.select(F.array(*[c.cast("double") for c in cols]).alias("z"))
    parts = rows.mapInArrow(_factor_rows(width), _SCHEMA)
    parts = parts.withColumn("node", F.spark_partition_id().cast("bigint"))
    for _ in range(LEVELS):
        parts = parts.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("node").applyInArrow(_merge(width), _SCHEMA)
    last = parts.first()
    return (np.array(last["r"]).reshape(-1, width), int(last["n"])) if last else (np.zeros((0, width)), 0)


@dataclass
class Fit:
    """Coefficients and their covariance; None where the rows don't determine them."""
    n: int
    coefficients: np.ndarray | None
    covariance: np.ndarray | None


def least_squares(df: DataFrame, x: Sequence[Column], y: Column) -> Fit:
    """Fit ``y`` on the columns ``x``. The covariance also needs more rows than columns."""
    r, n = triangle(df, [*x, y])
    p = len(x)
    if len(r) < p:
        return Fit(n, None, None)
    own, scale = r[:p, :p], np.linalg.norm(r[:, :p], axis=0)
    if not scale.all() or np.linalg.svd(own / scale, compute_uv=False)[-1] < 1e-12:
        return Fit(n, None, None)
    inverse = np.linalg.inv(own / scale) / scale[:, None]
    rss = float(r[p, p] ** 2) if len(r) > p else 0.0
    return Fit(n, inverse @ r[:p, p], rss / (n - p) * inverse @ inverse.T if n > p else None)
