"""Cross-product (Gram) matrices in one pass over the data.

For a design ``Z`` with columns ``z_0..z_{P-1}`` the Gram matrix ``Z'Z``
holds every sufficient statistic of a least-squares fit. Two ways to build
it, both a single pass:

* :func:`gram_native` - one aggregate of the P(P+1)/2 products as native
  column sums; best for a handful of columns (stays in generated code).
* :func:`gram_blocks` - each Arrow batch is multiplied out as a dense block
  with NumPy (``B'B``), the partial matrices are summed by (i, j) with a
  partial aggregate before the shuffle. Best for wide designs, where
  thousands of native sums would no longer compile into one method.

Only the P x P result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Above this many columns the native sum list gets too long; use blocks.
NATIVE_MAX_COLUMNS = 24


def _product_sums(p: int, weight: bool = False) -> list[Column]:
    """The row count and the sums of all products of columns ``_z0``.."""
    scale = F.col("_w") if weight else F.lit(1.0)
    return [F.count(F.lit(1)).alias("_n")] + [
        F.sum(F.col(f"_z{i}") * F.col(f"_z{j}") * scale).alias(f"_g{i}_{j}") for i in range(p) for j in range(i, p)]


def _matrix(row: Row, p: int) -> np.ndarray:
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = row[f"_g{i}_{j}"] or 0.0
    return g


def gram_native(df: DataFrame, cols: Sequence[Column], weight: Column | None = None) -> tuple[np.ndarray, int]:
    """Z'Z (or Z'WZ with a row weight) from one native aggregate.

    Returns the symmetric P x P matrix and the row count.
    """
    staged = df.select(*[c.alias(f"_z{i}") for i, c in enumerate(cols)],
                       *([weight.alias("_w")] if weight is not None else []))
    row = staged.agg(*_product_sums(len(cols), weight is not None)).first()
    return _matrix(row, len(cols)), int(row["_n"])


def gram_by(df: DataFrame, key: str, cols: Sequence[Column]) -> dict[object, tuple[np.ndarray, int]]:
    """Z'Z and the row count for each value of ``key``, in key order, from one
    native aggregate.

    Matrices of disjoint rows add up, so any union of the groups can be fitted
    without reading the rows again. The key should have few values, such as a
    year: one P x P matrix for each reaches the driver.
    """
    staged = df.select(F.col(key).alias("_key"), *[c.alias(f"_z{i}") for i, c in enumerate(cols)])
    rows = staged.groupBy("_key").agg(*_product_sums(len(cols))).collect()
    return {r["_key"]: (_matrix(r, len(cols)), int(r["_n"])) for r in sorted(rows, key=lambda r: r["_key"])}


def _block_products(batches):
    """Per Arrow batch: the dense block B'B as (i, j, value) rows, plus the
    batch's row count under i = j = -1."""
    import pyarrow as pa

    acc = None
    n = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        arr = batch.column(0)
        flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        block = flat.reshape(batch.num_rows, -1)
        part = block.T @ block
        acc = part if acc is None else acc + part
        n += batch.num_rows
    if acc is None:
        return
    p = acc.shape[0]
    ii, jj = np.meshgrid(np.arange(p, dtype=np.int32), np.arange(p, dtype=np.int32), indexing="ij")
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(ii.ravel(), -1), type=pa.int32()),
         pa.array(np.append(jj.ravel(), -1), type=pa.int32()),
         pa.array(np.append(acc.ravel(), float(n)), type=pa.float64())],
        names=["i", "j", "value"])


def gram_blocks_frame(df: DataFrame, cols: Sequence[Column] | Column) -> DataFrame:
    """Distributed Z'Z as (i, j, value) rows, summed from per-task blocks.

    ``cols`` is a list of numeric columns or one array column holding the
    whole row. Each task accumulates one P x P partial product over its
    batches, so the shuffle carries P^2 numbers per task, not rows. The row
    count comes back under (i, j) = (-1, -1).
    """
    if isinstance(cols, Column):
        packed = df.select(cols.cast("array<double>").alias("z"))
    else:
        packed = df.select(F.array(*[c.cast("double") for c in cols]).alias("z"))
    partials = packed.mapInArrow(_block_products, "i int, j int, value double")
    return partials.groupBy("i", "j").agg(F.sum("value").alias("value"))


def _collect_matrix(frame: DataFrame) -> tuple[np.ndarray, int]:
    rows = frame.collect()
    p = 1 + max((r["i"] for r in rows), default=-1)
    g = np.zeros((p, p))
    n = 0
    for row in rows:
        if row["i"] < 0:
            n = int(round(row["value"]))
        else:
            g[row["i"], row["j"]] = row["value"]
    return g, n


def gram_blocks(df: DataFrame, cols: Sequence[Column]) -> tuple[np.ndarray, int]:
    """Z'Z from block products, as a NumPy matrix, and the row count."""
    g, n = _collect_matrix(gram_blocks_frame(df, cols))
    if g.shape[0] == 0:
        g = np.zeros((len(cols), len(cols)))
    return g, n


def gram_blocks_array(df: DataFrame, row: Column) -> tuple[np.ndarray, int]:
    """Z'Z where each row's z is one array column (all rows the same length)."""
    return _collect_matrix(gram_blocks_frame(df, row))


def gram(df: DataFrame, cols: Sequence[Column], method: str = "auto") -> tuple[np.ndarray, int]:
    """Z'Z by the method that suits the width of the design."""
    if method == "auto":
        method = "native" if len(cols) <= NATIVE_MAX_COLUMNS else "blocks"
    if method == "native":
        return gram_native(df, cols)
    if method == "blocks":
        return gram_blocks(df, cols)
    raise ValueError(f"unknown method {method!r}")


def matrix_rows(spark: SparkSession, m: np.ndarray, rows: Sequence[int] | None = None,
                cols: Sequence[int] | None = None) -> DataFrame:
    """A small matrix as (i, j, value) rows."""
    rows = range(m.shape[0]) if rows is None else rows
    cols = range(m.shape[1]) if cols is None else cols
    data = [(int(i), int(j), float(m[i, j])) for i in rows for j in cols]
    return spark.createDataFrame(data, "i int, j int, value double")
