"""Hooks for users' own logic, each on the fastest Python path Spark offers.

* :func:`map_rows` - a per-row function, run over Arrow batches
  (``pandas_udf``), never one Python call per JVM row.
* :func:`map_batches` - a function of a dense NumPy block of rows
  (``mapInArrow``); rows stream through in batches, never a whole partition
  at once.
* :func:`fold` - an associative, commutative fold, overall or per key: each
  task folds its own rows first (``mapInPandas``), then the per-task
  partials of a key are folded together. A hot key sends one partial per
  task through the shuffle, not its rows.
* :func:`apply_by_group` - a function that needs all values of a group.
  Groups are co-partitioned and sorted, and the function runs on slices of
  Arrow batches (``mapInPandas``), which avoids a per-group round trip. Each
  group is processed by one task, so feed it pre-aggregated rows (for
  instance distinct values with counts) when a group can be very large.

Functions passed in must be picklable (module-level or closures over
picklable values).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, fn: Callable, cols: Sequence[str], return_type: str,
             name: str) -> DataFrame:
    """Add column ``name`` = fn(*row values of ``cols``), evaluated per Arrow
    batch. ``fn`` takes and returns plain Python values (None for null)."""

    @F.pandas_udf(return_type)
    def apply(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1)
        values = [fn(*(None if pd.isna(v) else v for v in row))
                  for row in frame.itertuples(index=False, name=None)]
        return pd.Series(values)

    return df.withColumn(name, apply(*[F.col(c) for c in cols]))


def filter_rows(df: DataFrame, predicate: Callable, cols: Sequence[str]) -> DataFrame:
    """Rows for which ``predicate(*values)`` is true."""
    marked = map_rows(df, lambda *v: bool(predicate(*v)), cols, "boolean", "_keep")
    return marked.filter(F.col("_keep")).drop("_keep")


def map_batches(df: DataFrame, fn: Callable[[np.ndarray], pd.DataFrame],
                cols: Sequence[Column], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to dense float64 blocks (rows x len(cols)) of ``df``;
    ``fn`` returns a pandas DataFrame matching ``schema`` per block."""
    packed = df.select(*[c.cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])

    def run(frames):
        for frame in frames:
            if len(frame):
                yield fn(frame.to_numpy(dtype=np.float64))

    return packed.mapInPandas(run, schema)


def fold(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
         fn: Callable[[tuple, tuple], tuple], schema: str) -> DataFrame:
    """Fold the ``value_cols`` tuples of each key (or of all rows when
    ``keys`` is empty) with the associative, commutative ``fn``.

    ``schema`` lists the key columns then one column per folded value.
    """
    keys = list(keys)
    values = list(value_cols)
    cols = keys + values
    staged = df.select(*cols)

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        if frame.empty:
            return pd.DataFrame(columns=cols)
        if not keys:
            rows = frame[values].itertuples(index=False, name=None)
            return pd.DataFrame([functools.reduce(fn, rows)], columns=values)
        out = []
        for key, part in frame.groupby(keys, dropna=False, sort=False):
            key = key if isinstance(key, tuple) else (key,)
            acc = functools.reduce(fn, part[values].itertuples(index=False, name=None))
            out.append(tuple(None if pd.isna(k) else k for k in key) + tuple(acc))
        return pd.DataFrame(out, columns=cols)

    def per_task(frames):
        # Fold each Arrow batch as it arrives; only per-key partials are kept.
        partials = [combine(f) for f in frames if len(f)]
        if partials:
            yield combine(pd.concat(partials, ignore_index=True))

    partial = staged.mapInPandas(per_task, schema)
    if not keys:
        return partial.groupBy().applyInPandas(combine, schema)
    return partial.groupBy(*keys).applyInPandas(combine, schema)


def _group_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Row positions where a new key begins in a frame sorted by ``keys``
    (nulls equal to nulls)."""
    k = frame[keys]
    prev = k.shift()
    same = (k.eq(prev) | (k.isna() & prev.isna())).all(axis=1).to_numpy()
    same[0] = False
    return np.flatnonzero(~same)


def apply_by_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], dict | pd.DataFrame],
                   schema: str) -> DataFrame:
    """Run ``fn`` on all rows of each group (a pandas DataFrame per group).

    ``fn`` returns either a dict (one output row: the non-key columns; the
    keys are added) or a DataFrame (any number of complete output rows).

    Rows are hash-partitioned on the keys and sorted within each task, so a
    group's rows are contiguous; each Arrow batch is cut at group boundaries
    and ``fn`` gets a slice of it. A group that runs past the end of a batch
    is carried into the next one, so ``fn`` always sees whole groups while
    the per-group cost stays that of ``fn`` itself.
    """
    keys = list(keys)
    arranged = df.repartition(*keys).sortWithinPartitions(*keys)

    def emit(frame: pd.DataFrame, bounds: list[int]):
        rows, frames = [], []
        starts = bounds[:-1]
        key_rows = frame[keys].iloc[starts].to_dict("records")
        for (a, b), key_row in zip(zip(bounds[:-1], bounds[1:]), key_rows):
            out = fn(frame.iloc[a:b])
            if isinstance(out, dict):
                rows.append({**key_row, **out})
            else:
                frames.append(out)
        if rows:
            frames.append(pd.DataFrame.from_records(rows))
        return frames

    def run(frames):
        carry = None
        for frame in frames:
            if carry is not None:
                frame = pd.concat([carry, frame], ignore_index=True)
                carry = None
            if frame.empty:
                continue
            bounds = list(_group_starts(frame, keys)) + [len(frame)]
            yield from emit(frame, bounds[:-1])
            carry = frame.iloc[bounds[-2]:].reset_index(drop=True)
        if carry is not None and len(carry):
            yield from emit(carry, [0, len(carry)])

    return arranged.mapInPandas(run, schema)
