"""Joins against small tables and against per-key counts.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to a shuffle, where adaptive
execution splits skewed partitions (one airport may hold a large share of all
flights).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows we agree to copy to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def _condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
               null_safe: bool) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol]) if null_safe else left[lcol] == right[rcol]
        cond = c if cond is None else cond & c
    return cond


def join_small(big: DataFrame, small: DataFrame, pairs: Sequence[tuple[str, str]],
               how: str = "left", null_safe: bool = False,
               max_rows: int = MAX_BROADCAST_ROWS, small_rows: int | None = None) -> DataFrame:
    """Join ``big`` to a side expected to be small.

    ``small_rows`` may be passed when the caller already knows it; otherwise
    the side is counted (it should be cheap: a lookup file or an aggregate).
    Within ``max_rows`` the side is broadcast and ``big`` is never shuffled.
    """
    n = small.count() if small_rows is None else small_rows
    right = F.broadcast(small) if n <= max_rows else small
    return big.join(right, _condition(big, right, pairs, null_safe), how)


def attach_group_count(df: DataFrame, keys: Sequence[str], name: str = "n",
                       max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add to every row the number of rows sharing its key (nulls match nulls).

    The counts are a small aggregate with one row per key value. They are
    materialised once (kept for reuse, recomputed from lineage if an executor
    is lost), counted, and broadcast when within ``max_rows``, so the large
    side is scanned twice but never shuffled. A window count would instead
    move every row to the task of its key and put a hub airport's rows on one
    task.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
              .select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
              .persist(StorageLevel.MEMORY_AND_DISK))
    n_keys = counts.count()
    joined = join_small(df, counts, [(k, f"_k_{k}") for k in keys], how="left",
                        null_safe=True, max_rows=max_rows, small_rows=n_keys)
    return joined.drop(*[f"_k_{k}" for k in keys])


def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str,
           columns: dict[str, str], max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join selected ``dim`` columns onto ``df`` by exact key match.

    ``columns`` maps a dimension column to its name in the output. Rows
    without a match keep null in those columns and are never dropped. The
    dimension is reduced to the needed columns before it is counted and
    broadcast.
    """
    small = dim.select(F.col(dim_key).alias("_dim_key"),
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    return join_small(df, small, [(key, "_dim_key")], how="left",
                      max_rows=max_rows).drop("_dim_key")
