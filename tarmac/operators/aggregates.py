"""Grouped statistics: counts, sums, means, exact and approximate medians.

Every function returns a DataFrame and leaves the plan to Catalyst: counts,
sums and means become a partial aggregate on each task, one exchange on the
group keys, and a final aggregate. Null key values form a group of their own,
as in SQL ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key value (null keys counted together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, keys: Sequence[str], drop_null: bool = True) -> DataFrame:
    """The distinct values of ``keys``."""
    out = df.select(*keys)
    if drop_null:
        out = out.dropna(subset=list(keys))
    return out.distinct()


def _valid(df: DataFrame, value: str) -> DataFrame:
    return df.filter(F.col(value).isNotNull())


def group_sum_count(df: DataFrame, keys: Sequence[str], value: str,
                    sum_name: str = "sum", count_name: str = "n_valid") -> DataFrame:
    """Sum and number of non-null ``value`` per group; groups with none are absent."""
    return (_valid(df, value).groupBy(*keys)
            .agg(F.sum(value).alias(sum_name), F.count(F.lit(1)).alias(count_name)))


def group_mean(df: DataFrame, keys: Sequence[str], value: str,
               name: str = "mean") -> DataFrame:
    """Mean of non-null ``value`` per group; groups with none are absent."""
    return _valid(df, value).groupBy(*keys).agg(F.avg(value).alias(name))


def group_median(df: DataFrame, keys: Sequence[str], value: str,
                 name: str = "median") -> DataFrame:
    """Exact median of non-null ``value`` per group (even counts average the
    middle two). Spark's percentile keeps a count per distinct value, so its
    memory grows with the distinct values of a group, not its rows."""
    return _valid(df, value).groupBy(*keys).agg(F.median(value).alias(name))


def group_summary(df: DataFrame, keys: Sequence[str], value: str,
                  count_name: str = "n_valid", mean_name: str = "mean",
                  median_name: str = "median") -> DataFrame:
    """Count, mean and exact median of non-null ``value`` per group, one pass."""
    return (_valid(df, value).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.avg(value).alias(mean_name),
                 F.median(value).alias(median_name)))


def group_approx_median(df: DataFrame, keys: Sequence[str], value: str,
                        accuracy: int = 10000, count_name: str = "n_valid",
                        name: str = "approx_median") -> DataFrame:
    """Exact count and an approximate median with rank error about
    1 / ``accuracy``. The sketch has a fixed size, so very large groups cost
    no more memory than small ones."""
    return (_valid(df, value).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.percentile_approx(value, 0.5, accuracy).cast("double").alias(name)))


def group_sorted_values(df: DataFrame, keys: Sequence[str], value: str,
                        name: str = "values") -> DataFrame:
    """All non-null values of each group as one ascending list, repeats kept.

    Values are first counted per (group, value) on each task, so the shuffle
    carries one row per distinct value of a group rather than every row; the
    list is expanded from the counts at the end.
    """
    counted = (_valid(df, value).groupBy(*keys, value)
               .agg(F.count(F.lit(1)).alias("_n")))
    gathered = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                             F.col("_n").alias("n")))).alias("_vc"))
    expanded = F.flatten(F.transform(
        F.col("_vc"), lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    return gathered.select(*keys, expanded.alias(name))


def count_groups(df: DataFrame, keys: Sequence[str], value: str | None = None,
                 name: str = "n_groups") -> DataFrame:
    """Number of distinct key combinations (among rows with non-null ``value``)."""
    src = _valid(df, value) if value else df
    return src.select(*keys).distinct().agg(F.count(F.lit(1)).alias(name))


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.005,
                    name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null combinations of ``cols``."""
    src = df.dropna(subset=list(cols))
    key: Column = F.struct(*cols) if len(cols) > 1 else F.col(cols[0])
    return src.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias(name))


def top_k(counts: DataFrame, k: int, by: str, keys: Sequence[str],
          rank_name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by``, ranked 1..k; ties broken by
    ``keys`` ascending with nulls last.

    The order-and-limit becomes a distributed top-k (each task keeps k rows);
    only those k rows are then numbered.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.desc(by)] + [F.asc_nulls_last(c) for c in keys]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *keys, by)


def predicate_rate(df: DataFrame, predicate: Column, keys: Sequence[str] = (),
                   total_label: dict | None = None, n_name: str = "n",
                   hit_name: str = "n_hit", share_name: str = "share") -> DataFrame:
    """Count and share of rows meeting ``predicate``, per group and/or overall.

    With ``keys`` and a ``total_label`` (values for the key columns on the
    overall row), the overall row is the sum of the groups; it is there, with
    zeros, when ``df`` is empty.
    """
    aggs = [F.count(F.lit(1)).alias(n_name),
            F.count_if(predicate).alias(hit_name)]
    if not keys:
        out = df.agg(*aggs)
    elif total_label is None:
        out = df.groupBy(*keys).agg(*aggs)
    else:
        groups = df.groupBy(*keys).agg(*aggs)
        total = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (n_name, hit_name)])
        out = groups.select(*keys, F.lit(False).alias("is_total"), n_name, hit_name).union(
            total.select(*[F.lit(total_label[k]).alias(k) for k in keys],
                         F.lit(True).alias("is_total"), n_name, hit_name))
    return out.withColumn(share_name, F.try_divide(F.col(hit_name), F.col(n_name)))


def column_sums_array(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                      name: str = "sums", count_name: str = "n") -> DataFrame:
    """Element-wise sums of several numeric columns, as one array per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.array(*[F.sum(c) for c in cols]).alias(name))


def array_sum(df: DataFrame, keys: Sequence[str], array_col: str, length: int,
              name: str = "sums") -> DataFrame:
    """Element-wise sum of a fixed-length array column, overall or per group."""
    sums = [F.sum(F.get(F.col(array_col), i)) for i in range(length)]
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(F.array(*sums).alias(name))
