"""Worked uses of the user-function hooks on the flight records.

Each job plugs an ordinary Python or NumPy function into one of the hooks of
:mod:`tarmac.operators.custom`; the examples are the kinds of logic users of
the flight data bring (a feature, a block statistic, a fold, a group
statistic).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models.design import design_columns, screened_rows
from tarmac.operators.custom import apply_by_group, fold, map_batches, map_rows
from tarmac.plans.common import GROUP_KEYS, flight_records


def delay_per_100_miles(arr_delay, distance):
    """Minutes of arrival delay per 100 miles flown; None when unknown."""
    if arr_delay is None or distance is None or distance <= 0:
        return None
    return 100.0 * arr_delay / distance


def map_rows_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user feature computed for every record."""
    recs = flight_records(spark, data_dir, fields=["arr_delay", "distance"])
    out = map_rows(recs, delay_per_100_miles, ["arr_delay", "distance"], "double",
                   "delay_per_100_miles")
    return out.select("src_file", "line_no", "arr_delay", "distance", "delay_per_100_miles")


def cross_products(block: np.ndarray) -> pd.DataFrame:
    """The partial cross-product matrix B'B of one dense block, long form."""
    g = block.T @ block
    i, j = np.meshgrid(np.arange(g.shape[0]), np.arange(g.shape[1]), indexing="ij")
    return pd.DataFrame({"i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"),
                         "value": g.ravel()})


def map_batches_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial cross-products of dense blocks of screened design rows (with
    the response), summed into the full matrix."""
    scr = screened_rows(spark, data_dir)
    parts = map_batches(scr, cross_products, design_columns() + [F.col("arr_delay")],
                        "i int, j int, value double")
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))


def count_min_max(a: tuple, b: tuple) -> tuple:
    """Fold step over (count, min delay, max delay) triples."""
    return (a[0] + b[0], min(a[1], b[1]), max(a[2], b[2]))


def reduce_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: number of valid delays and the smallest and largest
    delay, by a user fold."""
    recs = flight_records(spark, data_dir, fields=["carrier", "arr_delay"])
    staged = (recs.filter(F.col("arr_delay").isNotNull())
              .select("carrier", F.lit(1).cast("bigint").alias("n"),
                      F.col("arr_delay").alias("min_delay"), F.col("arr_delay").alias("max_delay")))
    return fold(staged, ["carrier"], ["n", "min_delay", "max_delay"], count_min_max,
                "carrier string, n bigint, min_delay double, max_delay double")


def weighted_quantile(values: np.ndarray, counts: np.ndarray, q: float) -> float:
    """Quantile with linear interpolation between order statistics (as
    ``numpy.percentile``) of a sample given as distinct values and counts."""
    order = np.argsort(values)
    v, c = values[order], counts[order]
    ends = np.cumsum(c)            # 1-based rank of each value's last copy
    pos = (ends[-1] - 1) * q       # 0-based fractional rank
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    v_lo = v[np.searchsorted(ends, lo + 1)]
    v_hi = v[np.searchsorted(ends, hi + 1)]
    return float(v_lo + (pos - lo) * (v_hi - v_lo))


def interquartile_range(group: pd.DataFrame) -> dict:
    """Spread of a group's delays: third quartile minus first (linear
    interpolation between order statistics), from its (delay, count) pairs."""
    values = group["arr_delay"].to_numpy(dtype=float)
    counts = group["n"].to_numpy(dtype=np.int64)
    spread = weighted_quantile(values, counts, 0.75) - weighted_quantile(values, counts, 0.25)
    return {"n_valid": int(counts.sum()), "iqr_delay": spread}


def apply_by_group_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile range of arrival delay per carrier, month, origin and
    destination: a statistic that needs a group's values all at once.

    Delays are first counted per (group, delay) with a partial aggregate, so
    a group reaches its task as its distinct delays with counts: even a group
    holding a large share of all flights stays a short list.
    """
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    counted = (recs.filter(F.col("arr_delay").isNotNull())
               .groupBy(*GROUP_KEYS, "arr_delay").agg(F.count(F.lit(1)).alias("n")))
    return apply_by_group(counted, GROUP_KEYS, interquartile_range,
                          "carrier string, month int, origin string, dest string, "
                          "n_valid bigint, iqr_delay double")
