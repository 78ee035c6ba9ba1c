"""What carrier, month, weekday, origin and destination each add to a delay."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.common import flight_records

FACTORS = ["carrier", "month", "day_of_week", "origin", "dest"]
EFFECTS_SCHEMA = "factor string, level string, n_flights bigint, effect double"


def _solve(counts: np.ndarray, sums: np.ndarray, factor_of: np.ndarray, n: int, total: float) -> np.ndarray:
    """Intercept and effects that minimise squared errors plus squared effects.

    At the minimum each factor's effects sum to 0. Adding a penalty on those
    sums therefore leaves the solution alone, and it lifts the directions in
    which intercept and effects could trade places, so no digits are lost.
    """
    size = len(sums) + 1
    a = np.empty((size, size))
    a[0, 0], a[0, 1:], a[1:, 0], a[1:, 1:] = n, np.diag(counts), np.diag(counts), counts
    a[1:, 1:] += np.eye(size - 1)
    for k in range(len(FACTORS)):
        own = np.flatnonzero(factor_of == k) + 1
        a[np.ix_(own, own)] += n / len(own) ** 2
    scale = 1 / np.sqrt(np.diag(a))
    return scale * np.linalg.solve(a * scale[:, None] * scale, scale * np.concatenate([[total], sums]))


def delay_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of every carrier, month, weekday, origin and destination on
    arrival delay, from one regression on all of them with a ridge penalty of 1.

    A row is 1 in five of the hundreds of columns, so all the fit needs is how
    often two levels occur together. Spark counts that from flights already
    added up by their five levels. The client gets one number per pair of levels
    that occurs and solves for as many unknowns as there are levels; that
    number follows the airports and carriers, not the flights.
    """
    flights = flight_records(spark, data_dir, [*FACTORS, "arr_delay"]).where(
        F.col("month").between(1, 12) & F.col("day_of_week").between(1, 7) & F.col("carrier").isNotNull()
        & F.col("origin").isNotNull() & F.col("dest").isNotNull() & (F.col("arr_delay") > -30) & (F.col("arr_delay") < 720))
    cells = flights.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("arr_delay").alias("delay"))
    pairs = [F.struct(F.lit(i).alias("i"), F.col(FACTORS[i]).cast("string").alias("a"),
                      F.lit(j).alias("j"), F.col(FACTORS[j]).cast("string").alias("b"))
             for i in range(len(FACTORS)) for j in range(i, len(FACTORS))]
    together = (cells.select("n", "delay", F.inline(F.array(*pairs))).groupBy("i", "a", "j", "b")
                .agg(F.sum("n").alias("n"), F.sum("delay").alias("delay")).toPandas())
    single = together[together.i == together.j].sort_values(["i", "a"])
    if single.empty:
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    place = {level: k for k, level in enumerate(zip(single.i, single.a))}
    counts = np.zeros((len(place), len(place)))
    rows = [place[level] for level in zip(together.i, together.a)]
    cols = [place[level] for level in zip(together.j, together.b)]
    counts[rows, cols] = counts[cols, rows] = together.n
    of_carrier = single[single.i == 0]
    n, total = int(of_carrier.n.sum()), float(of_carrier.delay.sum())
    effects = _solve(counts, single.delay.to_numpy(float), single.i.to_numpy(), n, total)
    out = [("intercept", "", n, float(effects[0]))]
    out += [(FACTORS[i], level, int(m), float(e)) for i, level, m, e in zip(single.i, single.a, single.n, effects[1:])]
    return spark.createDataFrame(out, EFFECTS_SCHEMA)
