"""The delay regression's rows, design matrix and column summaries.

Screened rows are records with arrival delay, distance and weekday present,
weekday 1..7, and -30 < delay < 720. The design row is
``(1, distance / 1000, d2, ..., d7)`` with ``dk = 1`` when the weekday is k
(weekday 1 is the baseline), and the response is the arrival delay.

The builders take column names, so the same code serves any numeric
predictor plus one categorical factor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import screen_rows
from tarmac.plans.common import flight_records

SCREEN_FIELDS = ["arr_delay", "distance", "day_of_week"]
TERMS = ["intercept", "distance", "weekday_2", "weekday_3", "weekday_4", "weekday_5",
         "weekday_6", "weekday_7"]
RESPONSE = "arr_delay"
MODEL_PARTITIONS = 192


def _parsed_rows(spark: SparkSession, data_dir: str, extra_fields: Sequence[str] = ()) -> DataFrame:
    recs = flight_records(spark, data_dir, fields=[*SCREEN_FIELDS, *extra_fields])
    return screen_rows(recs).select("src_file", "line_no", *SCREEN_FIELDS, *extra_fields)


def screened_rows(spark: SparkSession, data_dir: str,
                  extra_fields: Sequence[str] = ()) -> DataFrame:
    """Screened records: src_file, line_no, arr_delay, distance, day_of_week
    (plus ``extra_fields``).

    They come from the table that :func:`screen_model_rows` keeps, if it has
    run in this session for the same folder with the default number of
    partitions; otherwise the lines are parsed.
    """
    rows = _parsed_rows(spark, data_dir, extra_fields)
    kept = rows.repartition(MODEL_PARTITIONS)
    level = kept.storageLevel
    return kept if level.useMemory or level.useDisk else rows


def screen_model_rows(spark: SparkSession, data_dir: str, partitions: int = MODEL_PARTITIONS) -> DataFrame:
    """Screened rows spread evenly over ``partitions`` and kept for the fits
    that follow (memory first, then disk); ``unpersist()`` releases them."""
    rows = _parsed_rows(spark, data_dir).repartition(partitions)
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def design_columns(numeric: str = "distance", scale: float = 1000.0,
                   factor: str = "day_of_week", levels: Sequence[int] = range(2, 8),
                   intercept: bool = True) -> list[Column]:
    """Design columns in term order: intercept, numeric / scale, one
    indicator per listed factor level (unlisted levels form the baseline)."""
    cols = [F.lit(1.0)] if intercept else []
    cols.append(F.col(numeric) / F.lit(scale))
    cols.extend((F.col(factor) == F.lit(k)).cast("double") for k in levels)
    return cols


def design_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each screened flight's design row ``x`` (8 doubles) and response ``y``."""
    scr = screened_rows(spark, data_dir)
    return scr.select("src_file", "line_no", F.array(*design_columns()).alias("x"),
                      F.col(RESPONSE).alias("y"))


def design_frame(df: DataFrame, response: str = RESPONSE, keep: Sequence[str] = ()) -> DataFrame:
    """Screened rows as named design columns ``x0..x7`` and ``y``."""
    cols = design_columns()
    return df.select(*keep, *[c.alias(f"x{i}") for i, c in enumerate(cols)],
                     F.col(response).alias("y"))


def column_totals(df: DataFrame, cols: Sequence[str]) -> dict:
    """Row count, sums, means, population deviations and sums of squares of
    ``cols`` from a single aggregate."""
    exprs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        exprs += [F.sum(c).alias(f"s_{c}"), F.avg(c).alias(f"m_{c}"),
                  F.stddev_pop(c).alias(f"sd_{c}"), F.sum(F.col(c) * F.col(c)).alias(f"q_{c}")]
    row = df.agg(*exprs).first()
    return row.asDict()


def design_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of each design column and of the response (term 'y')."""
    frame = design_frame(screened_rows(spark, data_dir))
    names = [f"x{i}" for i in range(len(TERMS))] + ["y"]
    labels = TERMS + ["y"]
    sums = frame.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names])
    stacked = sums.select("n", F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(c).alias("total")) for t, c in zip(labels, names)
    ])).alias("s"))
    return stacked.select("s.term", F.coalesce("s.total", F.lit(0.0)).alias("total"),
                          F.try_divide(F.col("s.total"), F.col("n")).alias("mean"))


def design_column_sum_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred sum of squares of each design column and of the response."""
    frame = design_frame(screened_rows(spark, data_dir))
    names = [f"x{i}" for i in range(len(TERMS))] + ["y"]
    labels = TERMS + ["y"]
    sums = frame.agg(*[F.sum(F.col(c) * F.col(c)).alias(c) for c in names])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.coalesce(F.col(c), F.lit(0.0)).alias("sum_sq"))
        for t, c in zip(labels, names)])).alias("s"))
    return stacked.select("s.term", "s.sum_sq")


def standardize_columns(df: DataFrame, cols: Sequence[str]) -> tuple[list[Column], dict]:
    """Expressions centring each column and dividing by its population
    deviation (0 where the deviation is 0), from one aggregate pass."""
    stats = column_totals(df, cols)
    exprs = []
    for c in cols:
        mean = stats[f"m_{c}"] or 0.0
        sd = stats[f"sd_{c}"] or 0.0
        exprs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)) if sd > 0 else F.lit(0.0))
    return exprs, stats


def group_designs(df: DataFrame) -> DataFrame:
    """One row per distinct design row of the screened rows: the columns
    ``x0``.. without the intercept, the number of rows ``w``, and the sums of
    the response ``sy`` and of its square ``syy``. The design depends only on
    distance and weekday, so this table does not grow with the flights."""
    grouped = (df.groupBy("distance", "day_of_week")
               .agg(F.count(F.lit(1)).cast("double").alias("w"), F.sum(RESPONSE).alias("sy"),
                    F.sum(F.col(RESPONSE) * F.col(RESPONSE)).alias("syy")))
    cols = design_columns(intercept=False)
    return grouped.select(*[c.alias(f"x{i}") for i, c in enumerate(cols)], "w", "sy", "syy")


def standardize_groups(groups: DataFrame) -> tuple[list[Column], int]:
    """Standardised design columns of a table from :func:`group_designs`, and
    the number of rows it stands for. A constant column is exactly zero."""
    names = [c for c in groups.columns if c.startswith("x")]
    first = groups.agg(F.sum("w").alias("n"), *[f(c).alias(f"{k}_{c}") for c in names for k, f in (
        ("sum", lambda c: F.sum(F.col("w") * F.col(c))), ("min", F.min), ("max", F.max))]).first()
    if not first["n"]:
        return [F.lit(0.0)] * len(names), 0
    centred = {c: F.col(c) - F.lit(first[f"sum_{c}"] / first["n"]) for c in names}
    spread = groups.agg(*[F.sum(F.col("w") * x * x).alias(c) for c, x in centred.items()]).first()
    return [x / F.lit(math.sqrt(spread[c] / first["n"])) if first[f"min_{c}"] < first[f"max_{c}"] else F.lit(0.0)
            for c, x in centred.items()], int(first["n"])


def standardize_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven non-intercept design columns centred and scaled by their
    population deviation, as ``z``; ``y`` unchanged."""
    frame = design_frame(screened_rows(spark, data_dir), keep=["src_file", "line_no"])
    cols = [f"x{i}" for i in range(1, len(TERMS))]
    exprs, _ = standardize_columns(frame, cols)
    return frame.select("src_file", "line_no", F.array(*exprs).alias("z"), "y")


def global_delay_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, sum and mean of the response over the screened rows."""
    scr = screened_rows(spark, data_dir)
    out = scr.agg(F.count(F.lit(1)).alias("n"), F.sum(RESPONSE).alias("sum_delay"))
    return out.select("n", F.coalesce("sum_delay", F.lit(0.0)).alias("sum_delay"),
                      F.try_divide(F.col("sum_delay"), F.col("n")).alias("mean_delay"))
