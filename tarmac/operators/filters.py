"""Row filters: substring and equality matches, and the model screen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` (case-sensitive); nulls never match."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return df.filter(F.col(col).contains(F.lit(needle)))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; nulls never match.

    A plain equality, so on a Parquet scan of a typed table it becomes a
    pushed filter and row groups whose statistics exclude the value are
    skipped.
    """
    return df.filter(F.col(col) == F.lit(value))


def open_range(c: Column, low: float, high: float) -> Column:
    """low < c < high, both bounds open (``between`` would include them)."""
    return (c > F.lit(low)) & (c < F.lit(high))


def screen_rows(df: DataFrame, response: str = "arr_delay", distance: str = "distance",
                weekday: str = "day_of_week", low: float = -30.0,
                high: float = 720.0) -> DataFrame:
    """Rows fit for the delay regression.

    Keeps rows whose response, distance and weekday are present, whose
    weekday is 1..7 and whose response lies strictly between ``low`` and
    ``high``.
    """
    return df.filter(
        F.col(distance).isNotNull()
        & F.col(weekday).between(1, 7)
        & open_range(F.col(response), low, high))
