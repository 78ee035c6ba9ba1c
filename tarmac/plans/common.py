"""Shared inputs of the flight jobs: the lenient record view and parameters
derived from the data itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.ontime import ontime_records
from tarmac.sources.tables import read_lines

GROUP_KEYS = ["carrier", "month", "origin", "dest"]
ROUTE_KEYS = ["origin", "dest"]


def flight_records(spark: SparkSession, data_dir: str,
                   fields: list[str] | None = None) -> DataFrame:
    """Record lines of the delivered flight files, leniently typed."""
    lines = read_lines(spark, data_dir, "ontime_lines")
    return ontime_records(lines, fields=fields)


def busiest_origin(records: DataFrame) -> str | None:
    """The origin with the most records (ties: smallest code).

    Used as the default airport of the per-airport jobs, so they always
    select a real, well-populated airport of whatever data they run on. One
    small aggregate job; only the winning code reaches the driver.
    """
    row = (records.filter(F.col("origin").isNotNull())
           .groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("origin")).limit(1).collect())
    return row[0]["origin"] if row else None
