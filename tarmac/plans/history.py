"""Airport histories from a flight table kept for such requests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import filter_equals
from tarmac.operators.layout import global_positions
from tarmac.plans.common import busiest_origin, flight_records
from tarmac.plans.flights_sql import BUSIEST_CTE
from tarmac.session import work_dir
from tarmac.sources.writers import latest_version, new_version

ORDER = ["flight_date", "crs_dep_time", "src_file", "line_no"]
ROW_GROUP_BYTES = 16 << 20


def calendar_date(year: str = "year", month: str = "month", day: str = "day_of_month") -> Column:
    """The date of three whole numbers, or null if there is none."""
    return F.when(F.col(year).between(1, 9999) & F.col(month).between(1, 12) & F.col(day).between(1, 31),
                  F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"))


def flight_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The flight records sorted by origin: written by the first request, read
    by all later ones.

    Every file and row group then covers few airports and says which, so a
    filter on ``origin`` skips the others unread. A busy airport is spread over
    several files by date. ``root`` defaults to a folder of this session for
    ``data_dir``; when the lines have changed, use a new one.
    """
    root = root or f"{work_dir(spark)}/tarmac/flight-table/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    kept = latest_version(spark, root)
    if not kept:
        kept = new_version(root)
        records = flight_records(spark, data_dir, ["year", "month", "day_of_month", "crs_dep_time", "origin", "dest", "arr_delay"])
        (records.select("origin", calendar_date().alias("flight_date"), "crs_dep_time", "dest", "arr_delay", "src_file", "line_no", "value")
         .repartitionByRange("origin", *ORDER).sortWithinPartitions("origin", *ORDER)
         .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(kept))
    return spark.read.parquet(kept)


def airport_history(spark: SparkSession, data_dir: str, code: str | None = None, root: str | None = None) -> DataFrame:
    """All departures of an airport (default: the busiest) in time order, with
    ``seq`` counting them from 1. Dates and times that are missing come last."""
    flights = flight_table(spark, data_dir, root)
    own = filter_equals(flights, "origin", busiest_origin(flights) if code is None else code)
    ordered = global_positions(own, [F.asc_nulls_last(c) for c in ORDER], name="seq")
    return ordered.select("seq", "origin", *ORDER, "value")


def rows_in_order(history: DataFrame) -> Iterator[Row]:
    """Hand the rows of ``airport_history`` to the client one after the other.
    It holds one partition of them at a time, however many there are."""
    return history.orderBy("seq").toLocalIterator()


AIRPORT_HISTORY_SQL = f"""
WITH {BUSIEST_CTE},
own AS (
  SELECT origin, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date,
         crs_dep_time, src_file, line_no, value
  FROM records WHERE origin = (SELECT origin FROM busiest))
SELECT row_number() OVER (ORDER BY flight_date NULLS LAST, crs_dep_time NULLS LAST, src_file, line_no) AS seq, *
FROM own"""
