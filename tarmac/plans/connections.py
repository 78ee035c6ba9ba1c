"""How flights hang together: an aircraft's successive flights, and the
connections between arriving and departing flights at an airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.fields import field, int_value, long_value, split_fields, text_value
from tarmac.plans.flights_sql import RECORDS_CTE
from tarmac.plans.history import calendar_date
from tarmac.sources.ontime import POSITION, record_lines
from tarmac.sources.tables import read_lines

DAY = 24 * 60
# A passenger can book onto a departure this many minutes after the scheduled arrival ...
SHORTEST_CONNECTION, LONGEST_CONNECTION = 45, 180
# ... and needs this many between the real times to catch it.
MINUTES_TO_CHANGE = 30


def distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a real date and both delays; a repeated line is one flight.

    Repeats go before the line is split, so only its text is shuffled.
    """
    numbers = ["year", "month", "day_of_month", "crs_dep_time", "crs_arr_time"]

    def row(f: Column) -> Column:
        return F.struct(*[int_value(field(f, POSITION[c])).alias(c) for c in numbers],
                        *[long_value(field(f, POSITION[c])).alias(c) for c in ("arr_delay", "dep_delay")],
                        *[text_value(field(f, POSITION[c])).alias(c) for c in ("tail_num", "origin", "dest")])

    lines = record_lines(read_lines(spark, data_dir)).distinct()
    parts = lines.select("line", split_fields(F.col("line")).alias("_parts"))
    return (parts.select("line", F.inline(F.array(row(F.col("_parts")))))
            .withColumn("flight_date", calendar_date())
            .where("flight_date is not null and arr_delay is not null and dep_delay is not null"))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight of a known aircraft with the flight that the aircraft made
    just before: its text, its arrival delay, and whether it ended where this
    one starts.

    A placeholder that many flights carry as their tail number would make one
    huge group. Flights are therefore put in order per aircraft and month, and
    only a month's first flight looks up the last one of an earlier month.
    """
    flights = (distinct_flights(spark, data_dir).where("tail_num <> '0' and crs_dep_time is not null")
               .withColumn("month_start", F.trunc("flight_date", "month")))
    order = [F.col(c) for c in ("flight_date", "crs_dep_time", "line")]
    itself = F.struct("line", "arr_delay", "dest")
    month = ["tail_num", "month_start"]
    before = flights.withColumn("_prev", F.lag(itself).over(Window.partitionBy(*month).orderBy(*order)))
    ends = flights.groupBy(*month).agg(F.max_by(itself, F.struct(*order)).alias("_last"))
    carried = ends.select(*month, F.lag("_last").over(
        Window.partitionBy("tail_num").orderBy("month_start")).alias("_carried"))
    linked = before.join(carried, month).withColumn("_prev", F.coalesce("_prev", "_carried"))
    return linked.select(
        "line", "dep_delay", F.col("_prev.line").alias("prev_line"), F.col("_prev.arr_delay").alias("prev_arr_delay"),
        F.when(F.col("_prev").isNotNull(), F.col("_prev.dest").eqNullSafe(F.col("origin"))).alias("same_airport"))


def _minute_of_day(clock: str) -> Column:
    """Minutes since midnight of an hhmm time from 0 to 2400, or null."""
    c = F.col(clock)
    return F.when(c.between(0, 2400) & (c % 100 < 60), F.floor(c / 100) * 60 + c % 100)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: scheduled connections from an arriving to a departing
    flight, how many of them the delays broke, and their share.

    Flights meet in slots of an airport and three hours, so the work per flight
    stays at what an airport handles in that time, and a busy airport is many
    small groups. The pairs are counted where they are made, not shuffled.
    """
    flights = distinct_flights(spark, data_dir).select(
        "origin", "dest", "arr_delay", "dep_delay", (F.unix_date("flight_date").cast("bigint") * DAY).alias("midnight"),
        _minute_of_day("crs_dep_time").alias("leaves"), _minute_of_day("crs_arr_time").alias("arrives"))
    flights = flights.where("leaves is not null and arrives is not null")
    next_day = F.when(F.col("arrives") < F.col("leaves"), DAY).otherwise(0)
    arrivals = flights.where("dest is not null").select(
        F.col("dest").alias("airport"), (F.col("midnight") + F.col("arrives") + next_day).alias("arrival"), "arr_delay")
    departures = flights.where("origin is not null").select(
        F.col("origin").alias("airport"), (F.col("midnight") + F.col("leaves")).alias("departure"), "dep_delay")

    def slot(minute: Column) -> Column:
        return F.floor(minute / LONGEST_CONNECTION)

    first, last = (slot(F.col("arrival") + wait) for wait in (SHORTEST_CONNECTION, LONGEST_CONNECTION))
    pairs = (arrivals.withColumn("slot", F.explode(F.sequence(first, last)))
             .join(departures.withColumn("slot", slot(F.col("departure"))), ["airport", "slot"])
             .where((F.col("departure") - F.col("arrival")).between(SHORTEST_CONNECTION, LONGEST_CONNECTION)))
    left = F.col("departure") + F.col("dep_delay") - F.col("arrival") - F.col("arr_delay")
    counts = pairs.groupBy("airport").agg(F.count(F.lit(1)).alias("n_connections"),
                                          F.count_if(left < MINUTES_TO_CHANGE).alias("n_missed"))
    return counts.withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))


_DISTINCT_FLIGHTS_CTE = f"""{RECORDS_CTE},
flights AS (
  SELECT DISTINCT line, tail_num, origin, dest, crs_dep_time, crs_arr_time,
         CAST(arr_delay AS BIGINT) AS arr_delay, CAST(dep_delay AS BIGINT) AS dep_delay,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date
  FROM records WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL)"""

AIRCRAFT_ROTATIONS_SQL = f"""
WITH {_DISTINCT_FLIGHTS_CTE}
SELECT line, dep_delay, lag(line) OVER w AS prev_line, lag(arr_delay) OVER w AS prev_arr_delay,
       CASE WHEN lag(line) OVER w IS NOT NULL THEN lag(dest) OVER w IS NOT DISTINCT FROM origin END AS same_airport
FROM flights WHERE flight_date IS NOT NULL AND tail_num <> '0' AND crs_dep_time IS NOT NULL
WINDOW w AS (PARTITION BY tail_num ORDER BY flight_date, crs_dep_time, line)"""

MISSED_CONNECTIONS_SQL = f"""
WITH {_DISTINCT_FLIGHTS_CTE},
timed AS (
  SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves,
         crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arrives,
         datediff('day', DATE '1970-01-01', flight_date) * 1440 AS midnight
  FROM flights
  WHERE flight_date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
    AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60),
pairs AS (
  SELECT a.dest AS airport, d.leaves + d.midnight AS departure, d.dep_delay, a.arr_delay,
         a.midnight + a.arrives + CASE WHEN a.arrives < a.leaves THEN 1440 ELSE 0 END AS arrival
  FROM timed a JOIN timed d ON a.dest = d.origin AND d.midnight BETWEEN a.midnight - 1440 AND a.midnight + 2880)
SELECT airport, count(*) AS n_connections,
       count(*) FILTER (WHERE departure + dep_delay - arrival - arr_delay < 30) AS n_missed,
       count(*) FILTER (WHERE departure + dep_delay - arrival - arr_delay < 30) / count(*) AS missed_share
FROM pairs WHERE departure - arrival BETWEEN 45 AND 180 GROUP BY airport"""
