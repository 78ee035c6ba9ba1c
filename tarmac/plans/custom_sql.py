"""Reference SQL (DuckDB dialect) for the worked user-function jobs."""

from tarmac.plans.flights_sql import RECORDS_CTE, SCREENED_CTE

DELAY_PER_100_MILES_SQL = f"""
WITH {RECORDS_CTE}
SELECT src_file, line_no, arr_delay, distance,
       CASE WHEN arr_delay IS NOT NULL AND distance > 0 THEN 100.0 * arr_delay / distance END
         AS delay_per_100_miles
FROM records"""

_Z = ["1.0", "distance / 1000", "(day_of_week = 2)::DOUBLE", "(day_of_week = 3)::DOUBLE",
      "(day_of_week = 4)::DOUBLE", "(day_of_week = 5)::DOUBLE", "(day_of_week = 6)::DOUBLE",
      "(day_of_week = 7)::DOUBLE", "arr_delay"]

BLOCK_CROSS_PRODUCTS_SQL = f"""
WITH {SCREENED_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT {i} AS i, {j} AS j, sum(({_Z[i]}) * ({_Z[j]})) AS value FROM screened"
    for i in range(9) for j in range(9))

CARRIER_DELAY_RANGE_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, count(*) AS n, min(arr_delay) AS min_delay, max(arr_delay) AS max_delay
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier"""

DELAY_IQR_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, month, origin, dest, count(*) AS n_valid,
       quantile_cont(arr_delay, 0.75) - quantile_cont(arr_delay, 0.25) AS iqr_delay
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier, month, origin, dest"""
