"""Reference SQL (DuckDB dialect) stating what the flight jobs return.

Each constant is a complete query over the tables registered as views under
their own names (``ontime_lines``, ``airports``, ...). The test suite runs
them in DuckDB and compares with the Spark jobs. They are deliberately
written the obvious way, row by row, without any of the jobs' shortcuts.
"""

from tarmac.sources.ontime import ONTIME_FIELDS


def _typed(i: int, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "string":
        return f"CASE WHEN {f} NOT IN ('NA', '') THEN {f} END"
    cast = "DOUBLE" if kind == "double" else "INTEGER"
    return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {cast}) END"


_FIELDS = ",\n         ".join(f"{_typed(i, kind)} AS {name}"
                               for i, (name, kind) in enumerate(ONTIME_FIELDS))

# Lenient record view: lines (less one trailing CR) with 29 fields, not a header.
RECORDS_CTE = f"""stripped AS (
  SELECT src_file, line_no, value, regexp_replace(value, '\\r$', '') AS line FROM ontime_lines),
parts AS (SELECT *, string_split(line, ',') AS f FROM stripped),
records AS (
  SELECT src_file, line_no, value, line,
         {_FIELDS}
  FROM parts WHERE len(f) = 29 AND f[1] <> 'Year')"""

SCREENED_CTE = RECORDS_CTE + """,
screened AS (
  SELECT * FROM records
  WHERE arr_delay > -30 AND arr_delay < 720 AND distance IS NOT NULL
    AND day_of_week BETWEEN 1 AND 7)"""

BUSIEST_CTE = RECORDS_CTE + """,
busiest AS (
  SELECT origin FROM records WHERE origin IS NOT NULL
  GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)"""

LINE_COUNT_SQL = """
SELECT count(*) AS n_lines, count(DISTINCT src_file) AS n_files FROM ontime_lines"""

ROUTE_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT origin, dest, count(*) AS n_flights FROM records GROUP BY origin, dest"""

DEPARTURES_BY_ORIGIN_SQL = f"""
WITH {RECORDS_CTE}
SELECT origin, count(*) AS n_flights FROM records GROUP BY origin"""

DISTINCT_ORIGINS_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT origin FROM records WHERE origin IS NOT NULL"""

TOP_ROUTE_SQL = f"""
WITH {RECORDS_CTE},
counts AS (SELECT origin, dest, count(*) AS n_flights FROM records GROUP BY origin, dest)
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, origin ASC NULLS LAST,
                                        dest ASC NULLS LAST) AS INTEGER) AS rank,
       origin, dest, n_flights
FROM counts ORDER BY rank LIMIT 1"""

DELAY_SUM_COUNT_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, month, origin, dest, sum(arr_delay) AS sum_delay, count(*) AS n_valid
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier, month, origin, dest"""

MEAN_DELAY_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, month, origin, dest, avg(arr_delay) AS mean_delay
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier, month, origin, dest"""

MEDIAN_DELAY_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, month, origin, dest, median(arr_delay) AS median_delay
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier, month, origin, dest"""

DELAY_SUMMARY_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, month, origin, dest, count(*) AS n_valid, avg(arr_delay) AS mean_delay,
       median(arr_delay) AS median_delay
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier, month, origin, dest"""

COUNT_DELAY_GROUPS_SQL = f"""
WITH {RECORDS_CTE}
SELECT count(*) AS n_groups FROM (
  SELECT DISTINCT carrier, month, origin, dest FROM records WHERE arr_delay IS NOT NULL)"""

DELAY_VALUES_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, month, origin, dest, list_sort(list(arr_delay)) AS delays
FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier, month, origin, dest"""

MASK_INVALID_DELAY_SQL = f"""
WITH {RECORDS_CTE}
SELECT src_file, line_no, carrier, month, origin, dest, arr_delay,
       arr_delay IS NOT NULL AS valid
FROM records"""

ORIGIN_EQUALS_SQL = f"""
WITH {BUSIEST_CTE}
SELECT src_file, line_no, value FROM records WHERE origin = (SELECT origin FROM busiest)"""

ORIGIN_CONTAINS_SQL = f"""
WITH {BUSIEST_CTE}
SELECT src_file, line_no, value FROM records
WHERE contains(origin, (SELECT origin FROM busiest))"""

DEPARTURES_JOIN_SQL = f"""
WITH {RECORDS_CTE}
SELECT src_file, line_no, origin, count(*) OVER (PARTITION BY origin) AS n_departures
FROM records"""

AIRPORT_ENRICH_SQL = f"""
WITH {RECORDS_CTE}
SELECT r.src_file, r.line_no, r.origin, r.dest, o.airport AS origin_airport,
       o.city AS origin_city, o.state AS origin_state, d.airport AS dest_airport
FROM records r
LEFT JOIN airports o ON o.iata = r.origin
LEFT JOIN airports d ON d.iata = r.dest"""

ROUTE_DELAY_NAMES_SQL = f"""
WITH {RECORDS_CTE},
routes AS (
  SELECT origin, dest, count(*) AS n_valid, avg(arr_delay) AS mean_delay
  FROM records WHERE arr_delay IS NOT NULL GROUP BY origin, dest)
SELECT r.origin, r.dest, o.airport AS origin_airport, d.airport AS dest_airport,
       r.n_valid, r.mean_delay
FROM routes r
LEFT JOIN airports o ON o.iata = r.origin
LEFT JOIN airports d ON d.iata = r.dest"""

DELAY_CAUSE_TOTALS_SQL = f"""
WITH {RECORDS_CTE}
SELECT carrier, count(*) AS n_flights,
       [CAST(sum(carrier_delay) AS BIGINT), CAST(sum(weather_delay) AS BIGINT),
        CAST(sum(nas_delay) AS BIGINT), CAST(sum(security_delay) AS BIGINT),
        CAST(sum(late_aircraft_delay) AS BIGINT)] AS cause_minutes
FROM records
WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL
  AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL
GROUP BY carrier"""

SORT_BY_ORIGIN_SQL = f"""
WITH {RECORDS_CTE}
SELECT src_file, line_no, origin,
       row_number() OVER (ORDER BY origin ASC NULLS LAST, src_file, line_no) AS pos
FROM records"""

LATE_ARRIVAL_RATE_SQL = f"""
WITH {SCREENED_CTE}
SELECT carrier, false AS is_total, count(*) AS n_flights,
       count(*) FILTER (WHERE arr_delay > 30) AS n_late,
       count(*) FILTER (WHERE arr_delay > 30) / count(*) AS late_share
FROM screened GROUP BY carrier
UNION ALL
SELECT '*ALL*', true, count(*), count(*) FILTER (WHERE arr_delay > 30),
       count(*) FILTER (WHERE arr_delay > 30) / count(*)
FROM screened"""

RECORD_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT src_file, line_no, value FROM records"""

EXPORT_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT origin, line FROM records"""

ORIGIN_LINES_SQL = f"""
WITH {BUSIEST_CTE}
SELECT line FROM records WHERE origin = (SELECT origin FROM busiest)"""

ALL_LINES_SQL = """
SELECT src_file, line_no, value FROM ontime_lines"""

CARRIER_DELAY_NAMES_SQL = f"""
WITH {RECORDS_CTE},
per AS (
  SELECT carrier, count(*) AS n_valid, avg(arr_delay) AS mean_delay
  FROM records WHERE arr_delay IS NOT NULL GROUP BY carrier)
SELECT p.carrier, c.description AS carrier_name, p.n_valid, p.mean_delay
FROM per p LEFT JOIN carriers c ON c.code = p.carrier"""

UNKNOWN_CODES_SQL = f"""
WITH {RECORDS_CTE},
used AS (
  SELECT 'origin' AS kind, origin AS code FROM records
  UNION ALL SELECT 'dest', dest FROM records
  UNION ALL SELECT 'carrier', carrier FROM records)
SELECT kind, code, count(*) AS n_flights FROM used
WHERE code IS NOT NULL
  AND ((kind = 'carrier' AND code NOT IN (SELECT code FROM carriers WHERE code IS NOT NULL))
    OR (kind <> 'carrier' AND code NOT IN (SELECT iata FROM airports)))
GROUP BY kind, code"""

CANCELLATIONS_SQL = f"""
WITH {RECORDS_CTE},
tot AS (SELECT carrier, count(*) AS n FROM records GROUP BY carrier)
SELECT r.carrier, r.cancellation_code, count(*) AS n_cancelled,
       count(*) / any_value(t.n) AS share_of_flights
FROM records r JOIN tot t ON t.carrier IS NOT DISTINCT FROM r.carrier
WHERE r.cancelled = 1
GROUP BY r.carrier, r.cancellation_code"""

DELAY_BY_HOUR_SQL = f"""
WITH {RECORDS_CTE}
SELECT CAST(floor(crs_dep_time / 100) % 24 AS INTEGER) AS dep_hour, count(*) AS n_valid,
       avg(arr_delay) AS mean_delay
FROM records WHERE arr_delay IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400
GROUP BY 1"""

TAXI_TIMES_SQL = f"""
WITH {RECORDS_CTE},
legs AS (
  SELECT origin AS airport, taxi_out AS out_min, NULL::INTEGER AS in_min FROM records
  UNION ALL SELECT dest, NULL::INTEGER, taxi_in FROM records)
SELECT airport, count(out_min) AS n_taxi_out, avg(out_min) AS mean_taxi_out,
       count(in_min) AS n_taxi_in, avg(in_min) AS mean_taxi_in
FROM legs WHERE airport IS NOT NULL AND (out_min IS NOT NULL OR in_min IS NOT NULL)
GROUP BY airport"""

CAUSE_SHARES_SQL = f"""
WITH {RECORDS_CTE},
s AS (
  SELECT year, month, count(*) AS n_flights,
         sum(carrier_delay)::DOUBLE AS c, sum(weather_delay)::DOUBLE AS w,
         sum(nas_delay)::DOUBLE AS a, sum(security_delay)::DOUBLE AS s,
         sum(late_aircraft_delay)::DOUBLE AS l
  FROM records
  WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL
    AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL
  GROUP BY year, month)
SELECT year, month, n_flights,
       c / nullif(c + w + a + s + l, 0) AS carrier_share,
       w / nullif(c + w + a + s + l, 0) AS weather_share,
       a / nullif(c + w + a + s + l, 0) AS nas_share,
       s / nullif(c + w + a + s + l, 0) AS security_share,
       l / nullif(c + w + a + s + l, 0) AS late_aircraft_share
FROM s"""

ROLLING_DELAY_SQL = r"""
WITH fields AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM ontime_lines),
used AS (
  SELECT CASE WHEN f[9] NOT IN ('NA', '') THEN f[9] END AS carrier, CAST(f[15] AS DOUBLE) AS delay,
         try_cast(f[1] || '-' || lpad(f[2], 2, '0') || '-' || lpad(f[3], 2, '0') AS DATE) AS flight_date
  FROM fields
  WHERE len(f) = 29 AND f[1] <> 'Year' AND regexp_full_match(f[15], '-?[0-9]+')
    AND regexp_full_match(f[1], '[0-9]{4}') AND regexp_full_match(f[2] || f[3], '[0-9]+')),
daily AS (
  SELECT carrier, flight_date, count(*) AS n, sum(delay) AS total FROM used WHERE flight_date IS NOT NULL GROUP BY 1, 2)
SELECT carrier, flight_date, CAST(sum(n) OVER w AS BIGINT) AS n_valid, sum(total) OVER w / sum(n) OVER w AS mean_delay
FROM daily
WINDOW w AS (PARTITION BY carrier ORDER BY flight_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
