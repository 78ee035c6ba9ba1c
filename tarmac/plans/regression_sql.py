"""Reference SQL (DuckDB dialect) for the delay regression's data passes.

The coefficients used by the evaluation queries are the jobs' defaults
(:data:`tarmac.plans.regression.DEFAULT_COEFFICIENTS`).
"""

from tarmac.plans.flights_sql import SCREENED_CTE
from tarmac.plans.regression import DEFAULT_COEFFICIENTS

_B = DEFAULT_COEFFICIENTS
_TERMS = ["intercept", "distance", "weekday_2", "weekday_3", "weekday_4", "weekday_5",
          "weekday_6", "weekday_7"]

DESIGN_CTE = SCREENED_CTE + """,
design AS (
  SELECT src_file, line_no, 1.0 AS x0, distance / 1000 AS x1,
         (day_of_week = 2)::DOUBLE AS x2, (day_of_week = 3)::DOUBLE AS x3,
         (day_of_week = 4)::DOUBLE AS x4, (day_of_week = 5)::DOUBLE AS x5,
         (day_of_week = 6)::DOUBLE AS x6, (day_of_week = 7)::DOUBLE AS x7,
         arr_delay AS y
  FROM screened)"""

_FITTED = " + ".join(f"{b!r} * x{i}" for i, b in enumerate(_B))

RESID_CTE = DESIGN_CTE + f""",
resid AS (SELECT *, y - ({_FITTED}) AS r FROM design)"""

GLOBAL_DELAY_MEAN_SQL = f"""
WITH {SCREENED_CTE}
SELECT count(*) AS n, coalesce(sum(arr_delay), 0) AS sum_delay,
       sum(arr_delay) / count(*) AS mean_delay
FROM screened"""

SCREENED_ROWS_SQL = f"""
WITH {SCREENED_CTE}
SELECT src_file, line_no, arr_delay, distance, day_of_week FROM screened"""

DESIGN_ROWS_SQL = f"""
WITH {DESIGN_CTE}
SELECT src_file, line_no, [x0, x1, x2, x3, x4, x5, x6, x7] AS x, y FROM design"""

_Z = ["x0", "x1", "x2", "x3", "x4", "x5", "x6", "x7", "y"]


def _products(rows: int, cols: int) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {i} AS i, {j} AS j, coalesce(sum({_Z[i]} * {_Z[j]}), 0) AS value FROM design"
        for i in range(rows) for j in range(cols))


GRAM_ROWS_SQL = f"""
WITH {DESIGN_CTE}
{_products(8, 9)}"""

GRAM_BLOCKS_SQL = f"""
WITH {DESIGN_CTE}
{_products(9, 9)}"""

# Least squares with one numeric predictor and one factor has a closed form:
# a common slope from within-weekday moments, then one intercept per weekday.
OLS_CLOSED_FORM_SQL = f"""
WITH {SCREENED_CTE},
g AS (
  SELECT day_of_week AS d, avg(distance / 1000) AS mx, avg(arr_delay) AS my,
         regr_sxy(arr_delay, distance / 1000) AS sxy, regr_sxx(arr_delay, distance / 1000) AS sxx
  FROM screened GROUP BY 1),
s AS (SELECT sum(sxy) / sum(sxx) AS slope FROM g),
a AS (SELECT d, my - (SELECT slope FROM s) * mx AS a FROM g)
SELECT 'intercept' AS term, a AS estimate FROM a WHERE d = 1
UNION ALL SELECT 'distance', slope FROM s
UNION ALL SELECT 'weekday_' || d, a - (SELECT a FROM a WHERE d = 1) FROM a WHERE d > 1"""

STANDARDIZED_ROWS_SQL = f"""
WITH {DESIGN_CTE},
stats AS (
  SELECT *, {", ".join(f"avg(x{k}) OVER () AS m{k}, stddev_pop(x{k}) OVER () AS s{k}" for k in range(1, 8))}
  FROM design)
SELECT src_file, line_no,
       [{", ".join(f"CASE WHEN s{k} > 0 THEN (x{k} - m{k}) / s{k} ELSE 0 END" for k in range(1, 8))}]
         AS z,
       y
FROM stats"""

COLUMN_MEANS_SQL = f"""
WITH {DESIGN_CTE}
{" UNION ALL ".join(f"SELECT '{t}' AS term, coalesce(sum(x{i}), 0) AS total, avg(x{i}) AS mean FROM design"
                    for i, t in enumerate(_TERMS))}
UNION ALL SELECT 'y', coalesce(sum(y), 0), avg(y) FROM design"""

COLUMN_SUM_SQUARES_SQL = f"""
WITH {DESIGN_CTE}
{" UNION ALL ".join(f"SELECT '{t}' AS term, coalesce(sum(x{i} * x{i}), 0) AS sum_sq FROM design"
                    for i, t in enumerate(_TERMS))}
UNION ALL SELECT 'y', coalesce(sum(y * y), 0) FROM design"""

RESIDUAL_PRODUCTS_SQL = f"""
WITH {RESID_CTE}
{" UNION ALL ".join(f"SELECT '{t}' AS term, coalesce(sum(x{i} * r), 0) AS with_term, "
                    f"coalesce(sum(x{i} * (r + x{i} * {_B[i]!r})), 0) AS without_term FROM resid"
                    for i, t in enumerate(_TERMS))}"""

SQUARED_LOSS_SQL = f"""
WITH {RESID_CTE}
SELECT count(*) AS n, coalesce(sum(r * r), 0) AS rss, sqrt(sum(r * r) / count(*)) AS rmse
FROM resid"""

LOSS_GRADIENT_SQL = f"""
WITH {RESID_CTE}
{" UNION ALL ".join(f"SELECT '{t}' AS term, coalesce(sum(-x{i} * r), 0) AS gradient FROM resid"
                    for i, t in enumerate(_TERMS))}"""

FITTED_VALUES_SQL = f"""
WITH {RESID_CTE}
SELECT src_file, line_no, y, y - r AS fitted, r AS residual FROM resid"""
