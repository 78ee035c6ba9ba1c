"""How well the delay regression would have predicted each year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models.design import RESPONSE, design_columns, screened_rows
from tarmac.models.gram import gram_by
from tarmac.models.linear import GramStats, ols
from tarmac.plans.flights_sql import SCREENED_CTE


def backtest_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year but the first: fit the delay regression on all earlier
    years and compare its error on the year's flights with that of the
    training rows' mean delay.

    The screened rows are read once. They give one Gram matrix per year;
    those of earlier years add up to the training set's, and the year's own
    gives the test errors. ``rmse_model`` is null while the training rows do
    not determine all coefficients.
    """
    rows = screened_rows(spark, data_dir, extra_fields=["year"]).where("year is not null")
    years = gram_by(rows, "year", [*design_columns(), F.col(RESPONSE)])
    out, past, n_past = [], 0.0, 0
    for year, (matrix, n) in years.items():
        if n_past:
            training, test = GramStats.from_augmented(past, n_past), GramStats.from_augmented(matrix, n)
            determined = np.linalg.matrix_rank(training.xtx) == len(training.xtx)
            mean = np.zeros(len(training.xtx))
            mean[0] = training.xty[0] / n_past
            out.append((year, n_past, n, test.rmse(ols(training)) if determined else None, test.rmse(mean)))
        past, n_past = past + matrix, n_past + n
    return spark.createDataFrame(out, "year int, n_train bigint, n_test bigint, rmse_model double, rmse_mean double")


# With one numeric predictor and one factor, least squares has a closed form:
# a common slope from the moments within weekdays, then one level per weekday.
BACKTEST_SQL = f"""
WITH {SCREENED_CTE},
r AS (SELECT year, day_of_week AS d, distance AS x, arr_delay AS y FROM screened WHERE year IS NOT NULL),
years AS (SELECT DISTINCT year FROM r),
moments AS (
  SELECT t.year, d, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) * count(*) AS xx, covar_pop(x, y) * count(*) AS xy,
         sum(y) AS sy
  FROM years t JOIN r ON r.year < t.year GROUP BY t.year, d),
fits AS (SELECT year, sum(n) AS n_train, sum(sy) / sum(n) AS mean, count(*) = 7 AND sum(xx) > 1e-6 AS fitted,
                sum(xy) / nullif(sum(xx), 0) AS slope FROM moments GROUP BY year)
SELECT r.year, CAST(any_value(n_train) AS BIGINT) AS n_train, count(*) AS n_test,
       CASE WHEN any_value(fitted) THEN sqrt(avg((y - my - slope * (x - mx)) ** 2)) END AS rmse_model,
       sqrt(avg((y - mean) ** 2)) AS rmse_mean
FROM r JOIN fits ON fits.year = r.year LEFT JOIN moments m ON m.year = r.year AND m.d = r.d GROUP BY r.year"""
