"""The long-run trend of arrival delay."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models.design import RESPONSE, TERMS, design_columns, screened_rows
from tarmac.models.tsqr import least_squares

YEARS = ["year", "year_2", "year_3"]


def _shifted_powers(centre: int, size: int) -> list[list[Fraction]]:
    """What the coefficients of powers of (year - centre) / 10 add to those of
    the first powers of the year itself."""
    return [[Fraction(math.comb(k, j) * (-centre) ** (k - j), 10 ** k) if k >= j else Fraction(0) for k in range(size)]
            for j in range(size)]


def delay_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay as a cubic in the calendar year, adjusted for distance and
    weekday: each term's coefficient and standard error.

    The year's powers are almost collinear, so the fit runs on powers of the
    distance from a middle year, by QR, and the result is carried over to the
    year itself in exact fractions. Everything is null when there are fewer than
    12 rows or the coefficients are not unique.
    """
    rows = screened_rows(spark, data_dir, extra_fields=["year"]).where("year is not null")
    centre = int(rows.agg(F.round(F.avg("year"))).first()[0] or 0)
    step = (F.col("year") - centre) / 10
    fit = least_squares(rows, [*design_columns(), step, step * step, step * step * step], F.col(RESPONSE))
    terms, size = TERMS + YEARS, len(TERMS) + len(YEARS)
    out = [(term, None, None) for term in terms]
    if fit.n > size and fit.coefficients is not None:
        places = [0, *range(len(TERMS), size)]
        carry = [[Fraction(int(i == j)) for j in range(size)] for i in range(size)]
        for i, row in zip(places, _shifted_powers(centre, 4)):
            for j, value in zip(places, row):
                carry[i][j] = value
        values = [Fraction(float(b)) for b in fit.coefficients]
        spread = [[Fraction(float(v)) for v in row] for row in np.asarray(fit.covariance)]
        for i, (term, row) in enumerate(zip(terms, carry)):
            used = [j for j in range(size) if row[j]]
            variance = sum(row[j] * row[k] * spread[j][k] for j in used for k in used)
            out[i] = (term, float(sum(row[j] * values[j] for j in used)), math.sqrt(max(float(variance), 0.0)))
    return spark.createDataFrame(out, "term string, estimate double, std_error double")
