"""The trend fit against exact fractions, and airport histories."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tarmac.models.design import screened_rows
from tarmac.models.linear import GramStats, ols
from tarmac.models.tsqr import least_squares
from tarmac.plans import history, trend


def _solve(a: list, b: list) -> list:
    """Gauss-Jordan elimination in fractions."""
    rows = [list(r) + [v] for r, v in zip(a, b)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for j in range(len(rows)):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i])]
    return [r[-1] for r in rows]


def test_trend_matches_exact_least_squares(spark, sf001):
    data = []
    for r in screened_rows(spark, sf001, ["year"]).where("year is not null").collect():
        t = int(r.year)
        data.append([Fraction(1), Fraction(int(r.distance), 1000), *(Fraction(int(r.day_of_week == k)) for k in range(2, 8)),
                     Fraction(t), Fraction(t ** 2), Fraction(t ** 3), Fraction(int(r.arr_delay))])
    total = [[sum(d[i] * d[j] for d in data) for j in range(12)] for i in range(12)]
    exact = _solve([row[:11] for row in total[:11]], [row[11] for row in total[:11]])
    rss = total[11][11] - sum(b * row[11] for b, row in zip(exact, total))
    got = trend.delay_trend_model(spark, sf001).collect()
    assert [r.term for r in got] == trend.TERMS + trend.YEARS
    for i, (r, b) in enumerate(zip(got, exact)):
        variance = _solve([row[:11] for row in total[:11]], [Fraction(int(i == j)) for j in range(11)])[i] * rss / (len(data) - 11)
        assert r.estimate == pytest.approx(float(b), rel=1e-7)
        assert r.std_error == pytest.approx(math.sqrt(variance), rel=1e-7)


def test_qr_keeps_digits_that_the_gram_matrix_loses(spark):
    rows = spark.range(2000).repartition(9).select(F.lit(1.0).alias("one"), (F.col("id") / 2000).alias("a"),
                                                   (F.col("id") / 2000 + 1e-8 * (F.col("id") % 7)).alias("b"))
    x, y = [F.col(c) for c in rows.columns], F.expr("one + 2 * a + 3 * b")
    assert np.allclose(least_squares(rows, x, y).coefficients, [1, 2, 3], rtol=1e-5)
    assert not np.allclose(ols(GramStats.from_data(rows, x, y)), [1, 2, 3], rtol=1e-2)
    assert least_squares(rows, [*x, F.col("a") * 2], y).coefficients is None
    assert least_squares(rows.limit(2), x, y).coefficients is None and least_squares(rows.limit(0), x, y).n == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert_same_rows(history.airport_history(spark, d), history.AIRPORT_HISTORY_SQL, d)


def test_history_reads_few_rows_and_comes_in_order(spark, sf01, tmp_path):
    root = str(tmp_path / "flights")
    table = history.flight_table(spark, sf01, root)
    assert history.flight_table(spark, sf01, root).inputFiles() == table.inputFiles()
    plan = table.where("origin = 'ATL'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(origin,ATL)" in plan
    found = history.airport_history(spark, sf01, root=root)
    assert [r.seq for r in history.rows_in_order(found)] == list(range(1, found.count() + 1))
    assert history.airport_history(spark, sf01, "no such airport", root).collect() == []
