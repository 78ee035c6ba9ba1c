"""Model fits: agreement between methods, optimality conditions, reference
SQL for the data passes, and invariance to partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from tarmac.models import design
from tarmac.models.gram import gram_blocks, gram_native
from tarmac.models.linear import (
    GramStats,
    coordinate_descent,
    coordinate_descent_passes,
    elastic_net_sweeps,
    gradient_descent,
    ols,
    soft_threshold,
)
from tarmac.models.sgd import sgd_fit
from tarmac.plans import regression as rg
from tarmac.plans import regression_sql as rq

CASES = [
    (design.global_delay_mean, rq.GLOBAL_DELAY_MEAN_SQL),
    (design.screen_model_rows, rq.SCREENED_ROWS_SQL),
    (design.design_matrix_rows, rq.DESIGN_ROWS_SQL),
    (design.standardize_design, rq.STANDARDIZED_ROWS_SQL),
    (design.design_column_means, rq.COLUMN_MEANS_SQL),
    (design.design_column_sum_squares, rq.COLUMN_SUM_SQUARES_SQL),
    (rg.gram_matrix_rows, rq.GRAM_ROWS_SQL),
    (rg.gram_matrix_blocks, rq.GRAM_BLOCKS_SQL),
    (rg.ols_normal_equations, rq.OLS_CLOSED_FORM_SQL),
    (rg.residual_products, rq.RESIDUAL_PRODUCTS_SQL),
    (rg.squared_loss, rq.SQUARED_LOSS_SQL),
    (rg.loss_gradient, rq.LOSS_GRADIENT_SQL),
    (rg.fitted_values_residuals, rq.FITTED_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = str(data_root / folder)
    assert_same_rows(job(spark, d), sql, d)


@pytest.fixture(scope="module")
def stats(spark, sf01):
    return rg.delay_stats(spark, sf01)


@pytest.fixture(scope="module")
def design_np(spark, sf01):
    rows = design.design_matrix_rows(spark, sf01).collect()
    return np.array([r.x for r in rows]), np.array([r.y for r in rows])


def test_native_and_block_gram_agree(spark, sf01):
    scr = design.screened_rows(spark, sf01)
    cols = design.design_columns() + [F.col("arr_delay")]
    g1, n1 = gram_native(scr, cols)
    g2, n2 = gram_blocks(scr.repartition(7), cols)
    assert n1 == n2
    np.testing.assert_allclose(g1, g2, rtol=1e-10)


def test_ols_matches_numpy(stats, design_np):
    x, y = design_np
    np.testing.assert_allclose(ols(stats), np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-8)


def test_standard_errors_match_textbook(spark, sf01, design_np):
    x, y = design_np
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    resid = y - x @ b
    cov = resid @ resid / (len(y) - x.shape[1]) * np.linalg.inv(x.T @ x)
    got = {r.term: r for r in rg.ols_standard_errors(spark, sf01).collect()}
    for k, term in enumerate(design.TERMS):
        assert got[term].std_error == pytest.approx(np.sqrt(cov[k, k]), rel=1e-7)


def test_coordinate_descent_follows_its_rule_and_nears_ols(stats, design_np):
    x, y = design_np
    b = np.zeros(x.shape[1])
    for _ in range(3):  # the rule applied row-wise on the data
        for j in range(len(b)):
            b[j] += x[:, j] @ (y - x @ b) / (x[:, j] @ x[:, j])
    hist = coordinate_descent(stats, sweeps=99)
    np.testing.assert_allclose(hist[2].b, b, rtol=1e-8, atol=1e-9)
    np.testing.assert_allclose(hist[-1].b, ols(stats), atol=5e-3)
    assert hist[2].rmse == pytest.approx(np.sqrt(np.mean((y - x @ b) ** 2)), rel=1e-9)


def test_gradient_descent_follows_its_rule(stats, design_np):
    x, y = design_np
    b = np.zeros(x.shape[1])
    b[0] = y.mean()
    for _ in range(5):
        b = b - 0.4 * x.T @ (x @ b - y) / len(y)
    hist = gradient_descent(stats, steps=5)
    np.testing.assert_allclose(hist[-1].b, b, rtol=1e-9)


def test_converged_fit_reaches_ols_without_raising_loss(spark, sf01, stats):
    fit = rg.fit_until_converged_result(spark, sf01)
    assert fit.converged
    np.testing.assert_allclose(fit.b, ols(stats), rtol=1e-6)
    assert all(b <= a + 1e-6 for a, b in zip(fit.loss_history, fit.loss_history[1:]))


def test_elastic_net_passes_equal_covariance_updates(spark, sf01):
    a = {(r.sweep, r.term): r for r in rg.elastic_net_delay(spark, sf01).collect()}
    b = {(r.sweep, r.term): r for r in rg.elastic_net_covariance_updates(spark, sf01).collect()}
    assert a.keys() == b.keys() and len(a) == 6 * 7
    for k in a:
        assert a[k].estimate == pytest.approx(b[k].estimate, abs=1e-9)
        assert a[k].l1_change == pytest.approx(b[k].l1_change, abs=1e-9)
        assert a[k].rmse == pytest.approx(b[k].rmse, rel=1e-9)


def test_elastic_net_path_satisfies_optimality(spark, sf01):
    rows = rg.elastic_net_path(spark, sf01).collect()
    z = np.array([r.z for r in design.standardize_design(spark, sf01).collect()])
    y = np.array([r.y for r in design.standardize_design(spark, sf01).collect()])
    n = len(y)
    for lam in rg.DEFAULT_PENALTIES:
        b = np.array([r.estimate for r in rows if r.penalty == lam])
        grad = z.T @ (y - z @ b) / n - lam * (1 - rg.ALPHA) * b
        g = lam * rg.ALPHA
        for j in range(len(b)):
            if b[j] != 0:
                assert grad[j] == pytest.approx(g * np.sign(b[j]), abs=1e-6)
            else:
                assert abs(grad[j]) <= g + 1e-6


def test_logistic_matches_uncompressed_irls(spark, sf01, design_np):
    x, y = design_np
    lab = (y > 30).astype(float)
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ b))
        w = p * (1 - p)
        b = b + np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (lab - p))
    p = 1 / (1 + np.exp(-x @ b))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    got = {r.term: r for r in rg.logistic_delay_irls(spark, sf01).collect()}
    for k, term in enumerate(design.TERMS):
        assert got[term].estimate == pytest.approx(b[k], rel=1e-7, abs=1e-9)
        assert got[term].std_error == pytest.approx(se[k], rel=1e-6)


def test_sgd_quality_and_partition_invariance(spark, sf01, stats):
    scr = design.screened_rows(spark, sf01)
    x = design.design_columns()
    b1 = sgd_fit(scr.repartition(1), x, F.col("arr_delay"), ["src_file", "line_no"], seed=3)
    b7 = sgd_fit(scr.repartition(7), x, F.col("arr_delay"), ["src_file", "line_no"], seed=3)
    np.testing.assert_allclose(b1, b7, rtol=1e-9)
    est = np.array([r.estimate for r in rg.ols_stochastic_gradient(spark, sf01).collect()])
    assert stats.rmse(est) <= 1.01 * stats.rmse(ols(stats))


def test_log_departures_model_matches_numpy(spark, sf01):
    from tarmac.plans import flights_sql as q

    _, rows = duck_rows(f"""WITH {q.SCREENED_CTE},
        dep AS (SELECT origin, count(*) AS m FROM records GROUP BY origin)
        SELECT s.distance, s.day_of_week, s.arr_delay, d.m
        FROM screened s JOIN dep d ON d.origin IS NOT DISTINCT FROM s.origin""", sf01)
    dist, dow, y, m = (np.array(c, dtype=float) for c in zip(*rows))
    x = np.column_stack([np.ones_like(y), dist / 1000, np.log(m)] +
                        [(dow == k).astype(float) for k in range(2, 8)])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = [r.estimate for r in rg.ols_with_log_departures(spark, sf01).collect()]
    np.testing.assert_allclose(got, want, rtol=1e-7)


def test_singular_design_gives_minimum_norm_solution():
    # Two identical columns: the minimum-norm solution splits the effect.
    x = np.array([[1.0, 2.0, 2.0], [1.0, 3.0, 3.0], [1.0, 5.0, 5.0], [1.0, 7.0, 7.0]])
    y = np.array([1.0, 2.0, 2.5, 4.0])
    zz = np.column_stack([x, y])
    stats = GramStats.from_augmented(zz.T @ zz, len(y))
    np.testing.assert_allclose(ols(stats), np.linalg.pinv(x) @ y, atol=1e-9)


def test_fits_run_on_odd_rows(spark, data_root):
    odd = str(data_root / "odd")
    for job in (rg.ols_standard_errors, rg.ols_coordinate_descent, rg.logistic_delay_irls,
                rg.elastic_net_covariance_updates, rg.elastic_net_path):
        assert job(spark, odd).count() > 0


def test_fits_read_the_kept_screened_rows(spark, sf001):
    def plan():
        return design.design_matrix_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()

    assert "InMemoryTableScan" not in plan()
    kept = design.screen_model_rows(spark, sf001)
    assert "InMemoryTableScan" in plan()
    kept.unpersist()
    assert "InMemoryTableScan" not in plan()


def test_elastic_net_forms_agree_for_huge_groups(spark):
    # Sums near 1e11 per group; x2 is constant.
    rows = [(0.1 * i, float(i % 2), 0.237, 1e9 + i, (1e9 + i) * (90.0 + i), (1e9 + i) * (9000.0 + 200.0 * i)) for i in range(30)]
    groups = spark.createDataFrame(rows, "x0 double, x1 double, x2 double, w double, sy double, syy double")
    z, n = design.standardize_groups(groups)
    zz, zy, yy, m = rg.group_covariances(groups)
    assert n == m == sum(int(r[3]) for r in rows) and not zz[2].any() and zy[2] == 0.0

    def update(j, zr, b, n):
        return soft_threshold(zr / n + b[j], 0.495) / 1.005

    passes = coordinate_descent_passes(groups, z, F.col("sy"), 6, update, weight=F.col("w"), y2=F.col("syy"))
    for one, other in zip(passes, elastic_net_sweeps(zz, zy, yy, n), strict=True):
        np.testing.assert_allclose(one.b, other.b, rtol=1e-9, atol=1e-12)
