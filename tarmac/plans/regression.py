"""Jobs fitting the arrival-delay regression on screened flights.

Design: intercept, distance / 1000, weekday 2..7 indicators (weekday 1 is the
baseline); response: arrival delay. Every fit is one pass to a Gram matrix
(or one pass per step where the method needs the data at each step), and the
results are small DataFrames of terms.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models.design import (
    RESPONSE,
    TERMS,
    design_columns,
    group_designs,
    screened_rows,
    standardize_groups,
)
from tarmac.models.gram import gram_blocks, gram_native, matrix_rows
from tarmac.models.linear import (
    GramStats,
    Step,
    coordinate_descent,
    coordinate_descent_passes,
    elastic_net_path as enet_path,
    elastic_net_sweeps,
    fit_until_converged as converge,
    gradient_descent,
    ols,
    residual_expr,
    soft_threshold,
    standard_errors,
)
from tarmac.models.logistic import logistic_irls
from tarmac.models.sgd import sgd_fit
from tarmac.operators.filters import screen_rows
from tarmac.operators.joins import attach_group_count
from tarmac.plans.common import flight_records
from tarmac.session import fresh_dir
from tarmac.sources.writers import publish_table

# Coefficients used by the jobs that evaluate a given fit (loss, gradient,
# residual products, fitted values) when none are passed: a plausible delay
# model (minutes) in term order.
DEFAULT_COEFFICIENTS = (10.0, 6.0, 0.0, 1.0, 2.0, 2.0, 3.0, 4.0)
ENET_TERMS = TERMS[1:]
LAMBDA, ALPHA = 0.5, 0.99


def _y():
    return F.col(RESPONSE)


def delay_stats(spark: SparkSession, data_dir: str, method: str = "native") -> GramStats:
    """X'X, X'y, y'y and n of the delay regression, one pass."""
    scr = screened_rows(spark, data_dir)
    return GramStats.from_data(scr, design_columns(), _y(), method=method)


def _terms_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _history_frame(spark: SparkSession, history: list[Step], terms: Sequence[str]) -> DataFrame:
    rows = [(s.iteration, t, float(s.b[k]), s.l1_change, s.rmse)
            for s in history for k, t in enumerate(terms)]
    return _terms_frame(spark, rows,
                        "sweep int, term string, estimate double, l1_change double, rmse double")


def gram_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """X'X and X'y as (i, j, value): i over the 8 terms, j = 8 is the response."""
    scr = screened_rows(spark, data_dir)
    zz, _ = gram_native(scr, design_columns() + [_y()])
    return matrix_rows(spark, zz, rows=range(8), cols=range(9))


def gram_matrix_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 9 x 9 cross-product matrix of (x, y), y'y included, from dense
    block products in one pass."""
    scr = screened_rows(spark, data_dir)
    zz, _ = gram_blocks(scr, design_columns() + [_y()])
    return matrix_rows(spark, zz)


def ols_normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the delay model, from one Gram pass."""
    b = ols(delay_stats(spark, data_dir))
    return _terms_frame(spark, [(t, float(v)) for t, v in zip(TERMS, b)],
                        "term string, estimate double")


def ols_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients and their standard errors."""
    stats = delay_stats(spark, data_dir)
    b = ols(stats)
    se = standard_errors(stats, b)
    return _terms_frame(spark, [(t, float(v), float(s)) for t, v, s in zip(TERMS, b, se)],
                        "term string, estimate double, std_error double")


def ols_coordinate_descent(spark: SparkSession, data_dir: str, sweeps: int = 99) -> DataFrame:
    """Coefficients, total change and RMSE after each of ``sweeps`` cyclic
    coordinate sweeps, run on the Gram matrix."""
    return _history_frame(spark, coordinate_descent(delay_stats(spark, data_dir), sweeps), TERMS)


def ols_gradient_descent(spark: SparkSession, data_dir: str, steps: int = 299,
                         rate: float = 0.4) -> DataFrame:
    """Coefficients, total change and RMSE after each full-batch gradient
    step, run on the Gram matrix."""
    return _history_frame(spark, gradient_descent(delay_stats(spark, data_dir), steps, rate),
                          TERMS)


def fit_until_converged_result(spark: SparkSession, data_dir: str, tol: float = 1e-10,
                               max_iter: int = 10000):
    """The converged fit with its loss history (see :func:`fit_until_converged`)."""
    return converge(delay_stats(spark, data_dir), tol=tol, max_iter=max_iter)


def _loss_frame(spark: SparkSession, fit) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(fit.loss_history)],
                                 "iteration int, rss double")


def fit_until_converged(spark: SparkSession, data_dir: str, tol: float = 1e-10,
                        max_iter: int = 10000, history_root: str | None = None) -> DataFrame:
    """Coefficients of the delay model fitted until a sweep changes them by
    less than ``tol``, with the number of sweeps and whether it converged.

    The same run writes its loss after each sweep (iteration, rss) as a new
    version under ``history_root``, by default a folder in the shared working
    folder."""
    fit = fit_until_converged_result(spark, data_dir, tol, max_iter)
    publish_table(_loss_frame(spark, fit), history_root or fresh_dir(spark, "fit-loss"))
    return _terms_frame(spark, [(t, float(v), fit.iterations, fit.converged)
                                for t, v in zip(TERMS, fit.b)],
                        "term string, estimate double, iterations int, converged boolean")


def fit_loss_history(spark: SparkSession, data_dir: str, tol: float = 1e-10,
                     max_iter: int = 10000) -> DataFrame:
    """Residual sum of squares after each sweep of the converging fit."""
    return _loss_frame(spark, fit_until_converged_result(spark, data_dir, tol, max_iter))


def logistic_delay_irls(spark: SparkSession, data_dir: str, late_after: float = 30.0) -> DataFrame:
    """Logistic regression of delay > ``late_after`` on the delay design.

    The screened rows are first compressed to their distinct (distance,
    weekday, label) combinations with a count, in one aggregate; the
    reweighted least-squares passes then read that small table.
    """
    scr = screened_rows(spark, data_dir)
    label = (F.col(RESPONSE) > F.lit(late_after)).cast("int")
    compact = (scr.groupBy("distance", "day_of_week", label.alias("late"))
               .agg(F.count(F.lit(1)).alias("n")))
    fit = logistic_irls(compact, design_columns(), F.col("late"), weight=F.col("n"))
    return _terms_frame(spark, [(t, float(v), float(s), fit.iterations)
                                for t, v, s in zip(TERMS, fit.b, fit.std_error)],
                        "term string, estimate double, std_error double, iterations int")


def _coefficients(b: Sequence[float] | None) -> np.ndarray:
    out = np.asarray(DEFAULT_COEFFICIENTS if b is None else b, dtype=float)
    if out.shape != (len(TERMS),):
        raise ValueError(f"expected {len(TERMS)} coefficients")
    return out


def residual_products(spark: SparkSession, data_dir: str,
                      b: Sequence[float] | None = None) -> DataFrame:
    """Per term j: sum of x_j * r, and of x_j * (r + x_j b_j), r = y - x'b;
    all 16 sums in one aggregate."""
    coef = _coefficients(b)
    x = design_columns()
    r = residual_expr(x, _y(), coef)
    scr = screened_rows(spark, data_dir).select(*[c.alias(f"x{i}") for i, c in enumerate(x)],
                                                r.alias("r"))
    exprs = []
    for j in range(len(TERMS)):
        xj = F.col(f"x{j}")
        exprs += [F.sum(xj * F.col("r")).alias(f"w{j}"),
                  F.sum(xj * (F.col("r") + xj * F.lit(float(coef[j])))).alias(f"o{j}")]
    sums = scr.agg(*exprs)
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.coalesce(F.col(f"w{j}"), F.lit(0.0)).alias("with_term"),
                 F.coalesce(F.col(f"o{j}"), F.lit(0.0)).alias("without_term"))
        for j, t in enumerate(TERMS)])).alias("s")).select("s.*")


def squared_loss(spark: SparkSession, data_dir: str, b: Sequence[float] | None = None) -> DataFrame:
    """n, residual sum of squares and RMSE of the given coefficients."""
    r = residual_expr(design_columns(), _y(), _coefficients(b))
    scr = screened_rows(spark, data_dir).select(r.alias("r"))
    out = scr.agg(F.count(F.lit(1)).alias("n"),
                  F.coalesce(F.sum(F.col("r") * F.col("r")), F.lit(0.0)).alias("rss"))
    return out.select("n", "rss", F.sqrt(F.try_divide(F.col("rss"), F.col("n"))).alias("rmse"))


def loss_gradient(spark: SparkSession, data_dir: str, b: Sequence[float] | None = None) -> DataFrame:
    """Per term: sum of x_j * (x'b - y)."""
    x = design_columns()
    r = residual_expr(x, _y(), _coefficients(b))
    scr = screened_rows(spark, data_dir).select(*[c.alias(f"x{i}") for i, c in enumerate(x)],
                                                r.alias("r"))
    sums = scr.agg(*[F.sum(-F.col(f"x{j}") * F.col("r")).alias(f"g{j}") for j in range(len(TERMS))])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.coalesce(F.col(f"g{j}"), F.lit(0.0)).alias("gradient"))
        for j, t in enumerate(TERMS)])).alias("s")).select("s.*")


def fitted_values_residuals(spark: SparkSession, data_dir: str,
                            b: Sequence[float] | None = None) -> DataFrame:
    """Each screened flight's fitted delay and residual."""
    coef = _coefficients(b)
    fitted = None
    for c, v in zip(design_columns(), coef):
        term = c * F.lit(float(v))
        fitted = term if fitted is None else fitted + term
    scr = screened_rows(spark, data_dir)
    return scr.select("src_file", "line_no", _y().alias("y"), fitted.alias("fitted"),
                      (_y() - fitted).alias("residual"))


def ols_stochastic_gradient(spark: SparkSession, data_dir: str, seed: int = 7,
                            fraction: float = 0.05, rate: float = 0.4,
                            steps: int = 100) -> DataFrame:
    """Least squares by gradient steps on seeded random subsets of the
    screened flights (all step subsets gathered in one pass)."""
    scr = screened_rows(spark, data_dir)
    b = sgd_fit(scr, design_columns(), _y(), ["src_file", "line_no"], steps=steps,
                fraction=fraction, rate=rate, seed=seed)
    return _terms_frame(spark, [(t, float(v)) for t, v in zip(TERMS, b)],
                        "term string, estimate double")


def standardized_covariances(zz: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, float]:
    """From the Gram matrix of (1, x_1..x_k, y) (intercept first, response
    last), the covariances of the standardised predictors: Z'Z, Z'y and y'y.
    Columns with zero deviation become all-zero columns."""
    k = zz.shape[0] - 2
    sy = zz[0, -1]
    mean = zz[0, 1:k + 1] / n
    var = np.diag(zz)[1:k + 1] / n - mean ** 2
    sd = np.sqrt(np.clip(var, 0.0, None))
    scale = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    cross = zz[1:k + 1, 1:k + 1] - n * np.outer(mean, mean)
    zz_std = cross * np.outer(scale, scale)
    zy = (zz[1:k + 1, -1] - mean * sy) * scale
    return zz_std, zy, float(zz[-1, -1])


def group_covariances(groups: DataFrame) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Z'Z, Z'y, y'y and the number of rows for the standardised columns of a
    table from :func:`group_designs`; columns are centred before they are
    multiplied, so large means cost no digits."""
    z, n = standardize_groups(groups)
    pairs = [(i, j) for i in range(len(z)) for j in range(i + 1)]
    sums = groups.agg(*[F.sum(F.col("w") * z[i] * z[j]) for i, j in pairs],
                      *[F.sum(c * F.col("sy")) for c in z], F.sum("syy")).first()
    values = np.array([v or 0.0 for v in sums])
    zz = np.zeros((len(z), len(z)))
    for (i, j), v in zip(pairs, values):
        zz[i, j] = zz[j, i] = v
    return zz, values[len(pairs):-1], float(values[-1]), n


def _delay_covariances(spark: SparkSession, data_dir: str):
    groups = group_designs(screened_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return group_covariances(groups)
    finally:
        groups.unpersist()


def elastic_net_covariance_updates(spark: SparkSession, data_dir: str, sweeps: int = 6,
                                   lam: float = LAMBDA, alpha: float = ALPHA) -> DataFrame:
    """Six elastic-net sweeps on the standardised delay design, run on the
    covariances from one pass."""
    czz, czy, yy, n = _delay_covariances(spark, data_dir)
    return _history_frame(spark, elastic_net_sweeps(czz, czy, yy, n, lam, alpha, sweeps),
                          ENET_TERMS)


def elastic_net_delay(spark: SparkSession, data_dir: str, sweeps: int = 6,
                      lam: float = LAMBDA, alpha: float = ALPHA) -> DataFrame:
    """Six elastic-net sweeps with one data pass per coefficient update.

    The design depends only on (distance, weekday), so the screened rows are
    first reduced to one row per distinct pair with its count, sum of
    delays and sum of squared delays; the passes then read that table,
    whose size does not grow with the number of flights. Standardisation
    uses the weighted mean and population deviation. Each update aggregates
    z_j'r with the latest coefficients; for this narrow design
    :func:`elastic_net_covariance_updates` gives the same numbers from one
    covariance pass.
    """
    staged = group_designs(screened_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        z, n = standardize_groups(staged)
        if not n:
            return _history_frame(spark, [], ENET_TERMS)
        gamma, shrink = lam * alpha, 1.0 + lam * (1.0 - alpha)

        def update(j, zr, b, n):
            return soft_threshold(zr / n + b[j], gamma) / shrink

        history = coordinate_descent_passes(staged, z, F.col("sy"), sweeps, update,
                                            weight=F.col("w"), y2=F.col("syy"))
    finally:
        staged.unpersist()
    return _history_frame(spark, history, ENET_TERMS)


DEFAULT_PENALTIES = (0.5, 0.25, 0.125, 0.0625, 0.03125)


def elastic_net_path(spark: SparkSession, data_dir: str,
                     penalties: Sequence[float] = DEFAULT_PENALTIES,
                     alpha: float = ALPHA) -> DataFrame:
    """Converged standardised elastic-net fits along decreasing penalties,
    warm-started, all from one pass."""
    if list(penalties) != sorted(penalties, reverse=True):
        raise ValueError("penalties must be decreasing")
    czz, czy, _, n = _delay_covariances(spark, data_dir)
    if n == 0:
        return _terms_frame(spark, [], "penalty double, term string, estimate double")
    rows = [(lam, t, float(v)) for lam, b in enet_path(czz, czy, n, penalties, alpha)
            for t, v in zip(ENET_TERMS, b)]
    return _terms_frame(spark, rows, "penalty double, term string, estimate double")


LOG_TERMS = ["intercept", "distance", "log_departures", "weekday_2", "weekday_3",
             "weekday_4", "weekday_5", "weekday_6", "weekday_7"]


def ols_with_log_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with ln(departures from the origin) as a predictor.

    Departures count every record of the origin (screened or not). The
    per-origin counts are a small aggregate attached by a checked broadcast
    join; the fit is one more Gram pass.
    """
    recs = flight_records(spark, data_dir,
                          fields=["arr_delay", "distance", "day_of_week", "origin"])
    counted = attach_group_count(recs, ["origin"], name="m")
    scr = screen_rows(counted)
    x = design_columns()
    x = x[:2] + [F.log(F.col("m").cast("double"))] + x[2:]
    stats = GramStats.from_data(scr, x, _y())
    b = ols(stats)
    return _terms_frame(spark, [(t, float(v)) for t, v in zip(LOG_TERMS, b)],
                        "term string, estimate double")
