"""User-function hooks against reference SQL."""

import pytest

from helpers import assert_same_rows
from tarmac.plans import custom_jobs as cj
from tarmac.plans import custom_sql as cq

CASES = [
    (cj.map_rows_custom, cq.DELAY_PER_100_MILES_SQL),
    (cj.map_batches_custom, cq.BLOCK_CROSS_PRODUCTS_SQL),
    (cj.reduce_custom, cq.CARRIER_DELAY_RANGE_SQL),
    (cj.apply_by_group_custom, cq.DELAY_IQR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = str(data_root / folder)
    assert_same_rows(job(spark, d), sql, d)


def test_fold_overall_and_empty(spark):
    from tarmac.operators.custom import fold

    df = spark.createDataFrame([(1, 5.0), (1, -2.0), (1, 7.0)], "n bigint, v double").repartition(3)
    out = fold(df.selectExpr("n", "v AS lo", "v AS hi"), [], ["n", "lo", "hi"], cj.count_min_max,
               "n bigint, lo double, hi double").collect()
    assert [tuple(r) for r in out] == [(3, -2.0, 7.0)]
    empty = fold(df.limit(0).selectExpr("n", "v AS lo", "v AS hi"), [], ["n", "lo", "hi"],
                 cj.count_min_max, "n bigint, lo double, hi double")
    assert empty.count() == 0


def test_weighted_quantile_matches_numpy():
    import numpy as np

    rng = np.random.default_rng(0)
    for _ in range(50):
        sample = rng.integers(-5, 5, size=rng.integers(1, 30)).astype(float)
        values, counts = np.unique(sample, return_counts=True)
        for q in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert cj.weighted_quantile(values, counts, q) == pytest.approx(np.percentile(sample, q * 100))
