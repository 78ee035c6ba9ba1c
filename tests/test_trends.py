"""Day-by-day delays and word shares against their reference SQL."""

import pytest
from helpers import assert_same_rows

from tarmac.plans import corpus, flights, flights_sql


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (flights.rolling_delay_by_carrier, flights_sql.ROLLING_DELAY_SQL),
    (corpus.word_share_by_year, corpus.WORD_SHARE_SQL),
])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = str(data_root / folder)
    assert_same_rows(job(spark, d), sql, d)
