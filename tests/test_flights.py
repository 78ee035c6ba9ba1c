"""Flight jobs against reference SQL in DuckDB, on the sf0.01 tables and on
the small table copy with nulls and repeated rows."""

import pytest

from helpers import assert_same_rows
from tarmac.plans import flights as fl
from tarmac.plans import flights_sql as q

CASES = [
    (fl.count_ontime_lines, q.LINE_COUNT_SQL),
    (fl.route_counts, q.ROUTE_COUNTS_SQL),
    (fl.departures_by_origin, q.DEPARTURES_BY_ORIGIN_SQL),
    (fl.distinct_origins, q.DISTINCT_ORIGINS_SQL),
    (fl.top_route, q.TOP_ROUTE_SQL),
    (fl.delay_sum_count_by_group, q.DELAY_SUM_COUNT_SQL),
    (fl.mean_delay_by_group, q.MEAN_DELAY_SQL),
    (fl.median_delay_by_group, q.MEDIAN_DELAY_SQL),
    (fl.delay_summary_by_group, q.DELAY_SUMMARY_SQL),
    (fl.count_delay_groups, q.COUNT_DELAY_GROUPS_SQL),
    (fl.delay_values_by_group, q.DELAY_VALUES_SQL),
    (fl.mask_invalid_delay, q.MASK_INVALID_DELAY_SQL),
    (fl.origin_equals_filter, q.ORIGIN_EQUALS_SQL),
    (fl.origin_contains_filter, q.ORIGIN_CONTAINS_SQL),
    (fl.collect_origin_matches, q.ORIGIN_EQUALS_SQL),
    (fl.departures_join, q.DEPARTURES_JOIN_SQL),
    (fl.airport_lookup_enrich, q.AIRPORT_ENRICH_SQL),
    (fl.route_delay_with_airport_names, q.ROUTE_DELAY_NAMES_SQL),
    (fl.delay_cause_totals, q.DELAY_CAUSE_TOTALS_SQL),
    (fl.late_arrival_rate, q.LATE_ARRIVAL_RATE_SQL),
    (fl.carrier_delay_with_names, q.CARRIER_DELAY_NAMES_SQL),
    (fl.unknown_codes_report, q.UNKNOWN_CODES_SQL),
    (fl.cancellations_by_code, q.CANCELLATIONS_SQL),
    (fl.delay_by_departure_hour, q.DELAY_BY_HOUR_SQL),
    (fl.taxi_times_by_airport, q.TAXI_TIMES_SQL),
    (fl.delay_cause_shares_by_month, q.CAUSE_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = str(data_root / "odd")
    assert_same_rows(job(spark, odd), sql, odd)


def test_sort_positions_are_a_permutation(spark, sf01):
    # Positions follow the total order and cover 1..n exactly once.
    assert_same_rows(fl.sort_by_origin(spark, sf01), q.SORT_BY_ORIGIN_SQL, sf01)


def test_route_count_law(spark, sf01):
    total = fl.route_counts(spark, sf01).groupBy().sum("n_flights").first()[0]
    n_records = fl.flight_records(spark, sf01, fields=["origin"]).count()
    assert total == n_records


def test_approximate_median_rank_bound(spark, sf01):
    from pyspark.sql import functions as F

    approx = fl.approx_median_delay_by_group(spark, sf01)
    values = fl.delay_values_by_group(spark, sf01)
    keys = ["carrier", "month", "origin", "dest"]
    joined = approx.join(values, [approx[k].eqNullSafe(values[k]) for k in keys]).select(
        approx["n_valid"], "approx_median", "delays")
    bad = joined.where(
        (F.size(F.filter("delays", lambda v: v < F.col("approx_median"))) >
         F.ceil(F.col("n_valid") * 0.51))
        | (F.size(F.filter("delays", lambda v: v > F.col("approx_median"))) >
           F.ceil(F.col("n_valid") * 0.51))
        | (F.size("delays") != F.col("n_valid")))
    assert bad.count() == 0


def test_approximate_distinct_routes_within_two_percent(spark, sf01):
    from helpers import duck_rows

    est = fl.approx_distinct_routes(spark, sf01).first()["approx_routes"]
    _, rows = duck_rows(f"WITH {q.RECORDS_CTE} SELECT count(*) FROM (SELECT DISTINCT origin, dest "
                        "FROM records WHERE origin IS NOT NULL AND dest IS NOT NULL)", sf01)
    exact = rows[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_peek_route_counts_rows_are_real_counts(spark, sf01):
    peek = fl.peek_route_counts(spark, sf01, n=2).collect()
    full = {(r.origin, r.dest): r.n_flights for r in fl.route_counts(spark, sf01).collect()}
    assert len(peek) == min(2, len(full))
    assert len({(r.origin, r.dest) for r in peek}) == len(peek)
    for r in peek:
        assert full[(r.origin, r.dest)] == r.n_flights


def test_top_k_ties_and_ranks(spark):
    from tarmac.operators.aggregates import top_k

    # Three routes tie on count; a null origin sorts last among them.
    counts = spark.createDataFrame(
        [("B", "X", 5), ("A", "Y", 5), (None, "A", 5), ("C", "C", 2)],
        "origin string, dest string, n_flights bigint")
    rows = top_k(counts, 3, by="n_flights", keys=["origin", "dest"]).collect()
    assert [(r.rank, r.origin, r.dest) for r in rows] == [(1, "A", "Y"), (2, "B", "X"), (3, None, "A")]


def test_lines_travel_to_the_client_compressed(spark, sf01, monkeypatch):
    codec, used = "spark.sql.execution.arrow.compression.codec", []
    frame = type(spark.range(1))
    fetch = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: used.append(spark.conf.get(codec)) or fetch(df))
    before = spark.conf.get(codec)
    assert fl.collect_origin_matches(spark, sf01).count() > 0
    assert used == ["zstd"] and spark.conf.get(codec) == before
