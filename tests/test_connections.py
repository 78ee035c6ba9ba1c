"""Aircraft rotations, connections, delay effects, the delay report and keywords."""

import numpy as np
import pytest
from tarmac.plans import connections, effects
from tests_data import HEADER, rec


def _folder(spark, tmp_path, lines):
    rows = [("2001.csv", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "src_file string, line_no bigint, value string").write.parquet(
        str(tmp_path / "ontime_lines.parquet"))
    return str(tmp_path)


def _flight(date="2001-1-3", leaves="1050", arrives="1240", tail="N1", origin="SFO", dest="MCI", delays=("0", "0")):
    f = rec(origin=origin, dest=dest, delay=delays[0]).split(",")
    f[0:3], f[5], f[7], f[10], f[15] = date.split("-"), leaves, arrives, tail, delays[1]
    return ",".join(f)


def test_rotation_crosses_months_and_skips_unknown_aircraft(spark, tmp_path):
    # Made-up flights of one aircraft, with months between them and one line twice.
    a, b = _flight("2001-1-31"), _flight("2001-4-1", origin="MCI", dest="SFO", delays=("9", "4"))
    c = _flight("2001-4-1", "2300", "100", origin="LAX")
    lines = [HEADER, c, b + "\r", a, a, _flight(tail="0"), _flight(tail="NA"), _flight("2001-2-30"), _flight(delays=("NA", "1"))]
    got = {r.line: tuple(r)[1:] for r in connections.aircraft_rotations(spark, _folder(spark, tmp_path, lines)).collect()}
    assert got == {a: (0, None, None, None), b: (4, a, 0, True), c: (0, b, 9, False)}


def test_connections_over_midnight_and_at_the_limits(spark, tmp_path):
    # Made-up flights: one lands at 00:10 on the next day, four leave after it.
    lines = [_flight("2001-1-3", "2300", "10", dest="DEN", delays=("20", "0"))]
    for leaves, late in (("54", "0"), ("55", "0"), ("310", "0"), ("311", "0"), ("56", "4")):
        lines.append(_flight("2001-1-4", leaves, "900", origin="DEN", dest="BOI", delays=("0", late)))
    got = connections.missed_connections(spark, _folder(spark, tmp_path, lines)).collect()
    assert [tuple(r) for r in got] == [("DEN", 3, 1, 1 / 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_match_least_squares_on_all_columns(spark, data_root, folder):
    d = str(data_root / folder)
    rows = effects.flight_records(spark, d, [*effects.FACTORS, "arr_delay"]).where(
        "month between 1 and 12 and day_of_week between 1 and 7 and arr_delay > -30 and arr_delay < 720").toPandas().dropna()
    got = effects.delay_effects_model(spark, d).toPandas()
    assert got.factor[0] == "intercept" and got.n_flights[0] == len(rows)
    columns = [np.ones(len(rows)) if f == "intercept" else (rows[f].astype(int) if f in ("month", "day_of_week") else rows[f])
               .astype(str).eq(level).to_numpy(float) for f, level in zip(got.factor, got.level)]
    x = np.column_stack(columns)
    assert (x.sum(0) == got.n_flights).all() and len(got) == 1 + sum(rows[f].nunique() for f in effects.FACTORS)
    penalty = np.eye(len(got))[1:]
    exact = np.linalg.lstsq(np.vstack([x, penalty]), np.concatenate([rows.arr_delay, np.zeros(len(penalty))]), rcond=None)[0]
    assert np.allclose(got.effect, exact, atol=1e-7)
    assert np.allclose(got[1:].groupby("factor").effect.sum(), 0, atol=1e-8)
