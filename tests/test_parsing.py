"""Hand-made delivered lines covering the dirt the parser must handle."""

import pytest

from tarmac.operators import aggregates as agg
from tarmac.sources.ontime import classify_lines, ontime_records, typed_records
from tests_data import HEADER, rec

# Made-up lines for the test: clean records, and each kind of dirt.
LINES = [
    HEADER + "\r",
    rec(),                                   # clean
    rec(delay="-30"),                        # bound, excluded by the screen
    rec(delay="0") + "\r",                   # carriage return at the end
    rec(delay="NA"),                         # missing delay
    rec(delay=" 14"),                        # spaced number: unusable
    rec(delay="14.0"),                       # decimal: unusable
    rec(origin=" SFO"),                      # spaces in a code are kept
    rec(origin="NA", delay="5"),             # missing origin is null
    rec(month="", delay="7"),                # empty month is null
    "",                                      # blank
    rec()[:40],                              # truncated
    rec().replace(",", ";"),                 # wrong separator
    "#" + "x" * 500,                         # junk
    HEADER,                                  # repeated header
    rec(),                                   # repeated line
    rec(delay="5") + "\r\r",                 # only one CR is removed
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.csv", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, value string").repartition(3)


def test_records_and_fields(lines):
    recs = {r.line_no: r for r in ontime_records(lines).collect()}
    assert sorted(recs) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 16, 17]
    assert recs[4].arr_delay == 0.0 and recs[4].line.endswith("NA")
    assert recs[5].arr_delay is None and recs[6].arr_delay is None and recs[7].arr_delay is None
    assert recs[8].origin == " SFO"
    assert recs[9].origin is None and recs[10].month is None
    assert recs[2].cancellation_code is None and recs[2].carrier_delay is None
    assert recs[17].line.endswith("\r")
    assert recs[17].late_aircraft_delay is None  # "NA\r" is not a number


def test_kinds_cover_every_line(lines):
    kinds = {r.line_no: r.kind for r in classify_lines(lines).collect()}
    assert kinds[1] == kinds[15] == "header"
    assert {kinds[i] for i in (11, 12, 13, 14)} == {"malformed"}
    assert kinds[6] == kinds[7] == kinds[17] == "bad_number"
    assert kinds[2] == kinds[9] == kinds[10] == "record"
    assert len(kinds) == len(LINES)


def test_strict_load_quarantines_bad_lines(lines):
    typed = typed_records(lines).collect()
    by_status = {}
    for r in typed:
        by_status.setdefault(r.status, set()).add(r.line_no)
    assert by_status["quarantine"] == {6, 7, 11, 12, 13, 14, 17}
    assert 1 not in by_status["record"] and 15 not in by_status["record"]
    assert len(typed) == len(LINES) - 2


def test_group_statistics_on_hand_made_rows(lines):
    recs = ontime_records(lines)
    keys = ["carrier", "month", "origin", "dest"]
    out = {(r.origin, r.month): r for r in
           agg.group_summary(recs, keys, "arr_delay", mean_name="mean", median_name="median").collect()}
    sfo = out[("SFO", 1)]
    # delays 21, -30, 0, 21 (repeated line), 5 (line with two CRs)
    assert sfo.n_valid == 5 and sfo.mean == pytest.approx(17 / 5) and sfo.median == 5.0
    assert out[("SFO", None)].n_valid == 1


def test_sorted_values_keep_repeats(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", 3.0), ("b", None), ("b", 2.0)],
                               "k string, v double").repartition(4)
    got = {r.k: r.values for r in agg.group_sorted_values(df, ["k"], "v").collect()}
    assert got == {"a": [1.0, 3.0, 3.0], "b": [2.0]}
