"""Merged deliveries, rankings, field profiles, backtests and mixed text files."""

import bz2

import pytest
from tarmac.plans import backtest
from tarmac.sources.text import read_delivered_files
from tests_data import HEADER, rec


def test_small_splits_of_plain_and_bzip2_files_keep_every_line(spark, tmp_path):
    # Made-up lines, with carriage returns, blank lines and a name that a URI escapes.
    wanted = set()
    for name, packed in (("1997/a b+c.csv", False), ("1997/d%20.csv", True), ("1998/e.csv", True)):
        lines = ["" if i % 97 == 0 else f"{name} {i} {i * 7919 % 100_003:x}" + "\r" * (i % 3 == 0) for i in range(60_000)]
        body = ("\n".join(lines) + "\n").encode()
        target = tmp_path / "in" / (name + ".bz2" * packed)
        target.parent.mkdir(parents=True, exist_ok=True)
        # Small compressed blocks let Spark cut the file in many places.
        target.write_bytes(bz2.compress(body, 1) if packed else body)
        wanted |= {(name, i + 1, line) for i, line in enumerate(lines)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = [tuple(r) for r in read_delivered_files(spark, str(tmp_path / "in")).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(wanted) and set(got) == wanted


def test_backtest_has_no_model_error_before_all_weekdays_were_seen(spark, tmp_path):
    # Made-up flights: the first year has one weekday only, the second has all.
    lines = [HEADER] + [rec(dow=str(d), delay=str(10 * d + i), dist=str(300 + 100 * i)).replace("2001,", f"{y},", 1)
                        for y, days in ((2001, [1]), (2002, range(1, 8)), (2003, range(1, 8))) for d in days for i in range(3)]
    spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "src_file string, line_no bigint, value string") \
        .write.parquet(f"{tmp_path}/ontime_lines.parquet")
    got = {r.year: r for r in backtest.backtest_delay_model(spark, str(tmp_path)).collect()}
    assert set(got) == {2002, 2003} and got[2002].n_train == 3 and got[2003].n_train == 24
    assert got[2002].rmse_model is None and got[2002].rmse_mean > 0
    assert got[2003].rmse_model == pytest.approx(0, abs=2)
