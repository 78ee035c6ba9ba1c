"""Command-line jobs: argument handling and their work."""

import bz2

import pytest

from tarmac.jobs import load_flights, pi_estimate


@pytest.mark.parametrize("argv", [[], ["one"], ["a", "b", "c", "d"], ["path", "zero"], ["path", "0"]])
def test_pi_usage_on_bad_arguments(argv, capsys):
    assert pi_estimate.main(argv) == 2
    assert "usage" in capsys.readouterr().err


def test_load_usage_on_bad_arguments(capsys):
    assert load_flights.main(["only-one"]) == 2
    assert "usage" in capsys.readouterr().err


def test_load_raw_files_end_to_end(spark, tmp_path):
    from tests_data import HEADER, rec

    src = tmp_path / "delivered"
    src.mkdir()
    # Made-up delivered files: one plain with CRLF endings, one bzip2 with dirt.
    (src / "f1.csv").write_bytes((HEADER + "\r\n" + rec() + "\r\n" + rec(delay="NA") + "\r\n").encode())
    (src / "f2.csv.bz2").write_bytes(bz2.compress(
        "\n".join([HEADER, rec(delay="14.0"), "", rec(origin="JFK"), "#junk"]).encode()))
    out = load_flights.run(spark, str(src), str(tmp_path / "out"))
    assert out["records"] == 3 and out["quarantined"] == 3
    report = {(r.src_file.rsplit("/", 1)[1], r.kind): r.n_lines
              for r in spark.read.parquet(out["validation"]).collect()}
    assert report == {("f1.csv", "header"): 1, ("f1.csv", "record"): 2,
                      ("f2.csv.bz2", "header"): 1, ("f2.csv.bz2", "bad_number"): 1,
                      ("f2.csv.bz2", "malformed"): 2, ("f2.csv.bz2", "record"): 1}
