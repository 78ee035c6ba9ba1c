"""Load delivered flight files into a typed table, with quarantine and a
validation report.

Usage: python -m tarmac.jobs.load_flights <delivered-files> <output-root>

<delivered-files> is a file, folder or glob of raw text files (plain, .bz2 or
.gz) at any URI the cluster can read. Every line is numbered within its file;
record lines become typed rows, other non-header lines are quarantined with
file, line number and text, and a per-file count of line kinds is written
beside them. Each run publishes a new version under <output-root>/typed and
<output-root>/validation; earlier versions are left as they are. Prints the
version folders and the counts.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

USAGE = "usage: python -m tarmac.jobs.load_flights <delivered-files> <output-root>"


def run(spark: SparkSession, source: str, out_root: str) -> dict:
    """Load ``source`` under ``out_root``; returns the versions and counts."""
    from tarmac.plans.files import load_typed, read_loaded, read_quarantine
    from tarmac.sources.ontime import classify_lines
    from tarmac.sources.text import read_text_lines
    from tarmac.sources.writers import publish_table

    keys = ("src_file", "line_no")
    lines = read_text_lines(spark, source)
    typed = load_typed(spark, lines, f"{out_root.rstrip('/')}/typed", keys)
    report = (classify_lines(lines, keep=("src_file",))
              .groupBy("src_file", "kind").agg(F.count(F.lit(1)).alias("n_lines")))
    validation = publish_table(report, f"{out_root.rstrip('/')}/validation")
    return {"typed": typed, "validation": validation,
            "records": read_loaded(spark, typed, keys).count(),
            "quarantined": read_quarantine(spark, typed, keys).count()}


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: check the arguments, run the load, print the result."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    from tarmac.session import build_session

    spark = build_session("load-flights")
    try:
        out = run(spark, args[0], args[1])
        print(" ".join(f"{k}={v}" for k, v in out.items()))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
