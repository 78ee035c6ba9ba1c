"""Estimate pi from seeded uniform points, one per delivered line.

Usage: python -m tarmac.jobs.pi_estimate <line-table> <slices> [seed]

<line-table> is a Parquet line table (src_file, line_no, value) at any URI the
cluster can read; <slices> is the number of tasks to spread the points over.
Each line gets one point in the unit square from the seed and the line's
identity, so the estimate does not depend on the slice count. Prints the
number of draws, the hits inside the unit circle and the estimate.
"""

from __future__ import annotations

import sys

USAGE = "usage: python -m tarmac.jobs.pi_estimate <line-table> <slices> [seed]"


def run(spark, path: str, slices: int, seed: int = 42):
    """The (draws, hits, estimate) row for the line table at ``path``."""
    from tarmac.plans.simulation import pi_estimate
    from tarmac.sources.tables import LINE_TABLE_SCHEMA

    lines = spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)
    return pi_estimate(lines, seed=seed, slices=slices).first()


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: check the arguments, run the estimate, print it."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3):
        print(USAGE, file=sys.stderr)
        return 2
    try:
        slices = int(args[1])
        seed = int(args[2]) if len(args) == 3 else 42
        if slices < 1:
            raise ValueError
    except ValueError:
        print(USAGE, file=sys.stderr)
        return 2

    from tarmac.session import build_session

    spark = build_session("pi-estimate")
    try:
        row = run(spark, args[0], slices, seed)
        print(f"draws={row['n_draws']} hits={row['hits']} pi_estimate={row['pi_estimate']}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
