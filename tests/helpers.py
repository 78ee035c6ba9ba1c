"""Comparison helpers: run reference SQL in DuckDB and compare row sets."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["ontime_lines", "ontime_files", "ontime_blobs", "unigram_lines", "airports", "carriers"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v + 0.0, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str):
    """The Spark DataFrame and the DuckDB query return the same multiset of
    rows with the same column names (floats compared to about 1e-6)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, data_dir)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    s = sorted((tuple(_norm(v) for v in r) for r in srows), key=_sort_key)
    d = sorted((tuple(_norm(v) for v in r) for r in drows), key=_sort_key)
    for a, b in zip(s, d):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
