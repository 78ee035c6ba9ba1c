"""Loading, validation, whole files, exports and copies."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from tarmac.plans import corpus, files
from tarmac.plans import files_sql as fq
from tarmac.plans import flights_sql as q

CASES = [
    (files.validate_ontime_lines, fq.VALIDATION_SQL),
    (files.load_ontime_records, fq.LOAD_RECORDS_SQL),
    (files.whole_file_records, fq.WHOLE_FILE_SQL),
    (files.explode_blob_lines, fq.BLOB_LINES_SQL),
    (files.load_inbox_files, fq.LOAD_INBOX_SQL),
    (files.export_by_origin, q.EXPORT_LINES_SQL),
    (files.write_records_text, q.ORIGIN_LINES_SQL),
    (files.write_single_file_summary, q.ROUTE_COUNTS_SQL),
    (files.copy_ontime_dataset, q.ALL_LINES_SQL),
    (files.read_object_store_lines, fq.CORPUS_LINE_COUNT_SQL),
    (files.hash_partition_by_origin, q.RECORD_LINES_SQL),
    (files.rebalance_cache_ontime, q.ALL_LINES_SQL),
    (files.range_table, fq.RANGE_SQL),
    (corpus.ngram_counts_by_year, fq.NGRAM_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = str(data_root / folder)
    assert_same_rows(job(spark, d), sql, d)


def test_validation_law_every_line_counted_once(spark, sf01):
    report = files.validate_ontime_lines(spark, sf01)
    per_file = {r.src_file: r.n for r in report.groupBy("src_file").agg(F.sum("n_lines").alias("n")).collect()}
    _, rows = duck_rows("SELECT src_file, count(*) FROM ontime_lines GROUP BY 1", sf01)
    assert per_file == dict(rows)


def test_load_splits_every_line_into_row_header_or_quarantine(spark, sf01, tmp_path):
    from tarmac.sources.tables import read_lines

    root = str(tmp_path / "typed")
    keys = ("src_file", "line_no")
    version = files.load_typed(spark, read_lines(spark, sf01), root, keys)
    n_rows = files.read_loaded(spark, version, keys).count()
    quarantined = files.read_quarantine(spark, version, keys)
    n_quarantine = quarantined.count()
    assert quarantined.filter(F.col("raw").isNull() | F.col("reason").isNull()).count() == 0
    _, rows = duck_rows(f"WITH {fq.LINE_PARTS_CTE} SELECT count(*) FILTER (WHERE len(f) = 29 AND "
                        "f[1] = 'Year'), count(*) FROM parts", sf01)
    n_headers, n_lines = rows[0]
    assert n_rows + n_quarantine + n_headers == n_lines


def test_single_csv_is_one_file_with_header(spark, sf01, tmp_path):
    root = tmp_path / "csv"
    files.write_single_file_summary(spark, sf01, out_root=str(root)).count()
    version = [p for p in root.iterdir() if p.name.startswith("v=")][0]
    parts = [p for p in version.iterdir() if p.name.endswith(".csv")]
    assert len(parts) == 1
    assert parts[0].read_text().splitlines()[0] == "origin,dest,n_flights"


def test_uri_with_credentials_is_refused(spark, sf01):
    # A made-up key and secret, for the test only.
    with pytest.raises(ValueError):
        files.read_object_store_lines(spark, sf01, uri="s3a://AKIAEXAMPLE:secret@bucket/corpus")


def test_text_lines_are_numbered_per_file(spark, sf01, tmp_path):
    from tarmac.sources.tables import read_lines
    from tarmac.sources.text import read_text_lines

    lines = read_lines(spark, sf01)
    src = tmp_path / "delivered"
    # Write each source file as a real text file, then read them back numbered.
    for path in [r.src_file for r in lines.select("src_file").distinct().collect()][:3]:
        rows = lines.filter(F.col("src_file") == path).orderBy("line_no").collect()
        target = src / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(("\n".join(r.value for r in rows) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(src) + "/*/*/*.csv")
        got_rows = {(p.split("/delivered/")[1], n, v) for p, n, v in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(r.src_file, r.line_no, r.value) for r in lines.collect()
            if (src / r.src_file).exists()}
    assert got_rows == want


def test_bzip2_files_read_as_numbered_lines(spark, tmp_path):
    import bz2

    from tarmac.sources.text import read_text_lines

    # Made-up delivered lines, one file compressed, one plain.
    lines_a = ["Year,Month", "2001,1\r", "", "2001,2"]
    lines_b = ["x", "y"]
    (tmp_path / "a.csv.bz2").write_bytes(bz2.compress(("\n".join(lines_a) + "\n").encode()))
    (tmp_path / "b.csv").write_text("\n".join(lines_b))
    got = {(p.rsplit("/", 1)[1], n, v) for p, n, v in read_text_lines(spark, str(tmp_path)).collect()}
    want = {("a.csv.bz2", i + 1, v) for i, v in enumerate(lines_a)} | \
        {("b.csv", i + 1, v) for i, v in enumerate(lines_b)}
    assert got == want


def test_text_lines_survive_a_change_of_cores(spark, tmp_path):
    from tarmac.sources.text import read_text_lines

    # Made-up lines; Spark cuts the file by the number of cores it sees.
    lines = [f"line {i}" for i in range(1, 20_001)]
    (tmp_path / "f.txt").write_text("\n".join(lines) + "\n")
    key = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(key, "2")
    try:
        numbered = read_text_lines(spark, str(tmp_path))
        spark.conf.set(key, "64")
        got = sorted((n, v) for _, n, v in numbered.collect())
    finally:
        spark.conf.unset(key)
    assert got == [(i, f"line {i}") for i in range(1, 20_001)]
