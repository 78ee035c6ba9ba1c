"""Jobs that load, validate, split, stage and export the delivered files.

Output that a job publishes goes to a fresh version folder (see
:mod:`tarmac.sources.writers`) under ``out_root``, by default a folder under
the cluster's shared checkpoint location; each job returns its output read
back from storage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import filter_equals
from tarmac.operators.layout import (
    partition_by_key,
    partition_profile as profile,
    partition_rows,
    rebalance,
)
from tarmac.plans.common import ROUTE_KEYS, busiest_origin, flight_records
from tarmac.session import fresh_dir
from tarmac.sources.blobs import blob_lines, whole_file_summary
from tarmac.sources.ontime import FIELD_NAMES, TYPED_SCHEMA_DDL, classify_lines, typed_records
from tarmac.sources.tables import read_blobs, read_lines, read_table, table_path
from tarmac.sources.text import read_uri_lines
from tarmac.sources.writers import (
    copy_dataset,
    export_by_key,
    new_version,
    publish_table,
    read_export,
    write_single_csv,
    write_text,
)


def _root(spark: SparkSession, out_root: str | None, purpose: str) -> str:
    return out_root or fresh_dir(spark, purpose)


def load_typed(spark: SparkSession, lines: DataFrame, root: str,
               key_cols: tuple[str, ...]) -> str:
    """Parse every line strictly and write records and quarantined lines in
    one pass, as the two ``status`` partitions of one new version."""
    return publish_table(typed_records(lines, key_cols=key_cols), root, partition_by=["status"])


def _loaded(spark: SparkSession, version: str, key_cols: tuple[str, ...], status: str) -> DataFrame:
    # An explicit schema keeps an empty load readable; the status filter
    # prunes to one partition folder.
    keys = ", ".join(f"{k} {'bigint' if k == 'line_no' else 'string'}" for k in key_cols)
    schema = f"{keys}, {TYPED_SCHEMA_DDL}, raw string, reason string, status string"
    return spark.read.schema(schema).parquet(version).filter(F.col("status") == F.lit(status))


def read_loaded(spark: SparkSession, version: str, key_cols: tuple[str, ...]) -> DataFrame:
    """The typed records of a loaded version."""
    return _loaded(spark, version, key_cols, "record").select(*key_cols, *FIELD_NAMES)


def read_quarantine(spark: SparkSession, version: str, key_cols: tuple[str, ...]) -> DataFrame:
    """The quarantined lines of a loaded version, with their reason."""
    return _loaded(spark, version, key_cols, "quarantine").select(*key_cols, "raw", "reason")


def load_ontime_records(spark: SparkSession, data_dir: str,
                        out_root: str | None = None) -> DataFrame:
    """Typed flight table from the delivered lines; bad lines quarantined
    with file, line number and raw text; headers dropped."""
    keys = ("src_file", "line_no")
    lines = read_lines(spark, data_dir)
    version = load_typed(spark, lines, _root(spark, out_root, "ontime_typed"), keys)
    return read_loaded(spark, version, keys)


def validate_ontime_lines(spark: SparkSession, data_dir: str,
                          out_root: str | None = None) -> DataFrame:
    """Per file, the number of record, header, bad-number and malformed
    lines, published as a report table."""
    lines = read_lines(spark, data_dir)
    kinds = classify_lines(lines, keep=("src_file",))
    report = kinds.groupBy("src_file", "kind").agg(F.count(F.lit(1)).alias("n_lines"))
    version = publish_table(report, _root(spark, out_root, "ontime_validation"))
    return spark.read.parquet(version)


def _blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_blobs(spark, data_dir)


def whole_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: arrival time, number of lines and of record lines."""
    return whole_file_summary(_blobs(spark, data_dir))


def explode_blob_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every delivered file, numbered from 1 in file order."""
    return blob_lines(_blobs(spark, data_dir))


def load_inbox_files(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed flight records from the whole files of the inbox; bad lines
    quarantined with path, line number and text."""
    lines = blob_lines(_blobs(spark, data_dir), strip=False, name="value")
    keys = ("path", "line_no")
    version = load_typed(spark, lines, _root(spark, out_root, "inbox_typed"), keys)
    return read_loaded(spark, version, keys)


def export_by_origin(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One folder per origin, each with one text file of that origin's record
    lines (less the trailing carriage return); returned as read back."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    path = export_by_key(recs, "origin", "line", new_version(_root(spark, out_root, "by_origin")))
    return read_export(spark, path, "origin")


def write_records_text(spark: SparkSession, data_dir: str, code: str | None = None,
                       out_root: str | None = None) -> DataFrame:
    """The record lines of one origin (default: the busiest) as text files,
    one per task, read back."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    if code is None:
        code = busiest_origin(recs)
    path = write_text(filter_equals(recs, "origin", code), "line",
                      new_version(_root(spark, out_root, "origin_text")))
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_single_file_summary(spark: SparkSession, data_dir: str,
                              out_root: str | None = None) -> DataFrame:
    """Route counts as exactly one CSV file with a header, read back."""
    recs = flight_records(spark, data_dir, fields=ROUTE_KEYS)
    counts = recs.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("n_flights"))
    path = write_single_csv(counts, new_version(_root(spark, out_root, "route_counts_csv")))
    return (spark.read.schema("origin string, dest string, n_flights bigint")
            .option("header", True).option("nullValue", "NA")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def copy_ontime_dataset(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage the delivered lines to another location; read the copy back."""
    dst = copy_dataset(spark, table_path(data_dir, "ontime_lines"),
                       new_version(_root(spark, out_root, "staged_lines")))
    return spark.read.parquet(dst)


def read_object_store_lines(spark: SparkSession, data_dir: str, uri: str | None = None) -> DataFrame:
    """Count the lines of the word-count corpus read through a URI."""
    if uri is None:
        uri = table_path(data_dir, "unigram_lines")
        if "://" not in uri:
            uri = "file://" + uri
    return read_uri_lines(spark, uri).agg(F.count(F.lit(1)).alias("n_lines"))


def hash_partition_by_origin(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Record lines laid out in ``n`` partitions, each origin in one."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    return partition_by_key(recs, n, "origin").select("src_file", "line_no", "value")


def rebalance_cache_ontime(spark: SparkSession, data_dir: str, partitions: int = 192) -> DataFrame:
    """The delivered lines spread evenly over ``partitions`` and kept for
    repeated queries (memory, then disk); ``unpersist()`` releases them."""
    kept = rebalance(read_lines(spark, data_dir), partitions).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def partition_profile(spark: SparkSession, data_dir: str, partitions: int = 192) -> DataFrame:
    """Rows per partition of the rebalanced, cached lines."""
    return profile(rebalance_cache_ontime(spark, data_dir, partitions))


def partition_lines(spark: SparkSession, data_dir: str, partition: int = 0,
                    partitions: int = 192) -> DataFrame:
    """The lines that one partition of the rebalanced, cached lines holds."""
    return partition_rows(rebalance_cache_ontime(spark, data_dir, partitions), partition)


def late_december_rows(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Records of an earlier year than the file that delivered them, routed to
    the year they belong to.

    One new version under ``out_root``/rows holds them by year, and one under
    ``out_root``/report their number per file; readers take the newest version.
    A file listed more than once counts with its latest year.
    """
    root = _root(spark, out_root, "late_rows")
    years = (read_table(spark, data_dir, "ontime_files").groupBy("src_file")
             .agg(F.max("year").cast("int").alias("file_year")))
    late = (flight_records(spark, data_dir, fields=["year"]).join(years, "src_file")
            .filter(F.col("year") < F.col("file_year"))
            .select("src_file", "line_no", "file_year", "year", "value"))
    rows = (spark.read.schema("src_file string, line_no bigint, file_year int, value string, year int")
            .parquet(publish_table(late, f"{root}/rows", partition_by=["year"])))
    publish_table(rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_late")), f"{root}/report")
    return rows.select(late.columns)


def range_table(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Ids 0..n-1, one per delivered line, over ``k`` partitions."""
    if k < 1:
        raise ValueError("k must be at least 1")
    n = read_lines(spark, data_dir).count()
    return spark.range(0, n, 1, k)
