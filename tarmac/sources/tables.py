"""Reading named tables from a folder of Parquet datasets.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a file or a directory of part files). Reading is lazy: Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLE_SCHEMA = "src_file string, line_no bigint, value string"
BLOB_TABLE_SCHEMA = "path string, body string, received_at timestamp"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str = "ontime_lines") -> DataFrame:
    """A line table: one row per delivered line (src_file, line_no, value)."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(data_dir, name))


def read_blobs(spark: SparkSession, data_dir: str, name: str = "ontime_blobs") -> DataFrame:
    """A whole-file table: one row per delivered file (path, body, received_at)."""
    return spark.read.schema(BLOB_TABLE_SCHEMA).parquet(table_path(data_dir, name))
