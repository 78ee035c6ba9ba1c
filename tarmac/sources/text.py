"""Delivered text files read as numbered lines, and object-store reads.

``spark.read.text`` splits files into many tasks but does not number lines.
:func:`read_text_lines` writes the lines once with the slice they were read in,
and numbers them from that copy: a line's number is its place in the slice plus
the lines in the file's earlier slices. Reading the files twice could cut them
differently, as Spark chooses the slices by the cores it has at the time.

Compressed files (``.bz2``, ``.gz``) are decoded by extension; ``.bz2`` stays
splittable.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_dir
from tarmac.sources.blobs import relative_path
from tarmac.sources.tables import LINE_TABLE_SCHEMA


def _numbered(spark: SparkSession, text: DataFrame, name: Callable[[Column], Column]) -> DataFrame:
    """Lines of a text scan with their file's ``name`` and their number in it."""
    folder = fresh_dir(spark, "text-lines")
    (text.select(F.col("_metadata.file_path").alias("src_file"),
                 F.col("_metadata.file_block_start").alias("block"),
                 F.spark_partition_id().alias("part"),
                 F.monotonically_increasing_id().alias("place"), "value")
     .write.parquet(f"{folder}/lines"))
    raw = spark.read.parquet(f"{folder}/lines")
    slices = (raw.groupBy("src_file", "block", "part")
              .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")))
    earlier = Window.partitionBy("src_file").orderBy("block", "part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice of a file. As a written table its size is known, so
    # Spark sends it to all tasks only while it is small.
    (slices.select("src_file", "block", "part", name(F.col("src_file")).alias("name"),
                   (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
     .write.parquet(f"{folder}/slices"))
    return raw.join(spark.read.parquet(f"{folder}/slices"), ["src_file", "block", "part"]).select(
        F.col("name").alias("src_file"), (F.col("place") + F.col("shift")).cast("bigint").alias("line_no"), "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path`` (file, folder or glob) as
    (src_file, line_no, value). Lines end at a line feed only, so a carriage
    return before it stays part of the line."""
    return _numbered(spark, spark.read.option("lineSep", "\n").text(path), lambda name: name)


def read_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of all files in and below ``root``, plain and compressed
    ones together, as (src_file, line_no, value).

    ``src_file`` is the file's path below ``root`` without ``.bz2`` or
    ``.gz``. Zero-byte files have no lines; a folder without any file gives
    no rows.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "[!._]*").text(root))
    # File paths come as URIs: percent-encoded, except for the plus sign.
    plain = lambda uri: F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return _numbered(spark, text, lambda uri: F.regexp_replace(relative_path(plain(uri), root), r"\.(bz2|gz)$", ""))


_CREDENTIALS_IN_URI = re.compile(r"^[a-z0-9+.-]+://[^/@]+@", re.IGNORECASE)


def check_uri(uri: str) -> str:
    """Refuse URIs that carry credentials (``scheme://key:secret@bucket``);
    object-store credentials belong in the Hadoop configuration
    (``spark.hadoop.fs.s3a.*`` or a credentials provider)."""
    if _CREDENTIALS_IN_URI.match(uri):
        raise ValueError("credentials must come from configuration, not from the path")
    return uri


def read_uri_lines(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    """A line table or text files read from any Hadoop-supported URI
    (``s3a://``, ``gs://``, ``abfss://``, ``hdfs://``, ``file://``)."""
    check_uri(uri)
    if fmt == "text":
        return read_text_lines(spark, uri)
    return spark.read.schema(LINE_TABLE_SCHEMA).format(fmt).load(uri)
