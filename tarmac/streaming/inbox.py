"""Structured Streaming: ingest inbox drops and keep running aggregates.

Sources are folders that receive new files (Parquet drops of a line or blob
table, or raw text files). The file source remembers which files it has
processed in the checkpoint, so a restart neither loses nor repeats a file.
``maxFileAge`` is raised so a drop that arrives long after newer ones is
still picked up.

Sinks:

* the typed flight table uses Spark's file sink, which commits each
  micro-batch through its metadata log: exactly once across restarts, and
  readers of the folder only ever see committed files;
* running aggregates keep their state in the checkpointed state store and
  publish a complete snapshot per micro-batch as a new version folder (see
  :mod:`tarmac.sources.writers`); readers take the newest complete snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.common import GROUP_KEYS, ROUTE_KEYS
from tarmac.sources.blobs import blob_lines, relative_path
from tarmac.sources.ontime import FIELD_NAMES, TYPED_SCHEMA_DDL, ontime_records, typed_records
from tarmac.sources.tables import BLOB_TABLE_SCHEMA, LINE_TABLE_SCHEMA
from tarmac.sources.writers import latest_version, write_table

# Never ignore a drop for being older than the newest one seen.
MAX_FILE_AGE = "36500d"


def stream_drops(spark: SparkSession, inbox: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet drops landing in ``inbox``, oldest
    file first."""
    reader = (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
              .option("latestFirst", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def stream_inbox_files(spark: SparkSession, inbox: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over raw text files dropped anywhere under
    ``inbox``, one row per file in the blob layout (path relative to the
    inbox, body, received_at = modification time), oldest first."""
    reader = (spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("latestFirst", False)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(inbox.rstrip("/"), wholetext=True)
    return files.select(relative_path(F.col("_metadata.file_path"), inbox).alias("path"),
                        F.col("value").alias("body"),
                        F.col("_metadata.file_modification_time").alias("received_at"))


def stream_blob_drops(spark: SparkSession, inbox: str, **kw) -> DataFrame:
    """A stream of whole-file rows (path, body, received_at) from Parquet drops."""
    return stream_drops(spark, inbox, BLOB_TABLE_SCHEMA, **kw)


def stream_line_drops(spark: SparkSession, inbox: str, **kw) -> DataFrame:
    """A stream of line rows (src_file, line_no, value) from Parquet drops."""
    return stream_drops(spark, inbox, LINE_TABLE_SCHEMA, **kw)


def _start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def ingest_blobs(blobs: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append the strict parse of every arriving file to the typed table at
    ``table`` (``status`` = record or quarantine), exactly once."""
    lines = blob_lines(blobs, strip=False, name="value")
    typed = typed_records(lines, key_cols=("path", "line_no"))
    writer = (typed.writeStream.format("parquet").partitionBy("status")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, available_now, processing_time).start(table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Committed typed records of an ingested table (read through the sink's
    log, so files of an interrupted batch are never seen)."""
    schema = f"path string, line_no bigint, {TYPED_SCHEMA_DDL}, raw string, reason string, status string"
    return (spark.read.schema(schema).parquet(table).filter(F.col("status") == F.lit("record"))
            .select("path", "line_no", *FIELD_NAMES))


def _publish_snapshots(root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{root.rstrip('/')}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return publish


def running_route_counts(lines: DataFrame, snapshots: str, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Flights per route over all lines seen so far (state in the
    checkpoint); each micro-batch publishes the full table."""
    recs = ontime_records(lines, fields=ROUTE_KEYS)
    counts = recs.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("n_flights"))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_snapshots(snapshots)))
    return _start(writer, available_now, processing_time).start()


def running_mean_delay(blobs: DataFrame, snapshots: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Count and mean arrival delay per carrier, month, origin and dest over
    every file seen so far, late files included (no watermark drops them).
    State holds a count and a sum per group."""
    lines = blob_lines(blobs, strip=False, name="value")
    recs = ontime_records(lines, keep=("path", "line_no"), fields=GROUP_KEYS + ["arr_delay"])
    sums = (recs.filter(F.col("arr_delay").isNotNull()).groupBy(*GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("n_valid"), F.sum("arr_delay").alias("sum_delay")))
    out = sums.select(*GROUP_KEYS, "n_valid",
                      (F.col("sum_delay") / F.col("n_valid")).alias("mean_delay"))
    writer = (out.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_snapshots(snapshots)))
    return _start(writer, available_now, processing_time).start()


def latest_snapshot(spark: SparkSession, snapshots: str, schema: str) -> DataFrame:
    """The newest complete snapshot of a running aggregate (empty before the
    first batch)."""
    version = latest_version(spark, snapshots)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version)
