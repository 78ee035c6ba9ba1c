"""Sharding by histogram sort: splitters are found first, then rows move once.

The global order is by a hash of the text and then by id, so copies of a text
lie together. Candidate boundaries are probed against exact counts of the
bytes below them, taken in every partition and added up, and the probes close
in until each splitter is within the tolerance of its target. Shards are cut
into pieces of bounded size, so a shard may be larger than any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

PIECE_BYTES = 64 << 20
TOLERANCE = 0.0005
ROW_OVERHEAD = 8
PROBES = 16
_LAST = 1 << 128
_SIGN = np.uint64(1 << 63)


def _as_bytes(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two signed 64-bit keys as one 16-byte string that sorts the same way."""
    both = np.stack((high.astype(np.int64).view(np.uint64) ^ _SIGN,
                     low.astype(np.int64).view(np.uint64) ^ _SIGN), axis=1)
    return np.ascontiguousarray(both.astype(">u8")).view("S16").ravel()


def _boundaries(keys: list[int]) -> np.ndarray:
    return np.array([k.to_bytes(16, "big") for k in keys], "S16")


def _below(keys: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact bytes and rows whose key is below each of the sorted probes."""
    bounds = _boundaries(probes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            high, low, own = (np.asarray(batch.column(i)) for i in range(3))
            at = np.searchsorted(bounds, _as_bytes(high, low), side="right")
            np.add.at(size, at, own)
            np.add.at(rows, at, 1)
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(size[full]), pa.array(rows[full])],
                                         names=["at", "bytes", "rows"])

    counted = (keys.mapInArrow(count, "at bigint, bytes bigint, rows bigint")
               .groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).collect())
    size, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
    for r in counted:
        size[r["at"]], rows[r["at"]] = r["bytes"], r["rows"]
    return list(zip(np.cumsum(size)[:-1].tolist(), np.cumsum(rows)[:-1].tolist()))


def find_splitters(keys: DataFrame, pieces: int, tolerance: float = TOLERANCE) -> list[tuple[int, int, int]]:
    """The key, bytes below and rows below of the ``pieces - 1`` splitters that
    cut ``keys`` (high, low, bytes) into parts of equal bytes."""
    total = keys.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).first()
    size, rows = total["bytes"] or 0, total["rows"]
    targets = [size * i // pieces for i in range(1, pieces)]
    # Around each target: the nearest known key below it and the nearest above.
    around = {t: [(0, 0, 0), (_LAST, size, rows)] for t in targets}
    slack = tolerance * size / pieces

    def open_(low, high, target):
        near = min(target - low[1], high[1] - target)
        return near > slack and high[2] - low[2] > 1 and high[0] - low[0] > 1

    while unmet := [t for t, (low, high) in around.items() if open_(low, high, t)]:
        probes = set()
        for t in unmet:
            low, high = around[t]
            span, reach = high[0] - low[0], max(high[1] - low[1], 1)
            guess = low[0] + span * (t - low[1]) // reach
            step = max(1, span // (4 * max(8, int((high[2] - low[2]) ** 0.5))))
            spread = [low[0] + span * i // PROBES for i in range(1, PROBES)]
            probes |= {min(max(p, low[0] + 1), high[0] - 1) for p in (guess - step, guess, guess + step, *spread)}
        probes = sorted(probes)
        known = [(p, *counts) for p, counts in zip(probes, _below(keys, probes))]
        sizes = np.array([k[1] for k in known])
        for t in unmet:
            at = int(np.searchsorted(sizes, t, side="right"))
            low, high = around[t]
            around[t] = [max(low, known[at - 1]) if at else low, min(high, known[at]) if at < len(known) else high]
    return [min(around[t], key=lambda k: abs(k[1] - t)) for t in targets]


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row: shards hold nearly equal bytes,
    and slots count from 0 in each shard without a gap.

    A row's size is the UTF-8 length of its text (null: none) plus 8. Null ids
    sort first. Rows equal in id and text stay in one shard. Columns already
    named shard or slot are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_OVERHEAD
    place = {"__high": F.xxhash64(text), "__low": F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63)))}
    folder = fresh_dir(spark, "shard-keys")
    docs.select(place["__high"].alias("high"), place["__low"].alias("low"), size.alias("bytes")).write.parquet(folder)
    keys = spark.read.parquet(folder)
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * PIECE_BYTES)))
    splitters = find_splitters(keys, shards * per_shard, tolerance)
    bounds = _boundaries([min(s[0], _LAST - 1) for s in splitters])
    starts = [0, *(s[2] for s in splitters)]
    offsets = [starts[i] - starts[i - i % per_shard] for i in range(len(starts))]

    @F.pandas_udf("struct<piece:int,first:bigint>")
    def find(high: pd.Series, low: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(bounds, _as_bytes(high.to_numpy(), low.to_numpy()), side="right")
        return pd.DataFrame({"piece": at.astype(np.int32), "first": np.array(offsets)[at]})

    own = Window.partitionBy("__piece").orderBy("__high", "__low")
    return (docs.drop("shard", "slot").withColumns(place)
            .withColumn("__found", find("__high", "__low"))
            .withColumns({"__piece": F.col("__found.piece"), "__first": F.col("__found.first")})
            .withColumn("slot", F.col("__first") + F.row_number().over(own) - 1)
            .withColumn("shard", F.floor(F.col("__piece") / per_shard).cast("int"))
            .drop("__high", "__low", "__found", "__piece", "__first"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal bytes, with a checksum of each
    text as it arrived in its shard."""
    placed = shard_by_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
