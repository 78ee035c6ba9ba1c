"""Streaming ingestion and running aggregates survive a stop and restart."""

import os
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tarmac.plans import files, files_sql, flights
from tarmac.sources.tables import read_blobs, read_lines
from tarmac.streaming import inbox as st


def _drops(df, order_col, staging: Path, inbox: Path, n: int):
    """Write ``df`` as ``n`` Parquet drops, returning them oldest first."""
    df = df.withColumn("_drop", F.ntile(n).over(Window.orderBy(order_col)))
    df.write.partitionBy("_drop").parquet(str(staging))
    groups = sorted(staging.glob("_drop=*"), key=lambda p: int(p.name.split("=")[1]))
    inbox.mkdir(parents=True, exist_ok=True)
    return [sorted(g.glob("*.parquet")) for g in groups]


def _deliver(groups, inbox: Path, start: int):
    for k, parts in enumerate(groups):
        for i, f in enumerate(parts):
            target = inbox / f"drop-{start + k:04d}-{i}.parquet"
            os.replace(f, target)
            os.utime(target, (1_000_000 + start + k, 1_000_000 + start + k))


def test_ingest_restart_gives_the_batch_load(spark, sf01, tmp_path):
    inbox, table, ckpt = tmp_path / "inbox", str(tmp_path / "typed"), str(tmp_path / "ckpt")
    groups = _drops(read_blobs(spark, sf01), "received_at", tmp_path / "stage", inbox, 4)
    _deliver(groups[:2], inbox, 0)
    st.ingest_blobs(st.stream_blob_drops(spark, str(inbox)), table, ckpt).awaitTermination()
    first = st.read_ingested(spark, table).count()
    _deliver(groups[2:], inbox, 2)
    st.ingest_blobs(st.stream_blob_drops(spark, str(inbox)), table, ckpt).awaitTermination()
    # A restart with nothing new must not add anything either.
    st.ingest_blobs(st.stream_blob_drops(spark, str(inbox)), table, ckpt).awaitTermination()
    got = st.read_ingested(spark, table)
    want = files.load_inbox_files(spark, sf01, out_root=str(tmp_path / "batch"))
    assert 0 < first <= got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_route_counts_match_batch(spark, sf01, tmp_path):
    inbox, snaps, ckpt = tmp_path / "inbox", str(tmp_path / "snaps"), str(tmp_path / "ckpt")
    groups = _drops(read_lines(spark, sf01), "src_file", tmp_path / "stage", inbox, 4)
    _deliver(groups[:1], inbox, 0)
    st.running_route_counts(st.stream_line_drops(spark, str(inbox)), snaps, ckpt).awaitTermination()
    _deliver(groups[1:], inbox, 1)
    st.running_route_counts(st.stream_line_drops(spark, str(inbox), max_files_per_trigger=1),
                            snaps, ckpt).awaitTermination()
    got = st.latest_snapshot(spark, snaps, "origin string, dest string, n_flights bigint")
    want = flights.route_counts(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_mean_delay_matches_batch(spark, sf01, tmp_path):
    inbox, snaps, ckpt = tmp_path / "inbox", str(tmp_path / "snaps"), str(tmp_path / "ckpt")
    groups = _drops(read_blobs(spark, sf01), "received_at", tmp_path / "stage", inbox, 3)
    _deliver(groups[:2], inbox, 0)
    st.running_mean_delay(st.stream_blob_drops(spark, str(inbox)), snaps, ckpt).awaitTermination()
    _deliver(groups[2:], inbox, 2)
    st.running_mean_delay(st.stream_blob_drops(spark, str(inbox)), snaps, ckpt).awaitTermination()
    got = st.latest_snapshot(spark, snaps, "carrier string, month int, origin string, dest string, "
                                           "n_valid bigint, mean_delay double")
    assert got.count() > 0
    assert_same_rows(got, files_sql.INBOX_MEAN_DELAY_SQL, sf01)


def test_raw_inbox_files_stream_into_the_typed_table(spark, sf01, tmp_path):
    inbox, table, ckpt = tmp_path / "inbox", str(tmp_path / "typed"), str(tmp_path / "ckpt")
    blobs = sorted(read_blobs(spark, sf01).collect(), key=lambda r: (r.received_at, r.path))
    half = len(blobs) // 2

    def drop(rows):
        for r in rows:
            target = inbox / r.path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(r.body.encode())

    drop(blobs[:half])
    st.ingest_blobs(st.stream_inbox_files(spark, str(inbox)), table, ckpt).awaitTermination()
    drop(blobs[half:])
    st.ingest_blobs(st.stream_inbox_files(spark, str(inbox), max_files_per_trigger=1),
                    table, ckpt).awaitTermination()
    got = st.read_ingested(spark, table)
    want = files.load_inbox_files(spark, sf01, out_root=str(tmp_path / "batch"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_drop_with_old_timestamp_is_still_ingested(spark, sf01, tmp_path):
    inbox, table, ckpt = tmp_path / "inbox", str(tmp_path / "typed"), str(tmp_path / "ckpt")
    blobs = sorted(read_blobs(spark, sf01).collect(), key=lambda r: r.path)
    inbox.mkdir()
    now = 2_000_000_000

    def drop(row, stamp):
        target = inbox / row.path.replace("/", "_")
        target.write_bytes(row.body.encode())
        os.utime(target, (stamp, stamp))

    for r in blobs[1:]:
        drop(r, now)
    st.ingest_blobs(st.stream_inbox_files(spark, str(inbox)), table, ckpt).awaitTermination()
    # The late file claims to be 60 days older than everything already seen.
    drop(blobs[0], now - 60 * 86400)
    st.ingest_blobs(st.stream_inbox_files(spark, str(inbox)), table, ckpt).awaitTermination()
    got = {r.path for r in st.read_ingested(spark, table).select("path").distinct().collect()}
    want = {r.path.replace("/", "_") for r in files.load_inbox_files(
        spark, sf01, out_root=str(tmp_path / "b")).select("path").distinct().collect()}
    assert got == want and blobs[0].path.replace("/", "_") in got
