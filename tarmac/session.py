"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime statistics, and splits skewed
# join partitions; Arrow speeds up the few Python batch operators.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tarmac", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults.

    On a cluster leave ``master`` unset so spark-submit decides; locally pass
    e.g. ``"local[8]"`` and a shuffle partition count near the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and published output.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``), which
    every executor can reach. Only when the session has none (a unit test on
    one machine) is a fresh temporary folder created and installed as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared working folder for one run."""
    return f"{work_dir(spark)}/tarmac/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Inside, a setting of the session has another value."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def one_use_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, what a query shuffled is deleted when the query ends.

    Otherwise it stays on the executors' disks until the driver collects
    garbage. Jobs that write a table after each step never read it again.
    """
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield
