"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Config tables (pairs, zones, requests of one kind) are broadcast only below
# this many rows; above it the planner's shuffle join is used instead.
BROADCAST_MAX_ROWS = 200_000
# What a task reads from a shuffle or from files, unless the session says otherwise.  Price rows
# compress to a tenth of the memory that sorting them takes.
TASK_BYTES = "16m"
# Parts of a shuffle before small ones are joined.  Spark joins parts but does not split those of a
# window or a grouping, so with few of them a task would grow with the tables.
SHUFFLE_PARTS = 2000
# Bytes up to which Spark on its own sends a join's side to every task.  It measures them compressed
# and collects the rows on the driver, where keys of prices take ten times as much and more.
BROADCAST_BYTES = "1m"


def prepare(spark: SparkSession, small_tasks: bool = True) -> SparkSession:
    """Pin the settings the results depend on.

    Days, weeks and peak hours are UTC, so the session time zone must be UTC.
    Adaptive execution re-plans joins from runtime sizes, splits skewed
    partitions and gives tasks a size whose sorts fit in memory.  ``small_tasks``
    also bounds what a task scans and what a join collects on the driver, and
    lets shuffles start with many partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    defaults = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    if small_tasks:
        defaults |= {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(SHUFFLE_PARTS),
                     "spark.sql.autoBroadcastJoinThreshold": BROADCAST_BYTES,
                     "spark.sql.files.maxPartitionBytes": TASK_BYTES}
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def as_utc(instant: datetime | None) -> datetime | None:
    """``instant`` with its time zone; one without a zone is meant in UTC."""
    return instant.replace(tzinfo=timezone.utc) if instant is not None and instant.tzinfo is None else instant


def utc_instant(micros: int | None) -> datetime | None:
    """The instant ``micros`` microseconds after 1970 in UTC.

    Timestamps leave Spark as microseconds rather than as local datetimes,
    which are ambiguous in the hour that a clock change repeats.
    """
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh temporary folder, because a
    machine-local folder is not visible to a cluster's executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattspread-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    ``rows`` passes a count the caller already has.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
