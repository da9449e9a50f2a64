"""One live refresh tick: ingest the last hours, then recompute and store the derived tables."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattspread.config import LiveParams, SignalParams, ZoneStatsParams
from wattspread.operators.signals import signals_table
from wattspread.operators.spine import build_spine
from wattspread.operators.zone_stats import zone_stats_table
from wattspread.plans.load_jobs import ingest, latest_recent_request, normalized_feed
from wattspread.session import as_utc
from wattspread.sources.store import TableStore, seeded_store
from wattspread.sources.tables import read_pairs, read_requests, read_zones

log = logging.getLogger(__name__)

REPORT = StructType([
    StructField("stage", StringType(), False),
    StructField("table", StringType(), False),
    StructField("rows_inserted", LongType(), True),
    StructField("status", StringType(), False),
    StructField("error", StringType(), True),
])


def refresh(
    spark: SparkSession,
    store: TableStore,
    feed: DataFrame,
    zones: DataFrame,
    pairs: DataFrame,
    as_of: datetime,
    live: LiveParams = LiveParams(),
    signal_params: SignalParams = SignalParams(),
    zone_params: ZoneStatsParams = ZoneStatsParams(),
) -> DataFrame:
    """Run the three stages; a failing stage is reported with its reason and the others still run."""
    since = as_of - timedelta(hours=live.recompute_hours)

    def recent() -> DataFrame:
        return store.read("prices", since=since)

    def new_signals() -> DataFrame:
        named = pairs.select(F.col("zone_a").alias("zone")).union(pairs.select(F.col("zone_b").alias("zone")))
        spine = build_spine(recent().join(named.distinct(), "zone", "left_semi"), pairs, signal_params)
        return store.insert_new("signals", signals_table(spine, signal_params), since=since)

    stages = {
        ("ingest", "prices"): lambda: ingest(store, feed, zones, as_of, live.ingest_hours)[0],
        ("signals", "signals"): new_signals,
        ("zone_stats", "zone_stats"): lambda: store.insert_new("zone_stats", zone_stats_table(recent(), zone_params), since=since),
    }
    rows: list[tuple[str, str, int, str, str | None]] = []
    for names, stage in stages.items():
        try:
            rows.append((*names, stage().count(), "ok", None))
        except Exception as reason:  # each stage is independent
            log.exception("refresh stage %s failed", names[0])
            rows.append((*names, 0, "failed", f"{type(reason).__name__}: {reason}"[:1000]))
    return spark.createDataFrame(rows, REPORT)


def live_refresh(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = None, store: TableStore | None = None
) -> DataFrame:
    """One refresh at ``as_of`` (default: the latest 'recent' request); returns a stage report."""
    feed = normalized_feed(spark, tables_dir)
    as_of = as_utc(as_of) or latest_recent_request(read_requests(spark, tables_dir))
    store = store or seeded_store(spark, tables_dir)
    return refresh(spark, store, feed, read_zones(spark, tables_dir), read_pairs(spark, tables_dir), as_of)


def live_refresh_report(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = None, store: TableStore | None = None
) -> DataFrame:
    """One refresh at ``as_of``: per stage the rows inserted, the status and the reason of a failure."""
    return live_refresh(spark, tables_dir, as_of, store).drop("table")
