"""Results do not depend on the time zone of the Python process, and constant or shifted inputs do not fail."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wattspread.operators.backfill import chunk_plan
from wattspread.plans.load_jobs import latest_recent_request
from wattspread.plans.signal_jobs import latest_price_time, weekly_pair_correlation


@pytest.fixture()
def brussels(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Brussels")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_repeated_hour_keeps_its_instant(spark, brussels):
    rows = spark.sql("SELECT timestamp'2024-10-27 00:30:00Z' AS timestamp, timestamp'2024-10-27 01:30:00Z' AS requested_at, 'recent' AS kind")
    assert latest_price_time(rows) == datetime(2024, 10, 27, 0, 30, tzinfo=timezone.utc)
    as_of = latest_recent_request(rows)
    assert as_of == datetime(2024, 10, 27, 1, 30, tzinfo=timezone.utc)
    since = as_of - timedelta(hours=1)
    assert rows.where(F.col("timestamp") == F.lit(since)).count() == 1


def test_moved_hour_carries_into_later_chunks(spark):
    request = spark.sql("SELECT 1L AS request_id, 'FR' AS zone, timestamp'2027-01-28 01:30:00Z' AS range_start, "
                        "timestamp'2027-06-01 00:00:00Z' AS range_end")
    starts = [r[0] for r in chunk_plan(request).orderBy("chunk_no").select(
        F.date_format("chunk_start", "yyyy-MM-dd HH:mm")).collect()]
    # 28 March 2027 02:30 does not exist in Brussels and becomes 03:30, which the next month keeps.
    assert starts == ["2027-01-28 01:30", "2027-02-28 01:30", "2027-03-28 01:30", "2027-04-28 01:30", "2027-05-28 01:30"]


def test_constant_week_has_no_correlation(spark, scratch):
    times = spark.sql("SELECT explode(sequence(timestamp'2024-01-01 00:00:00Z', timestamp'2024-01-01 05:00:00Z', interval 1 hour)) AS timestamp")
    zones = spark.createDataFrame([("DE_LU",), ("FR",)], "zone string")
    times.crossJoin(zones).withColumn("price_eur_mwh", F.lit(50.0)).write.parquet(f"{scratch}/prices.parquet")
    spark.createDataFrame([(1, "DE_LU", "FR", "DE_LU_FR")], "pair_order long, zone_a string, zone_b string, spread_pair string").write.parquet(
        f"{scratch}/spread_pairs.parquet")
    assert [r["price_correlation"] for r in weekly_pair_correlation(spark, scratch).collect()] == [None]
