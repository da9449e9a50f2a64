"""Physical plans: filters reach the Parquet scan and no job runs Python per row."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import pairs, prices, quarter
from wattspread.operators import spine
from wattspread.operators.ranges import rows_in_ranges
from wattspread.plans import flow_jobs, load_jobs, signal_jobs, zone_jobs
from wattspread.session import TASK_BYTES, prepare


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = plan_of(signal_jobs.pair_spread(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters" in plan and "In(zone" in plan


def test_recent_window_is_pushed_to_the_scan(spark, data_dir):
    df = signal_jobs.recent_prices(spark, str(data_dir / "sf0.001"), as_of=datetime(2024, 10, 28, 0, 0))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(timestamp" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(zone_jobs.negative_price_events(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp,zone:string,price_eur_mwh:double>" in plan
    plan = plan_of(flow_jobs.interconnector_utilisation(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<flow_id:bigint,timestamp:timestamp,from_zone:string,to_zone:string" in plan


@pytest.mark.parametrize("job", [
    signal_jobs.spread_signals, signal_jobs.signals, signal_jobs.best_opportunity, zone_jobs.zone_stats,
    zone_jobs.negative_price_episodes, load_jobs.normalize_feed, load_jobs.request_load_report,
    flow_jobs.spread_with_utilisation,
], ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_dir, job):
    plan = plan_of(job(spark, str(data_dir / "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_hours_of_long_ranges_are_not_collected_on_the_driver(spark):
    years = spark.createDataFrame([(1, "FR", datetime(2000, 1, 1), datetime(2030, 1, 1))],
                                  "request_id long, zone string, range_start timestamp, range_end timestamp")
    found = rows_in_ranges(prices(spark, [(quarter(0), "FR", 1.0), (quarter(1), "NL", 2.0)]), years)
    assert "Broadcast" not in plan_of(found)
    assert [(r.request_id, r.timestamp) for r in found.collect()] == [(1, quarter(0))]


def test_a_spine_in_one_partition_is_crossed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(spine, "GRID_ROWS", 10)
    rows = [(quarter(i), zone, float(i)) for i in range(60) for zone in ("FR", "NL", "BE")]
    built = spine.build_spine(prices(spark, rows).coalesce(1), pairs(spark, [("FR", "NL"), ("NL", "BE")]))
    assert spine.crossed(built.rows.coalesce(1), built.pairs).rdd.getNumPartitions() > 10
    grid = spine.pair_grid(built)
    assert "hashpartitioning(timestamp" in plan_of(grid).split("partial_max")[-1]
    assert grid.where("price_a = price_b").count() == 120


def test_tasks_get_a_size_unless_the_session_has_one(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.unset(name)
    assert prepare(spark).conf.get(name) == "16m"
    spark.conf.set(name, "8m")
    assert prepare(spark).conf.get(name) == "8m"
    spark.conf.unset(name)


def test_windows_over_many_keys_get_more_tasks_than_the_session_has_partitions(spark):
    small = spark.newSession()
    small.conf.set("spark.sql.shuffle.partitions", "2")
    small.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    small.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k")
    rows = prepare(small).range(200_000).withColumn("n", F.count("*").over(Window.partitionBy(F.col("id") % 5_000)))
    assert rows.rdd.getNumPartitions() > 10
    assert small.conf.get("spark.sql.files.maxPartitionBytes") == TASK_BYTES


def test_joins_collect_little_on_the_driver_unless_the_session_says_otherwise(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    fresh = spark.newSession()
    assert prepare(fresh).conf.get(name) == "1m"
    fresh.conf.set(name, "-1")
    assert prepare(fresh).conf.get(name) == "-1"


def test_feed_timestamps_are_parsed_once(spark, data_dir):
    plan = plan_of(load_jobs.normalized_feed(spark, str(data_dir / "sf0.001")))
    assert plan.count("RLIKE") == 1
