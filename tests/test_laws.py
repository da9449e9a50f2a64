"""Laws every result must obey, checked on whole test tables (including the odd ones)."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattspread.plans import load_jobs, signal_jobs, zone_jobs

FOLDERS = ["sf0.01", "odd"]


def none_where(df, condition) -> bool:
    return df.where(condition).limit(1).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_signal_laws(spark, data_dir, folder):
    tables = str(data_dir / folder)
    sig = signal_jobs.spread_signals(spark, tables)
    assert none_where(sig, F.col("persistent") & ~F.col("arb_candidate"))
    assert none_where(sig, F.col("arb_candidate") != (F.col("abs_flag") & F.col("z_flag")))
    assert none_where(sig, F.col("roll_std") < 0)
    assert none_where(signal_jobs.market_divergence(spark, tables), F.col("divergence") < 0)
    assert none_where(signal_jobs.zone_volatility(spark, tables), F.col("rolling_vol") < 0)
    alerts = signal_jobs.spread_threshold_alerts(spark, tables)
    assert none_where(alerts, F.abs("spread_value") <= 20)


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_laws(spark, data_dir, folder):
    tables = str(data_dir / folder)
    rank = zone_jobs.price_momentum_rank(spark, tables)
    assert none_where(rank, (F.col("price_percentile_rank") < 0) | (F.col("price_percentile_rank") >= 100))
    assert none_where(zone_jobs.daily_price_range(spark, tables), F.col("daily_range") < 0)
    assert none_where(zone_jobs.price_completeness(spark, tables), F.col("priced_rows") > F.col("rows"))
    assert none_where(zone_jobs.negative_price_events(spark, tables), F.col("zones_negative") < 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_episodes_never_overlap(spark, data_dir, folder):
    tables = str(data_dir / folder)
    for df, key in ((zone_jobs.negative_price_episodes(spark, tables), "zone"),
                    (signal_jobs.persistent_spread_episodes(spark, tables), "spread_pair")):
        w = Window.partitionBy(key).orderBy("start_ts")
        nxt = df.withColumn("_next", F.lead("start_ts").over(w))
        assert none_where(nxt, F.col("_next") <= F.col("end_ts"))
        assert none_where(df, F.col("rows") < 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_chunks_tile_their_requests(spark, data_dir, folder):
    tables = str(data_dir / folder)
    chunks = load_jobs.backfill_chunk_plan(spark, tables)
    w = Window.partitionBy("request_id").orderBy("chunk_no")
    gaps = chunks.withColumn("_prev_end", F.lag("chunk_end").over(w))
    assert none_where(gaps, F.col("_prev_end").isNotNull() & (F.col("_prev_end") != F.col("chunk_start")))
    assert none_where(chunks, F.col("chunk_start") >= F.col("chunk_end"))
    reqs = spark.read.parquet(f"{tables}/fetch_requests.parquet").where(
        (F.col("kind") == "backfill") & (F.col("range_start") < F.col("range_end"))
    )
    ends = chunks.groupBy("request_id").agg(F.min("chunk_start").alias("s"), F.max("chunk_end").alias("e"))
    joined = reqs.join(ends, "request_id", "left")
    assert none_where(joined, (F.col("s") != F.col("range_start")) | (F.col("e") != F.col("range_end")) | F.col("s").isNull())


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_is_idempotent_and_disjoint_from_history(spark, data_dir, folder, scratch):
    from wattspread.sources.store import TableStore

    tables = str(data_dir / folder)
    store = TableStore(spark, scratch, {"prices": [f"{tables}/prices.parquet"]})
    first = load_jobs.merge_feed_into_prices(spark, tables, store=store)
    history = spark.read.parquet(f"{tables}/prices.parquet").select("timestamp", "zone")
    assert first.join(history, ["timestamp", "zone"], "left_semi").count() == 0
    assert first.count() == first.select("timestamp", "zone").distinct().count()
    assert load_jobs.merge_feed_into_prices(spark, tables, store=store).count() == 0
