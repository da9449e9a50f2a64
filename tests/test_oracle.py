"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from oracle import diff, duck
from wattspread.plans import flow_jobs, intraday_jobs, load_jobs, signal_jobs, zone_jobs

PLANS = Path(signal_jobs.__file__).resolve().parent

CASES = [
    (signal_jobs.spread_signals, "spread_signals", ["timestamp", "spread_pair"]),
    (signal_jobs.arbitrage_candidates, "arbitrage_candidates", ["timestamp", "spread_pair"]),
    (signal_jobs.signals, "signals", ["timestamp", "spread_pair"]),
    (signal_jobs.best_opportunity, "best_opportunity", ["timestamp"]),
    (signal_jobs.market_divergence, "market_divergence", ["timestamp"]),
    (signal_jobs.zone_volatility, "zone_volatility", ["timestamp", "zone"]),
    (signal_jobs.price_spike_events, "price_spike_events", ["timestamp", "zone"]),
    (signal_jobs.price_spike_drivers, "price_spike_drivers", ["timestamp", "zone", "production_type"]),
    (signal_jobs.latest_alert, "latest_alert", ["timestamp"]),
    (signal_jobs.daily_signal_summary, "daily_signal_summary", ["date", "spread_pair"]),
    (signal_jobs.persistent_spread_episodes, "persistent_spread_episodes", ["spread_pair", "start_ts"]),
    (signal_jobs.spread_threshold_alerts, "spread_threshold_alerts", ["timestamp", "spread_pair"]),
    (signal_jobs.spread_asof, "spread_asof", ["spread_pair"]),
    (signal_jobs.pair_spread, "pair_spread", ["timestamp"]),
    (signal_jobs.pair_spread_tail, "pair_spread_tail", ["timestamp"]),
    (signal_jobs.price_matrix, "price_matrix", ["timestamp"]),
    (signal_jobs.recent_prices, "recent_prices", ["timestamp", "zone"]),
    (zone_jobs.zone_stats, "zone_stats", ["timestamp", "zone"]),
    (zone_jobs.daily_price_range, "daily_price_range", ["zone", "date"]),
    (zone_jobs.weekly_price_stats, "weekly_price_stats", ["zone", "week_ending"]),
    (zone_jobs.price_momentum_rank, "price_momentum_rank", ["timestamp", "zone"]),
    (zone_jobs.peak_offpeak, "peak_offpeak", ["timestamp", "zone"]),
    (zone_jobs.price_completeness, "price_completeness", ["zone", "date"]),
    (zone_jobs.negative_price_events, "negative_price_events", ["timestamp", "zone"]),
    (zone_jobs.negative_price_episodes, "negative_price_episodes", ["zone", "start_ts"]),
    (zone_jobs.intra_country_spreads, "intra_country_spreads", ["timestamp", "zone_a", "zone_b"]),
    (flow_jobs.interconnector_utilisation, "interconnector_utilisation", ["timestamp", "from_zone", "to_zone"]),
    (flow_jobs.spread_with_utilisation, "spread_with_utilisation", ["timestamp", "spread_pair"]),
    (flow_jobs.congested_spreads, "congested_spreads", ["timestamp", "spread_pair"]),
    (signal_jobs.weekly_pair_correlation, "weekly_pair_correlation", ["spread_pair", "week_ending"]),
    (load_jobs.feed_range_load, "feed_range_load", ["request_id", "timestamp"]),
    (load_jobs.normalize_feed, "normalize_feed", ["batch_id", "line_no"]),
    (load_jobs.feed_rejects, "feed_rejects", ["batch_id", "line_no"]),
    (load_jobs.merge_feed_into_prices, "merge_feed_into_prices", ["timestamp", "zone"]),
    (load_jobs.ingest_recent, "ingest_recent", ["timestamp", "zone"]),
    (load_jobs.feed_price_revisions, "feed_price_revisions", ["timestamp", "zone"]),
    (load_jobs.request_load_report, "request_load_report", ["request_id"]),
    (load_jobs.backfill_monthly, "backfill_monthly", ["timestamp", "zone"]),
    (load_jobs.backfill_chunk_plan, "backfill_chunk_plan", ["request_id", "chunk_no"]),
    (load_jobs.backfill_chunk_report, "backfill_chunk_report", ["request_id", "chunk_no"]),
    (signal_jobs.signal_backtest, "signal_backtest", ["spread_pair", "persistent"]),
    (intraday_jobs.intraday_spreads, "intraday_spreads", ["delivery_start", "spread_pair"]),
    (signal_jobs.recurring_spreads, "recurring_spreads", ["spread_pair", "weekday", "hour"]),
    (zone_jobs.negative_price_mix, "negative_price_mix", ["zone", "production_type"]),
    (load_jobs.feed_delivery_delay, "feed_delivery_delay", ["zone", "date"]),
    (flow_jobs.spread_reasons, "spread_reasons", ["timestamp", "spread_pair"]),
    (load_jobs.price_gap_repair, "price_gap_repair", ["zone", "gap_start"]),
    (signal_jobs.stale_signals, "stale_signals", ["timestamp", "spread_pair"]),
    (intraday_jobs.stream_intraday_prices, "stream_intraday_prices", ["delivery_start", "zone"]),
]


def test_tradable_routes_match_reference_sql(spark, data_dir):
    """The zones of a route may tie, so only what it carries is compared."""
    tables = str(data_dir / "sf0.001")
    actual = flow_jobs.tradable_routes(spark, tables).drop("route").toPandas()
    assert diff(actual, duck(tables, (PLANS / "tradable_routes.sql").read_text()), ["timestamp", "spread_pair"]) == []
