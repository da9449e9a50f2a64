"""Explicit schemas of the stored and landed tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


PRICES = _struct(
    ("timestamp", TimestampType(), False),
    ("zone", StringType(), False),
    ("price_eur_mwh", DoubleType(), True),
)

PRICE_FEED = _struct(
    ("batch_id", LongType(), True),
    ("line_no", IntegerType(), True),
    ("zone", StringType(), True),
    ("timestamp", StringType(), True),
    ("price_eur_mwh", DoubleType(), True),
    ("landed_at", TimestampType(), True),
)

FETCH_REQUESTS = _struct(
    ("request_id", LongType(), True),
    ("zone", StringType(), True),
    ("kind", StringType(), True),
    ("range_start", TimestampType(), True),
    ("range_end", TimestampType(), True),
    ("requested_at", TimestampType(), True),
)

BIDDING_ZONES = _struct(
    ("zone", StringType(), True),
    ("country_code", StringType(), True),
    ("display_name", StringType(), True),
    ("local_time_zone", StringType(), True),
    ("mtu_minutes", IntegerType(), True),
    ("active_from", TimestampType(), True),
)

SPREAD_PAIRS = _struct(
    ("pair_order", LongType(), True),
    ("zone_a", StringType(), True),
    ("zone_b", StringType(), True),
    ("spread_pair", StringType(), True),
)

BORDER_FLOWS = _struct(
    ("flow_id", LongType(), True),
    ("timestamp", TimestampType(), True),
    ("from_zone", StringType(), True),
    ("to_zone", StringType(), True),
    ("flow_mw", DoubleType(), True),
    ("capacity_mw", DoubleType(), True),
)

GENERATION_MIX = _struct(
    ("timestamp", TimestampType(), True),
    ("zone", StringType(), True),
    ("production_type", StringType(), True),
    ("generation_mw", DoubleType(), True),
)

INTRADAY_TRADES = _struct(
    ("trade_id", LongType(), True),
    ("zone", StringType(), True),
    ("delivery_start", TimestampType(), True),
    ("price_eur_mwh", DoubleType(), True),
    ("volume_mwh", DoubleType(), True),
    ("traded_at", TimestampType(), True),
)

# Trades that count, once each, as the intraday stream stores them; timestamp is the start of delivery.
STORED_TRADES = _struct(
    ("timestamp", TimestampType(), False),
    ("zone", StringType(), False),
    ("trade_id", LongType(), False),
    ("price_eur_mwh", DoubleType(), True),
    ("volume_mwh", DoubleType(), True),
    ("traded_at", TimestampType(), True),
)

INTRADAY_PRICES = _struct(
    ("timestamp", TimestampType(), False),
    ("zone", StringType(), False),
    ("trades", LongType(), True),
    ("volume_mwh", DoubleType(), True),
    ("vwap", DoubleType(), True),
    ("last_price", DoubleType(), True),
)

SIGNALS = _struct(
    ("timestamp", TimestampType(), False),
    ("spread_pair", StringType(), False),
    ("spread_value", DoubleType(), True),
    ("roll_mean", DoubleType(), True),
    ("roll_std", DoubleType(), True),
    ("z_score", DoubleType(), True),
    ("arb_candidate", BooleanType(), True),
    ("persistent", BooleanType(), True),
    ("trade_direction", StringType(), True),
    ("divergence", DoubleType(), True),
    ("divergence_z", DoubleType(), True),
    ("negative_price_flag", BooleanType(), True),
    ("price_spike_flag", BooleanType(), True),
    ("best_opportunity_pair", StringType(), True),
    ("best_opportunity_z", DoubleType(), True),
)

ZONE_STATS = _struct(
    ("timestamp", TimestampType(), False),
    ("zone", StringType(), False),
    *[(c, DoubleType(), True) for c in (
        "daily_min", "daily_max", "daily_range",
        "daily_avg_min_7d", "daily_avg_max_7d", "daily_avg_range_7d",
        "weekly_mean", "weekly_std", "wow_change",
        "price_momentum_4h", "price_percentile_rank", "peak_offpeak_ratio",
    )],
)

SPREAD_ALERTS = _struct(
    ("timestamp", TimestampType(), False),
    ("spread_pair", StringType(), False),
    ("spread_value", DoubleType(), True),
    ("trade_direction", StringType(), True),
)

# Input tables by name, as laid out in a table folder.
INPUT_TABLES: dict[str, StructType] = {
    "prices": PRICES,
    "price_feed": PRICE_FEED,
    "fetch_requests": FETCH_REQUESTS,
    "bidding_zones": BIDDING_ZONES,
    "spread_pairs": SPREAD_PAIRS,
    "border_flows": BORDER_FLOWS,
    "generation_mix": GENERATION_MIX,
    "intraday_trades": INTRADAY_TRADES,
}

# Key columns of the stored tables.
KEYS: dict[str, tuple[str, ...]] = {
    "prices": ("timestamp", "zone"),
    "signals": ("timestamp", "spread_pair"),
    "zone_stats": ("timestamp", "zone"),
    "intraday_trades": ("timestamp", "zone", "trade_id"),
    "intraday_prices": ("timestamp", "zone"),
    "negative_prices": ("timestamp", "zone"),
    "spread_alerts": ("timestamp", "spread_pair"),
}

STORED_TABLES: dict[str, StructType] = {
    "prices": PRICES,
    "signals": SIGNALS,
    "zone_stats": ZONE_STATS,
    "intraday_trades": STORED_TRADES,
    "intraday_prices": INTRADAY_PRICES,
    "negative_prices": PRICES,
    "spread_alerts": SPREAD_ALERTS,
}
