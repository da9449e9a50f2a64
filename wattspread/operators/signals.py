"""Cross-border spread signals on the spine.

Per pair: the spread, its trailing mean, sample deviation and z-score over the
last ``rolling_window`` spine rows (given ``rolling_min`` values), the size and
z flags, candidacy, persistence and trade direction.  Per timestamp: the pair
with the most unusual spread, divergence statistics, negative and spike flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspread.config import SignalParams
from wattspread.functions.expressions import trade_direction
from wattspread.functions.rolling import gated, originals, series_window, trailing, zscore
from wattspread.operators.spine import Spine, pair_grid, zone_grid

PAIR_KEY = ["spread_pair"]
ZONE_KEY = ["zone"]


def spread_statistics(spine: Spine, params: SignalParams = SignalParams()) -> DataFrame:
    """One row per spine timestamp and used pair with every per-pair signal column.

    Columns: timestamp, rn, pair_order, zone_a, zone_b, spread_pair,
    price_a, price_b, spread_value, roll_mean, roll_std, z_score, abs_flag,
    z_flag, arb_candidate, persistent, trade_direction.  With
    ``params.lookahead_rows`` also later_spread, the pair's spread that many
    spine rows later.
    """
    grid = pair_grid(spine).withColumn("spread_value", F.col("price_a") - F.col("price_b"))
    w = trailing(PAIR_KEY, "rn", params.rolling_window)
    x = F.col("spread_value")
    later = [F.lead(x, params.lookahead_rows).over(series_window(PAIR_KEY, "rn")).alias("later_spread")] if params.lookahead_rows else []
    stats = grid.select(
        "*",
        *later,
        gated(F.avg, x, params.rolling_min, w).alias("roll_mean"),
        gated(F.stddev_samp, x, params.rolling_min, w).alias("roll_std"),
    ).withColumn("z_score", zscore(x, F.col("roll_mean"), F.col("roll_std")))
    flagged = (
        stats.withColumn("abs_flag", F.coalesce(F.abs(x) > params.abs_spread_threshold, F.lit(False)))
        .withColumn("z_flag", F.coalesce(F.abs("z_score") > params.z_score_threshold, F.lit(False)))
        .withColumn("arb_candidate", F.col("abs_flag") & F.col("z_flag"))
    )
    n = params.persistence_rows
    run = F.sum(F.col("arb_candidate").cast("int")).over(trailing(PAIR_KEY, "rn", n))
    rows_in = F.count(F.lit(1)).over(trailing(PAIR_KEY, "rn", n))
    persisted = flagged.withColumn("persistent", (rows_in >= n) & (run >= n))
    return originals(
        persisted.withColumn("trade_direction", trade_direction(x, F.col("zone_a"), F.col("zone_b")))
    ).drop("_blk", "_copy")


def best_opportunity(pair_rows: DataFrame) -> DataFrame:
    """Attach the timestamp's best pair: largest |z|, ties to the lower pair_order.

    Adds best_opportunity_pair ('spread_' + pair), best_opportunity_spread,
    best_opportunity_z and best_zone_a / best_zone_b; all NULL without a z.
    """
    rank = F.when(F.col("z_score").isNotNull(), F.struct(F.abs("z_score"), -F.col("pair_order")))
    best = F.max_by(
        F.struct("spread_pair", "spread_value", "z_score", "zone_a", "zone_b"), rank
    ).over(Window.partitionBy("timestamp"))
    return pair_rows.withColumn("_best", best).select(
        "*",
        F.concat(F.lit("spread_"), F.col("_best.spread_pair")).alias("best_opportunity_pair"),
        F.col("_best.spread_value").alias("best_opportunity_spread"),
        F.col("_best.z_score").alias("best_opportunity_z"),
        F.col("_best.zone_a").alias("best_zone_a"),
        F.col("_best.zone_b").alias("best_zone_b"),
    ).drop("_best")


def best_per_timestamp(spine: Spine, pair_rows: DataFrame) -> DataFrame:
    """One row per spine timestamp with its best pair (NULLs when no pair has a z)."""
    rank = F.when(F.col("z_score").isNotNull(), F.struct(F.abs("z_score"), -F.col("pair_order")))
    best = pair_rows.groupBy("timestamp").agg(
        F.max_by(F.struct("spread_pair", "spread_value", "z_score", "zone_a", "zone_b"), rank).alias("b")
    )
    ts = originals(spine.rows).select("timestamp")
    return ts.join(best, "timestamp", "left").select(
        "timestamp",
        F.concat(F.lit("spread_"), F.col("b.spread_pair")).alias("best_opportunity_pair"),
        F.col("b.spread_value").alias("best_opportunity_spread"),
        F.col("b.z_score").alias("best_opportunity_z"),
        trade_direction(F.col("b.spread_value"), F.col("b.zone_a"), F.col("b.zone_b")).alias("trade_direction"),
    )


def divergence_statistics(spine: Spine, params: SignalParams = SignalParams()) -> DataFrame:
    """One row per spine timestamp: zones priced, divergence and its rolling statistics.

    Also carries negative_price_flag.  The divergence series is one
    market-wide series, windowed per spine block.
    """
    w = series_window([], "rn").rowsBetween(-(params.rolling_window - 1), 0)
    x = F.col("divergence")
    out = spine.rows.select(
        "timestamp", "rn", "_blk", "_copy", "zones_priced", "divergence", "negative_price_flag",
        gated(F.avg, x, params.rolling_min, w).alias("divergence_roll_mean"),
        gated(F.stddev_samp, x, params.rolling_min, w).alias("divergence_roll_std"),
    ).withColumn("divergence_z", zscore(x, F.col("divergence_roll_mean"), F.col("divergence_roll_std")))
    return originals(out)


def zone_rolling(spine: Spine, params: SignalParams = SignalParams()) -> DataFrame:
    """One row per spine timestamp and signal zone: price, volatility and spike mean.

    rolling_vol: sample deviation of the zone's price level over the last
    ``volatility_window`` spine rows, given ``volatility_min`` prices.
    spike_mean: mean over the last ``spike_window`` spine rows, given
    ``spike_min`` prices; is_spike: price > spike_multiplier x spike_mean.
    """
    grid = zone_grid(spine)
    p = F.col("price")
    vol_w = trailing(ZONE_KEY, "rn", params.volatility_window)
    spike_w = trailing(ZONE_KEY, "rn", params.spike_window)
    out = grid.select(
        "timestamp", "rn", "_blk", "_copy", "zone", "price",
        gated(F.stddev_samp, p, params.volatility_min, vol_w).alias("rolling_vol"),
        gated(F.avg, p, params.spike_min, spike_w).alias("spike_mean"),
    ).withColumn("is_spike", F.coalesce(p > F.col("spike_mean") * params.spike_multiplier, F.lit(False)))
    return originals(out)


def spike_flags(zone_rows: DataFrame) -> DataFrame:
    """Per timestamp: whether any zone's price is a spike."""
    return zone_rows.groupBy("timestamp").agg(F.bool_or("is_spike").alias("price_spike_flag"))


def signals_table(spine: Spine, params: SignalParams = SignalParams()) -> DataFrame:
    """The 15-column signals table: per-pair rows with market-wide columns repeated."""
    pairs = best_opportunity(spread_statistics(spine, params))
    market = divergence_statistics(spine, params).select("timestamp", "divergence", "divergence_z").join(
        spike_flags(zone_rolling(spine, params)), "timestamp", "left"
    )
    return pairs.join(market, "timestamp", "left").select(
        "timestamp", "spread_pair", "spread_value", "roll_mean", "roll_std", "z_score",
        "arb_candidate", "persistent", "trade_direction", "divergence", "divergence_z",
        "negative_price_flag",
        F.coalesce("price_spike_flag", F.lit(False)).alias("price_spike_flag"),
        "best_opportunity_pair", "best_opportunity_z",
    )
