"""The market spine: one row per timestamp at which any signal zone has a price row.

Signal windows count spine rows, not time: a timestamp that only a third zone
has still uses up one row of every pair's frame.  The spine is built and checkpointed once
per job as one row per timestamp with the market-wide aggregates, then
numbered and cut into blocks for the trailing windows (see
``functions.rolling``).  Pair and zone rows are formed by crossing the spine
with the bounded pair or zone list and attaching prices with equi-joins on
(timestamp, pair) or (timestamp, zone), so the work stays linear in rows however
many zones there are.  Neither a large price file nor a spine that fits one
partition makes a large task: prices are dealt by timestamp before they are
gathered, and the spine is spread before it is crossed.  Of a repeated price key the highest price counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.config import DEFAULT_BLOCK_ROWS, SignalParams
from wattspread.functions.rolling import number_rows, with_blocks
from wattspread.session import bounded_broadcast, checkpoint_dir


# Rows of a crossed grid that one task forms.
GRID_ROWS = 1_000_000


def signal_zones(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Zones named in the pair list (either side) that have at least one price row."""
    named = pairs.select(F.col("zone_a").alias("zone")).union(pairs.select(F.col("zone_b").alias("zone"))).distinct()
    return named.join(prices.select("zone").distinct(), "zone", "left_semi")


def used_pairs(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Pairs whose two zones are both signal zones."""
    return (
        pairs.join(zones.withColumnRenamed("zone", "zone_a"), "zone_a", "left_semi")
        .join(zones.withColumnRenamed("zone", "zone_b"), "zone_b", "left_semi")
        .select("pair_order", "zone_a", "zone_b", "spread_pair")
    )


def zone_prices(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Price rows of the given zones."""
    return prices.join(zones, "zone", "left_semi")


def market_rows(prices: DataFrame, negative_threshold: float = 0.0) -> DataFrame:
    """One row per timestamp of ``prices`` with the market-wide aggregates.

    Columns: timestamp, zones_priced, divergence (highest minus lowest
    non-NULL price; 0 with one price, NULL with none) and
    negative_price_flag (some price below the threshold).
    """
    price = F.col("price_eur_mwh")
    return prices.groupBy("timestamp").agg(
        F.count(price).cast("int").alias("zones_priced"),
        (F.max(price) - F.min(price)).alias("divergence"),
        F.coalesce(F.bool_or(price < negative_threshold), F.lit(False)).alias("negative_price_flag"),
    )


@dataclass(frozen=True)
class Spine:
    """The numbered, blocked spine with the pairs and zones it serves."""

    rows: DataFrame    # timestamp, rn, _blk, _copy, zones_priced, divergence, negative_price_flag
    pairs: DataFrame   # used pairs, broadcast when small
    zones: DataFrame   # signal zones, broadcast when small
    prices: DataFrame  # price rows of the signal zones


def build_spine(
    prices: DataFrame,
    pairs: DataFrame,
    params: SignalParams = SignalParams(),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Spine:
    checkpoint_dir(prices.sparkSession)
    zone_list = signal_zones(prices, pairs).checkpoint()
    zones = bounded_broadcast(zone_list)
    use = bounded_broadcast(used_pairs(pairs, zones))
    signal_prices = zone_prices(prices, zones)
    market = market_rows(signal_prices, params.negative_price_threshold)
    numbered = number_rows(market, [], "timestamp")
    # The spine feeds the pair, zone and market branches; materialise it once
    # instead of re-aggregating the prices in each branch.
    rows = with_blocks(numbered, "rn", params.lookback_rows, block_rows, params.lookahead_rows).checkpoint()
    return Spine(rows, use, zones, signal_prices)


def crossed(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Every row with every one of the few ``others``, in tasks of about ``GRID_ROWS``."""
    tasks = rows.count() * others.count() // GRID_ROWS + 1
    return (rows.repartition(tasks) if tasks > rows.rdd.getNumPartitions() else rows).join(others, how="cross")


def pair_grid(spine: Spine) -> DataFrame:
    """One row per spine row (copies included) and used pair, with both prices.

    The row set is the signals table's own: every spine timestamp times every
    used pair.  The pair list is a bounded configuration table and is
    broadcast, so the product is formed map-side.  Price rows are tagged with
    the pairs and sides they serve and gathered per (timestamp, pair), which
    joins the grid once.
    """
    sides = spine.pairs.select("spread_pair", F.explode(F.array(
        F.struct(F.col("zone_a").alias("zone"), F.lit("a").alias("side")),
        F.struct(F.col("zone_b").alias("zone"), F.lit("b").alias("side")),
    )).alias("s")).select("spread_pair", "s.zone", "s.side").distinct()
    tagged = spine.prices.repartition("timestamp").join(bounded_broadcast(sides), "zone")
    both = tagged.groupBy("timestamp", "spread_pair").agg(*(
        F.max(F.when(F.col("side") == side, F.col("price_eur_mwh"))).alias(f"price_{side}") for side in ("a", "b")
    ))
    grid = crossed(spine.rows.select("timestamp", "rn", "_blk", "_copy", "negative_price_flag"), spine.pairs)
    return grid.join(both, ["timestamp", "spread_pair"], "left").select(
        "timestamp", "rn", "_blk", "_copy", "negative_price_flag",
        "pair_order", "zone_a", "zone_b", "spread_pair", "price_a", "price_b",
    )


def zone_grid(spine: Spine) -> DataFrame:
    """One row per spine row (copies included) and signal zone, with its price or NULL."""
    grid = crossed(spine.rows.select("timestamp", "rn", "_blk", "_copy"), spine.zones)
    prices = spine.prices.repartition("timestamp").groupBy("timestamp", "zone").agg(F.max("price_eur_mwh").alias("price"))
    return grid.join(prices, ["timestamp", "zone"], "left")
