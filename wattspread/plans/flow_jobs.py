"""Interconnector jobs: hourly utilisation and spreads next to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspread.operators.generation import green_shares
from wattspread.operators.routes import best_routes
from wattspread.plans.signal_jobs import paired_prices
from wattspread.session import bounded_broadcast, prepare
from wattspread.sources.tables import read_flows, read_pairs, read_prices, read_table


def latest_flows(flows: DataFrame) -> DataFrame:
    """Per (timestamp, from_zone, to_zone): the row with the greatest flow_id and its utilisation.

    Repeated publications of one flow_id are copies, so taking the maximum
    over (flow_id, values) structs is exact and aggregates map-side.
    """
    latest = flows.groupBy("timestamp", "from_zone", "to_zone").agg(
        F.max(F.struct("flow_id", "flow_mw", "capacity_mw")).alias("l")
    )
    return latest.select(
        "timestamp", "from_zone", "to_zone", "l.flow_mw", "l.capacity_mw",
        (F.col("l.flow_mw") / F.nullif(F.col("l.capacity_mw"), F.lit(0.0))).alias("utilisation"),
    )


def interconnector_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly flow over offered capacity per directed border."""
    prepare(spark)
    return latest_flows(read_flows(spark, tables_dir))


def spread_with_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured spread next to its interconnector's utilisation in both directions."""
    prepare(spark)
    pairs = bounded_broadcast(read_pairs(spark, tables_dir))
    spreads = paired_prices(read_prices(spark, tables_dir), pairs).withColumn(
        "_hour", F.date_trunc("hour", "timestamp")
    )
    util = latest_flows(read_flows(spark, tables_dir)).select(
        F.col("timestamp").alias("_hour"), "from_zone", "to_zone", "utilisation"
    )
    ab = util.select("_hour", F.col("from_zone").alias("zone_a"), F.col("to_zone").alias("zone_b"),
                     F.col("utilisation").alias("util_a_to_b"), F.lit(True).alias("_ab"))
    ba = util.select("_hour", F.col("from_zone").alias("zone_b"), F.col("to_zone").alias("zone_a"),
                     F.col("utilisation").alias("util_b_to_a"), F.lit(True).alias("_ba"))
    key = ["_hour", "zone_a", "zone_b"]
    return (
        spreads.join(ab, key, "left")
        .join(ba, key, "left")
        .where(F.col("_ab") | F.col("_ba"))
        .select("timestamp", "spread_pair", "spread_value", "util_a_to_b", "util_b_to_a")
    )


def congested_spreads(
    spark: SparkSession, tables_dir: str, threshold: float = 20.0, full: float = 0.95
) -> DataFrame:
    """Large spreads whose profitable direction is (nearly) full.

    A spread above ``threshold`` in size calls for power to flow from the
    cheap zone to the expensive one.  When that direction's utilisation is at
    least ``full`` the interconnector cannot carry more, so the spread is a
    congestion rent rather than a tradable opportunity.  Columns: timestamp,
    spread_pair, spread_value, flow_direction (cheap zone -> expensive zone)
    and utilisation of that direction.
    """
    rows = spread_with_utilisation(spark, tables_dir).where(F.abs("spread_value") > threshold)
    pairs = read_pairs(spark, tables_dir).select("spread_pair", "zone_a", "zone_b")
    toward_a = F.col("spread_value") > 0
    util = F.when(toward_a, F.col("util_b_to_a")).otherwise(F.col("util_a_to_b"))
    direction = F.when(toward_a, F.concat_ws(" -> ", "zone_b", "zone_a")).otherwise(
        F.concat_ws(" -> ", "zone_a", "zone_b")
    )
    return rows.join(bounded_broadcast(pairs), "spread_pair").select(
        "timestamp", "spread_pair", "spread_value", direction.alias("flow_direction"), util.alias("utilisation")
    ).where(F.col("utilisation") >= full)


def large_spreads(spark: SparkSession, tables_dir: str, threshold: float = 20.0) -> DataFrame:
    """Every spread above ``threshold`` in size with its UTC hour and the cheap and the dear zone."""
    prepare(spark)
    pairs = bounded_broadcast(read_pairs(spark, tables_dir))
    a_dear = F.col("spread_value") > 0
    return paired_prices(read_prices(spark, tables_dir), pairs).where(F.abs("spread_value") > threshold).select(
        "timestamp", "spread_pair", "spread_value", F.date_trunc("hour", "timestamp").alias("hour"),
        F.when(a_dear, F.col("zone_b")).otherwise(F.col("zone_a")).alias("cheap_zone"),
        F.when(a_dear, F.col("zone_a")).otherwise(F.col("zone_b")).alias("dear_zone"),
    )


def spread_reasons(spark: SparkSession, tables_dir: str, threshold: float = 20.0) -> DataFrame:
    """Why a large spread opened: how full the way from the cheap to the dear zone was, and both zones' wind and solar share.

    A full interconnector keeps prices apart; a high green share on the cheap
    side or a low one on the dear side says what moved them.
    """
    rows = large_spreads(spark, tables_dir, threshold)
    flows = latest_flows(read_flows(spark, tables_dir)).select(
        F.col("timestamp").alias("hour"), F.col("from_zone").alias("cheap_zone"), F.col("to_zone").alias("dear_zone"), "utilisation")
    rows = rows.join(flows, ["hour", "cheap_zone", "dear_zone"], "left")
    shares = green_shares(read_table(spark, tables_dir, "generation_mix"))
    for side in ("cheap", "dear"):
        of_side = shares.select(F.col("timestamp").alias("hour"), F.col("zone").alias(f"{side}_zone"),
                                F.col("green_share").alias(f"{side}_green_share"))
        rows = rows.join(of_side, ["hour", f"{side}_zone"], "left")
    return rows.select("timestamp", "spread_pair", "spread_value", "cheap_zone", "dear_zone", "utilisation",
                       "cheap_green_share", "dear_green_share")


def tradable_routes(spark: SparkSession, tables_dir: str, threshold: float = 20.0) -> DataFrame:
    """Whether a large spread can be traded: the route with the most free capacity from the cheap to the dear zone.

    The direct interconnector may be full while a way through other zones is
    open.  ``direct_mw`` is what the direct border still takes, ``route_mw`` what the
    best single route does; 0 and a NULL ``route`` when every way is full.
    """
    rows = large_spreads(spark, tables_dir, threshold)
    borders = latest_flows(read_flows(spark, tables_dir)).select(
        F.col("timestamp").alias("hour"), "from_zone", "to_zone", (F.col("capacity_mw") - F.col("flow_mw")).alias("free_mw")
    ).where((F.col("free_mw") > 0) & ~F.isnan("free_mw"))
    return rows.join(best_routes(rows, borders), ["hour", "cheap_zone", "dear_zone"]).select(
        "timestamp", "spread_pair", "spread_value", "cheap_zone", "dear_zone", "direct_mw", "route_mw", "route")
