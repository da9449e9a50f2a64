"""Cross-border spread jobs: signals, candidates, best pair, market view, alerts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspread.config import DEFAULT_BLOCK_ROWS, DEFAULT_ZONES, SignalParams
from wattspread.functions.expressions import trade_direction, week_ending
from wattspread.operators.episodes import runs
from wattspread.operators.generation import against_day_before
from wattspread.operators.signals import (
    best_per_timestamp,
    divergence_statistics,
    signals_table,
    spread_statistics,
    zone_rolling,
)
from wattspread.operators.spine import Spine, build_spine
from wattspread.session import as_utc, bounded_broadcast, checkpoint_dir, prepare, utc_instant
from wattspread.sources import feed as feedops
from wattspread.sources.store import TableStore, seeded_store
from wattspread.sources.tables import read_feed, read_pairs, read_prices, read_table, scan_prices


def load_spine(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> Spine:
    prepare(spark)
    return build_spine(read_prices(spark, tables_dir), read_pairs(spark, tables_dir), params)


def spread_signals(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Per spine timestamp and used pair: spread, rolling statistics, flags and direction."""
    return spread_statistics(load_spine(spark, tables_dir, params), params).select(
        "timestamp", "spread_pair", "spread_value", "roll_mean", "roll_std", "z_score",
        "abs_flag", "z_flag", "arb_candidate", "persistent", "trade_direction",
    )


def arbitrage_candidates(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Rows where a spread is both large and unusual, with the side to trade."""
    return spread_statistics(load_spine(spark, tables_dir, params), params).where("arb_candidate").select(
        "timestamp", "spread_pair", "spread_value", "z_score", "persistent", "trade_direction"
    )


def signals(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """The 15-column signals table computed from the stored prices (nothing stored)."""
    return signals_table(load_spine(spark, tables_dir, params), params)


def best_opportunity(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Per spine timestamp: the pair with the largest |z|, its spread, z and direction."""
    spine = load_spine(spark, tables_dir, params)
    return best_per_timestamp(spine, spread_statistics(spine, params))


def market_divergence(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Per spine timestamp: highest minus lowest zone price and its rolling z-score."""
    return divergence_statistics(load_spine(spark, tables_dir, params), params).select(
        "timestamp", "zones_priced", "divergence", "divergence_roll_mean", "divergence_roll_std", "divergence_z"
    )


def zone_volatility(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Per spine timestamp and signal zone: the rolling deviation of the price level."""
    return zone_rolling(load_spine(spark, tables_dir, params), params).select(
        "timestamp", "zone", "price", "rolling_vol"
    )


def price_spike_events(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Zone prices above ``spike_multiplier`` times their own recent spine mean."""
    return zone_rolling(load_spine(spark, tables_dir, params), params).where("is_spike").select(
        "timestamp", "zone", "price", F.col("spike_mean").alias("roll_mean")
    )


def price_spike_drivers(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Why did the price spike?  For each spike, how every production type of the zone ran against the day before."""
    spikes = price_spike_events(spark, tables_dir, params).select("timestamp", "zone", "price", F.date_trunc("hour", "timestamp").alias("hour"))
    runs_of = against_day_before(read_table(spark, tables_dir, "generation_mix")).withColumnRenamed("timestamp", "hour")
    return spikes.join(runs_of, ["hour", "zone"]).select(
        "timestamp", "zone", "production_type", "price", "generation_mw", "usual_mw", "change_mw")


def newest_first(prices: DataFrame, until: datetime | None = None, days: int = 2) -> Iterator[tuple[DataFrame, bool]]:
    """``prices`` of the last ``days`` before ``until`` (default: the latest), then of twice as many, up to all of them.

    Each comes with whether it goes back to the first price.  A search that
    stops at its first hit reads recent data only.
    """
    first, last = map(utc_instant, prices.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first())
    if first is None:
        return
    until = min(until or last, last)
    upto = prices.where(F.col("timestamp") <= F.lit(until))
    while until - timedelta(days=days) > first:
        yield upto.where(F.col("timestamp") >= F.lit(until - timedelta(days=days))), False
        days *= 2
    yield upto, True


def latest_alert(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """The latest spine timestamp whose best |z| exceeds the threshold, or no row.

    The newest days are searched first.  Their first rows lack a part of their
    rolling frame and do not count until more days are read.
    """
    prepare(spark)
    found = None
    for prices, whole in newest_first(read_prices(spark, tables_dir)):
        rows = spread_statistics(build_spine(prices, read_pairs(spark, tables_dir), params), params)
        complete = rows if whole else rows.where(F.col("rn") >= params.rolling_window)
        rank = F.struct("timestamp", F.abs("z_score"), -F.col("pair_order"))
        found = complete.where(F.abs("z_score") > params.z_score_threshold).agg(F.max_by(
            F.struct("timestamp", "spread_pair", "z_score", "trade_direction"), rank).alias("a")).where("a is not null").checkpoint()
        if not found.isEmpty():
            break
    if found is None:
        found = spark.createDataFrame([], "a struct<timestamp: timestamp, spread_pair: string, z_score: double, trade_direction: string>")
    return found.select("a.timestamp", F.concat(F.lit("spread_"), "a.spread_pair").alias("best_opportunity_pair"),
                        F.col("a.z_score").alias("best_opportunity_z"), "a.trade_direction")


def signal_backtest(
    spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams(lookahead_rows=16), block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Would the suggested trades have paid?  Per pair and persistence of the signal, what the spread did afterwards.

    A trade sells the dear zone and buys the cheap one, and is closed
    ``lookahead_rows`` spine rows later (four hours at a 15-minute cadence).
    ``settled`` candidates have a spread then; ``narrowed`` ones a smaller one;
    ``avg_gain`` is the mean fall of the spread in EUR/MWh.
    """
    prepare(spark)
    spine = build_spine(read_prices(spark, tables_dir), read_pairs(spark, tables_dir), params, block_rows)
    spread, later = F.col("spread_value"), F.col("later_spread")
    return spread_statistics(spine, params).where("arb_candidate").groupBy("spread_pair", "persistent").agg(
        F.count("*").alias("candidates"),
        F.count(later).alias("settled"),
        F.count_if(F.abs(later) < F.abs(spread)).alias("narrowed"),
        F.avg(F.when(spread > 0, spread - later).otherwise(later - spread)).alias("avg_gain"),
    )


def daily_signal_summary(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Per UTC date and used pair: spread levels, largest |z|, candidate counts."""
    rows = spread_statistics(load_spine(spark, tables_dir, params), params)
    s = F.col("spread_value")
    return rows.groupBy(F.to_date("timestamp").alias("date"), "spread_pair").agg(
        F.count(F.lit(1)).alias("spine_rows"),
        F.count(s).alias("priced_rows"),
        F.avg(s).alias("avg_spread"),
        F.min(s).alias("min_spread"),
        F.max(s).alias("max_spread"),
        F.max(F.abs("z_score")).alias("max_abs_z"),
        F.count_if("arb_candidate").alias("candidates"),
        F.count_if("persistent").alias("persistent_rows"),
        F.count_if("negative_price_flag").alias("negative_rows"),
    )


def persistent_spread_episodes(
    spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()
) -> DataFrame:
    """Runs of consecutive candidate spine rows per pair, marked persistent when long enough."""
    rows = spread_statistics(load_spine(spark, tables_dir, params), params)
    flagged = runs(rows, ["spread_pair"], "timestamp", "arb_candidate", rn="rn")
    return flagged.groupBy("spread_pair", "_run").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.abs("spread_value")).alias("max_abs_spread"),
        F.max(F.abs("z_score")).alias("max_abs_z"),
    ).select(
        "spread_pair", "start_ts", "end_ts", "rows", "max_abs_spread", "max_abs_z",
        (F.col("rows") >= params.persistence_rows).alias("persistent"),
    )


def paired_prices(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair and timestamp at which both zones have a non-NULL price: both prices.

    An equi-join on (timestamp, zone): the bounded pair list is broadcast to
    tag zone_a rows, which then meet zone_b rows in one shuffle join.
    """
    priced = prices.where(F.col("price_eur_mwh").isNotNull())
    a = priced.join(pairs, priced["zone"] == pairs["zone_a"]).select(
        "timestamp", "pair_order", "spread_pair", "zone_a", "zone_b", F.col("price_eur_mwh").alias("price_a")
    )
    b = priced.select("timestamp", F.col("zone").alias("zone_b"), F.col("price_eur_mwh").alias("price_b"))
    return a.join(b, ["timestamp", "zone_b"]).withColumn("spread_value", F.col("price_a") - F.col("price_b"))


def spread_threshold_alerts(spark: SparkSession, tables_dir: str, threshold: float = 20.0) -> DataFrame:
    """Every pair and timestamp whose spread exceeds ``threshold`` in size."""
    prepare(spark)
    pairs = bounded_broadcast(read_pairs(spark, tables_dir))
    both = paired_prices(read_prices(spark, tables_dir), pairs)
    return both.where(F.abs("spread_value") > threshold).select(
        "timestamp", "spread_pair", "spread_value",
        trade_direction(F.col("spread_value"), F.col("zone_a"), F.col("zone_b")).alias("trade_direction"),
    )


def latest_price_time(prices: DataFrame) -> datetime | None:
    """The greatest stored timestamp (one scalar)."""
    return utc_instant(prices.agg(F.unix_micros(F.max("timestamp"))).first()[0])


def spread_asof(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per pair: the latest spread at or before ``as_of`` with both prices and direction.

    The newest days are searched first; only pairs without a spread there are
    looked for further back.
    """
    prepare(spark)
    checkpoint_dir(spark)
    missing, found = read_pairs(spark, tables_dir), []
    for prices, _ in newest_first(read_prices(spark, tables_dir), as_utc(as_of)):
        latest = paired_prices(prices, bounded_broadcast(missing)).groupBy("spread_pair").agg(F.max_by(
            F.struct("timestamp", "price_a", "price_b", "spread_value", "zone_a", "zone_b"), "timestamp").alias("l")).checkpoint()
        found.append(latest)
        missing = missing.join(latest, "spread_pair", "left_anti").checkpoint()
        if missing.isEmpty():
            break
    if not found:
        found = [paired_prices(read_prices(spark, tables_dir), missing).select("spread_pair", F.struct(
            "timestamp", "price_a", "price_b", "spread_value", "zone_a", "zone_b").alias("l"))]
    return reduce(DataFrame.unionByName, found).select(
        "spread_pair", "l.timestamp", "l.price_a", "l.price_b", "l.spread_value",
        trade_direction(F.col("l.spread_value"), F.col("l.zone_a"), F.col("l.zone_b")).alias("trade_direction"),
    )


def two_zone_prices(prices: DataFrame, zone_a: str, zone_b: str) -> DataFrame:
    """Per timestamp either zone has a row: each zone's price (NULL without one)."""
    p = F.col("price_eur_mwh")
    return (
        prices.where(F.col("zone").isin(zone_a, zone_b))
        .groupBy("timestamp")
        .agg(
            F.max(F.when(F.col("zone") == zone_a, p)).alias("price_a"),
            F.max(F.when(F.col("zone") == zone_b, p)).alias("price_b"),
        )
        .withColumn("spread", F.col("price_a") - F.col("price_b"))
    )


def pair_spread(spark: SparkSession, tables_dir: str, zone_a: str = "DE_LU", zone_b: str = "FR") -> DataFrame:
    """Ad-hoc spread between any two zones on the union of their timestamps."""
    prepare(spark)
    return two_zone_prices(scan_prices(spark, tables_dir, (zone_a, zone_b)), zone_a, zone_b)


def pair_spread_tail(
    spark: SparkSession, tables_dir: str, zone_a: str = "DE_LU", zone_b: str = "FR", rows: int = 20
) -> DataFrame:
    """The latest ``rows`` spreads of two zones, oldest first, named after the zones."""
    prepare(spark)
    both = two_zone_prices(scan_prices(spark, tables_dir, (zone_a, zone_b)), zone_a, zone_b)
    return (
        both.orderBy(F.desc("timestamp"))
        .limit(rows)
        .orderBy("timestamp")
        .select(
            "timestamp",
            F.col("price_a").alias(zone_a),
            F.col("price_b").alias(zone_b),
            F.col("spread").alias(f"{zone_a}_minus_{zone_b}"),
        )
    )


def price_matrix(spark: SparkSession, tables_dir: str, zones: tuple[str, ...] = DEFAULT_ZONES) -> DataFrame:
    """One row per timestamp any listed zone has, one price column per zone."""
    prepare(spark)
    prices = scan_prices(spark, tables_dir, zones)
    wide = prices.groupBy("timestamp").pivot("zone", list(zones)).agg(F.max("price_eur_mwh"))
    return wide.select("timestamp", *[F.col(z).cast("double").alias(z) for z in zones])


def recent_prices_of(prices: DataFrame, zones: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Price rows of ``zones`` from ``as_of - hours`` onward (no upper bound)."""
    since = F.lit(as_of) - F.make_dt_interval(hours=F.lit(hours))
    return prices.where(F.col("timestamp") >= since).join(zones, "zone", "left_semi").select(
        "timestamp", "zone", "price_eur_mwh"
    )


def pair_zone_names(pairs: DataFrame) -> DataFrame:
    """Every zone named by a pair, either side."""
    return pairs.select(F.col("zone_a").alias("zone")).union(pairs.select(F.col("zone_b").alias("zone"))).distinct()


def recent_prices(
    spark: SparkSession, tables_dir: str, hours: int = 48, as_of: datetime | None = None
) -> DataFrame:
    """Stored prices of the pair zones from ``as_of - hours`` on: one live recompute's input."""
    prepare(spark)
    prices = read_prices(spark, tables_dir)
    as_of = as_utc(as_of) or latest_price_time(prices)
    zones = bounded_broadcast(pair_zone_names(read_pairs(spark, tables_dir)))
    return recent_prices_of(prices, zones, as_of, hours)


def batch_signals(
    spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams(), store: TableStore | None = None
) -> DataFrame:
    """Compute the signals table from the stored prices and store rows whose key is new.

    Creates the signals table if absent and returns the inserted rows.  How
    many each pair got is logged in the store.
    """
    store = store or seeded_store(spark, tables_dir)
    inserted = store.insert_new("signals", signals_table(load_spine(spark, tables_dir, params), params))
    store.record("batch_signals", inserted.groupBy("spread_pair").agg(F.count("*").alias("rows_inserted")))
    return inserted


def weekly_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured pair and Monday-to-Sunday week: how closely the two zones' prices move.

    Pearson correlation of both zones' prices over the timestamps at which
    both are priced, with the count and mean spread.  Coupled markets sit
    near 1; it is NULL in a week in which a price never moves.  A falling
    correlation marks a border that decouples the zones.
    The week is labelled by its Sunday.
    """
    prepare(spark)
    pairs = bounded_broadcast(read_pairs(spark, tables_dir))
    both = paired_prices(read_prices(spark, tables_dir), pairs)
    return both.groupBy("spread_pair", week_ending(F.to_date("timestamp")).alias("week_ending")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.covar_pop("price_a", "price_b"), F.stddev_pop("price_a") * F.stddev_pop("price_b"))
        .alias("price_correlation"),
        F.avg("spread_value").alias("avg_spread"),
    )


def recurring_spreads(spark: SparkSession, tables_dir: str, threshold: float = 20.0) -> DataFrame:
    """Per configured pair, weekday (1 is Monday) and UTC hour: the usual spread, and in how many weeks it was large.

    Weeks in which zone_a, or zone_b, was dearer by more than ``threshold`` are
    counted apart, so a spread that returns every week stands out from a single large one.
    """
    prepare(spark)
    pairs = bounded_broadcast(read_pairs(spark, tables_dir))
    spread = F.col("spread_value")
    weekly = paired_prices(read_prices(spark, tables_dir), pairs).groupBy(
        "spread_pair", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")
    ).agg(F.count("*").alias("periods"), F.sum(spread).alias("total"), F.max(spread).alias("most"), F.min(spread).alias("least"))
    return weekly.groupBy("spread_pair", (F.weekday("date") + 1).alias("weekday"), "hour").agg(
        F.sum("periods").alias("periods"),
        (F.sum("total") / F.sum("periods")).alias("avg_spread"),
        F.count("*").alias("weeks"),
        F.count_if(F.col("most") > threshold).alias("weeks_a_dear"),
        F.count_if(F.col("least") < -threshold).alias("weeks_b_dear"),
    )


def stale_signals(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """Signals that change once prices that landed late are taken in.

    Stored signals are never overwritten, so one that was derived before a
    zone's price arrived keeps its old spread and flag.  Each row has both
    versions; a signal that both histories agree on has none.
    """
    prepare(spark)
    checkpoint_dir(spark)
    stored, pairs = read_prices(spark, tables_dir), read_pairs(spark, tables_dir)
    arrived = feedops.first_arrivals(feedops.valid_rows(feedops.normalize(read_feed(spark, tables_dir))))
    late = arrived.join(stored, ["timestamp", "zone"], "left_anti").checkpoint()
    old, new = (
        spread_statistics(build_spine(prices, pairs, params), params).select(
            "timestamp", "spread_pair", F.col("spread_value").alias(f"{name}_spread"), F.col("arb_candidate").alias(f"{name}_candidate"))
        for prices, name in ((stored, "old"), (stored.unionByName(late), "new"))
    )
    same = F.col("old_spread").eqNullSafe(F.col("new_spread")) & (F.col("old_candidate") == F.col("new_candidate"))
    return old.join(new, ["timestamp", "spread_pair"]).where(~same).select(
        "timestamp", "spread_pair", "old_spread", "new_spread", "old_candidate", "new_candidate")
