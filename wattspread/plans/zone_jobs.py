"""Per-zone statistics jobs over the stored prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattspread.config import ForecastParams, ZoneStatsParams
from wattspread.operators.episodes import runs
from wattspread.operators.forecast import change_forecast
from wattspread.operators.generation import distinct_generation
from wattspread.operators.zone_stats import daily_ranges, row_statistics, weekly_stats, zone_stats_table
from wattspread.session import bounded_broadcast, prepare
from wattspread.sources.store import TableStore, seeded_store
from wattspread.sources.tables import read_prices, read_table, read_zones


def _price() -> Column:
    return F.col("price_eur_mwh")


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_prices(spark, tables_dir)


def zone_stats(spark: SparkSession, tables_dir: str, params: ZoneStatsParams = ZoneStatsParams()) -> DataFrame:
    """The 14-column zone statistics of every stored price row (nothing stored)."""
    return zone_stats_table(_prices(spark, tables_dir), params)


def daily_price_range(spark: SparkSession, tables_dir: str, params: ZoneStatsParams = ZoneStatsParams()) -> DataFrame:
    """Per zone and UTC date: extremes, range and their 7-calendar-day means."""
    return daily_ranges(_prices(spark, tables_dir), params)


def weekly_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and Monday-to-Sunday week: mean, sample deviation, change on last week."""
    return weekly_stats(_prices(spark, tables_dir)).select(
        "zone", "week_ending", "rows", "weekly_mean", "weekly_std", "wow_change"
    )


def price_momentum_rank(spark: SparkSession, tables_dir: str, params: ZoneStatsParams = ZoneStatsParams()) -> DataFrame:
    """Per price row: change over 16 zone rows and percentile rank among the last 96."""
    return row_statistics(_prices(spark, tables_dir), params).select(
        "timestamp", "zone", "price_eur_mwh", "price_momentum_4h", "price_percentile_rank"
    )


def peak_offpeak(spark: SparkSession, tables_dir: str, params: ZoneStatsParams = ZoneStatsParams()) -> DataFrame:
    """Per price row: peak and off-peak means over the zone's last 672 rows, ratio and spread."""
    return row_statistics(_prices(spark, tables_dir), params).select(
        "timestamp", "zone", "peak_mean_7d", "offpeak_mean_7d", "peak_offpeak_ratio", "peak_offpeak_spread"
    )


def price_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and UTC date: row counts, first and last time, smallest and largest step."""
    prices = _prices(spark, tables_dir).withColumn("date", F.to_date("timestamp"))
    within_day = Window.partitionBy("zone", "date").orderBy("timestamp")
    step = (F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(within_day))) / 60_000_000.0
    return prices.withColumn("_step", step).groupBy("zone", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(_price()).alias("priced_rows"),
        F.count_if(_price() < 0).alias("negative_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min("_step").alias("min_step_minutes"),
        F.max("_step").alias("max_step_minutes"),
    )


def negative_price_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every negative stored price with the number of zones negative at that time."""
    negative = _prices(spark, tables_dir).where(_price() < 0)
    return negative.select(
        "timestamp", "zone", "price_eur_mwh",
        F.count(F.lit(1)).over(Window.partitionBy("timestamp")).alias("zones_negative"),
    )


def negative_price_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: maximal runs of consecutive rows with a negative price."""
    prices = _prices(spark, tables_dir).withColumn("_neg", F.coalesce(_price() < 0, F.lit(False)))
    flagged = runs(prices, ["zone"], "timestamp", "_neg")
    return flagged.groupBy("zone", "_run").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.min(_price()).alias("min_price"),
        F.avg(_price()).alias("avg_price"),
    ).drop("_run")


def approx_daily_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per zone and UTC date: approximate 10th, 50th and 90th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so each day is
    summarised map-side; the rank error is at most n / ``accuracy``.
    """
    priced = _prices(spark, tables_dir).where(_price().isNotNull())
    q = F.percentile_approx(_price(), [0.1, 0.5, 0.9], accuracy)
    return priced.groupBy("zone", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("zone", "date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def intra_country_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreads between zones of the same country at every timestamp both have a price."""
    prices = _prices(spark, tables_dir).where(_price().isNotNull())
    zones = read_zones(spark, tables_dir).where(F.col("country_code").isNotNull()).select("zone", "country_code")
    a = zones.select(F.col("zone").alias("zone_a"), "country_code")
    b = zones.select(F.col("zone").alias("zone_b"), "country_code")
    pairs = bounded_broadcast(a.join(b, "country_code").where(F.col("zone_a") < F.col("zone_b")))
    left = prices.join(pairs, prices["zone"] == pairs["zone_a"]).select(
        "country_code", "timestamp", "zone_a", "zone_b", F.col("price_eur_mwh").alias("price_a")
    )
    right = prices.select("timestamp", F.col("zone").alias("zone_b"), F.col("price_eur_mwh").alias("price_b"))
    return left.join(right, ["timestamp", "zone_b"]).select(
        "country_code", "timestamp", "zone_a", "zone_b", (F.col("price_a") - F.col("price_b")).alias("spread")
    )


def batch_zone_stats(
    spark: SparkSession, tables_dir: str, params: ZoneStatsParams = ZoneStatsParams(), store: TableStore | None = None
) -> DataFrame:
    """Compute zone statistics for every stored price row and store rows whose key is new.

    Creates the zone_stats table if absent and returns the inserted rows.
    What each listed zone got is logged in the store; a listed zone without
    price rows has nothing to compute and is logged as skipped.
    """
    store = store or seeded_store(spark, tables_dir)
    prices = _prices(spark, tables_dir)
    inserted = store.insert_new("zone_stats", zone_stats_table(prices, params))
    counts = inserted.groupBy("zone").agg(F.count("*").alias("rows_inserted"))
    priced = prices.select("zone").distinct().withColumn("status", F.lit("ok"))
    store.record("batch_zone_stats", read_zones(spark, tables_dir).select("zone").distinct().join(priced, "zone", "left").join(
        counts, "zone", "left").select("zone", F.coalesce("rows_inserted", F.lit(0).cast("long")).alias("rows_inserted"),
                                       F.coalesce("status", F.lit("skipped")).alias("status")))
    return inserted


def price_change_forecast(spark: SparkSession, tables_dir: str, params: ForecastParams = ForecastParams()) -> DataFrame:
    """Each zone's price change over its next sixteen rows as predicted from the past, next to what happened."""
    prepare(spark)
    return change_forecast(read_prices(spark, tables_dir), params)


def negative_price_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What oversupplies a zone: mean generation per production type in hours with a negative price against all other hours.

    Hours without any price are left out, and so are types that never ran in a negative hour.
    """
    hours = _prices(spark, tables_dir).where(_price().isNotNull()).groupBy(
        F.date_trunc("hour", "timestamp").alias("timestamp"), "zone").agg((F.min(_price()) < 0).alias("negative"))
    mw, negative = F.col("generation_mw"), F.col("negative")
    return distinct_generation(read_table(spark, tables_dir, "generation_mix")).where(mw.isNotNull()).join(hours, ["timestamp", "zone"]).groupBy(
        "zone", "production_type"
    ).agg(
        F.count_if(negative).alias("negative_hours"), F.count_if(~negative).alias("normal_hours"),
        F.avg(F.when(negative, mw)).alias("negative_mw"), F.avg(F.when(~negative, mw)).alias("normal_mw"),
    ).where("negative_hours > 0").withColumn("change_mw", F.col("negative_mw") - F.col("normal_mw"))
