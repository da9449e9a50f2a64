"""Intraday market jobs: current prices from the stream of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspread.plans.signal_jobs import paired_prices
from wattspread.session import bounded_broadcast, new_work_dir, prepare
from wattspread.sources.store import TableStore
from wattspread.sources.tables import read_pairs, read_prices, read_table, table_path
from wattspread.streaming import trade_stream


def stream_intraday_prices(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Take in every trade that has landed as a stream; the intraday price of each zone and delivery hour.

    With ``store`` and ``checkpoint`` of an earlier call only newly landed files are read.
    """
    store = store or TableStore(spark, new_work_dir(spark, "intraday-store"))
    checkpoint = checkpoint or new_work_dir(spark, "intraday-stream")
    trade_stream.start(store, f"{table_path(tables_dir, 'intraday_trades')}*", checkpoint).awaitTermination()
    return trade_stream.intraday_prices(store)


def intraday_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured pair and delivery hour: the intraday spread next to the day-ahead spread of the same hour.

    A change between them shows what the market learned after the auction.
    """
    prepare(spark)
    pairs = bounded_broadcast(read_pairs(spark, tables_dir))
    trades = trade_stream.counting_trades(read_table(spark, tables_dir, "intraday_trades"))
    intraday = trade_stream.hourly_prices(trades).select("timestamp", "zone", F.col("vwap").alias("price_eur_mwh"))
    day_ahead = read_prices(spark, tables_dir).groupBy(F.date_trunc("hour", "timestamp").alias("timestamp"), "zone").agg(
        F.avg("price_eur_mwh").alias("price_eur_mwh"))
    now, before = (paired_prices(prices, pairs).select("timestamp", "spread_pair", F.col("spread_value").alias(name))
                   for prices, name in ((intraday, "intraday_spread"), (day_ahead, "day_ahead_spread")))
    return now.join(before, ["timestamp", "spread_pair"], "left").select(
        F.col("timestamp").alias("delivery_start"), "spread_pair", "intraday_spread", "day_ahead_spread",
        (F.col("intraday_spread") - F.col("day_ahead_spread")).alias("spread_change"))
