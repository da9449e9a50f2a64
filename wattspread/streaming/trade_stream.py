"""Intraday prices kept current from a stream of trades.

Each micro-batch stores its new trades, then derives the delivery hours it
touches again from all their stored trades and appends the result.  A trade is
stored once however often it arrives, in whatever micro-batch, so a batch that
is replayed after a failure changes nothing, and neither does the way the
stream is cut.  Both tables are only appended to: as trades never go, the row of
an hour with the most trades is its current one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattspread.schemas import INTRADAY_TRADES
from wattspread.session import checkpoint_dir, prepare, utc_instant
from wattspread.sources.store import TableStore

EXACT = "decimal(18,6)"


def counting_trades(trades: DataFrame) -> DataFrame:
    """Trades with a price and a volume above 0, once each; ``timestamp`` is the start of delivery."""
    price, volume = F.col("price_eur_mwh"), F.col("volume_mwh")
    return trades.where(price.isNotNull() & ~F.isnan(price) & ~F.isnan(volume) & (volume > 0)).withColumnRenamed("delivery_start", "timestamp").dropDuplicates(
        ["timestamp", "zone", "trade_id"])


def hourly_prices(trades: DataFrame) -> DataFrame:
    """Per delivery hour and zone: trades, volume, volume-weighted price and the price of the latest trade.

    Sums are exact decimals, so they do not depend on the order of the trades.
    """
    price, volume = F.col("price_eur_mwh").cast(EXACT), F.col("volume_mwh").cast(EXACT)
    total = F.sum(volume)
    return trades.groupBy("timestamp", "zone").agg(
        F.count("*").alias("trades"),
        total.cast("double").alias("volume_mwh"),
        (F.sum(price * volume).cast("double") / total.cast("double")).alias("vwap"),
        F.max_by("price_eur_mwh", F.struct("traded_at", "trade_id")).alias("last_price"),
    )


def take_in(store: TableStore, batch: DataFrame) -> None:
    """Store the batch's new trades and bring the prices of its delivery hours up to date; safe to repeat."""
    checkpoint_dir(store.spark)
    trades = counting_trades(batch).checkpoint()
    since, until = map(utc_instant, trades.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first())
    if since is None:
        return
    until += timedelta(microseconds=1)
    store.insert_new("intraday_trades", trades, since=since, until=until)
    touched = trades.select("timestamp", "zone").distinct()
    known = store.read("intraday_trades", since=since, until=until).join(touched, ["timestamp", "zone"], "left_semi")
    store.append("intraday_prices", hourly_prices(known).checkpoint())


def intraday_prices(store: TableStore) -> DataFrame:
    """The current intraday price of every zone and delivery hour that the stream has seen."""
    latest = F.max_by(F.struct("volume_mwh", "vwap", "last_price"), "trades").alias("p")
    return store.read("intraday_prices").groupBy("timestamp", "zone").agg(F.max("trades").alias("trades"), latest).select(
        F.col("timestamp").alias("delivery_start"), "zone", "trades", "p.*")


def start(store: TableStore, trades_path: str, checkpoint: str, files_per_trigger: int | None = None,
          interval: str | None = None) -> StreamingQuery:
    """Stream the trade files of ``trades_path`` (a folder or a pattern) into ``store``.

    Each micro-batch takes in all files that have landed, or ``files_per_trigger``
    of them: it derives the delivery hours that it touches anew, so a backlog
    taken file by file would derive most hours once per file.

    Every ``interval`` (such as '1 minute'), or until what has landed is taken
    in when none is given.  Starting again from ``checkpoint`` goes on where
    the stream was.
    """
    spark: SparkSession = prepare(store.spark)
    for table in ("intraday_trades", "intraday_prices"):
        store.create_if_absent(table)
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    landed = spark.readStream.schema(INTRADAY_TRADES).options(**limit).parquet(trades_path)
    writer = landed.writeStream.foreachBatch(lambda batch, _: take_in(store, batch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()
