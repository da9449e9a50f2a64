"""Jobs that take in the landed price feed as a stream, as it lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattspread.session import new_work_dir, prepare
from wattspread.sources.store import TableStore, seeded_store
from wattspread.sources.tables import read_pairs, table_path
from wattspread.streaming.price_stream import PriceStream, run_available


def drained(
    spark: SparkSession, tables_dir: str, landing: str | None = None, store: TableStore | None = None,
    checkpoint: str | None = None, **what: bool
) -> PriceStream:
    """A price stream that has taken in every file of ``landing`` (default: the folder's price feed).

    With ``store`` and ``checkpoint`` of an earlier call it goes on where that one ended.
    """
    prepare(spark)
    stream = PriceStream(store=store or seeded_store(spark, tables_dir), checkpoint=checkpoint or new_work_dir(spark, "price-stream"),
                         pairs=read_pairs(spark, tables_dir), **what)
    run_available(stream, spark, landing or f"{table_path(tables_dir, 'price_feed')}*")
    return stream


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prices that the stream added to the history, each new key once, first arrival winning."""
    return drained(spark, tables_dir).store.appended("prices")


def stream_negative_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of new negative prices, written as they were stored."""
    return drained(spark, tables_dir, negative_log=True).store.appended("negative_prices")
