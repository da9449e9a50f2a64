"""Readers for a folder of input tables, each read with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspread.functions.expressions import clean_price
from wattspread.schemas import INPUT_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` of ``tables_dir`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(tables_dir, name))


def clean_prices(prices: DataFrame) -> DataFrame:
    """The three stored price columns, NaN read as NULL."""
    return prices.select("timestamp", "zone", clean_price(F.col("price_eur_mwh")).alias("price_eur_mwh"))


def read_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_prices(read_table(spark, tables_dir, "prices"))


def scan_prices(spark: SparkSession, tables_dir: str, zones: list[str] | tuple[str, ...]) -> DataFrame:
    """Stored prices of the listed zones; the zone filter is pushed into the Parquet scan."""
    return read_prices(spark, tables_dir).where(F.col("zone").isin(*zones))


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spread_pairs")


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    Feed rows carry a costly per-row parse; a feed landed as one large file
    would otherwise be parsed by a single task.  A feed of many files keeps
    its scan splits and pays no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed, spread over the session's cores for parsing."""
    return spread_scan(read_table(spark, tables_dir, "price_feed"))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_requests")


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bidding_zones")


def read_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "border_flows")
