"""How power plants ran next to how they usually do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspread.functions.rolling import BLOCK, originals, with_time_blocks

SERIES = ["zone", "production_type"]


def distinct_generation(generation: DataFrame) -> DataFrame:
    """One row per hour, zone and production type; rows that repeat are copies."""
    return generation.dropDuplicates(["timestamp", *SERIES])


def green_shares(generation: DataFrame, green: tuple[str, ...] = ("wind", "solar")) -> DataFrame:
    """Per hour and zone: the share of the ``green`` types in all generation; NULL when nothing ran."""
    mw = F.coalesce("generation_mw", F.lit(0.0))
    return distinct_generation(generation).groupBy("timestamp", "zone").agg(
        (F.sum(F.when(F.col("production_type").isin(*green), mw).otherwise(0.0)) / F.nullif(F.sum(mw), F.lit(0.0))).alias("green_share"))


def against_day_before(generation: DataFrame, hours: int = 24, block_hours: int = 24 * 90) -> DataFrame:
    """Each hour's generation with ``usual_mw``, the mean of the ``hours`` before it, and the change from that.

    The frame spans time, not rows, so missing hours are left out.  Long series
    are cut into blocks of time that different tasks work on.
    """
    rows = with_time_blocks(distinct_generation(generation), "timestamp", hours, block_hours)
    before = Window.partitionBy(*SERIES, BLOCK).orderBy(F.unix_seconds("timestamp")).rangeBetween(-3600 * hours, -1)
    return originals(rows.withColumn("usual_mw", F.avg("generation_mw").over(before))).withColumn(
        "change_mw", F.col("generation_mw") - F.col("usual_mw"))
