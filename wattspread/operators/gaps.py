"""Holes in stored price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspread.functions.rolling import BLOCK, originals, with_next, with_time_blocks

HOUR = 3_600_000_000  # microseconds


def missing_periods(prices: DataFrame, hours: int = 24, longest_step: int = HOUR) -> DataFrame:
    """Every period that a zone's series lacks between two of its rows: zone, gap_start, step and timestamp.

    A zone's step (microseconds) at a row is the shortest distance between its
    rows of the last ``hours``, at most ``longest_step``; so a series that
    changes from hourly to quarter-hourly prices is measured by what it was at
    the time.  ``gap_start`` is the first missing period of the hole.
    """
    at = F.unix_micros("timestamp")
    rows = with_next(prices.select("timestamp", "zone"), ["zone"], "timestamp", "_next").withColumn("_gap", F.unix_micros("_next") - at)
    recent = Window.partitionBy("zone", BLOCK).orderBy(at).rangeBetween(-hours * HOUR, -1)
    stepped = originals(with_time_blocks(rows, "timestamp", hours).withColumn(
        "step", F.least(F.min("_gap").over(recent), F.lit(longest_step))))
    holes = stepped.where("_gap > step").select("zone", "step", at.alias("_at"), F.expr("(_gap - 1) div step").alias("_missing"))
    return holes.select("zone", "step", F.timestamp_micros(F.col("_at") + F.col("step")).alias("gap_start"),
                        F.explode(F.sequence(F.lit(1).cast("long"), "_missing")).alias("_n"), "_at").select(
        "zone", "gap_start", "step", F.timestamp_micros(F.col("_at") + F.col("_n") * F.col("step")).alias("timestamp"))
