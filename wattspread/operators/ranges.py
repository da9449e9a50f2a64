"""Match timestamped rows to [start, end) ranges of the same zone, or count them.

Spark has no interval join, and an equi-join on zone alone pairs every row
with every range of its zone.  To list the rows of a range, each range is
exploded into the UTC hours it overlaps; rows join on (zone, hour) and are then
filtered to the exact range, so a row meets only the ranges that cover its own
hour.  A few requests for years of history make millions of such hours, so both
sides are always shuffled, never broadcast.  To count them, no pairs are formed: a count is the difference between
the numbers of rows before the range's two borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.functions.rolling import total_before

HOUR = "_hour"


def range_hours(ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """``ranges`` with one row per UTC hour each valid range overlaps (start < end)."""
    valid = ranges.where(F.col(start) < F.col(end))
    hours = F.sequence(F.date_trunc("hour", start), F.col(end), F.expr("INTERVAL 1 HOUR"))
    return valid.withColumn(HOUR, F.explode(hours))


def rows_in_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    start: str = "range_start",
    end: str = "range_end",
    how: str = "inner",
) -> DataFrame:
    """Pairs of a row and a range of its zone with start <= timestamp < end.

    ``rows`` needs zone and timestamp; ``ranges`` needs zone, ``start`` and
    ``end`` and should not carry other columns named like those of ``rows``.
    ``how='left_semi'`` keeps each covered row once instead.
    """
    # Spark estimates the hours by the size of the ranges, so without the hint it would collect them on the driver.
    bucketed = range_hours(ranges, start, end).hint("merge")
    tagged = rows.withColumn(HOUR, F.date_trunc("hour", "timestamp"))
    joined = tagged.join(bucketed.withColumnRenamed("zone", "_range_zone").withColumnRenamed(HOUR, "_range_hour"),
                         [tagged["zone"] == F.col("_range_zone"), tagged[HOUR] == F.col("_range_hour"),
                          tagged["timestamp"] >= F.col(start), tagged["timestamp"] < F.col(end)], how)
    if how == "left_semi":
        return joined.drop(HOUR)
    return joined.drop(HOUR, "_range_zone", "_range_hour")


def row_positions(
    rows: DataFrame, ranges: DataFrame, start: str = "range_start", end: str = "range_end", names: tuple[str, str] = ("first", "next")
) -> DataFrame:
    """``ranges`` with how many ``rows`` of their zone lie before ``start`` and before ``end``.

    The rows of a range are those numbered from the first to before the second
    (from 0, in time order), so their difference is the number of rows in it.
    Both are 0 for a range that is open or does not start before its end.
    The work grows with rows plus ranges, however long and many the ranges are.
    """
    borders = ranges.where(F.col(start) < F.col(end)).select("zone", F.explode(F.array(start, end)).alias("timestamp")).distinct()
    marked = rows.select("zone", "timestamp", F.lit(1).alias("_row")).unionByName(borders.withColumn("_row", F.lit(0)))
    # A border comes before a row of the same time, which it does not count.
    before = total_before(marked, ["zone"], "timestamp", "_row", "_before", ties=["_row"]).where("_row = 0")
    for border, name in zip((start, end), names, strict=True):
        found = before.select("zone", F.col("timestamp").alias(border), F.col("_before").alias(name))
        ranges = ranges.join(found, ["zone", border], "left")
    valid = F.coalesce(F.col(start) < F.col(end), F.lit(False))
    return ranges.withColumns({name: F.when(valid, F.coalesce(name, F.lit(0))).otherwise(0).cast("long") for name in names})
