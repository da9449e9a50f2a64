"""Trailing row windows over long ordered series.

The signal and zone statistics frames count rows, not time.  A plain
``Window.partitionBy(key).orderBy('timestamp')`` sends each key to one task,
which does not scale when one key (a pair over years of history, the single
market-wide series, a busy zone) holds a large share of the rows.  The
helpers here number each key's rows without a global sort, cut the numbered
series into blocks and copy the last ``lookback`` rows of every block into the
next one, so each (key, block) window sees exactly the rows a whole-series
window would see.  Copies are dropped after the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattspread.config import DEFAULT_BLOCK_ROWS

BLOCK = "_blk"
COPY = "_copy"


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str = "rn",
    day_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, by ``order``.

    ``order`` must be unique within a key.  Rows are counted per (key, UTC
    date); a running total over the small per-date table gives each date its
    offset, and ``row_number`` within a date finishes the count.  No task holds
    more than one key's date.

    ``day_counts`` may supply that per-date table when the caller aggregates
    by (key, date) anyway: columns ``keys``, ``date`` and ``rows``.  Its other
    columns are carried onto every row, so one join serves both.
    """
    keys = list(keys)
    day = "date"
    dated = df.withColumn(day, F.to_date(order))
    if day_counts is None:
        day_counts = dated.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_counts.withColumn("_rn_off", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    carried = [c for c in offsets.columns if c not in (*keys, day) and c not in dated.columns]
    within = Window.partitionBy(*keys, day).orderBy(order)
    joined = dated.join(offsets.select(*keys, day, *carried), [*keys, day])
    return joined.withColumn(out, F.col("_rn_off") + F.row_number().over(within)).drop("_rn_off")


def total_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same key, by ``order`` and then ``ties``.

    As in ``number_rows``, totals per (key, UTC date) carry the sum over the
    dates, so no task holds more than one key's date.
    """
    dated = df.withColumn("_day", F.to_date(order))
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, "_day").agg(F.sum(value).alias("_total")).select(
        *keys, "_day", F.coalesce(F.sum("_total").over(earlier_days), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*keys, "_day").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return dated.join(days, [*keys, "_day"]).withColumn(
        out, F.col("_carried") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_day", "_carried")


def with_next(df: DataFrame, keys: Sequence[str], order: str, out: str) -> DataFrame:
    """Add ``out``: ``order`` of the next row of the same key, NULL at the last one; however far apart the rows are.

    The first row of each (key, UTC date) serves the last row of the date before it.
    """
    dated = df.withColumn("_day", F.to_date(order))
    days = dated.groupBy(*keys, "_day").agg(F.min(order).alias("_first")).select(
        *keys, "_day", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day")).alias("_later"))
    within = Window.partitionBy(*keys, "_day").orderBy(order)
    return dated.join(days, [*keys, "_day"]).withColumn(
        out, F.coalesce(F.lead(order).over(within), F.col("_later"))).drop("_day", "_later")


def with_blocks(
    df: DataFrame, rn: str, lookback: int, block_rows: int = DEFAULT_BLOCK_ROWS, lookahead: int = 0
) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` and copy rows near a border into the blocks beside it.

    Adds ``_blk`` and ``_copy``.  A row with position ``rn`` belongs to block
    ``(rn - 1) // block_rows``.  It is copied into every later block whose
    first row lies within ``lookback`` rows after it, and into every earlier
    block whose last row lies within ``lookahead`` rows before it.
    """
    home = F.floor((F.col(rn) - 1) / block_rows)
    first = F.greatest(F.floor((F.col(rn) - 1 - lookahead) / block_rows), F.lit(0).cast("long")) if lookahead else home
    last = F.floor((F.col(rn) - 1 + lookback) / block_rows)
    return (
        df.withColumn("_blk_home", home)
        .withColumn(BLOCK, F.explode(F.sequence(first, last)))
        .withColumn(COPY, F.col(BLOCK) != F.col("_blk_home"))
        .drop("_blk_home")
    )


def with_time_blocks(df: DataFrame, time: str, lookback_hours: int, block_hours: int = 24 * 90) -> DataFrame:
    """``with_blocks`` for frames that span time: blocks of ``block_hours``, and copies of the last ``lookback_hours`` in the next ones."""
    hours = F.unix_seconds(time) / 3600
    first, last = F.floor(hours / block_hours), F.floor((hours + lookback_hours) / block_hours)
    return (
        df.withColumn("_blk_home", first)
        .withColumn(BLOCK, F.explode(F.sequence(first, last)))
        .withColumn(COPY, F.col(BLOCK) != F.col("_blk_home"))
        .drop("_blk_home")
    )


def series_window(keys: Sequence[str], rn: str) -> WindowSpec:
    """Ordered window of one (key, block) series."""
    return Window.partitionBy(*keys, BLOCK).orderBy(rn)


def trailing(keys: Sequence[str], rn: str, rows: int) -> WindowSpec:
    """This row and the previous ``rows - 1`` rows of the same series."""
    return series_window(keys, rn).rowsBetween(-(rows - 1), 0)


def originals(df: DataFrame) -> DataFrame:
    """Drop the block copies and the block columns."""
    return df.where(~F.col(COPY)).drop(BLOCK, COPY)


def gated(agg, x: Column | str, min_count: int, w: WindowSpec) -> Column:
    """``agg(x)`` over ``w`` when the frame holds at least ``min_count`` non-NULL values."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(F.count(x).over(w) >= min_count, agg(x).over(w))


def zscore(x: Column, mean: Column, std: Column) -> Column:
    """``(x - mean) / std``; NULL when the deviation is 0 or an input is NULL."""
    return (x - mean) / F.nullif(std, F.lit(0.0))

