"""Plain-append trial loads: each request is stored whole or rejected whole, in request order.

A request is rejected when one of its periods is already stored or belongs to
an earlier request that was stored.  Every request is an interval of its
zone's numbered periods, so two requests clash when their intervals overlap.
Requests whose ranges overlap, directly or through others, form a group; each
group is decided in one ordered pass that remembers the intervals stored so
far.  Groups are independent and spread over all tasks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.functions.rolling import total_before

DECIDED = "request_id long, conflicts long, stored boolean"


def overlap_groups(ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """``ranges`` (start < end) with ``group``: equal within a zone for ranges that overlap, directly or through others."""
    change = F.explode(F.array(F.struct(F.col(start).alias("timestamp"), F.lit(1).alias("change")),
                               F.struct(F.col(end).alias("timestamp"), F.lit(-1).alias("change")))).alias("c")
    events = ranges.select("request_id", "zone", change).select("request_id", "zone", "c.*")
    opened = total_before(events, ["zone"], "timestamp", "change", "open", ties=["change", "request_id"]).where("change = 1")
    begins = opened.withColumn("begins", (F.col("open") == 0).cast("int"))
    grouped = total_before(begins, ["zone"], "timestamp", "begins", "before", ties=["request_id"])
    return ranges.join(grouped.select("request_id", (F.col("before") + F.col("begins")).alias("group")), "request_id")


def _decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through the requests of each group in order; ``starts`` and ``ends`` are the intervals stored in it."""
    group, starts, ends = None, [], []
    for batch in batches:
        out = []
        for request, zone, number, first, following, held in zip(
                *(batch[c] for c in ("request_id", "zone", "group", "first", "next", "held")), strict=True):
            if (zone, number) != group:
                group, starts, ends = (zone, number), [], []
            overlapping = range(bisect_right(ends, first), bisect_left(starts, following))
            clashes = held + sum(min(following, ends[i]) - max(first, starts[i]) for i in overlapping)
            if stored := first < following and not clashes:
                at = bisect_left(starts, first)
                starts.insert(at, first)
                ends.insert(at, following)
            out.append((request, clashes, stored))
        yield pd.DataFrame(out, columns=["request_id", "conflicts", "stored"])


def decide_in_order(requests: DataFrame) -> DataFrame:
    """Which requests a plain append in ``request_id`` order would store, and how many periods of each clash.

    ``requests`` has ``request_id``, ``zone``, ``range_start``, ``range_end``,
    the interval of periods from ``first`` to before ``next``, and ``held``, how
    many of them are in the price history.
    """
    return overlap_groups(requests).repartition("zone", "group").sortWithinPartitions("zone", "group", "request_id").mapInPandas(
        _decide, DECIDED)
