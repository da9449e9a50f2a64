"""Monthly backfill chunks in local wall-clock time.

A backfill request [range_start, range_end) is fetched one calendar month at
a time.  The month is added to the local wall-clock start with the day
clipped to the month's end, and each chunk starts where the previous one
ended, so a start on the 31st drifts (31 January, 29 February, 29 March).
A local time that does not exist moves forward by the gap, and later chunks
keep the moved hour; an ambiguous one takes its first occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspread.config import BACKFILL_TIME_ZONE


def chunk_plan(requests: DataFrame, time_zone: str = BACKFILL_TIME_ZONE) -> DataFrame:
    """One row per monthly chunk: request_id, zone, chunk_no, chunk_start, chunk_end.

    Only requests with range_start < range_end give chunks; the chunks tile
    the range without overlap and the last one ends at range_end.
    """
    tz = F.lit(time_zone)
    valid = requests.where(F.col("range_start") < F.col("range_end"))
    local_start = F.from_utc_timestamp("range_start", tz)
    local_end = F.from_utc_timestamp("range_end", tz)
    months = F.ceil(F.months_between(local_end, local_start)).cast("int") + 1
    following = F.aggregate(
        F.sequence(F.lit(1), months), F.array("range_start"),
        lambda starts, _: F.array_append(starts, F.to_utc_timestamp(
            F.from_utc_timestamp(F.element_at(starts, -1), tz) + F.expr("INTERVAL 1 MONTH"), tz)))
    starts = valid.select("request_id", "zone", "range_end", F.posexplode(following).alias("_k", "chunk_start"))
    per_request = Window.partitionBy("request_id").orderBy("_k")
    ends = starts.withColumn(
        "chunk_end", F.least(F.col("range_end"), F.lead("chunk_start").over(per_request))
    ).withColumn("chunk_end", F.coalesce("chunk_end", "range_end"))
    return ends.where(F.col("chunk_start") < F.col("range_end")).select(
        "request_id", "zone", (F.col("_k") + 1).cast("int").alias("chunk_no"), "chunk_start", "chunk_end"
    )
