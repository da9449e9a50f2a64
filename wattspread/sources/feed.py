"""The landed price feed: validation, quarantine and first-arrival prices.

A feed row becomes a price row when its zone is present and its timestamp
text names a real instant (see ``functions.expressions``).  Rows that repeat
exactly (a batch landed twice) share (batch_id, line_no).  Arrival order is
landed_at, then batch_id, then line_no; the earliest arrival of a
(timestamp, zone) key gives its price, later revisions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattspread.functions.expressions import clean_price, parse_feed_timestamp

ARRIVAL = ("landed_at", "batch_id", "line_no")


def normalize(feed: DataFrame) -> DataFrame:
    """Every feed row with its parsed UTC timestamp and a rejection reason (NULL when valid).

    Columns: batch_id, line_no, zone, timestamp_text, timestamp,
    price_eur_mwh (NaN as NULL), landed_at, reason.
    """
    reason = (
        F.when(F.col("zone").isNull(), F.lit("missing_zone"))
        .when(F.col("timestamp_text").isNull(), F.lit("missing_timestamp"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
    )
    # The reason is added to the parsed rows, so that the text is parsed once for both columns.
    return feed.select(
        "batch_id", "line_no", "zone",
        F.col("timestamp").alias("timestamp_text"),
        parse_feed_timestamp(F.col("timestamp")).alias("timestamp"),
        clean_price(F.col("price_eur_mwh")).alias("price_eur_mwh"),
        "landed_at",
    ).withColumn("reason", reason)


def valid_rows(normalized: DataFrame) -> DataFrame:
    """Valid rows (copies included): batch_id, line_no, timestamp, zone, price_eur_mwh, landed_at."""
    return normalized.where(F.col("reason").isNull()).select(
        "batch_id", "line_no", "timestamp", "zone", "price_eur_mwh", "landed_at"
    )


def rejected_rows(normalized: DataFrame) -> DataFrame:
    """Invalid rows (copies included) with their reason."""
    return normalized.where(F.col("reason").isNotNull()).select(
        "batch_id", "line_no", "zone", "timestamp_text", "price_eur_mwh", "reason"
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); rows sharing it are exact copies."""
    return rows.dropDuplicates(["batch_id", "line_no"])


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per (timestamp, zone): the price of its earliest arrival, even a NULL one.

    ``min`` over an (arrival, price) struct aggregates map-side, so a key
    delivered many times costs one partial row per task; copies of a row
    carry the same arrival and leave the result unchanged.
    """
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL], F.col("price_eur_mwh").alias("price")))
    return valid.groupBy("timestamp", "zone").agg(first.alias("_first")).select(
        "timestamp", "zone", F.col("_first.price").alias("price_eur_mwh")
    )


def observed_arrivals(normalized: DataFrame) -> tuple[DataFrame, Observation]:
    """The rows of ``first_arrivals`` and counters of the same pass over the feed.

    The counters are filled by the first action that runs the plan; read them
    with ``.get`` after that action: ``rejected`` rows, where copies of a row
    count once, and the ``latest`` valid timestamp in microseconds.
    """
    valid = F.col("reason").isNull()
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL], F.col("price_eur_mwh").alias("price"))).alias("_first")
    grouped = normalized.groupBy(
        *(F.when(valid, F.col(c)).alias(c) for c in ("timestamp", "zone")),
        *(F.when(~valid, F.col(c)).alias(f"_{c}") for c in ("batch_id", "line_no")), valid.alias("_valid")).agg(first)
    obs = Observation("feed_counts")
    observed = grouped.observe(obs, F.count_if(~F.col("_valid")).alias("rejected"), F.unix_micros(F.max("timestamp")).alias("latest"))
    return observed.where("_valid").select("timestamp", "zone", F.col("_first.price").alias("price_eur_mwh")), obs
