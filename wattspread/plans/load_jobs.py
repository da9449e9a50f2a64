"""Loading jobs: feed quarantine, first-arrival merges, recent ingest, backfill, request reports.

Jobs that store rows take a ``TableStore``; the ``(spark, tables_dir)`` form
stores into a fresh store seeded with the folder's price history, so the
given tables are never modified.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspread.config import BACKFILL_TIME_ZONE, LiveParams
from wattspread.operators.backfill import chunk_plan
from wattspread.operators.gaps import missing_periods
from wattspread.operators.ranges import row_positions, rows_in_ranges
from wattspread.operators.trial import decide_in_order
from wattspread.session import as_utc, bounded_broadcast, checkpoint_dir, new_work_dir, prepare, utc_instant
from wattspread.sources import feed as feedops
from wattspread.sources.store import TableStore, inserted_per, report, seeded_store
from wattspread.sources.tables import read_feed, read_prices, read_requests, read_zones

log_failure = logging.getLogger(__name__).exception

CHUNK_REPORT = ("request_id long, zone string, chunk_no int, chunk_start timestamp, chunk_end timestamp, rows long, "
                "rows_inserted long, status string")


def normalized_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return feedops.normalize(read_feed(spark, tables_dir))


def normalize_feed(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Valid feed rows as typed UTC price rows, one per (batch_id, line_no).

    The other rows go to the store's log ``feed_quarantine`` with their reason,
    and the counts of rows read, valid and rejected to its log ``normalize_feed``.
    The feed is parsed once for all three.
    """
    store = store or TableStore(spark, new_work_dir(spark, "store"))
    checkpoint_dir(spark)
    normalized = feedops.distinct_rows(normalized_feed(spark, tables_dir)).checkpoint()
    store.record("feed_quarantine", feedops.rejected_rows(normalized))
    valid = F.col("reason").isNull()
    store.record("normalize_feed", normalized.agg(
        F.count("*").alias("rows_read"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("rejected")))
    return feedops.valid_rows(normalized)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined feed rows, one per (batch_id, line_no), with the reason."""
    return feedops.distinct_rows(feedops.rejected_rows(normalized_feed(spark, tables_dir)))


def merge_feed(store: TableStore, normalized: DataFrame) -> tuple[DataFrame, dict[str, object]]:
    """Insert the first arrival of every feed key not stored yet; return rows and counts."""
    firsts, counts = feedops.observed_arrivals(normalized)
    inserted = store.insert_new("prices", firsts)
    return inserted, report("merge_feed_into_prices", dropped=counts.get["rejected"], inserted=inserted.count())


def merge_feed_into_prices(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every landed key not stored yet, priced by its first arrival, appended to prices."""
    store = store or seeded_store(spark, tables_dir)
    inserted, _ = merge_feed(store, normalized_feed(spark, tables_dir))
    return inserted


def latest_recent_request(requests: DataFrame) -> datetime | None:
    """The time of the latest 'recent' request: the default clock of one ingest."""
    return utc_instant(requests.where(F.col("kind") == "recent").agg(F.unix_micros(F.max("requested_at"))).first()[0])


def ingest(
    store: TableStore,
    normalized: DataFrame,
    zones: DataFrame,
    as_of: datetime,
    hours: int = LiveParams().ingest_hours,
) -> tuple[DataFrame, dict[str, object]]:
    """Store the first arrivals of listed zones in [as_of - hours, as_of) that are new."""
    since = as_of - timedelta(hours=hours)
    in_window = (F.col("timestamp") >= F.lit(since)) & (F.col("timestamp") < F.lit(as_of))
    window, counts = feedops.observed_arrivals(normalized.where(F.col("reason").isNotNull() | in_window))
    listed = window.join(bounded_broadcast(zones.select("zone").distinct()), "zone", "left_semi")
    inserted = store.insert_new("prices", listed, since=since, until=as_of)
    return inserted, report(
        "ingest_recent", as_of=as_of, rejected=counts.get["rejected"], inserted=inserted_per(inserted, "zone")
    )


def ingest_recent(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | None = None,
    hours: int = LiveParams().ingest_hours,
    store: TableStore | None = None,
) -> DataFrame:
    """Store the landed prices of the ``hours`` before ``as_of``, each new key once."""
    normalized = normalized_feed(spark, tables_dir)
    as_of = as_utc(as_of) or latest_recent_request(read_requests(spark, tables_dir))
    store = store or seeded_store(spark, tables_dir)
    inserted, _ = ingest(store, normalized, read_zones(spark, tables_dir), as_of, hours)
    return inserted


def feed_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered with at least two distinct prices, with first, last and stored price."""
    valid = feedops.distinct_rows(feedops.valid_rows(normalized_feed(spark, tables_dir)))
    arrival = F.struct(*[F.col(c) for c in feedops.ARRIVAL])
    price = F.col("price_eur_mwh")
    per_key = valid.groupBy("timestamp", "zone").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(price).alias("distinct_prices"),
        F.min(F.struct(arrival.alias("a"), price.alias("p")))["p"].alias("first_price"),
        F.max(F.struct(arrival.alias("a"), price.alias("p")))["p"].alias("last_price"),
    ).where(F.col("distinct_prices") >= 2)
    stored = read_prices(spark, tables_dir).select(
        "timestamp", "zone", F.col("price_eur_mwh").alias("stored_price"), F.lit(True).alias("_stored")
    )
    return per_key.join(stored, ["timestamp", "zone"], "left").select(
        "timestamp", "zone", "deliveries", "distinct_prices", "first_price", "last_price",
        F.coalesce("_stored", F.lit(False)).alias("stored"), "stored_price",
    )


def distinct_keys(normalized: DataFrame) -> DataFrame:
    """Distinct (timestamp, zone) keys of the valid feed rows."""
    return feedops.valid_rows(normalized).select("timestamp", "zone").distinct()


def request_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch request: distinct delivery periods the feed holds for it, and a status."""
    requests = row_positions(distinct_keys(normalized_feed(spark, tables_dir)), read_requests(spark, tables_dir))
    invalid = F.col("range_end").isNull() | (F.col("range_start") >= F.col("range_end"))
    rows = F.col("next") - F.col("first")
    return requests.select(
        "request_id", "zone", "kind", "range_start", "range_end", rows.alias("rows"),
        F.when(invalid, F.lit("invalid")).when(rows > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
    )


def backfill_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "backfill")


def backfill_chunk_plan(spark: SparkSession, tables_dir: str, time_zone: str = BACKFILL_TIME_ZONE) -> DataFrame:
    """The monthly fetch chunks of each backfill request, in local wall-clock months."""
    prepare(spark)
    return chunk_plan(backfill_requests(read_requests(spark, tables_dir)), time_zone)


def _store_chunks(store: TableStore, rows: DataFrame, since: datetime, until: datetime) -> tuple[DataFrame, DataFrame]:
    """Store the new keys of ``rows``; return them and how many each request brought.

    The new rows keep their request while they are counted: matching them with
    ``rows`` again would collect their keys on the driver, month after month.
    """
    new = store.pending("prices", rows, since=since, until=until, also=["request_id"])
    inserted = new.drop("request_id")
    store.append("prices", inserted)
    return inserted, new.groupBy("request_id").agg(F.count("*").alias("rows_inserted"))


def backfill(
    store: TableStore, normalized: DataFrame, requests: DataFrame, time_zone: str = BACKFILL_TIME_ZONE
) -> tuple[DataFrame | None, DataFrame]:
    """Store new keys of the backfill requests month by month; return the inserted rows and a report per chunk.

    The feed is parsed once and split by chunk; a period asked for by several
    requests belongs to the smallest request_id.  The first chunks of all
    requests are stored together, then the second ones, and so on.  If storing
    them fails, each is tried alone, so that only the chunks that cannot be
    stored are reported as 'failed' (with no rows inserted) and later ones still run.

    Every chunk is logged in the store as soon as it is done.  A later call
    with the same store leaves chunks alone that were stored or empty, and tries
    the failed ones again.
    """
    spark = store.spark
    checkpoint_dir(spark)
    keys = ["request_id", "chunk_no"]
    planned = chunk_plan(backfill_requests(requests), time_zone)
    log = store.reports("backfill_chunks", CHUNK_REPORT)
    chunks = planned.join(log.where("status <> 'failed'"), keys, "left_anti").checkpoint()

    path = new_work_dir(spark, "backfill")
    firsts = feedops.first_arrivals(feedops.valid_rows(normalized)).checkpoint()
    owner = F.min(F.struct("request_id", "chunk_no", "price_eur_mwh")).alias("o")
    rows_in_ranges(firsts, chunks, "chunk_start", "chunk_end").groupBy(
        "timestamp", "zone").agg(owner).select("timestamp", "zone", "o.*").hint("rebalance", "chunk_no").write.partitionBy("chunk_no").parquet(path)
    split = spark.read.schema("timestamp timestamp, zone string, request_id long, price_eur_mwh double, chunk_no int").parquet(path)
    counted = row_positions(firsts, chunks, "chunk_start", "chunk_end").withColumn("rows", F.col("next") - F.col("first")).checkpoint()

    stored = []
    months = chunks.groupBy("chunk_no").agg(F.unix_micros(F.min("chunk_start")), F.unix_micros(F.max("chunk_end"))).orderBy("chunk_no")
    for month, since, until in months.collect():
        ours, own = split.where(F.col("chunk_no") == month), counted.where(F.col("chunk_no") == month)
        since, until = utc_instant(since), utc_instant(until)
        try:
            inserted, per_request = _store_chunks(store, ours, since, until)
            stored.append(inserted)
            done = own.join(per_request, "request_id", "left").withColumn("failed", F.lit(False))
        except Exception:
            log_failure("backfill month %s failed; its chunks are tried one by one", month)
            done = None
            for (request,) in own.select("request_id").orderBy("request_id").toLocalIterator():
                one = own.where(F.col("request_id") == request)
                try:
                    inserted, per_request = _store_chunks(store, ours.where(F.col("request_id") == request), since, until)
                    stored.append(inserted)
                    one = one.join(per_request, "request_id", "left").withColumn("failed", F.lit(False))
                except Exception:
                    log_failure("backfill chunk %s of request %s failed", month, request)
                    one = one.withColumns({"rows_inserted": F.lit(0).cast("long"), "failed": F.lit(True)})
                done = one if done is None else done.unionByName(one)
        status = F.when(F.col("failed"), "failed").when(F.col("rows") > 0, "ok").otherwise("empty")
        store.record("backfill_chunks", done.select(
            "request_id", "zone", "chunk_no", "chunk_start", "chunk_end", "rows",
            F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"), status.alias("status")))
    latest = F.max_by(F.struct("zone", "chunk_start", "chunk_end", "rows", "rows_inserted", "status"), "reported_at").alias("c")
    report_rows = store.reports("backfill_chunks", CHUNK_REPORT).join(planned.select(*keys), keys, "left_semi").groupBy(*keys).agg(latest)
    return reduce(DataFrame.unionByName, stored) if stored else store.read("prices").limit(0), report_rows.select(
        "request_id", "c.zone", "chunk_no", "c.chunk_start", "c.chunk_end", "c.rows", "c.rows_inserted", "c.status")


def backfill_monthly(
    spark: SparkSession, tables_dir: str, time_zone: str = BACKFILL_TIME_ZONE, store: TableStore | None = None
) -> DataFrame:
    """Backfill every backfill request month by month, storing keys not stored yet."""
    normalized = normalized_feed(spark, tables_dir)
    store = store or seeded_store(spark, tables_dir)
    inserted, _ = backfill(store, normalized, read_requests(spark, tables_dir), time_zone)
    return inserted


def backfill_chunk_report(
    spark: SparkSession, tables_dir: str, time_zone: str = BACKFILL_TIME_ZONE, store: TableStore | None = None
) -> DataFrame:
    """Backfill as ``backfill_monthly`` does and return what became of each chunk: rows, new rows and status."""
    normalized = normalized_feed(spark, tables_dir)
    store = store or seeded_store(spark, tables_dir)
    _, chunks = backfill(store, normalized, read_requests(spark, tables_dir), time_zone)
    return chunks


def trial_load(
    store: TableStore, normalized: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Plain-append every trial request in request_id order; return appended rows and a status per request.

    A request is rejected whole when a period of its response is already in
    prices or was appended by an earlier request; an empty response stores
    nothing.  The status of every request is also logged in the store.
    """
    checkpoint_dir(store.spark)
    store.create_if_absent("prices")
    trials = requests.where(F.col("kind") == "range")
    firsts = feedops.first_arrivals(feedops.valid_rows(normalized)).checkpoint()
    held = firsts.join(store.read("prices").select("timestamp", "zone"), ["timestamp", "zone"], "left_semi")
    placed = row_positions(held, row_positions(firsts, trials), names=("held_first", "held_next")).withColumn(
        "held", F.col("held_next") - F.col("held_first"))
    decided = decide_in_order(placed.where(F.col("range_start") < F.col("range_end")))
    n, clashes = F.col("next") - F.col("first"), F.coalesce("conflicts", F.lit(0))
    status = (
        F.when(F.col("range_end").isNull() | (F.col("range_start") >= F.col("range_end")), "invalid")
        .when(n == 0, "empty")
        .when(F.col("stored"), "stored")
        .otherwise("rejected")
    )
    # Decided before anything is appended; the appended rows would count as conflicts afterwards.
    outcome = placed.join(decided, "request_id", "left").select(
        "request_id", "zone", "range_start", "range_end", n.alias("rows"), clashes.alias("conflicts"), status.alias("status")).checkpoint()
    accepted = outcome.where("status = 'stored'").select("request_id", "zone", "range_start", "range_end")
    appended = rows_in_ranges(firsts, accepted).select("request_id", "timestamp", "zone", "price_eur_mwh").checkpoint()
    store.append("prices", appended.select("timestamp", "zone", "price_eur_mwh"))
    outcome = outcome.drop("range_start", "range_end")
    store.record("trial_loads", outcome)
    return appended, outcome


def trial_range_load(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rows appended by plain-append trial loads: request_id, timestamp, zone, price."""
    store = store or seeded_store(spark, tables_dir)
    appended, _ = trial_load(store, normalized_feed(spark, tables_dir), read_requests(spark, tables_dir))
    return appended


def trial_load_status(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per trial request: response rows, conflicting keys and whether it was stored."""
    store = store or seeded_store(spark, tables_dir)
    _, status = trial_load(store, normalized_feed(spark, tables_dir), read_requests(spark, tables_dir))
    return status


def feed_range_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch request with a valid range: the first-arriving price of every period of its zone in range.

    This is what a range request to the price service returns, served from
    the landed feed; requests with an open or reversed range return nothing.
    """
    requests = read_requests(spark, tables_dir).select("request_id", "zone", "range_start", "range_end")
    firsts = feedops.first_arrivals(feedops.valid_rows(normalized_feed(spark, tables_dir)))
    return rows_in_ranges(firsts, requests).select("request_id", "timestamp", "zone", "price_eur_mwh")


def feed_delivery_delay(spark: SparkSession, tables_dir: str, live_hours: int = LiveParams().ingest_hours) -> DataFrame:
    """Per zone and delivery day: how long prices took to arrive, and how many came too late for the live poll.

    A live poll asks for the last ``live_hours`` only; a period that arrives
    later is stored by a backfill or not at all.  The first delivery counts.
    """
    arrivals = feedops.valid_rows(normalized_feed(spark, tables_dir)).groupBy("timestamp", "zone").agg(F.min("landed_at").alias("arrived"))
    minutes = (F.unix_micros("arrived") - F.unix_micros("timestamp")) / 60e6
    return arrivals.groupBy("zone", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("periods"), F.count_if(minutes > 60 * live_hours).alias("late"),
        F.avg(minutes).alias("avg_delay_minutes"), F.max(minutes).alias("max_delay_minutes"))


def price_gap_repair(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Fill the holes of each zone's stored series from the landed feed, and name what must be requested again.

    Periods that the feed holds are appended to prices, each with the price of
    its first arrival.  One row per hole: its first missing period, how many
    were missing and found, and the range that covers those still missing.
    """
    store = store or seeded_store(spark, tables_dir)
    missing = missing_periods(store.read("prices"))
    arrived = feedops.first_arrivals(feedops.valid_rows(normalized_feed(spark, tables_dir))).withColumn("found", F.lit(True))
    checkpoint_dir(spark)
    periods = missing.join(arrived, ["timestamp", "zone"], "left").checkpoint()
    store.insert_new("prices", periods.where("found"))
    open_period = F.when(F.col("found").isNull(), F.unix_micros("timestamp"))
    return periods.groupBy("zone", "gap_start").agg(
        F.count("*").alias("missing"), F.count("found").alias("found"),
        F.timestamp_micros(F.min(open_period)).alias("request_start"),
        F.timestamp_micros(F.max(open_period + F.col("step"))).alias("request_end"))
