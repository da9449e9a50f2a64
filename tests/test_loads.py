"""Feed validation, insert-if-absent stores, backfill chunks and the price stream."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import prices, quarter
from wattspread.operators.backfill import chunk_plan
from wattspread.plans.live_jobs import refresh
from wattspread.plans.load_jobs import backfill
from wattspread.schemas import FETCH_REQUESTS, PRICE_FEED
from wattspread.sources import feed as feedops
from wattspread.sources.store import TableStore

LANDED = datetime(2024, 10, 28, 12, 0)


def feed_rows(spark, rows):
    """Rows (batch_id, line_no, zone, text, price, landed_at) made up for the test."""
    return spark.createDataFrame(rows, PRICE_FEED)


def test_timestamp_texts(spark):
    texts = [
        ("2024-10-27T02:00:00+02:00", datetime(2024, 10, 27, 0, 0)),
        ("2024-10-27T02:00:00+01:00", datetime(2024, 10, 27, 1, 0)),
        ("2024-10-27 02:00:00Z", datetime(2024, 10, 27, 2, 0)),
        ("2024-02-30T00:00:00Z", None),
        ("2024-01-01T24:00:00Z", None),
        ("2024-01-01T10:00:00z", None),
        (" 2024-01-01T10:00:00Z", None),
        ("2024-01-01T10:00:00", None),
        ("1730383200", None),
        ("", None),
        ("n/a", None),
    ]
    rows = [(1, i, "FR", t, 1.0, LANDED) for i, (t, _) in enumerate(texts)]
    got = {r["line_no"]: r["timestamp"] for r in feedops.normalize(feed_rows(spark, rows)).collect()}
    assert [got[i] for i in range(len(texts))] == [e for _, e in texts]


def test_reject_reasons_and_copies(spark):
    rows = [
        (1, 1, None, "2024-01-01T00:00:00Z", 1.0, LANDED),
        (1, 2, "FR", None, 1.0, LANDED),
        (1, 3, "FR", "  ", float("nan"), LANDED),
        (1, 3, "FR", "  ", float("nan"), LANDED),
        (1, 4, "FR", "2024-01-01T00:00:00Z", float("nan"), LANDED),
    ]
    normalized = feedops.normalize(feed_rows(spark, rows))
    rejects = {r["line_no"]: r for r in feedops.distinct_rows(feedops.rejected_rows(normalized)).collect()}
    assert {k: v["reason"] for k, v in rejects.items()} == {1: "missing_zone", 2: "missing_timestamp", 3: "bad_timestamp"}
    assert rejects[3]["price_eur_mwh"] is None
    valid = feedops.valid_rows(normalized).collect()
    assert len(valid) == 1 and valid[0]["price_eur_mwh"] is None


def test_first_write_wins_and_rerun_inserts_nothing(spark, scratch):
    ts = "2024-01-01T00:00:00Z"
    store = TableStore(spark, scratch)
    first = feed_rows(spark, [(1, 1, "FR", ts, 10.0, LANDED), (2, 1, "FR", ts, 11.0, datetime(2024, 10, 28, 13))])
    inserted = store.insert_new("prices", feedops.first_arrivals(feedops.valid_rows(feedops.normalize(first))))
    assert [r["price_eur_mwh"] for r in inserted.collect()] == [10.0]
    later = feed_rows(spark, [(3, 1, "FR", ts, 12.0, datetime(2024, 10, 29))])
    again = store.insert_new("prices", feedops.first_arrivals(feedops.valid_rows(feedops.normalize(later))))
    assert again.count() == 0
    assert [r["price_eur_mwh"] for r in store.read("prices").collect()] == [10.0]


def test_append_writes_one_file_per_date_and_views_follow(spark, scratch):
    store = TableStore(spark, scratch)
    store.register()
    rows = prices(spark, [(quarter(i), "FR", i) for i in range(3 * 96)]).repartition(8)
    store.insert_new("prices", rows)
    assert spark.sql("SELECT count(*) FROM prices").first()[0] == 3 * 96
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        assert len(list(Path(scratch, "prices", f"date={day}").glob("*.parquet"))) == 1


def test_store_seed_is_read_not_written(spark, scratch, data_dir):
    seed = str(data_dir / "sf0.001" / "prices.parquet")
    store = TableStore(spark, scratch, {"prices": [seed]})
    before = spark.read.parquet(seed).count()
    existing = store.read("prices").limit(5)
    assert store.insert_new("prices", existing).count() == 0
    assert store.read("prices").count() == before


def test_month_chunks_in_local_time(spark):
    # 1 January to 15 March 2024 in Brussels local time.
    req = spark.createDataFrame(
        [(1, "FR", "backfill", datetime(2023, 12, 31, 23), datetime(2024, 3, 14, 23), LANDED),
         (2, "FR", "backfill", datetime(2024, 1, 30, 23), datetime(2024, 4, 30, 22), LANDED),
         (3, "FR", "backfill", datetime(2024, 3, 1), datetime(2024, 2, 1), LANDED),
         (4, "FR", "backfill", datetime(2024, 3, 1), None, LANDED)],
        FETCH_REQUESTS,
    )
    chunks = [r.asDict() for r in chunk_plan(req).orderBy("request_id", "chunk_no").collect()]
    first = [c for c in chunks if c["request_id"] == 1]
    assert [(c["chunk_start"], c["chunk_end"]) for c in first] == [
        (datetime(2023, 12, 31, 23), datetime(2024, 1, 31, 23)),
        (datetime(2024, 1, 31, 23), datetime(2024, 2, 29, 23)),
        (datetime(2024, 2, 29, 23), datetime(2024, 3, 14, 23)),
    ]
    # 31 January local drifts to 29 February, then 29 March and 29 April (after the clock change).
    drift = [c["chunk_start"] for c in chunks if c["request_id"] == 2]
    assert drift == [datetime(2024, 1, 30, 23), datetime(2024, 2, 28, 23), datetime(2024, 3, 28, 23),
                     datetime(2024, 4, 28, 22)]
    assert not [c for c in chunks if c["request_id"] in (3, 4)]
    for rid in (1, 2):
        mine = [c for c in chunks if c["request_id"] == rid]
        assert all(a["chunk_end"] == b["chunk_start"] for a, b in zip(mine, mine[1:]))


def test_pending_rows_keep_the_columns_asked_for(spark, scratch):
    store = TableStore(spark, scratch)
    store.insert_new("prices", prices(spark, [(quarter(0), "FR", 1)]))
    rows = prices(spark, [(quarter(i), "FR", i) for i in range(3)]).withColumn("request_id", F.lit(7))
    new = store.pending("prices", rows, also=["request_id"])
    assert sorted((r.price_eur_mwh, r.request_id) for r in new.collect()) == [(1.0, 7), (2.0, 7)]


def test_small_appends_write_their_dates_in_several_tasks(spark, scratch):
    store = TableStore(spark, scratch)
    store.insert_new("prices", prices(spark, [(quarter(96 * i), "FR", i) for i in range(40)]))
    files = [path.name for path in Path(scratch).glob("prices/date=*/*.parquet")]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 1


def test_a_failing_backfill_chunk_is_reported_and_tried_again(spark, scratch, monkeypatch):
    hours = [datetime(2024, 1, 1) + timedelta(hours=30 * i) for i in range(80)]
    feed = feedops.normalize(feed_rows(spark, [(1, i, z, f"{t:%Y-%m-%dT%H:%M:%S}Z", 1.0, LANDED) for i, t in enumerate(hours) for z in ("FR", "NL")]))
    requests = spark.createDataFrame([(i, z, "backfill", datetime(2024, 1, 1), datetime(2024, 4, 1), LANDED) for i, z in ((1, "FR"), (2, "NL"), (3, "FR"), (4, "XX"))],
                                     FETCH_REQUESTS)
    store = TableStore(spark, scratch)
    append = TableStore.append

    def broken(self, name, rows):
        if rows.where("zone = 'NL' and month(timestamp) = 2").count():
            raise OSError("no space")
        return append(self, name, rows)

    monkeypatch.setattr(TableStore, "append", broken)
    _, report = backfill(store, feed, requests, "UTC")
    got = {(r.request_id, r.chunk_no): (r.rows, r.rows_inserted, r.status) for r in report.collect()}
    months = [sum(t.month == m for t in hours) for m in (1, 2, 3)]
    assert [got[2, k] for k in (1, 2, 3)] == [(months[0], months[0], "ok"), (months[1], 0, "failed"), (months[2], months[2], "ok")]
    assert [got[1, k][1] for k in (1, 2, 3)] == months and [got[3, k] for k in (1, 2, 3)] == [(n, 0, "ok") for n in months]
    assert {got[4, k] for k in (1, 2, 3)} == {(0, 0, "empty")}
    monkeypatch.undo()
    inserted, report = backfill(store, feed, requests, "UTC")
    assert inserted.count() == months[1] and report.where("status = 'failed'").count() == 0
    assert store.appended("prices").count() == 2 * sum(months)


def _land(spark, folder, rows):
    feed_rows(spark, rows).coalesce(1).write.parquet(folder)


def test_live_refresh_reports_each_stage(spark, scratch, data_dir):
    tables = str(data_dir / "sf0.001")
    from wattspread.sources.tables import read_feed, read_pairs, read_zones

    store = TableStore(spark, scratch, {"prices": [f"{tables}/prices.parquet"]})
    feed = feedops.normalize(read_feed(spark, tables))
    report = refresh(spark, store, feed, read_zones(spark, tables), read_pairs(spark, tables),
                     datetime(2024, 10, 28, 22))
    got = {r["stage"]: r["status"] for r in report.collect()}
    assert got == {"ingest": "ok", "signals": "ok", "zone_stats": "ok"}
    assert store.appended("signals").count() > 0


def test_store_tables_are_queryable_in_sql(spark, scratch):
    store = TableStore(spark, scratch)
    store.register()
    assert spark.sql("SELECT count(*) AS n FROM signals").first()["n"] == 0
    assert [f.name for f in spark.table("zone_stats").schema.fields][:3] == ["timestamp", "zone", "daily_min"]


def test_database_tables_show_later_inserts_in_other_sessions(spark, scratch):
    store, other = TableStore(spark, scratch), spark.newSession()
    store.create_database("prices_test")
    count = "SELECT count(*) FROM prices_test.prices"
    assert other.sql(count).first()[0] == 0
    store.insert_new("prices", prices(spark, [(quarter(i), "FR", i) for i in range(200)]))
    assert other.sql(count).first()[0] == spark.sql(count).first()[0] == 200

    broken = prices(spark, [(quarter(i), "NL", i) for i in range(200)]).withColumn(
        "price_eur_mwh", F.when(F.col("timestamp") < quarter(150), 1.0).otherwise(F.raise_error(F.lit("made-up failure")).cast("double")))
    with pytest.raises(Exception, match="made-up failure"):
        broken.withColumn("date", F.to_date("timestamp")).write.mode("append").partitionBy("date").parquet(store.path("prices"))
    assert other.sql(count).first()[0] == store.read("prices").count() == 200
    TableStore(spark, scratch).create_database("prices_test")
    store.insert_new("prices", prices(spark, [(quarter(0), "BE", 1)]))
    assert other.sql(count).first()[0] == 201
