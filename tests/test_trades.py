"""Intraday prices do not depend on how the stream of trades is cut, repeated or restarted."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from wattspread.schemas import INTRADAY_TRADES
from wattspread.sources.store import TableStore
from wattspread.streaming import trade_stream

T0 = datetime(2024, 5, 1)


def made_up_trades():
    """Invented trades with copies, missing prices, empty volumes and late arrivals."""
    pick = random.Random(2)
    rows = [(i, pick.choice(["FR", "DE_LU"]), T0 + timedelta(hours=pick.randrange(40)), pick.choice([None, float("nan"), -3.5, 20.1, 44.4]),
             pick.choice([None, 0.0, 1.0, 12.3]), T0 - timedelta(minutes=pick.randrange(600))) for i in range(300)]
    return rows + rows[::9]


def expected(rows):
    hours = {}
    for i, zone, hour, price, volume, at in set(r for r in rows if r[3] == r[3]):
        if price is not None and volume:
            hours.setdefault((hour, zone), []).append((at, i, price, volume))
    return {k: (len(v), pytest.approx(sum(t[3] for t in v)), pytest.approx(sum(t[2] * t[3] for t in v) / sum(t[3] for t in v)), max(v)[2])
            for k, v in hours.items()}


@pytest.mark.parametrize("batches", [1, 5])
def test_any_cut_and_any_restart_gives_the_same_prices(spark, scratch, batches):
    rows = made_up_trades()
    random.Random(batches).shuffle(rows)
    store = TableStore(spark, f"{scratch}/store")
    for i in range(batches):
        spark.createDataFrame(rows[i::batches], INTRADAY_TRADES).coalesce(1).write.parquet(f"{scratch}/landed/{i}")
        if i % 2 == 0:
            trade_stream.start(store, f"{scratch}/landed/*", f"{scratch}/checkpoint").awaitTermination()
    trade_stream.start(store, f"{scratch}/landed/*", f"{scratch}/checkpoint").awaitTermination()
    want = expected(rows)
    assert {(r[0], r[1]): tuple(r)[2:] for r in trade_stream.intraday_prices(store).collect()} == want
    # A second stream over the same files, as after a lost checkpoint, stores nothing twice.
    trade_stream.start(store, f"{scratch}/landed/*", f"{scratch}/other").awaitTermination()
    assert {(r[0], r[1]): tuple(r)[2:] for r in trade_stream.intraday_prices(store).collect()} == want


def test_a_backlog_of_trade_files_derives_each_hour_once(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for i in range(3):
        spark.createDataFrame([(i, "FR", T0, 10.0 + i, 1.0, T0)], INTRADAY_TRADES).coalesce(1).write.parquet(f"{scratch}/landed/{i}")
    trade_stream.start(store, f"{scratch}/landed/*", f"{scratch}/checkpoint").awaitTermination()
    assert [r.trades for r in store.read("intraday_prices").collect()] == [3]
