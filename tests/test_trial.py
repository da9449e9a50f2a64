"""Plain-append trial loads against a brute-force sequential replay."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from wattspread.plans.load_jobs import trial_load
from wattspread.schemas import FETCH_REQUESTS, PRICE_FEED, PRICES
from wattspread.sources import feed as feedops
from wattspread.sources.store import TableStore

T0 = datetime(2024, 5, 1)
LANDED = datetime(2024, 6, 1)


def brute_force(feed_keys, stored, requests):
    """Replay requests one by one in id order, as a plain append would."""
    taken = set(stored)
    out = {}
    for rid, zone, start, end in sorted(requests):
        if end is None or start >= end:
            out[rid] = (0, 0, "invalid")
            continue
        resp = {(t, z) for t, z in feed_keys if z == zone and start <= t < end}
        clash = len(resp & taken)
        if not resp:
            out[rid] = (0, 0, "empty")
        elif clash:
            out[rid] = (len(resp), clash, "rejected")
        else:
            out[rid] = (len(resp), 0, "stored")
            taken |= resp
    return out


def test_overlapping_requests_match_sequential_replay(spark, scratch):
    rng = random.Random(11)
    zones = ["FR", "DE_LU", "NO_2"]
    # Made-up landed rows: hourly keys with gaps, some delivered twice.
    feed, keys = [], set()
    line = 0
    for z in zones:
        for h in range(120):
            if rng.random() < 0.8:
                t = T0 + timedelta(hours=h)
                keys.add((t, z))
                for _ in range(rng.choice([1, 1, 2])):
                    line += 1
                    feed.append((1, line, z, t.strftime("%Y-%m-%dT%H:%M:%SZ"), float(rng.randint(-20, 90)), LANDED))
    stored = {k for k in keys if rng.random() < 0.05}
    requests = []
    for rid in range(1, 40):
        z = rng.choice(zones + ["XX"])
        start = T0 + timedelta(hours=rng.randint(-5, 115))
        end = None if rng.random() < 0.05 else start + timedelta(hours=rng.randint(-3, 20))
        requests.append((rid, z, start, end))
    store = TableStore(spark, scratch)
    store.append("prices", spark.createDataFrame([(t, z, 1.0) for t, z in stored], PRICES))
    req_df = spark.createDataFrame(
        [(rid, z, "range", s, e, LANDED) for rid, z, s, e in requests], FETCH_REQUESTS
    )
    normalized = feedops.normalize(spark.createDataFrame(feed, PRICE_FEED))
    appended, status = trial_load(store, normalized, req_df)
    got = {r["request_id"]: (r["rows"], r["conflicts"], r["status"]) for r in status.collect()}
    assert got == brute_force(keys, stored, requests)
    stored_ids = {rid for rid, v in got.items() if v[2] == "stored"}
    assert {r["request_id"] for r in appended.collect()} == stored_ids
    assert appended.count() == sum(got[r][0] for r in stored_ids)
    assert store.appended("prices").count() == len(stored) + appended.count()
