"""Routes of free interconnector capacity, holes in price series and their repair."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import pairwise, permutations

from pyspark.sql import functions as F

from helpers import prices
from wattspread.operators.gaps import missing_periods
from wattspread.operators.routes import best_routes, widest_routes
from wattspread.plans import load_jobs
from wattspread.schemas import PRICE_FEED
from wattspread.session import new_work_dir
from wattspread.sources.store import seeded_store

T0 = datetime(2024, 3, 1)


def test_widest_routes_match_every_simple_route():
    rng = random.Random(3)
    zones = "ABCDE"
    for _ in range(40):
        borders = {a: {b: float(rng.randint(1, 9)) for b in zones if b != a and rng.random() < 0.4} for a in zones}
        best = widest_routes(borders, "A")
        for goal in zones[1:]:
            widths = [min(borders[a][b] for a, b in pairwise(route))
                      for n in range(4) for middle in permutations(set(zones[1:]) - {goal}, n)
                      for route in [("A", *middle, goal)] if all(b in borders[a] for a, b in pairwise(route))]
            assert (goal in best) == bool(widths)
            if widths:
                carried, route = best[goal]
                assert carried == max(widths) == min(borders[a][b] for a, b in pairwise(route))
                assert (route[0], route[-1]) == ("A", goal) and len(set(route)) == len(route)


def holes(frame):
    return sorted((r.zone, r.gap_start, r.n) for r in missing_periods(frame).groupBy("zone", "gap_start").agg(F.count("*").alias("n")).collect())


def test_holes_follow_the_step_of_their_time(spark):
    hourly = [(T0 + timedelta(hours=h), "FR", 1.0) for h in (0, 1, 2, 5, 6)]
    quarters = [(T0 + timedelta(days=3, minutes=m), "FR", 1.0) for m in (0, 15, 30, 75)]
    found = holes(prices(spark, hourly + quarters + [(T0, "NL", 1.0)]))
    assert found == [("FR", T0 + timedelta(hours=3), 2), ("FR", T0 + timedelta(hours=7), 65), ("FR", T0 + timedelta(days=3, minutes=45), 2)]


def test_a_hole_longer_than_a_block_is_found(spark):
    assert holes(prices(spark, [(T0, "FR", 1.0), (T0 + timedelta(days=200), "FR", None)])) == [("FR", T0 + timedelta(hours=1), 200 * 24 - 1)]


def test_no_prices_have_no_holes(spark):
    assert holes(prices(spark, [])) == []


def test_repair_stores_what_the_feed_holds(spark):
    folder = new_work_dir(spark, "gap-tables")
    prices(spark, [(T0 + timedelta(hours=h), "FR", 1.0) for h in (0, 1, 5)]).write.parquet(f"{folder}/prices.parquet")
    landed = T0 + timedelta(days=1)
    rows = [(1, 1, "FR", "2024-03-01T03:00:00Z", 7.0, landed + timedelta(hours=1)), (1, 2, "FR", "2024-03-01T04:00:00+01:00", 5.0, landed),
            (1, 3, "FR", "2024-03-01T02:00:00", 9.0, landed)]
    spark.createDataFrame(rows, PRICE_FEED).write.parquet(f"{folder}/price_feed.parquet")

    store = seeded_store(spark, folder)
    hole, = load_jobs.price_gap_repair(spark, folder, store).collect()
    assert tuple(hole) == ("FR", T0 + timedelta(hours=2), 3, 1, T0 + timedelta(hours=2), T0 + timedelta(hours=5))
    assert [tuple(r) for r in store.appended("prices").collect()] == [(T0 + timedelta(hours=3), "FR", 5.0)]
    again = sorted((r.gap_start, r.missing, r.found) for r in load_jobs.price_gap_repair(spark, folder, store).collect())
    assert again == [(T0 + timedelta(hours=2), 1, 0), (T0 + timedelta(hours=4), 1, 0)]


def test_normalised_feed_leaves_quarantine_and_counts(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    store = seeded_store(spark, tables)
    valid = load_jobs.normalize_feed(spark, tables, store).count()
    rejected = load_jobs.feed_rejects(spark, tables).count()
    counts, = store.reports("normalize_feed", "rows_read long, valid long, rejected long").drop("reported_at").collect()
    assert tuple(counts) == (valid + rejected, valid, rejected)
    quarantine = store.reports("feed_quarantine", "batch_id long, line_no int, zone string, timestamp_text string, price_eur_mwh double, reason string")
    assert rejected > 0 and quarantine.where("reason IS NOT NULL").count() == rejected


def test_python_gets_the_network_of_one_hour_at_a_time(spark):
    hours = [T0 + timedelta(hours=i) for i in range(3)]
    wanted = spark.createDataFrame([(h, "FR", z) for h in hours for z in ("NL", "NL", "BE")], "hour timestamp, cheap_zone string, dear_zone string")
    borders = spark.createDataFrame(
        [(hours[0], "FR", "BE", 5.0), (hours[0], "BE", "NL", 3.0), (hours[0], "FR", "NL", 1.0), (hours[1], "FR", "BE", 7.0), (T0 - timedelta(hours=1), "FR", "NL", 9.0)],
        "hour timestamp, from_zone string, to_zone string, free_mw double")
    found = best_routes(wanted, borders)
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.hour, r.dear_zone): (r.direct_mw, r.route_mw, r.route) for r in found.collect()}
    assert found.count() == len(got) == 6
    assert got[hours[0], "NL"] == (1.0, 3.0, ["FR", "BE", "NL"]) and got[hours[0], "BE"] == (5.0, 5.0, ["FR", "BE"])
    assert got[hours[1], "BE"] == (7.0, 7.0, ["FR", "BE"]) and got[hours[1], "NL"] == got[hours[2], "BE"] == (0.0, 0.0, None)
