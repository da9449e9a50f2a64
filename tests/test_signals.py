"""Hand-computed cases for the spread signals and market columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import pairs, prices, quarter, spread_prices
from wattspread.config import SignalParams
from wattspread.operators.signals import (
    best_per_timestamp,
    divergence_statistics,
    signals_table,
    spread_statistics,
    zone_rolling,
)
from wattspread.operators.spine import build_spine, pair_grid, zone_grid
from wattspread.operators.generation import against_day_before
from wattspread.plans.signal_jobs import latest_alert, newest_first, signal_backtest, spread_asof
from wattspread.sources.tables import read_table


def _rows(df, order="timestamp"):
    return [r.asDict() for r in df.orderBy(order).collect()]


def test_warm_up_z_score_and_persistence(spark):
    spine = build_spine(spread_prices(spark, [0, 0, 0, 0, 0, 30, 100]), pairs(spark, [("DE_LU", "FR")]))
    rows = _rows(spread_statistics(spine))
    assert all(r["roll_mean"] is None and r["z_score"] is None for r in rows[:5])
    assert rows[5]["roll_mean"] == pytest.approx(5.0)
    assert rows[5]["roll_std"] == pytest.approx(12.247449, abs=1e-6)
    assert rows[5]["z_score"] == pytest.approx(2.041241, abs=1e-6)
    assert rows[5]["arb_candidate"] and not rows[5]["persistent"]
    assert rows[6]["roll_mean"] == pytest.approx(18.571429, abs=1e-6)
    assert rows[6]["roll_std"] == pytest.approx(37.606990, abs=1e-6)
    assert rows[6]["z_score"] == pytest.approx(2.165251, abs=1e-6)
    assert rows[6]["persistent"]


def test_size_threshold_is_strict(spark):
    spine = build_spine(spread_prices(spark, [0, 0, 0, 0, 0, 20]), pairs(spark, [("DE_LU", "FR")]))
    last = _rows(spread_statistics(spine))[-1]
    assert last["z_score"] == pytest.approx(2.041241, abs=1e-6)
    assert not last["abs_flag"] and not last["arb_candidate"]


def test_constant_spread_has_no_z(spark):
    spine = build_spine(spread_prices(spark, [25.0] * 6), pairs(spark, [("DE_LU", "FR")]))
    last = _rows(spread_statistics(spine))[-1]
    assert last["roll_std"] == 0.0 and last["z_score"] is None
    assert last["abs_flag"] and not last["arb_candidate"]


def test_spine_gap_uses_up_a_row(spark):
    # Timestamp 6 has only NL, a third zone: it is a spine row with a NULL spread.
    rows = [(quarter(i), z, p) for i, s in enumerate([0, 0, 0, 0, 0, 30]) for z, p in (("DE_LU", s), ("FR", 0.0))]
    rows.append((quarter(6), "NL", 50.0))
    spine = build_spine(prices(spark, rows), pairs(spark, [("DE_LU", "FR"), ("DE_LU", "NL")]))
    stats = spread_statistics(spine).where(F.col("spread_pair") == "DE_LU_FR")
    last = _rows(stats)[-1]
    assert last["spread_value"] is None
    assert last["roll_mean"] == pytest.approx(5.0)
    assert last["roll_std"] == pytest.approx(12.247449, abs=1e-6)
    assert last["z_score"] is None and not last["arb_candidate"] and not last["persistent"]


def test_absent_zone_removes_its_pairs(spark):
    rows = [(quarter(i), z, 10.0 + i) for i in range(3) for z in ("FR", "DE_LU", "NO_2")]
    p = pairs(spark, [("DE_LU", "FR"), ("DE_LU", "NL"), ("DE_LU", "BE"), ("FR", "BE"), ("FR", "NL"), ("NO_2", "DE_LU")])
    got = {r[0] for r in spread_statistics(build_spine(prices(spark, rows), p)).select("spread_pair").distinct().collect()}
    assert got == {"DE_LU_FR", "NO_2_DE_LU"}


def test_trade_direction(spark):
    rows = []
    for i, v in enumerate([5.0, -5.0, 0.0, None]):
        rows += [(quarter(i), "DE_LU", v), (quarter(i), "FR", 0.0)]
    got = [r["trade_direction"] for r in _rows(spread_statistics(build_spine(prices(spark, rows), pairs(spark, [("DE_LU", "FR")]))))]
    assert got == ["Buy FR, Sell DE_LU", "Buy DE_LU, Sell FR", "No directional edge", None]


def test_best_pair_ties_and_all_null(spark):
    # z values of three pairs made up at one timestamp: NULL, -2, 2.
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

    schema = StructType([
        StructField("timestamp", TimestampType()), StructField("spread_pair", StringType()),
        StructField("pair_order", LongType()), StructField("zone_a", StringType()), StructField("zone_b", StringType()),
        StructField("spread_value", DoubleType()), StructField("z_score", DoubleType()),
    ])
    rows = spark.createDataFrame([
        (quarter(0), "DE_LU_FR", 1, "DE_LU", "FR", 1.0, None),
        (quarter(0), "DE_LU_NL", 2, "DE_LU", "NL", -30.0, -2.0),
        (quarter(0), "DE_LU_BE", 3, "DE_LU", "BE", 30.0, 2.0),
        (quarter(1), "DE_LU_FR", 1, "DE_LU", "FR", 1.0, None),
    ], schema)
    spine = build_spine(prices(spark, [(quarter(0), "DE_LU", 1.0), (quarter(1), "DE_LU", 1.0)]),
                        pairs(spark, [("DE_LU", "FR")]))
    best = _rows(best_per_timestamp(spine, rows))
    assert best[0]["best_opportunity_pair"] == "spread_DE_LU_NL" and best[0]["best_opportunity_z"] == -2.0
    assert best[1]["best_opportunity_pair"] is None and best[1]["best_opportunity_z"] is None


def test_market_row_divergence_and_negative_flag(spark):
    rows = [(quarter(0), "DE_LU", 50.0), (quarter(0), "FR", 30.0), (quarter(0), "NL", None), (quarter(0), "BE", -5.0),
            (quarter(1), "DE_LU", 0.0)]
    p = pairs(spark, [("DE_LU", "FR"), ("DE_LU", "NL"), ("DE_LU", "BE")])
    got = _rows(divergence_statistics(build_spine(prices(spark, rows), p)))
    assert (got[0]["divergence"], got[0]["negative_price_flag"]) == (55.0, True)
    assert (got[1]["divergence"], got[1]["negative_price_flag"]) == (0.0, False)


@pytest.mark.parametrize("series,expected", [([10] * 5 + [30], True), ([10] * 5 + [16], False), ([-10] * 6, True)])
def test_spike_flag(spark, series, expected):
    rows = [(quarter(i), "DE_LU", float(v)) for i, v in enumerate(series)]
    spine = build_spine(prices(spark, rows), pairs(spark, [("DE_LU", "FR")]))
    last = _rows(zone_rolling(spine))[-1]
    assert last["is_spike"] is expected


def test_signals_table_ignores_input_order_and_blocks(spark):
    rows = [(quarter(i), z, float((i * 37 + k * 11) % 90 - 20)) for i in range(300) for k, z in enumerate(("DE_LU", "FR", "NL"))]
    p = pairs(spark, [("DE_LU", "FR"), ("FR", "NL"), ("NL", "DE_LU")])
    base = signals_table(build_spine(prices(spark, rows), p)).orderBy("timestamp", "spread_pair").collect()
    shuffled = prices(spark, rows).orderBy(F.rand(7)).repartition(5)
    small_blocks = signals_table(build_spine(shuffled, p, block_rows=40)).orderBy("timestamp", "spread_pair").collect()
    assert base == small_blocks


def test_swapping_a_pair_negates_spread_and_z(spark):
    rows = [(quarter(i), z, float((i * 13 + k * 7) % 50)) for i in range(60) for k, z in enumerate(("DE_LU", "FR"))]
    a = spread_statistics(build_spine(prices(spark, rows), pairs(spark, [("DE_LU", "FR")]))).orderBy("timestamp").collect()
    b = spread_statistics(build_spine(prices(spark, rows), pairs(spark, [("FR", "DE_LU")]))).orderBy("timestamp").collect()
    for x, y in zip(a, b):
        assert x["spread_value"] == -y["spread_value"]
        assert (x["z_score"] is None and y["z_score"] is None) or x["z_score"] == pytest.approx(-y["z_score"])
        assert not x["persistent"] or x["arb_candidate"]


def test_params_change_thresholds(spark):
    spine = build_spine(spread_prices(spark, [0, 0, 0, 0, 0, 30]), pairs(spark, [("DE_LU", "FR")]))
    strict = SignalParams(abs_spread_threshold=40.0)
    assert not _rows(spread_statistics(spine, strict))[-1]["arb_candidate"]


def test_grids_hold_each_price_once(spark):
    known = {(quarter(i), z): None if (i + k) % 9 == 0 else float((i * 29 + k * 5) % 70 - 15)
             for i in range(40) for k, z in enumerate(("DE_LU", "FR", "NL", "BE")) if (i + k) % 7}
    times = {t for t, _ in known}
    named = [("DE_LU", "FR"), ("FR", "NL"), ("BE", "DE_LU")]
    rows = [(t, z, x) for (t, z), x in known.items()]
    repeated = [(t, z, None if x is None else x - 1) for t, z, x in rows[:30]]
    spine = build_spine(prices(spark, rows + repeated), pairs(spark, named))
    by_pair = pair_grid(spine).select("timestamp", "zone_a", "zone_b", "price_a", "price_b").collect()
    assert sorted(map(repr, map(tuple, by_pair))) == sorted(
        repr((t, a, b, known.get((t, a)), known.get((t, b)))) for t in times for a, b in named)
    by_zone = zone_grid(spine).select("timestamp", "zone", "price").collect()
    assert sorted(map(repr, map(tuple, by_zone))) == sorted(
        repr((t, z, known.get((t, z)))) for t in times for z in ("DE_LU", "FR", "NL", "BE"))


def test_persistence_does_not_depend_on_block_borders(spark):
    values = {16: 200.0, 39: 60.0, 40: 300.0}
    rows = [(quarter(i), z, values.get(i, 0.0) if z == "DE_LU" else 0.0) for i in range(60) for z in ("DE_LU", "FR")]
    p = pairs(spark, [("DE_LU", "FR")])
    whole, cut = (_rows(spread_statistics(build_spine(prices(spark, rows), p, **blocks))) for blocks in ({}, {"block_rows": 40}))
    assert [r["persistent"] for r in whole] == [r["persistent"] for r in cut]
    assert not cut[40]["persistent"]


def test_backtest_is_the_same_for_every_block_size(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    whole, cut = (sorted((r.spread_pair, r.persistent, r.candidates, r.settled, r.narrowed, round(r.avg_gain or 0, 6))
                         for r in signal_backtest(spark, tables, block_rows=n).collect()) for n in (1 << 17, 7))
    assert whole == cut and whole


def test_a_search_from_the_newest_days_goes_back_as_far_as_needed(spark, scratch):
    # Made-up prices: FR and DE_LU until the end, NL only in the first days, one unusual spread long ago.
    rows = [(quarter(i), "DE_LU", 50 + i % 3 + 100 * (i == 700)) for i in range(4000)] + [(quarter(i), "FR", 40) for i in range(4000)]
    prices(spark, rows + [(quarter(i), "NL", 45) for i in range(90)]).write.parquet(f"{scratch}/prices.parquet")
    pairs(spark, [("DE_LU", "FR"), ("FR", "NL"), ("FR", "XX")]).write.parquet(f"{scratch}/spread_pairs.parquet")
    assert [whole for _, whole in newest_first(spark.read.parquet(f"{scratch}/prices.parquet"))] == [False] * 5 + [True]
    assert {(r.spread_pair, r.timestamp) for r in spread_asof(spark, scratch).collect()} == {("DE_LU_FR", quarter(3999)), ("FR_NL", quarter(89))}
    assert {r.spread_pair for r in spread_asof(spark, scratch, quarter(5)).collect()} == {"DE_LU_FR", "FR_NL"}
    assert [r.timestamp for r in latest_alert(spark, scratch).collect()] == [quarter(700)]


def test_usual_generation_is_the_same_for_every_block_size(spark, data_dir):
    rows = read_table(spark, str(data_dir / "sf0.001"), "generation_mix")
    whole, cut = (sorted(map(tuple, against_day_before(rows, block_hours=n).where("usual_mw is not null").select(
        "zone", "production_type", "timestamp", F.round("usual_mw", 6)).collect())) for n in (2160, 7))
    assert whole == cut and whole
