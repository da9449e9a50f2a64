"""Approximate daily quantiles stay within the stated rank error."""

from __future__ import annotations

import math

import pandas as pd

from wattspread.plans.zone_jobs import approx_daily_price_quantiles


def test_quantiles_within_rank_error(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    got = approx_daily_price_quantiles(spark, tables).toPandas()
    prices = pd.read_parquet(f"{tables}/prices.parquet")
    prices = prices[prices["price_eur_mwh"].notna()]
    prices["date"] = prices["timestamp"].dt.date
    days = {k: sorted(g["price_eur_mwh"]) for k, g in prices.groupby(["zone", "date"])}
    assert len(got) == len(days)
    for row in got.itertuples():
        values = days[(row.zone, row.date)]
        n = len(values)
        assert row.n == n
        e = math.ceil(0.01 * n)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            k = max(1, math.ceil(q * n))
            assert values[max(1, k - e) - 1] <= v <= values[min(n, k + e) - 1]
