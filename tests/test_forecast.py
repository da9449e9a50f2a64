"""The price change forecast: accuracy, and no look into the future."""

from __future__ import annotations

from datetime import timedelta

import pytest
from helpers import prices, quarter
from pyspark.sql import functions as F

from wattspread.operators.forecast import change_forecast
from wattspread.plans.zone_jobs import price_change_forecast


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_beats_predicting_no_change(spark, data_dir, folder):
    got = price_change_forecast(spark, str(data_dir / folder))
    missing, error, naive = got.agg(F.count_if(F.col("predicted_change").isNull() | F.isnan("predicted_change")),
                                    F.avg(F.abs(F.col("actual_change") - F.col("predicted_change"))),
                                    F.avg(F.abs("actual_change"))).first()
    assert missing == 0 and error < 0.97 * naive


def made_up(spark, after=lambda i, price: price):
    """Two zones with a daily pattern, made up; DE starts after the split."""
    rows = [(quarter(i), "FR", after(i, 40 + 30 * ((i % 96) > 48) + i % 7)) for i in range(960)]
    return prices(spark, rows + [(quarter(i), "DE", after(i, 10.0 + i % 5)) for i in range(800, 960)])


def test_later_prices_never_alter_a_prediction(spark):
    cut = 900

    def predictions(df):
        return {(r.timestamp, r.zone): r.predicted_change for r in change_forecast(df).where(F.col("timestamp") <= quarter(cut)).collect()}

    before, changed = predictions(made_up(spark)), predictions(made_up(spark, lambda i, p: p if i <= cut else p * -3 + i))
    assert before == changed and len({z for _, z in before}) == 2


def test_block_size_does_not_matter(spark):
    key = ["timestamp", "zone"]
    whole, cut = (change_forecast(made_up(spark), block_rows=n).orderBy(key).collect() for n in (1 << 17, 40))
    assert [tuple(r)[:4] for r in whole] == [tuple(r)[:4] for r in cut]
    assert [r.predicted_change for r in whole] == pytest.approx([r.predicted_change for r in cut])


def test_no_prices_or_only_missing_ones(spark):
    assert change_forecast(prices(spark, [])).count() == 0
    assert change_forecast(prices(spark, [(quarter(i), "FR", None) for i in range(40)])).count() == 0
    alone = change_forecast(prices(spark, [(quarter(0) - timedelta(days=90), "FR", 1.0)] + [(quarter(i), "FR", i) for i in range(30)])).collect()
    assert {r.predicted_change for r in alone} == {0.0} and len(alone) == 14
