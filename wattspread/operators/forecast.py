"""Price changes predicted from what was known before, by a linear model fitted in Spark.

The model weighs three things known at a price row: how far the price is from
its recent mean, how it moved over the last rows, and how prices usually move at
that time of the day.  The fit needs only sums of products of these over all
training rows, which Spark adds up; the equations themselves have four
unknowns.  Training rows and their outcomes all lie before the split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.config import DEFAULT_BLOCK_ROWS, ForecastParams
from wattspread.functions.rolling import number_rows, originals, series_window, trailing, with_blocks
from wattspread.session import bounded_broadcast, checkpoint_dir

ZONE = ["zone"]
FEATURES = ("constant", "from_mean", "momentum", "usual_move")


def split_time(prices: DataFrame, share: float) -> int | None:
    """The time that lies ``share`` of the way from the first to the last timestamp, in microseconds; NULL without rows."""
    first, last = prices.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    return None if first is None else first + round(share * (last - first))


def _observed(prices: DataFrame, params: ForecastParams, block_rows: int) -> DataFrame:
    """Each price row with its change to come, when that is known, and what can be known at its own time."""
    numbered = number_rows(prices, ZONE, "timestamp")
    rows = with_blocks(numbered, "rn", params.mean_rows - 1, block_rows, params.ahead_rows)
    series, price = series_window(ZONE, "rn"), F.col("price_eur_mwh")
    back = F.lag("timestamp", params.ahead_rows).over(series)
    return originals(rows.select(
        "timestamp", "zone", "price_eur_mwh", "_blk", "_copy",
        (F.lead(price, params.ahead_rows).over(series) - price).alias("actual_change"),
        F.unix_micros(F.lead("timestamp", params.ahead_rows).over(series)).alias("known_at"),
        F.lit(1.0).alias("constant"),
        F.coalesce(F.avg(price).over(trailing(ZONE, "rn", params.mean_rows)) - price, F.lit(0.0)).alias("from_mean"),
        F.coalesce(price - F.lag(price, params.ahead_rows).over(series), F.lit(0.0)).alias("momentum"),
        # The rows ahead take about as long as the rows behind did: an hourly zone looks further than a quarter-hourly one.
        F.coalesce(F.round((F.unix_seconds("timestamp") - F.unix_seconds(back)) / 3600), F.lit(0)).cast("int").alias("span_hours"),
        F.hour("timestamp").alias("hour"),
    )).where("price_eur_mwh is not null")


def _fit(training: DataFrame) -> list[float]:
    """Weights of FEATURES with the least squared error, and a little pull towards 0 where the data say nothing."""
    n = len(FEATURES)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    row = training.agg(F.count("*"), *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs),
                       *(F.sum(F.col(f) * F.col("actual_change")) for f in FEATURES)).first()
    if not row[0]:
        return [0.0] * n
    products = np.zeros((n, n))
    for (i, j), total in zip(pairs, row[1:], strict=False):
        products[i, j] = products[j, i] = total
    return np.linalg.solve(products + np.eye(n) * row[0] * 1e-3, np.array(row[1 + len(pairs):])).tolist()


def _weighed(weights: list[float]):
    return sum((F.lit(w) * F.col(f) for w, f in zip(weights, FEATURES, strict=True)), F.lit(0.0))


def change_forecast(prices: DataFrame, params: ForecastParams = ForecastParams(), block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Predicted next to actual change over the next ``ahead_rows`` rows of the zone, for the rows after the split.

    ``prices`` has one row per (timestamp, zone).  A row is given when its price and the later one are known.
    Predictions are damped to the strength that had the least absolute error before the split, down to none at all.
    A zone without earlier rows gets what the others teach about its time of the day.
    """
    checkpoint_dir(prices.sparkSession)
    split = split_time(prices, params.training_share)
    rows = _observed(prices, params, block_rows).checkpoint()
    past = rows.where((F.col("known_at") < F.lit(split)) & F.col("actual_change").isNotNull())
    usual = past.groupBy("span_hours", "hour").agg(F.avg("actual_change").alias("usual_move")).checkpoint()

    def with_usual(df: DataFrame) -> DataFrame:
        return df.join(bounded_broadcast(usual), ["span_hours", "hour"], "left").fillna(0.0, ["usual_move"])

    training = with_usual(past)
    predicted = _weighed(_fit(training))
    strengths = [i / 10 for i in range(11)]
    errors = training.agg(*(F.avg(F.abs(F.col("actual_change") - s * predicted)) for s in strengths)).first()
    strength = 0.0 if errors[0] is None else strengths[int(np.argmin(errors))]
    return with_usual(rows.where((F.unix_micros("timestamp") >= F.lit(split)) & F.col("actual_change").isNotNull())).select(
        "timestamp", "zone", "price_eur_mwh", "actual_change", (strength * predicted).alias("predicted_change"))
