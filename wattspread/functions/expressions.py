"""Scalar column expressions: feed timestamps, missing values, trade direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted delivery-period text: date, 'T' or one space, time, then an offset
# +HH:MM, -HH:MM or an upper-case Z.  Nothing is trimmed.
FEED_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)\z"
)

# Direction label when a spread is exactly zero.
NO_EDGE = "No directional edge"


def parse_feed_timestamp(text: Column) -> Column:
    """The UTC instant named by a feed timestamp text, or NULL when it is invalid.

    The text must match ``FEED_TIMESTAMP_PATTERN`` and name a real calendar
    date and a time from 00:00:00 to 23:59:59; the cast rejects 30 February,
    hour 24 and the like, and takes half the time of parsing by a format.
    """
    return F.when(text.rlike(FEED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def clean_price(price: Column) -> Column:
    """NaN becomes NULL, so that comparisons on a missing price are false."""
    return F.when(~F.isnan(price), price)


def trade_direction(spread: Column, zone_a: Column, zone_b: Column) -> Column:
    """Which side to buy for spread = price(zone_a) - price(zone_b).

    Positive: buy zone_b and sell zone_a.  Negative: the reverse.  Zero:
    ``No directional edge``.  NULL spread: NULL.
    """
    return (
        F.when(spread > 0, F.concat(F.lit("Buy "), zone_b, F.lit(", Sell "), zone_a))
        .when(spread < 0, F.concat(F.lit("Buy "), zone_a, F.lit(", Sell "), zone_b))
        .when(spread == 0, F.lit(NO_EDGE))
    )


def week_ending(day: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week containing ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def latest_sunday(day: Column) -> Column:
    """The latest Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def is_peak_hour(ts: Column, first_hour: int, last_hour: int) -> Column:
    """Whether the UTC hour of ``ts`` lies in [first_hour, last_hour]."""
    return F.hour(ts).between(first_hour, last_hour)
