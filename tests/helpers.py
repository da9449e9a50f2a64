"""Build small price tables for hand-computed cases."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattspread.schemas import PRICES, SPREAD_PAIRS

T0 = datetime(2024, 1, 1)


def quarter(i: int, start: datetime = T0) -> datetime:
    return start + timedelta(minutes=15 * i)


def prices(spark: SparkSession, rows: list[tuple[datetime, str, float | None]]) -> DataFrame:
    return spark.createDataFrame([(t, z, None if p is None else float(p)) for t, z, p in rows], PRICES)


def pairs(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, a, b, f"{a}_{b}") for i, (a, b) in enumerate(rows)], SPREAD_PAIRS
    )


def spread_prices(spark: SparkSession, spreads: list[float | None], extra_zone_at: list[int] = ()) -> DataFrame:
    """DE_LU at the spread and FR at 0 on consecutive quarters; NL alone at ``extra_zone_at``."""
    rows = []
    for i, s in enumerate(spreads):
        rows.append((quarter(i), "DE_LU", s))
        rows.append((quarter(i), "FR", 0.0))
    for i in extra_zone_at:
        rows.append((quarter(i), "NL", 50.0))
    return prices(spark, rows)
