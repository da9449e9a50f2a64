"""Default parameters of the signal and zone statistics jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Default bidding zones of the market view, in display order.
DEFAULT_ZONES: tuple[str, ...] = ("DE_LU", "FR", "NL", "BE", "NO_2")

# Local time zone of the backfill calendar.
BACKFILL_TIME_ZONE = "Europe/Brussels"


def min_observations(window: int) -> int:
    """Minimum non-missing values a rolling window needs: a quarter, at least 4."""
    return max(4, window // 4)


@dataclass(frozen=True)
class SignalParams:
    """Thresholds and windows of the cross-border spread signals."""

    abs_spread_threshold: float = 20.0
    z_score_threshold: float = 2.0
    persistence_rows: int = 2
    rolling_window: int = 24
    volatility_window: int = 24
    spike_window: int = 24
    spike_multiplier: float = 1.5
    negative_price_threshold: float = 0.0
    # Rows after the current one that a job looks at; 0 leaves signals on the past alone.
    lookahead_rows: int = 0

    @property
    def rolling_min(self) -> int:
        return min_observations(self.rolling_window)

    @property
    def volatility_min(self) -> int:
        return min_observations(self.volatility_window)

    @property
    def spike_min(self) -> int:
        return min_observations(self.spike_window)

    @property
    def lookback_rows(self) -> int:
        """Rows of history any signal window needs before the current row.

        Persistence looks at candidates of earlier rows, which have rolling
        windows of their own.
        """
        return max(self.rolling_window + self.persistence_rows - 1, self.volatility_window, self.spike_window) - 1


@dataclass(frozen=True)
class ZoneStatsParams:
    """Calendar and row windows of the per-zone statistics."""

    peak_first_hour: int = 8
    peak_last_hour: int = 19
    daily_avg_days: int = 7
    momentum_lag: int = 16
    rank_window: int = 96
    rank_min: int = 4
    peak_window: int = 672
    peak_min: int = 48

    @property
    def lookback_rows(self) -> int:
        """Rows of history the row windows need before the current row."""
        return max(self.momentum_lag, self.rank_window - 1, self.peak_window)


@dataclass(frozen=True)
class ForecastParams:
    """What the price change forecast looks at: rows ahead, rows of the recent mean, and the share of time it learns from."""

    ahead_rows: int = 16
    mean_rows: int = 96
    training_share: float = 0.8


@dataclass(frozen=True)
class LiveParams:
    """Look-back periods of one live refresh."""

    ingest_hours: int = 2
    recompute_hours: int = 48


# Rows per block of a long ordered series; see functions.rolling.
DEFAULT_BLOCK_ROWS = 1 << 17
