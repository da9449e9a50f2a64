"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("prices", "price_feed", "fetch_requests", "bidding_zones", "spread_pairs", "border_flows", "intraday_trades",
          "generation_mix", "documents", "labels")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (datetime.date, pd.Timestamp)) and isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], limit: int = 5) -> list[str]:
    """Mismatches between two results compared by key; an empty list means equal."""
    problems: list[str] = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns {list(actual.columns)} != {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"rows {len(actual)} != {len(expected)}")
    a = actual.copy()
    e = expected.copy()
    for df in (a, e):
        for k in key:
            if pd.api.types.is_datetime64_any_dtype(df[k]):
                df[k] = pd.to_datetime(df[k]).dt.tz_localize(None) if getattr(df[k].dt, "tz", None) else df[k]
    a = a.sort_values(key).reset_index(drop=True)
    e = e.sort_values(key).reset_index(drop=True)
    if len(a) != len(e):
        ka = set(map(tuple, a[key].astype(str).values))
        ke = set(map(tuple, e[key].astype(str).values))
        problems.append(f"only actual: {sorted(ka - ke)[:limit]}; only expected: {sorted(ke - ka)[:limit]}")
        return problems
    for c in a.columns:
        bad = [i for i in range(len(a)) if not _same(a.at[i, c], e.at[i, c])]
        if bad:
            i = bad[0]
            problems.append(
                f"{c}: {len(bad)} rows differ, e.g. key {a.loc[i, key].tolist()}: {a.at[i, c]!r} != {e.at[i, c]!r}"
            )
    return problems
