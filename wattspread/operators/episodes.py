"""Runs of consecutive flagged rows (gaps and islands) without a per-key sort.

Within a key, rows numbered ``rn`` and flagged rows numbered again among
themselves (``fn``) give ``rn - fn`` constant along each run of consecutive
flagged rows, so one grouping yields every run.  Both numberings come from
``functions.rolling.number_rows``, which never holds a whole key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.functions.rolling import number_rows


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    flag: str,
    rn: str | None = None,
) -> DataFrame:
    """Flagged rows of ``rows`` with an ``_run`` id shared by each maximal run.

    ``rn`` names an existing 1-based position within the key; without it the
    rows are numbered by ``order`` first.
    """
    keys = list(keys)
    if rn is None:
        rows = number_rows(rows, keys, order, out="_pos")
        rn = "_pos"
    flagged = rows.where(F.col(flag))
    numbered = number_rows(flagged, keys, order, out="_fn")
    return numbered.withColumn("_run", F.col(rn) - F.col("_fn"))
