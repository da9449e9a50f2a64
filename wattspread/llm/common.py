"""Helpers shared by the corpus operators: words, fingerprints and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from wattspread.session import new_work_dir, prepare

# Rows per Arrow batch; long documents make larger batches costly in memory.
BATCH_ROWS = 1000
# A key with more than one in so many of all rows is joined without gathering its rows.
HOT_SHARE = 10_000

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(32)


def session(df: DataFrame, batch_rows: int = BATCH_ROWS) -> SparkSession:
    """The session of ``df`` with the settings that the corpus operators rely on."""
    spark = prepare(df.sparkSession, small_tasks=False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    # Operators run many queries one after another; the shuffle files of each go when it ends, not when the driver collects garbage.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def stored(df: DataFrame, label: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back; ``batch_rows`` go to Python at once.

    It cuts the lineage, is computed once however often it is read, and stays
    readable when executors are lost.
    """
    spark = session(df, batch_rows)
    path = f"{new_work_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def join_counted(rows: DataFrame, keys: DataFrame, on: str, count: str) -> DataFrame:
    """``rows`` joined with the stored table ``keys``, which has one row per ``on`` and its number of rows as ``count``.

    Keys with more than one in ``HOT_SHARE`` of all these rows are broadcast, so that their rows stay where they are.
    There are fewer than ``HOT_SHARE`` such keys, however large the tables.
    """
    limit = (keys.agg(F.sum(count)).first()[0] or 0) / HOT_SHARE
    hot, rest = keys.where(F.col(count) > limit), keys.where(F.col(count) <= limit)
    others = rows.join(F.broadcast(hot.select(on)), on, "left_anti")
    return rows.join(F.broadcast(hot), on).unionByName(others.join(rest, on))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null gives an empty text."""
    return (x or b"" for x in column.cast(pa.binary()).to_pylist())


def fingerprints(words: list[bytes]) -> np.ndarray:
    """A 64-bit fingerprint of each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A fingerprint of each ordered pair."""
    x = left * _MIX_A + right
    x = (x ^ (x >> _SHIFT)) * _MIX_B
    return x ^ (x >> _SHIFT)


def windows(prints: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each run of ``size`` consecutive entries, by doubling run lengths."""
    n = len(prints) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, start, width = None, 0, 1
    while True:
        if size & width:
            part = prints[start:start + n]
            out = part if out is None else mixed(out, part)
            start += width
        if width * 2 > size:
            return out
        prints = mixed(prints[:-width], prints[width:])
        width *= 2


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``size`` that begins at one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + size, 1)
    return np.cumsum(edges[:-1]) > 0


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column of one array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def with_columns(docs: DataFrame, carry: tuple[str, ...], own: str) -> StructType:
    """The schema of an operator that brings the columns ``carry`` along and adds its ``own`` ones."""
    fields = [f for f in docs.schema.fields if f.name in carry]
    return StructType(fields + StructType.fromDDL(own).fields)


def output(batch: pa.RecordBatch, carry: list[str], own: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch of carried and own columns."""
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *own.values()], [*carry, *own])
