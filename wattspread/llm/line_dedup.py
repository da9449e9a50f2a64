"""Line deduplication with levelled sorted runs of line keys.

What is known about lines is kept as sorted runs, each a table bucketed and
sorted by line key.  A new batch joins the runs by merging, without shuffling
or sorting them again, and adds its own run.  When a level holds ``FANOUT``
runs, they are compacted into one run of the next level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattspread.llm.common import join_counted, output, session, stored, utf8, with_columns
from wattspread.session import new_work_dir

FANOUT = 4
MIN_CHARS = 20
MIN_DOCS = 3


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> int | None:
    """The key of a line (blanks stripped, A-Z lower-cased), or None for a short one."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    x = xxh3_64_intdigest(line)
    return x - (1 << 64) if x >> 63 else x


class LineRuns:
    """Levelled sorted runs of (``line``, ``docs``, ``keeper``): how many documents hold it, and the largest id."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, buckets: int | None = None):
        self.spark = spark
        self.min_docs = min_docs
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = new_work_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.names: list[str] = []

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.names.append(name)
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``line``, ``doc_id``); a document comes in one batch only.

        Lines about which one run already knows all that matters (enough
        documents, and a larger id than any of the batch) are anti-joined away,
        so very common lines do not grow every run.
        """
        own = lines.groupBy("line", "doc_id").agg(F.lit(1)).groupBy("line").agg(
            F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        for run in self.runs():
            settled = run.where(F.col("docs") >= self.min_docs).select(
                F.col("line").alias("known"), F.col("keeper").alias("known_keeper"))
            own = own.join(settled.hint("merge"), (F.col("line") == F.col("known"))
                           & (F.col("keeper") < F.col("known_keeper")), "left_anti")
        self.levels[0].append(self._write(own))
        for depth, level in enumerate(self.levels):
            if len(level) >= FANOUT:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._compacted(level)))
                level.clear()

    def _compacted(self, names: list[str]) -> DataFrame:
        """One run from several, by merge joins of the sorted runs."""
        merged = self.spark.table(names[0])
        for name in names[1:]:
            run = self.spark.table(name).select("line", F.col("docs").alias("more"), F.col("keeper").alias("other"))
            merged = merged.join(run.hint("merge"), "line", "full").select(
                "line", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"),
                F.greatest("keeper", "other").alias("keeper"))
        return merged

    def repeated(self) -> DataFrame:
        """Lines held by at least ``min_docs`` documents of all batches, and the largest id holding each."""
        names = [name for level in self.levels for name in level]
        return self._compacted(names).where(F.col("docs") >= self.min_docs)

    def close(self) -> None:
        """Take the runs out of the catalog; nothing can be added or read afterwards."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")


def _keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True):
                own = {line_key(x, min_chars) for x in text.split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                lines += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.int64())],
                                             ["doc_id", "line"])
    return keys


def _without(min_chars: int, carry: list[str]):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, gone in zip(utf8(batch.column("text")), batch.column("gone_lines").to_pylist(), strict=True):
                lines = text.split(b"\n")
                left = lines
                if gone:
                    gone = set(gone)
                    left = [x for x in lines if line_key(x, min_chars) not in gone]
                texts.append(b"\n".join(left))
                before.append(len(lines))
                dropped.append(len(lines) - len(left))
            yield output(batch, carry, {"text": pa.array(texts, pa.binary()).cast(pa.string()),
                                        "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})
    return kept


def dedup_lines(docs: DataFrame, batches: int = FANOUT, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Drop lines that ``min_docs`` or more documents hold, except in the largest ``doc_id`` holding them.

    Lines shorter than ``min_chars`` code points always stay.  ``docs`` has
    ``doc_id`` and ``text``.  The documents enter the
    runs in ``batches`` batches, as they would arrive over time; the result does
    not depend on their number.  Returns the columns named by ``carry``, ``text`` without the
    dropped lines, ``n_lines`` before and ``n_dropped``.  A null or empty text is
    one empty line; rows that repeat a ``doc_id`` are one document when lines
    are counted, and each is returned.
    """
    spark = session(docs)
    carry = [c for c in docs.columns if c in carry and c not in ("text", "n_lines", "n_dropped")]
    keys = stored(docs.select("doc_id", "text").mapInArrow(_keys(min_chars), "doc_id long, line long")
                  .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "line-keys")
    runs = LineRuns(spark, min_docs)
    for i in range(batches):
        runs.add(keys.where(F.col("batch") == i).select("line", "doc_id"))
    repeated = stored(runs.repeated(), "repeated-lines")
    runs.close()
    gone = (join_counted(keys, repeated, "line", "docs").where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("gone_lines")))
    gone = gone.withColumnRenamed("doc_id", "of_doc")
    return docs.select(*dict.fromkeys([*carry, "doc_id", "text"])).join(
        gone, F.col("doc_id") == F.col("of_doc"), "left").mapInArrow(
        _without(min_chars, carry), with_columns(docs, carry, "text string, n_lines long, n_dropped long"))
