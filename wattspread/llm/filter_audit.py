"""How text filters interact: what each one removes, alone, after others and in every order.

Documents are reduced to light rows once: which plain filters they fail, and a
digest of the whole text.  A counting Bloom filter over the digests clears the
texts that certainly occur once.  Only the others are shuffled by digest, to
find the smallest id of each text.  What is left are counts per set of failed
filters, which add up to every figure of every filter order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.llm.common import session, stored, utf8

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

# The Bloom filter has this many cells for each document, up to MOST_CELLS (128 MB as bits).
# Beyond that more single texts are shuffled by digest; results stay the same.
CELLS_PER_TEXT = 16
MOST_CELLS = 1 << 30
HASHES = 3
# Cells that lie together in one bitmap, as Spark's bitmap functions cut them.
BITMAP_CELLS = 32_768


def _failures(text: bytes, n_chars: int) -> int:
    """The plain filters that a text fails, as bits."""
    words = text.split()
    return ((len(words) < 200)
            + 2 * (100 * len(set(words)) < 50 * len(words))
            + 4 * (100 * (len(text) - len(text.translate(None, UPPER))) > 2 * n_chars)
            + 8 * (len(text.translate(None, SYMBOLS)) < len(text)))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        failed = [_failures(text, n) for text, n in zip(utf8(batch.column("text")), lengths, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), batch.column("digest")],
            ["doc_id", "part", "failed", "digest"])


def _cells(n_cells: int) -> list:
    """The cells that a digest counts in."""
    return [F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(n_cells)) for i in range(HASHES)]


def possible_repeats(marks: DataFrame, n_rows: int) -> DataFrame:
    """``marks`` with ``again``: false where the ``digest`` certainly occurs in no other row.

    Each task counts its own cells, Spark adds the counts up, and the cells
    counted twice or more go to all tasks as bitmaps of bounded size.
    """
    spark = marks.sparkSession
    n_cells = min(MOST_CELLS, max(BITMAP_CELLS, CELLS_PER_TEXT * n_rows))
    shared = (marks.select(F.explode(F.array_distinct(F.array(*_cells(n_cells)))).alias("cell")).groupBy("cell").count()
              .where("count > 1").groupBy(F.expr("bitmap_bucket_number(cell + 1)").alias("bucket"))
              .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell + 1))").alias("bits")))
    table = np.zeros((n_cells // BITMAP_CELLS + 1) * BITMAP_CELLS // 8, np.uint8)
    for row in shared.collect():
        table[(row.bucket - 1) * BITMAP_CELLS // 8:][:len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    held = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def again(*cells: pd.Series) -> pd.Series:
        places = [cell.to_numpy() for cell in cells]
        return pd.Series(np.all([held.value[at >> 3] >> (at & 7) & 1 for at in places], axis=0))

    return marks.withColumn("again", again(*_cells(n_cells)))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part``, set of ``failed`` filters (bits, A is 1) and label: ``n``, of them ``good`` and ``toxic``."""
    session(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    marks = stored(docs.select(
        "doc_id", F.coalesce(F.col("source"), F.lit("")).alias("part"), text.alias("text"), F.sha2(text, 256).alias("digest"))
        .mapInArrow(_judge, "doc_id long, part string, failed int, digest string"), "filter-marks")
    marks = stored(possible_repeats(marks, marks.count()), "filter-repeats")
    first = marks.where("again").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    repeats = marks.where("again").join(first.withColumn("is_first", F.lit(True)), ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.when(
            F.col("is_first") | F.col("doc_id").isNull(), F.col("failed")).otherwise(F.col("failed") + REPEATED).alias("failed"))
    known = labels.groupBy("doc_id").agg(F.max(F.expr("coalesce(quality = 1, false)")).alias("good"),
                                         F.max(F.expr("coalesce(toxic = 1, false)")).alias("toxic"))
    return marks.where("not again").select("doc_id", "part", "failed").union(repeats).join(known, "doc_id", "left").groupBy(
        "part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each source, in all 120 orders.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored.  A null text or source
    counts as empty.  Words are parted by ASCII white space.  A text fails

    - A with fewer than 200 words,
    - B if fewer than half of its words are distinct,
    - C if more than 2% of its characters are A to Z,
    - D if it holds one of ``#$%&*|``,
    - E if a smaller ``doc_id`` has the same text; rows that share their id, or
      have none, are no copies of each other.

    A document with several labels is good or toxic if one of them says so.

    Returns one row per ``part`` (source), ``filter_order`` and ``step`` (1 to 5)
    with counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but were gone), ``unique_fails`` (fail no
    other), ``good_lost`` and ``toxic_lost`` (labelled ones among the removed),
    and ``shapley``: removed by that filter, summed over all orders.  No
    documents give no rows.
    """
    steps = []
    for order in permutations(FILTERS):
        gone = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append((len(steps), "".join(order), step, bit, gone))
            gone |= bit
    plan = docs.sparkSession.createDataFrame(steps, "turn int, filter_order string, step int, own int, earlier int")
    counts = failure_counts(docs, labels).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))))

    def total(condition: str, column: str = "n"):
        return F.sum(F.when(F.expr(condition), F.col(column)).otherwise(0))

    # A filter removes a document in 120 / (filters it fails) of the orders: those that apply it before the others.
    first_in = F.expr("120 div bit_count(failed)")
    removed = "(failed & own) > 0 and (failed & earlier) = 0"
    return counts.join(F.broadcast(plan), "turn").groupBy("part", "filter_order", "step").agg(
        total("(failed & (own | earlier)) = 0").alias("kept"),
        total(removed).alias("removed"),
        total("(failed & own) > 0 and (failed & earlier) > 0").alias("redundant"),
        total("failed = own").alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(F.expr("(failed & own) > 0"), F.col("n") * first_in).otherwise(0)).alias("shapley"))
