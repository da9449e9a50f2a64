"""Quality rules from how often a line occurs across the documents of one host.

Navigation, notices and other site furniture recur on many documents of a host
while prose does not.  Lines are hashed after normalisation, distinct documents
are counted per host and line, lines above the limits are removed, and a
document that is left with too little is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattspread.llm.common import covered, fingerprints, session, stored, utf8, windows

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"

PROFILE = (
    "doc_id long, host string, content long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, lines array<struct<line: long, words: int>>"
)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _profile(text: bytes) -> tuple:
    words = text.split()
    grams = windows(fingerprints(words), REPEAT_WINDOW)
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = int(covered(np.flatnonzero(np.isin(grams, twice)), REPEAT_WINDOW, len(words)).sum()) if len(twice) else 0
    seen, dups, lines = set(), 0, {}
    for line in text.split(b"\n"):
        if parts := line.split():
            dups += line in seen
            seen.add(line)
            key = _signed(xxh3_64_intdigest(b" ".join(parts).lower()))
            lines[key] = lines.get(key, 0) + len(parts)
    chars = len(text.decode("utf-8", "replace")) - sum(text.count(c) for c in BLANKS)
    return (_signed(xxh3_64_intdigest(text)), len(words), chars, sum(text.count(c) for c in SYMBOLS), dups, repeated,
            [{"line": k, "words": n} for k, n in lines.items()])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_profile(text) for text in utf8(batch.column("text"))]
        content, n_words, chars, symbols, dups, repeats, lines = zip(*rows, strict=True) if rows else ([],) * 7
        kind = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *(pa.array(x, pa.int64()) for x in
             (content, n_words, chars, symbols, dups, repeats)), pa.array(lines, kind)],
            ["doc_id", "host", "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])


def line_frequency_rules(docs: DataFrame, host: str = "source", min_docs: int = 20, min_share: float = 0.05,
                         min_left: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """Judge documents by what is left after removing the lines that recur on their host.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``host``; other
    columns are ignored.  A line recurs if at least ``min_docs`` documents of its
    host hold it and they are more than ``min_share`` of the host's documents;
    exact copies of a document count once, so that duplication alone never
    makes a line site furniture.  A document is depleted if less than
    ``min_left`` of its words is left.

    Returns the verdicts (``doc_id``, counts, ``base_failed``, ``n_left``,
    ``kept``) with one row per input row, and the recurring lines (``host``,
    ``line``, ``docs``).  A null text counts as empty, a null host is a host of
    its own, and repeated rows each get the same verdict.
    """
    session(docs)
    profiles = stored(docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
                      .mapInArrow(_profiles, PROFILE), "line-profiles")
    sizes = profiles.groupBy("host", "content").agg(F.lit(1)).groupBy("host").agg(F.count("*").alias("host_docs"))
    lines = profiles.select("host", "content", "doc_id", F.explode("lines").alias("l")).select(
        "host", "content", "doc_id", "l.line", "l.words")
    recurring = stored(
        lines.groupBy("host", "line", "content").agg(F.lit(1)).groupBy("host", "line").agg(F.count("*").alias("docs"))
        .where(F.col("docs") >= min_docs).join(sizes, "host").where(F.col("docs") > min_share * F.col("host_docs"))
        .select("host", "line", "docs"), "recurring-lines")
    removed = (lines.join(recurring, ["host", "line"]).select("content", "host", "line", "words").distinct()
               .groupBy("host", "content").agg(F.sum("words").alias("n_gone")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_gone", F.lit(0))
    verdicts = profiles.drop("lines").join(removed, ["host", "content"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("n_words"))).alias("kept"), left.alias("n_left"))
    return verdicts, recurring


def without_recurring_lines(docs: DataFrame, recurring: DataFrame, host: str = "source") -> DataFrame:
    """The texts of ``docs`` without the lines found by :func:`line_frequency_rules`."""
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, gone in zip(utf8(batch.column("text")), batch.column("gone").to_pylist(), strict=True):
                gone = set(gone or ())
                texts.append(b"\n".join(x for x in text.split(b"\n") if not gone or _signed(
                    xxh3_64_intdigest(b" ".join(x.split()).lower())) not in gone).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    session(docs)
    rows = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    lines = rows.select("doc_id", "host", "text").mapInArrow(_profiles, PROFILE).select(
        "doc_id", "host", F.explode("lines.line").alias("line"))
    gone = lines.join(recurring, ["host", "line"]).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    return rows.join(gone, "doc_id", "left").select("doc_id", "text", "gone").mapInArrow(
        cleaned, "doc_id long, text string")
