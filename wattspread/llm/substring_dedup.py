"""Passages that occur more than once in a corpus, found by hashed windows of words.

Sampled anchors tell in which places of a document a long repeat is possible at
all; the word windows at these places are then counted over the whole corpus.
Joined, the windows that occur elsewhere are the long factors that relative
Lempel-Ziv parsing of each document against all others would find, but no
document is factored greedily: every window is decided on its own, so a
passage never covers words that repeat only across the border of two sources.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattspread.llm.common import covered, fingerprints, join_counted, lists, output, session, stored, utf8, windows, with_columns

WINDOW = 35
ANCHOR = 8
WORD = re.compile(rb"([^ \t-\r]+)")


def _anchors(prints: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The short-gram fingerprints, and for each window the smallest of those inside it.

    Equal windows have equal anchors wherever they stand.
    """
    grams = windows(prints, anchor)
    least, width, span = grams, 1, window - anchor + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return grams, np.minimum(least[:len(grams) - span + 1], least[span - width:])


def _index(window: int, anchor: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document its word count, a key of its word sequence, and its anchors; one found twice comes twice."""
        for batch in batches:
            counts, keys, found = [], [], []
            for text in utf8(batch.column("text")):
                prints = fingerprints(text.split())
                counts.append(len(prints))
                keys.append(xxh3_64_intdigest(prints.tobytes()))
                if len(prints) < window:
                    found.append(np.empty(0, np.int64))
                    continue
                grams, least = _anchors(prints, window, anchor)
                own, ordered = np.unique(least), np.sort(grams)
                again = np.searchsorted(ordered, own, "right") - np.searchsorted(ordered, own, "left") > 1
                found.append(np.concatenate([own, own[again]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)),
                 lists(found, pa.int64())], ["doc_id", "n_words", "sequence", "anchors"])
    return index


def _candidates(window: int, anchor: int):
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of each document whose anchor also occurs elsewhere."""
        for batch in batches:
            ids, starts, prints_out = [], [], []
            for doc_id, text, shared in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")),
                                            batch.column("shared"), strict=True):
                prints = fingerprints(text.split())
                _, least = _anchors(prints, window, anchor)
                at = np.flatnonzero(np.isin(least, shared.values.to_numpy().view(np.uint64)))
                ids.append(np.full(len(at), doc_id, np.int64))
                starts.append(at.astype(np.int32))
                prints_out.append(windows(prints, window)[at].view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (prints_out, ids, starts)],
                                                 ["window", "doc_id", "start"])
    return candidates


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words that are ``gone``; of the blanks around a cut, those with more line ends stay."""
    if gone.all():
        return b""
    parts, out, at = WORD.split(text), [], 0  # blanks and words in turn
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    for i, j in zip(edges[::2], edges[1::2], strict=True):
        out += parts[at:2 * i]
        before, after = parts[2 * i], parts[2 * j]
        at = 2 * j
        if i == 0 or j < len(gone) and before.count(b"\n") >= after.count(b"\n"):
            parts[at] = before
    return b"".join(out + parts[at:])


def _without(window: int, carry: list[str]):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, copied, starts in zip(utf8(batch.column("text")), batch.column("is_copy").to_pylist(),
                                            batch.column("copied_starts"), strict=True):
                words = text.split()
                counts.append(len(words))
                if copied:
                    removed.append(len(words))
                    text = b""
                elif starts.is_valid:
                    gone = covered(starts.values.to_numpy().astype(np.int64), window, len(words))
                    removed.append(int(gone.sum()))
                    text = _cut(text, gone)
                else:
                    removed.append(0)
                texts.append(text)
            yield output(batch, carry, {"text": pa.array(texts, pa.binary()).cast(pa.string()),
                                        "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})
    return kept


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` other rows hold too."""
    counts = stored(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), f"repeated-{key}s")
    return join_counted(rows, counts, key, "n")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR,
                             carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``.  Words are runs without ASCII blanks,
    compared unchanged; "anywhere else" includes the same document, and all
    runs are judged on the input.  Returns the columns named by ``carry``,
    ``text`` (as it was, but for the words removed), ``n_words`` before and
    ``n_removed``.  A null text has no words.  Rows are documents: a repeated
    row is a copy, and all its long runs go.
    """
    session(docs)
    carry = [c for c in docs.columns if c in carry and c not in ("text", "n_words", "n_removed")]
    full, docs = docs, docs.select("doc_id", "text")
    index = stored(docs.mapInArrow(_index(window, anchor), "doc_id long, n_words long, sequence long, anchors array<long>"),
                   "anchors")
    # Of documents with the same words, one stands for all in the index.
    copies = stored(index.where(F.col("n_words") >= window).groupBy("sequence").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("first")).where("rows > 1"), "copies")
    copied = index.join(copies, "sequence").select("doc_id", F.col("doc_id").eqNullSafe(F.col("first")).alias("stands"))
    others = copied.where("not stands").select("doc_id")
    places = stored(index.join(others, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor")), "places")
    routed = _repeated(places, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    found = stored(docs.join(routed, "doc_id").mapInArrow(
        _candidates(window, anchor), "window long, doc_id long, start int"), "windows")
    starts = _repeated(found, "window").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    marks = copied.select("doc_id", F.lit(True).alias("copied")).distinct()
    spans = starts.join(marks, "doc_id", "full").select(
        F.col("doc_id").alias("of_doc"), F.col("copied").alias("is_copy"), F.col("starts").alias("copied_starts"))
    return full.select(*dict.fromkeys([*carry, "doc_id", "text"])).join(
        spans, F.col("doc_id") == F.col("of_doc"), "left").mapInArrow(
        _without(window, carry), with_columns(full, carry, "text string, n_words long, n_removed long"))
