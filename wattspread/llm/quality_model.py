"""Document quality from weak labels.

Simple labellers vote good, bad or nothing on every document.  Their overlap
tells how accurate each is (expectation-maximisation over the vote patterns of
all documents), and the posterior labels train a linear scorer over hashed
character trigrams, which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.llm.common import lists, output, session, stored, utf8, with_columns

BUCKETS = 1 << 16
# Documents that train the scorer; the labellers' accuracies come from all documents.
TRAINING_DOCS = 2000
# The largest share of good documents that a labeller is believed to condemn.
FALSE_ALARMS = 0.002

_BLANK = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_UPPER = np.arange(65, 91)
_LOWER = np.arange(97, 123)
_SYMBOL = np.frombuffer(b"#*$%&|<>@^~=+{}[]\\_", np.uint8)
_CALL = np.frombuffer(b"!?", np.uint8)
# Bytes that go on with a character, and bytes that begin one of a script without blanks (Chinese, Japanese, Thai and
# its neighbours), where two characters count as a word.
_MORE = np.arange(0x80, 0xC0)
_UNSPACED = np.array([0xE0, *range(0xE3, 0xEA)])
# Each labeller: a measure, the value up to which it votes good, and the value from which it votes bad.
# A text free of one defect may have another, so most labellers never vote good.
NEVER = -1.0
LABELLERS = {
    "symbols per word": (NEVER, 0.3),
    "share of capitals": (NEVER, 0.5),
    "exclamation and question marks per word": (NEVER, 0.3),
    "distance of the mean word length from six": (3.0, 8.0),
    "missing words (of twenty)": (0.0, 15.0),
    "share of bytes that are no letters, digits or blanks": (NEVER, 0.2),
    "share of words equal to the one before": (NEVER, 0.15),
}


def _repeats(text: bytes) -> float:
    """The share of words that equal the word before them."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / max(len(words), 1)


def _votes(texts: list[bytes]) -> np.ndarray:
    """1 (good), -1 (bad) or 0 of each labeller for each text."""
    h = np.stack([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).astype(float)
    blanks, upper, lower = h[:, _BLANK].sum(1), h[:, _UPPER].sum(1), h[:, _LOWER].sum(1)
    size = np.maximum(h.sum(1), 1)
    words = np.where(h.sum(1) > blanks, blanks + 1 + h[:, _UNSPACED].sum(1) // 2, 0)
    per = np.maximum(words, 1)
    measures = np.stack([
        h[:, _SYMBOL].sum(1) / per, upper / np.maximum(upper + lower, 1), h[:, _CALL].sum(1) / per,
        np.abs((size - h[:, _MORE].sum(1) - blanks) / per - 6), np.maximum(20 - words, 0),
        1 - (blanks + upper + lower + h[:, 48:58].sum(1) + h[:, 128:].sum(1)) / size, np.array([_repeats(t) for t in texts])], 1)
    good, bad = np.array(list(LABELLERS.values())).T
    return (measures <= good).astype(np.int8) - (measures >= bad).astype(np.int8)


def _buckets(text: bytes) -> np.ndarray:
    b = np.frombuffer(b"\n" + text + b"\n", np.uint8).astype(np.uint32)
    return ((b[:-2] * np.uint32(40503) + b[1:-1] * np.uint32(2057) + b[2:]) & np.uint32(BUCKETS - 1)).astype(np.int32)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            votes = _votes(list(utf8(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(votes.tolist(), pa.list_(pa.int8()))],
                                             ["doc_id", "votes"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            texts = list(utf8(batch.column("text")))
            found = [np.unique(_buckets(t), return_counts=True) for t in texts]
            found = [(np.append(b, BUCKETS), np.append(n / max(n.sum(), 1), _repeats(t)))
                     for (b, n), t in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_votes(texts).tolist(), pa.list_(pa.int8())), lists([b for b, _ in found], pa.int32()),
                 lists([n for _, n in found], pa.float32())], ["votes", "buckets", "shares"])


class LabelModel:
    """Accuracies of labellers that vote 1, -1 or 0, estimated from how they agree."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 100):
        good = np.where((patterns < 0).any(1), 0.1, 0.9)
        for _ in range(rounds):
            # Add-one smoothing keeps a labeller that never errs from deciding alone.
            weights = np.stack([(1 - good) * counts, good * counts])
            self.prior = (weights.sum(1) + 1) / (counts.sum() + 2)
            self.chances = np.stack([(weights @ (patterns == v) + 1) / (weights.sum(1)[:, None] + 3) for v in (-1, 0, 1)], 2)
            # Each labeller looks for one kind of defect, so it condemns few good documents but misses many bad ones.
            self.chances[1, :, 0] = np.minimum(self.chances[1, :, 0], FALSE_ALARMS)
            good = self.posterior(patterns)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a document with these votes is good."""
        logs = np.log(self.prior)[None] + np.stack(
            [np.log(c[np.arange(votes.shape[1]), votes + 1]).sum(1) for c in self.chances], 1)
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))


def _trained(rows: pa.Table, model: LabelModel, rounds: int = 200, rate: float = 2.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer on trigram shares and repeated words, by Adam on all training documents at once."""
    target = model.posterior(np.array(rows["votes"].to_pylist(), int))
    buckets = rows["buckets"].combine_chunks()
    bucket, share = buckets.flatten().to_numpy(), rows["shares"].combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(target), dtype=np.int32), buckets.value_lengths().to_numpy())
    w, m, v, bias = np.zeros(BUCKETS + 2), np.zeros(BUCKETS + 2), np.zeros(BUCKETS + 2), 0.0
    for i in range(1, rounds + 1):
        score = np.bincount(row, share * w[bucket], len(target)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - target) / len(target)
        slope = np.append(np.bincount(bucket, share * error[row], BUCKETS + 1), error.sum()) + 1e-7 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= rate * (m / (1 - 0.9 ** i)) / (np.sqrt(v / (1 - 0.99 ** i)) + 1e-6)
        bias = w[-1]
    return w[:-1].astype(np.float32), float(bias)


def quality_model(docs: DataFrame, min_score: float = 0.5, training_docs: int = TRAINING_DOCS,
                  carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every document's quality from 0 to 1 and say which to keep.

    ``docs`` has ``doc_id`` and ``text``.  Returns the columns named by
    ``carry`` with ``score`` and ``kept`` (``min_score`` or more), one row per
    input row.  A null or empty text is bad.  The scorer is trained on the
    ``training_docs`` documents with the smallest hashes of their ids.
    """
    session(docs)
    carry = tuple(c for c in docs.columns if c in carry and c not in ("score", "kept"))
    patterns = docs.select("doc_id", "text").mapInArrow(_labelled, "doc_id long, votes array<tinyint>").groupBy("votes").count().collect()
    if not patterns:
        return docs.select(*carry, F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    model = LabelModel(np.array([r["votes"] for r in patterns], int), np.array([r["count"] for r in patterns], float))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    rows = stored(sample.mapInArrow(_features, "votes array<tinyint>, buckets array<int>, shares array<float>"),
                  "training").toArrow()
    weights, bias = _trained(rows, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([weights[_buckets(t)].mean() + weights[BUCKETS] * _repeats(t) + bias if t.split(None, 1) else -np.inf
                               for t in utf8(batch.column("text"))], float)
            scores = 1 / (1 + np.exp(-np.clip(scores, -500, 500)))
            yield output(batch, carry, {"score": pa.array(scores), "kept": pa.array(scores >= min_score)})

    return docs.select("text", *(c for c in carry if c != "text")).mapInArrow(
        scored, with_columns(docs, carry, "score double, kept boolean"))
