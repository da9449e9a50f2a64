"""Byte-level BPE by tree reduction: halves are encoded apart and joined at their border.

Encoding a text gives the encodings of its halves, except near the cut.  A join
looks on both sides of the cut for the nearest place where the split pattern
ends a match whatever follows; beyond such places no token can change, so only
the text between them is encoded again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from wattspread.llm.common import session, utf8

# How the vocabulary's texts are split before merging: contractions, words, numbers, punctuation, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of PATTERN reaches over these places, and none before or after depends on the other side:
# the end of letters, the end of digits, and the end of punctuation unless a letter follows (as in 's).
BORDER = regex.compile(r"(?<=\p{L})(?=[^\p{L}\p{Cn}])|(?<=\p{N})(?=[^\p{N}\p{Cn}])|(?<=[^\s\p{L}\p{N}\p{Cn}])(?=[\s\p{N}])")

# Texts up to this many characters are encoded in one piece.
LEAF = 2048
BATCH_BYTES = 16 << 20


class Coder:
    """Encodes texts and decodes ids by the ranks in a file of base64 tokens and their ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._whole = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._tokens = {i: token for token, i in ranks.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self._whole(text)
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text`` from those of its parts before and after ``cut``."""
        reach = 32
        while not (before := list(BORDER.finditer(text, max(0, cut - reach), cut))) and reach < cut:
            reach *= 2
        start = before[-1].start() if before else 0
        after = BORDER.search(text, cut + 1)
        end = after.start() if after else len(text)
        return (left[:len(left) - self._count(reversed(left), text[start:cut])] + self._whole(text[start:end])
                + right[self._count(right, text[cut:end]):])

    def _count(self, ids: Iterator[int], text: str) -> int:
        """How many of ``ids`` make up ``text``."""
        size, n = len(text.encode()), 0
        for i in ids:
            if size <= 0:
                break
            size -= len(self._tokens[i])
            n += 1
        return n

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


@cache
def coder(path: str) -> Coder:
    """The coder of a file, read once in each process."""
    return Coder(path)


def _mapped(df: DataFrame, column: str, carry: list[str], target: str, path: str,
            change: Callable[[Coder, bytes], bytes]) -> DataFrame:
    """The columns ``carry`` and what ``change`` makes of each value of ``column``."""
    session(df).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = coder(path)
            values = pa.array([change(own, x) for x in utf8(batch.column(column))], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, carry), values], [*carry, target])

    kept = df.select(*dict.fromkeys([*carry, column]))
    return kept.mapInArrow(convert, kept.select(*carry).schema.add(target, "binary"))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The token ids of each whole text, as ``doc_id`` and ``ids`` (little-endian unsigned 32-bit).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and rows
    that repeat an id are encoded each.  A null or empty text has no ids.
    Strings that name special tokens are ordinary text.  The file of ranks must
    be readable on the executors.
    """
    def ids(own: Coder, text: bytes) -> bytes:
        return np.array(own.encode(text.decode()), "<u4").tobytes()
    return _mapped(docs, "text", ["doc_id"], "ids", ranks_path, ids)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``bytes`` its ids stand for; null or no ids give none."""
    def text(own: Coder, ids: bytes) -> bytes:
        return own.decode(np.frombuffer(ids, "<u4"))
    return _mapped(encoded, "ids", ["doc_id", "ids"], "bytes", ranks_path, text)
