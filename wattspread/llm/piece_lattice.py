"""N-best segmentation of text into the pieces of a SentencePiece model, and decoding.

A forward Viterbi pass gives the best score of every prefix.  These scores are
exact heuristics for a backward A-star search, which therefore finds the best
segmentations in order.  They also tell how much a word's second choice costs,
so only words whose other segmentations can be among a text's best are searched.
"""

from __future__ import annotations

import heapq
import re
from bisect import insort
from collections.abc import Iterator
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattspread.llm.common import session, utf8

SPACE = "▁"
# Distinct words that a task keeps solved, and bytes of text that it takes in at once.
CACHED = 100_000
BATCH_BYTES = 4 << 20
# Words up to this length are scored side by side, so many at a time; longer ones one by one.
LONG_WORD = 64
SIDE_BY_SIDE = 20_000
BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Lattice:
    """The pieces of one model with their ids and scores."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(names)) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
        self.pieces = {names[i]: (_packed([i]), model.get_score(i)) for i in plain}
        self.bytes = {int(BYTE.fullmatch(names[i])[1], 16): i for i in range(len(names)) if model.is_byte(i)}
        self.unknown = model.unk_id()
        # Every ending of a piece: the piece that it is itself, or an empty tuple.
        self.tails = {name[i:]: () for name in self.pieces for i in range(len(name))} | self.pieces
        # A character outside the vocabulary costs more than any piece.
        self.penalty = min(s for _, s in self.pieces.values() if s > -1e6) - 10
        # Where no piece runs from a word into the next one, or over a line end, words can be solved apart.
        apart = not any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces)
        self.part = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else r"(?s:.+)")

        # The pieces as a tree: a state for each beginning of a piece, and a sorted key for each step from state to state.
        states, steps = {"": 0}, {}
        for name in self.pieces:
            for end in range(1, len(name) + 1):
                if name[:end] not in states:
                    states[name[:end]] = len(states)
                    steps[states[name[:end - 1]] << 21 | ord(name[end - 1])] = states[name[:end]]
        self.steps = np.array([*sorted(steps), np.iinfo(np.int64).max])
        self.reached = np.array([steps.get(k, 0) for k in self.steps.tolist()])
        self.worth = np.array([self.pieces[x][1] if x in self.pieces else -inf for x in states])
        self.ids = np.array([int.from_bytes(self.pieces[x][0], "little") if x in self.pieces else 0 for x in states], "<u4")
        self.depth = np.array([len(x) for x in states])
        self.ordinary = re.compile(f"[{re.escape(''.join(x for x in self.pieces if len(x) == 1))}]{{1,{LONG_WORD}}}")

    def solve(self, words: list[str]) -> dict[str, tuple[bytes, float, float]]:
        """The ids and score of each word's best segmentation, and how much more the second best costs."""
        words = sorted(words, key=len, reverse=True)
        apart = [w for w in words if not self.ordinary.fullmatch(w)]
        solved = {}
        for word in apart:
            (score, ids), *others = self.best(word, 2)
            solved[word] = ids, score, score - others[0][0] if others else inf
        words = [w for w in words if w not in solved]
        for i in range(0, len(words), SIDE_BY_SIDE):
            solved |= self._side_by_side(words[i:i + SIDE_BY_SIDE])
        return solved

    def _side_by_side(self, words: list[str]) -> dict[str, tuple[bytes, float, float]]:
        """``solve`` for words of known characters, longest first: a forward pass over all of them, then back."""
        sizes, column = np.array([len(w) for w in words]), np.arange(len(words))
        longest = len(words[0])
        chars = np.ascontiguousarray(np.array(words, f"<U{longest}").view(np.uint32).reshape(-1, longest).T).astype(np.int64)
        longer = np.searchsorted(-sizes, -np.arange(longest + 1))  # how many words go on after each length
        best, second = np.full((2, longest + 1, len(words)), -inf)
        last, best[0] = np.zeros(best.shape, np.int32), 0
        for start in range(longest):
            at, end = column[:longer[start]], start
            state = np.zeros(len(at), np.int64)
            while len(at):
                key = state << 21 | chars[end][at]
                step = np.searchsorted(self.steps, key)
                there = self.steps[step] == key
                at, state, end = at[there], self.reached[step[there]], end + 1
                total, top = best[start][at] + self.worth[state], best[end][at]
                second[end][at] = np.maximum(second[end][at], np.minimum(total, top))
                best[end][at] = np.maximum(total, top)
                more = total > top
                last[end][at[more]] = state[more]
                on = np.searchsorted(at, longer[end])
                at, state = at[:on], state[:on]
        # A second choice leaves the best path at one of its nodes, so it costs the least difference on that path.
        gap, first, end, at = np.full(len(words), inf), np.full(len(words), longest), sizes.copy(), column
        ids = np.zeros((len(words), longest), "<u4")
        while len(at):
            state = last[end[at], at]
            gap[at] = np.minimum(gap[at], best[end[at], at] - second[end[at], at])
            first[at] -= 1
            ids[at, first[at]] = self.ids[state]
            end[at] -= self.depth[state]
            at = at[end[at] > 0]
        raw, width = ids.tobytes(), 4 * longest
        return {word: (raw[i * width + 4 * f:(i + 1) * width], score, g) for i, (word, f, score, g) in enumerate(
            zip(words, first.tolist(), best[sizes, column].tolist(), gap.tolist(), strict=True))}

    def best(self, text: str, count: int) -> list[tuple[float, bytes]]:
        """The ``count`` best segmentations of ``text`` as (score, ids), best first; fewer if there are fewer."""
        best, ending, get = [0.0], [()], self.tails.get
        for end in range(1, len(text) + 1):
            edges, top = [], -inf
            for start in range(end - 1, -1, -1):
                piece = get(text[start:end])
                if piece:
                    total = best[start] + piece[1]
                    edges.append((total, start, piece))
                    if total > top:
                        top = total
                elif piece is None:
                    break
            if text[end - 1] not in self.pieces:
                total = best[end - 1] + self.penalty
                edges.append((total, end - 1, (self._spelled(text[end - 1]), self.penalty)))
                top = max(top, total)
            ending.append(edges)
            best.append(top)
        # The heuristic is exact: every open path can be finished at its estimated score.  So no more paths
        # than there are results still to find need to stay open.
        found, order = [], 0
        queue = [(-best[-1], 0, len(text), 0.0, b"")]
        while queue and len(found) < count:
            cost, _, end, after, ids = queue.pop(0)
            if not end:
                found.append((-cost, ids))
                continue
            room = count - len(found)
            for total, start, piece in ending[end]:
                cost = -(total + after)
                if len(queue) < room or cost < queue[-1][0]:
                    order += 1
                    insort(queue, (cost, order, start, piece[1] + after, piece[0] + ids))
                    del queue[room:]
        return found

    def _spelled(self, character: str) -> bytes:
        """The byte pieces of a character outside the vocabulary, or the unknown piece if the model lacks them."""
        ids = [self.bytes.get(b, self.unknown) for b in character.encode()]
        return _packed(ids if self.unknown not in ids else [self.unknown])


def piece_texts(path: str) -> list[bytes]:
    """The bytes that each id of a model stands for; control pieces and the unknown piece stand for none."""
    from sentencepiece import SentencePieceProcessor

    model, texts = SentencePieceProcessor(model_file=path), []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(BYTE.fullmatch(name)[1], 16)]))
        else:
            texts.append(b"" if model.is_unknown(i) or model.is_control(i) else name.replace(SPACE, " ").encode())
    return texts


def _combined(options: list[list[tuple[float, int]]], count: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``count`` cheapest ways to take one (cost, choice) from each list."""
    ways = [(0.0, ())]
    for own in options:
        ways = heapq.nsmallest(count, ((a + b, (*way, n)) for a, way in ways for b, n in own))
    return ways


def _encoder(path: str, count: int):
    held: list[Lattice] = []
    known: dict[str, tuple[bytes, float, float]] = {}
    changes: dict[str, list[tuple[float, bytes]]] = {}

    def others(part: str) -> list[tuple[float, bytes]]:
        """The next best segmentations of ``part``: what each costs more than the best, and its ids."""
        if part not in changes:
            ids, score, _ = known[part]
            changes[part] = [(score - s, x) for s, x in held[0].best(part, count) if x != ids][:count - 1]
        return changes[part]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            held.append(Lattice(path))
        for batch in batches:
            texts = [raw.decode("utf-8", "replace") for raw in utf8(batch.column("text"))]
            split = [held[0].part.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
            words = set().union(*split)
            new = words.difference(known)
            if len(known) + len(new) > CACHED:
                for held_words in (known, changes):
                    for word in held_words.keys() - words:
                        del held_words[word]
            known.update(held[0].solve(list(new)))
            rows = []
            for doc_id, parts in zip(batch.column("doc_id").to_pylist(), split, strict=True):
                ids, scores, gaps = zip(*map(known.__getitem__, parts), strict=True) if parts else ((), (), ())
                score, gaps = sum(scores), np.array(gaps)
                # Only the parts whose second choice costs least can be changed in the best results.
                near = np.flatnonzero(np.isfinite(gaps))
                near = near[np.argsort(gaps[near], kind="stable")[:count - 1]].tolist()
                choices = [others(parts[i]) for i in near]
                options = [[(0.0, -1), *((cost, n) for n, (cost, _) in enumerate(own))] for own in choices]
                # What lies between these parts is the same in all results.
                at = sorted(range(len(near)), key=near.__getitem__)
                starts, ends = [0, *(near[k] + 1 for k in at)], [*(near[k] for k in at), len(ids)]
                between = [b"".join(ids[start:end]) for start, end in zip(starts, ends, strict=True)]
                for rank, (cost, way) in enumerate(_combined(options, count)):
                    own = [choices[k][way[k]][1] if way[k] >= 0 else ids[near[k]] for k in at]
                    rows.append((doc_id, rank + 1, score - cost, b"".join(chain(*zip(between, own, strict=False), between[-1:]))))
            columns = zip(*rows, strict=True) if rows else ([],) * 4
            kinds = (pa.int64(), pa.int32(), pa.float64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "rank", "score", "ids"])
    return encode


def encode_nbest(docs: DataFrame, model_path: str, count: int = 2) -> DataFrame:
    """The ``count`` best segmentations of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``rank`` from 1, ``score`` (sum of piece scores) and ``ids``
    (little-endian unsigned 32-bit).  A text with fewer segmentations has fewer
    rows; a null or empty text has one without ids.  Characters outside the
    vocabulary become byte pieces.  In a BPE model the scores are merge ranks, so the
    best segmentation need not be the one that its merges give.  Texts are taken as they are, without the
    model's character normalisation, so that decoding gives them back.
    """
    session(docs).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(model_path, count), "doc_id long, rank int, score double, ids binary")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``rank``, ``score``, ``ids``) with the ``text`` that the ids stand for."""
    held: list[pa.Array] = []

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            held.append(pa.array(piece_texts(model_path), pa.large_binary()))
        for batch in batches:
            # The pieces that Arrow takes lie one after the other, so their bytes are the text.
            texts = [(held[0].take(pa.array(np.frombuffer(ids, "<u4"))).buffers()[2].to_pybytes()[1:] if ids else b"").decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    session(encoded)
    return encoded.select("doc_id", "rank", "score", "ids").mapInArrow(
        decoded, "doc_id long, rank int, score double, ids binary, text string")
