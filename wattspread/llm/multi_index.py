"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells.  Each
vector is stored in the cell of its nearest codewords and searches the cells
around it that can come near enough.  How near that is follows from a sample of
vectors compared with all others, so that the search reaches its target recall;
cosines are then computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspread.llm.common import session, stored
from wattspread.llm.components import components

SAMPLE = 20_000
CELL = 128
BLOCK = 512
# Pairs of blocks that a task compares at once.
BLOCKS_AT_ONCE = 16
# Least share of the largest possible squared distance of two similar vectors within which cells are searched.
# 1.0 provably misses no pair; the difference of two similar vectors is mostly spread over all their
# components, so cells much nearer than that hold nearly all partners.
REACH = 0.25
# The share grows in STEPS until QUERIES sampled vectors would find this part of their partners on average.
RECALL = 0.99
QUERIES = 1000
STEPS = 100


def _codebook(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        home = (-2 * x @ centres.T + (centres ** 2).sum(1)).argmin(1)
        for i in np.unique(home):
            centres[i] = x[home == i].mean(0)
    return centres


def _units(vectors: list[bytes], dims: int) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), np.float64).reshape(-1, dims)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _valid(dims: int):
    def valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Usable vectors as doubles, shorter ones ended by zeros; others as null."""
        for batch in batches:
            out = []
            for row in batch.column("embedding").to_pylist():
                x = np.zeros(dims)
                if row is not None and None not in row:
                    x[:len(row)] = row
                    top = np.abs(x).max(initial=0.0)
                    if np.isfinite(top) and top > 0:
                        out.append((x / top if not 1e-100 < top < 1e100 else x).tobytes())
                        continue
                out.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "vector"])
    return valid


def _borders(x: np.ndarray, books: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each half of the vectors, their nearest codewords, and the squared distances to the borders of all others."""
    half, homes, bounds = x.shape[1] // 2, [], []
    for part, book in zip((x[:, :half], x[:, half:]), books, strict=True):
        square = (book ** 2).sum(1)
        gap = np.sqrt(np.maximum(square[:, None] + square - 2 * book @ book.T, 0)) + 1e-12
        far = (part ** 2).sum(1)[:, None] - 2 * part @ book.T + square
        home = far.argmin(1)
        border = (far - far[np.arange(len(far)), home][:, None]) / (2 * gap[home])
        border[np.arange(len(far)), home] = 0
        bounds.append(np.maximum(border, 0) ** 2)
        homes.append(home)
    return homes, bounds


def _steps(books: list[np.ndarray], dims: int, ids: np.ndarray, queries: np.ndarray, least: float):
    """For sampled vectors, how many partners they find at each step of the search's reach."""
    first, second = _borders(queries, books)[1]

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _units(batch.column("vector").to_pylist(), dims)
            homes = _borders(x, books)[0]
            query, other = np.nonzero((queries @ x.T >= least) & (ids[:, None] != batch.column("vec_id").to_numpy()))
            need = first[query, homes[0][other]] + second[query, homes[1][other]]
            step = np.clip(np.ceil(need / (2 * (1 - least) + 1e-9) * STEPS), 0, STEPS).astype(np.int64)
            found, n = np.unique(query * (STEPS + 1) + step, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found // (STEPS + 1)), pa.array(found % (STEPS + 1)), pa.array(n.astype(np.int64))],
                                             ["query", "step", "n"])
    return steps


def _reach(found: DataFrame, recall: float) -> float:
    """The least reach at which the sampled vectors find the share ``recall`` of their partners on average."""
    totals = found.groupBy("query").agg(F.sum("n").alias("total"))
    shares = np.zeros(STEPS + 1)
    for step, share in found.join(totals, "query").groupBy("step").agg(F.sum(F.col("n") / F.col("total"))).collect():
        shares[step] = share
    return int(np.argmax(shares.cumsum() >= recall * shares.sum() - 1e-9)) / STEPS


def _cells(books: list[np.ndarray], dims: int, span: float):
    """For each vector its own cell, and all cells to search, as the product of codeword numbers."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            homes, bounds = _borders(_units(batch.column("vector").to_pylist(), dims), books)
            width = len(books[1])
            search = []
            for first, second in zip(*bounds, strict=True):
                rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
                ends = np.searchsorted(second[columns], span - first[rows], "right")
                search.append(np.concatenate([i * width + columns[:n] for i, n in zip(rows, ends, strict=True) if n]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), batch.column("weight"),
                 pa.array((homes[0] * width + homes[1]).astype(np.int64)),
                 pa.array([s.tolist() for s in search], pa.list_(pa.int64()))],
                ["vec_id", "vector", "weight", "home", "search"])
    return cells


def _joined(match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a match table, the first row connected to it."""
    rows, none = np.arange(len(match)), len(match)
    while True:
        columns = np.where(match, rows[:, None], none).min(0)
        new = np.minimum(rows, np.where(match, columns[None], none).min(1))
        if (new == rows).all():
            return rows, columns
        rows = new


def _verified(books: list[np.ndarray], dims: int, least: float, span: float):
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare a block of searching vectors with a block of stored ones: counts, and links that connect the same.

        A pair counts for the searching vector; for the stored one too, unless its own search finds the pair as well.
        """
        for batch in batches:
            for row in batch.to_pylist():
                a, b = np.array(row["ids"]), np.array(row["own_ids"])
                held_vectors = _units(row["own_vectors"], dims)
                match = _units(row["vectors"], dims) @ held_vectors.T >= least
                match &= a[:, None] != b[None]
                if not match.any():
                    continue
                first, second = _joined(match)
                hit, held = match.any(1), match.any(0)
                counts = match @ np.array(row["own_weights"])
                homes, bounds = np.array(row["homes"]), _borders(held_vectors, books)[1]
                mutual = bounds[0][:, homes // len(books[1])] + bounds[1][:, homes % len(books[1])] <= span
                unseen = (match.T & ~mutual) @ np.array(row["weights"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([a[hit], b[held]])),
                     pa.array(np.concatenate([counts[hit], unseen[held]])),
                     pa.array(np.concatenate([a[first[hit]], a[second[held]]]))], ["vec_id", "links", "other"])
    return verified


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.95, reach: float = REACH, recall: float = RECALL) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group what is connected.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its
    own).  Null or zero vectors, and those with null or non-finite components,
    link with nothing; a vector shorter than the longest counts as ended by
    zeros.  Equal vectors are compared once and counted in full.

    The codebooks are fitted on at most ``SAMPLE`` vectors; every vector is
    stored and searches.  The search starts from ``reach`` (1.0: exact) and is
    widened until sampled vectors find the share ``recall`` of their partners.
    """
    session(vectors)
    dims = max(2, vectors.select(F.max(F.size("embedding"))).first()[0] or 0)
    rows = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                  .mapInArrow(_valid(dims), "vec_id long, vector binary"), "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")), "distinct-vectors")
    n = distinct.count()
    alone = F.lit(0).cast("long")
    if not n:
        return rows.select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = list(distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toLocalIterator())
    sample = _units([bytes(r.vector) for r in drawn], dims)
    k = max(1, min(round((n / CELL) ** 0.5), len(sample) // 4))
    books = [_codebook(sample[:, :dims // 2], k), _codebook(sample[:, dims // 2:], k)]
    if reach < 1:
        ids = np.array([r.vec_id for r in drawn[:QUERIES]])
        found = stored(distinct.select("vec_id", "vector").mapInArrow(
            _steps(books, dims, ids, sample[:QUERIES], min_cosine), "query long, step long, n long"), "reach")
        reach = max(reach, _reach(found, recall))
    span = 2 * (1 - min_cosine) * reach + 1e-9
    placed = stored(distinct.select("vec_id", "vector", "weight").mapInArrow(
        _cells(books, dims, span), "vec_id long, vector binary, weight long, home long, search array<long>"), "cells")

    def blocks(rows: DataFrame) -> DataFrame:
        """Rows of a cell in blocks of about ``BLOCK``, however many a cell holds."""
        sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        return rows.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block")).agg(
            F.collect_list(F.struct("vec_id", "vector", "weight", "home")).alias("m"))

    own = blocks(placed.select("vec_id", "vector", "weight", "home", F.col("home").alias("cell"))).select(
        "cell", F.col("m.vec_id").alias("own_ids"), F.col("m.vector").alias("own_vectors"), F.col("m.weight").alias("own_weights"))
    searching = blocks(placed.select("vec_id", "vector", "weight", "home", F.explode("search").alias("cell"))).select(
        "cell", F.col("m.vec_id").alias("ids"), F.col("m.vector").alias("vectors"), F.col("m.weight").alias("weights"),
        F.col("m.home").alias("homes"))
    found = stored(searching.join(own, "cell").drop("cell").mapInArrow(
        _verified(books, dims, min_cosine, span), "vec_id long, links long, other long"), "vector-links", BLOCKS_AT_ONCE)
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    nodes = distinct.select("vector", F.col("vec_id").alias("node"), "weight").join(
        found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links")), "node", "left").join(
        groups, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return rows.join(nodes, "vector", "left").select(
        "vec_id", F.coalesce(F.col("weight") - 1 + F.coalesce("links", alone), alone).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
