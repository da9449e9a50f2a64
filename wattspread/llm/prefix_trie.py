"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

It is built by the recursion of van Emde Boas: sequences are cut at half their
depth and the part before the cut is named by its content.  The distinct upper
parts form one trie, the lower parts a forest below each name, and both are cut
again in the same pass, so the passes grow with the logarithm of the depth.
Totals of branches are then grafted onto the path above them in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattspread.llm.common import session, stored

# Ids of one sequence that are joined to a text in one group.
IDS_TOGETHER = 10_000
# Nodes with more children than this share of all nodes get their children by a broadcast: at most 10,000 nodes.
CROWDED = 10_000


def _name(*parts: Column) -> Column:
    """128 bits of a digest, as text."""
    return F.substring(F.sha2(F.concat(*parts), 256), 1, 32)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Each ``conv_id`` with its ``turns`` in order, each the ``key`` of its role and text and the text's ``size`` in bytes.

    Turns are ordered by ``turn``, null first; those of one number by their
    keys.  A null role or text counts as empty.  The keys of one conversation
    are held together (about 50 bytes a turn), its texts are not.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull(), "turn", _name(F.length(role).cast("string"), F.lit(":"), role, text).alias("key"),
                    F.octet_length(text).cast("long").alias("size"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


def _along_paths(paths: DataFrame, longest: int, totals: dict) -> DataFrame:
    """Every node on ``paths``, with the values of all paths through it added up by ``totals``.

    ``paths`` has ``turns``, not empty, and a column for each of ``totals``.
    ``ended`` is the least ``conv_id`` of a path that ends in the node.
    """
    values = list(totals)
    parts = paths.select(F.lit("").alias("parent"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("node"),
                         "turns", F.col("ender").alias("ended"), *values)
    half = 1 << (longest.bit_length() - 1)
    while half:
        n = F.size("turns")
        name = _name(F.col("parent"), F.array_join(F.slice("turns", 1, half)["key"], ""))
        own = [F.col(c) for c in values]
        never = F.lit(None).cast("long").alias("ended")
        whole = F.struct("parent", "depth", F.when(n == half, F.coalesce("node", name)).otherwise(F.col("node")).alias("node"),
                         "turns", "ended", *own)
        upper = F.struct("parent", "depth", name.alias("node"), F.slice("turns", 1, half).alias("turns"), never, *own)
        lower = F.struct(name.alias("parent"), (F.col("depth") + half).alias("depth"), "node",
                         F.slice("turns", F.lit(half + 1), F.greatest(n - half, F.lit(0))).alias("turns"), "ended", *own)
        parts = parts.select(F.explode(F.when(n > half, F.array(upper, lower)).otherwise(F.array(whole))).alias("p")).select("p.*")
        parts = parts.groupBy("parent", "depth", "node", "turns").agg(
            F.min("ended").alias("ended"), *(total(c).alias(c) for c, total in totals.items()))
        half //= 2
    return parts.select("parent", "node", "depth", F.col("turns")[0]["size"].alias("size"), "ended", *values)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest over the ids of each sequence, whose rows follow each other."""
    now, first, digest = None, None, None
    for batch in batches:
        ended = []
        for whole, least, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if whole == now:
                digest.update(b",")
            else:
                if now is not None:
                    ended.append((first, digest.hexdigest()))
                now, first, digest = whole, least, sha256()
            digest.update(ids.encode())
        yield _rows(ended)
    if now is not None:
        yield _rows([(first, digest.hexdigest())])


def _rows(found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())],
                                      ["ended", "ends_sha256"])


def _ends(sequences: DataFrame) -> DataFrame:
    """For each distinct sequence, its least ``conv_id`` as ``ended`` and a digest of all its ids in order."""
    joined = sequences.select("conv_id", _name(F.array_join("turns.key", "")).alias("whole")).groupBy(
        "whole", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    return joined.repartition("whole").sortWithinPartitions("whole", "block").select(
        "whole", F.col("ids")[0].alias("least"), F.array_join("ids", ",").alias("ids")).mapInArrow(
            _digests, "ended long, ends_sha256 string")


def _with_parents(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """``nodes`` with ``n_children`` and ``parent_conv_id``; nodes with very many children are looked up apart."""
    counted = nodes.join(nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "node", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    counted = stored(counted, "trie-nodes")
    above = counted.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.col("n_children") > max(CROWDED, n_nodes // CROWDED)
    few = above.where(crowded).select(F.col("above").alias("parent"), F.col("parent_conv_id").alias("crowded_conv_id"))
    rest = above.where(~crowded).drop("n_children")
    looked_up = counted.join(F.broadcast(few), "parent", "left")
    # Children that have their answer go by their own name, which no parent matches, and so spread over all tasks.
    key = F.when(F.col("crowded_conv_id").isNull(), F.col("parent")).otherwise(F.concat(F.lit("-"), "node"))
    return looked_up.withColumn("above", key).join(rest, "above", "left").withColumn(
        "parent_conv_id", F.coalesce("crowded_conv_id", "parent_conv_id")).drop("above", "crowded_conv_id", "parent")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Every distinct opening of conversations, from none (depth 0) to whole conversations.

    ``sequences`` has one row per ``conv_id`` with its ``turns``, as
    :func:`turn_sequences` gives them; no turns (null or empty) end at depth 0.

    Returns one row per node: ``conv_id``, the smallest one that starts with
    these turns; ``depth``; ``parent_conv_id``; ``n_convs`` that start so;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` of its subtree, itself
    included, where a node saves the bytes of its last text for every
    conversation but one; and ``ends_sha256``, the digest of the ids of the
    conversations that end here, joined by commas in ascending order.  No
    conversations give no nodes.
    """
    session(sequences)
    start = F.array(F.struct(F.lit("").alias("key"), F.lit(0).cast("long").alias("size")))
    own = F.coalesce("turns", F.slice(start, 1, 0))
    sequences = stored(sequences.select("conv_id", F.concat(start, own).alias("turns")), "sequences")
    longest = sequences.agg(F.max(F.size("turns"))).first()[0] or 1

    paths = sequences.groupBy("turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(_along_paths(paths.withColumn("ender", F.col("conv_id")), longest, {"conv_id": F.min, "n_convs": F.sum}), "trie")
    nodes = stored(_with_parents(nodes, nodes.count()), "trie-parents")

    # The nodes that have the same least conversation are one branch, the lower end of its path.
    branch = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighed = nodes.withColumns({"saved_tokens": (F.col("n_convs") - 1) * F.col("size"),
                                 "n_leaves": (F.col("n_children") == 0).cast("long")})
    branches = weighed.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved_tokens").alias("more_saved"),
                                              F.sum("n_leaves").alias("more_leaves")).where("top > 0")
    above = branches.join(sequences, "conv_id").withColumns({"turns": F.slice("turns", F.lit(1), F.col("top")), "ender": F.col("conv_id")})
    grafted = _along_paths(above, longest, {"more_saved": F.sum, "more_leaves": F.sum}).select("node", "more_saved", "more_leaves")
    totals = weighed.withColumns({c: F.sum(c).over(branch) for c in ("saved_tokens", "n_leaves")}).join(grafted, "node", "left")
    none = F.lit(sha256().hexdigest())
    return totals.join(_ends(sequences), "ended", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
