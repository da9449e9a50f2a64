"""Filter audit, prefix trie and byte-level tokens against plain versions, on rows that the tests build."""

from __future__ import annotations

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
import tiktoken
from pyspark.sql import functions as F

from wattspread.llm import byte_bpe, filter_audit
from wattspread.llm.prefix_trie import prefix_trie, turn_sequences

SQL = Path(filter_audit.__file__).with_name("filter_interactions.sql").read_text()
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_documents() -> list[tuple]:
    """Invented texts that fail different filters, with copies, repeated ids and null values."""
    pick = random.Random(4)
    rows = []
    for i in range(400):
        words = [f"w{pick.randrange(pick.choice([20, 4000]))}" for _ in range(pick.choice([3, 199, 200, 260]))]
        text = " ".join(words) + pick.choice(["", "", " #", " x\x1cy"])
        rows.append((i, text.upper() if i % 7 == 0 else text, f"s{i % 3}", "x"))
    rows += [(i + 400, rows[i % 5][1], "s0", "x") for i in range(60)]
    return rows + [(500, None, None, None), (501, "", "", "x"), (501, "", "", "x"), (502, " \n", "s9", None), (503, "É" * 300, None, "x")]


def test_filter_audit_equals_sql(spark):
    docs = made_up_documents()
    labels = [(i, pick % 2, pick % 3 == 0 and 1 or 0, "x") for i, pick in enumerate(range(0, 700, 2))] + [(3, None, 1, "x"), (3, 1, None, "x")]
    frames = {"documents": spark.createDataFrame(docs, "doc_id long, text string, source string, part string"),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string")}
    got = filter_audit.filter_interactions(frames["documents"].repartition(5), frames["labels"])
    db = duckdb.connect()
    for name, df in frames.items():
        db.register(name, df.toArrow())
    want = db.sql(SQL)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(want.fetchall())
    assert filter_audit.filter_interactions(frames["documents"].limit(0), frames["labels"]).count() == 0


def test_a_crowded_bloom_filter_keeps_results(spark, monkeypatch):
    marks = spark.createDataFrame([(str(i // 2 if i < 400 else i),) for i in range(3000)], "digest string")
    found = filter_audit.possible_repeats(marks, 3000)
    assert found.where("again and cast(digest as int) >= 400").count() < 60
    monkeypatch.setattr(filter_audit, "MOST_CELLS", filter_audit.BITMAP_CELLS // 8)
    for each in (found, filter_audit.possible_repeats(marks, 3000)):
        assert each.where("not again and cast(digest as int) < 200").count() == 0


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: sum(q[:-1] == p for q in nodes if q) for p in nodes}
    out = set()
    for p, own in nodes.items():
        below = [q for q in nodes if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(p))
        out.add((min(own), len(p), min(nodes[p[:-1]]) if p else None, len(own), children[p], sum(not children[q] for q in below),
                 sum((len(nodes[q]) - 1) * len(q[-1][1].encode()) for q in below if q), sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_prefix_trie(spark, monkeypatch, crowded):
    monkeypatch.setattr("wattspread.llm.prefix_trie.CROWDED", crowded)
    monkeypatch.setattr("wattspread.llm.prefix_trie.IDS_TOGETHER", crowded)
    pick = random.Random(6)  # invented chat turns
    convs = {c: [(pick.choice("ua"), pick.choice(["yes", "no", "é"])) for _ in range(pick.choice([1, 2, 3, 9]))] for c in range(80)}
    convs |= {100 + c: convs[3] for c in range(30)} | {200: [("u", "x")] * 37, 201: [("u", "x")] * 32, 202: [("u", "x")] * 31, 203: [("", "")]}
    rows = [(c, None if d == 0 and c % 2 else d, role or None, text or None, "x")
            for c, turns in convs.items() for d, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    made = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string"))
    empty = made.limit(2).select((F.col("conv_id") * 0 + F.monotonically_increasing_id() % 2 + 300).alias("conv_id"), F.lit(None).cast(
        made.schema["turns"].dataType).alias("turns")).dropDuplicates(["conv_id"])
    got = prefix_trie(made.union(empty))
    convs |= {r.conv_id: [] for r in empty.collect()}
    assert {tuple(r) for r in got.collect()} == plain_trie(convs)
    assert got.count() == len(plain_trie(convs))
    assert prefix_trie(made.limit(0)).count() == 0


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_library_and_decode(spark, library):
    pick = random.Random(8)
    texts = [None, "", " ", "one", "<|endoftext|>", "a" * 30_000, " " * 9000 + "x", "漢字" * 5000, "it's " * 3000, "\n\n 1a2b'll've" * 900,
             "".join(pick.choice("ab 's1!\n\té漢٣͸") for _ in range(40_000)), "long text, " * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, "again", "x")]
    path = RANKS
    got = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path), path).collect()
    assert sorted((r.doc_id, bytes(r.ids), bytes(r.bytes)) for r in got) == sorted(
        (i, b"".join(x.to_bytes(4, "little") for x in library.encode_ordinary(t or "")), (t or "").encode()) for i, t, _ in rows)


def test_joins_at_every_kind_of_border(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF", 3)
    coder, pick = byte_bpe.Coder(RANKS), random.Random(9)
    for _ in range(3000):
        text = "".join(pick.choices(["a", "the", "'", "s", "ll", " ", "  ", "\n", "1", "٣", "!", "é", "漢", "͸", "‍"], k=pick.randrange(30)))
        assert coder.encode(text) == library.encode_ordinary(text), repr(text)
