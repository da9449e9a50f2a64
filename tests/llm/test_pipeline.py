"""The corpus pipeline, stage by stage, on rows with clashing columns and missing texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

# Every name that the operators use for columns of their own.
CLASHING = ("kept", "score", "n_lines", "n_dropped", "gone_lines", "is_copy", "copied_starts", "n_words", "n_removed", "row", "others")
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def docs(spark):
    # Invented texts: clean ones, copies, junk, shared lines and passages, missing texts and a repeated row.
    pick = random.Random(1)
    common = [f"{a}{b}" for a in ("ri", "sto", "hou", "wa", "fie") for b in ("ver", "ne", "se", "ter", "ld", "lk")]

    def text():
        return " ".join(pick.choice(common) + pick.choice(["", "", ","]) for _ in range(90)) + "."
    passage, line = text(), "A line that Many documents have in common"
    texts = {i: text() for i in range(200)}
    texts |= {200: texts[0], 201: texts[1].replace(",", "", 1), 202: "#|$ %% " * 60, 203: None, 204: "", 205: " \n"}
    texts |= {i: f"{text()}\n{line}\n{text()}" for i in range(210, 216)} | {i: f"{text()} {passage} {text()}" for i in range(220, 223)}
    rows = [(i, t, len(t or ""), *(f"{c}{i}" for c in CLASHING)) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def test_stages_keep_columns_and_clean_documents(spark, docs, scratch):
    before = {r.doc_id: r for r in docs.collect()}
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        left.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        left = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
    after = {r.doc_id: r for r in left.collect()}
    assert all(getattr(r, c) == f"{c}{i}" for i, r in after.items() for c in CLASHING)
    assert all(r.n_chars == len(r.text) for r in after.values())
    assert not {202, 203, 204, 205} & set(after) and len({0, 200} & set(after)) == len({1, 201} & set(after)) == 1
    clean = [i for i in range(2, 200) if i != 5]
    assert sum(i in after and after[i].text == before[i].text for i in clean) >= 0.99 * len(clean)
    assert sum("Many documents" in after[i].text for i in range(210, 216)) == 1
    assert all(len(after[i].text) < 0.8 * len(before[i].text) for i in range(220, 223))
    packed = corpus_pipeline.STAGES[-1][1](spark, left, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(after)


def test_stages_take_empty_tables_and_tables_without_other_columns(spark, docs, scratch):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where(F.lit(False)), scratch).count() == 0
    few = docs.select("text", "doc_id").limit(30)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, few, scratch).columns == ["text", "doc_id"]
