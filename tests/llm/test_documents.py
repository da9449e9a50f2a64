"""Document operators against plain versions, on rows that the tests build."""

from __future__ import annotations

import os
import random
import zlib

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from wattspread.llm import common
from wattspread.llm.components import components
from wattspread.llm.licence_rules import TEXTS, rules
from wattspread.llm.licences import STEMS, find_licences
from wattspread.llm.line_dedup import dedup_lines
from wattspread.llm.line_frequency import line_frequency_rules, without_recurring_lines
from wattspread.llm.quality_model import quality_model
from wattspread.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, kept string, n_words string"


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: shared lines and passages, near and exact copies, and odd rows."""
    pick = random.Random(5)

    def words(n):
        return [f"w{pick.randrange(3000)}" for _ in range(n)]

    passage, shared = words(50), "A line that Several documents share"
    docs: dict[int, str | None] = {}
    for i in range(60):
        body = words(pick.choice([5, 40, 120]))
        if i % 5 == 0:
            body[len(body) // 2:len(body) // 2] = passage
        docs[i] = "\n".join([" ".join(body)] + ([shared.upper() if i % 2 else f" {shared}\t"] if i % 3 == 0 else []))
    base = words(200)
    for i in range(60, 72):
        copy = base.copy()
        for _ in range(i % 7):
            copy[pick.randrange(200)] = f"new{i}"
        docs[i] = " ".join(copy)
    return docs | {80: None, 81: "", 82: " \n\t ", 83: docs[60], 84: "one", 85: "One", 86: "a b c " * 40, 87: "é ß 漢字 " * 30,
                   90: "long " * 5000, 91: "x<|EndOfText|>y <|endoftext|> It's Ǆ ﬁ", 92: "가 e\u0301a A\u00a0B it's2ß"}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 2}", "x", "y") for i, t in texts.items()], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_frequency(docs, texts, none):
    verdicts, recurring = line_frequency_rules(docs, min_docs=5)
    got = {r.doc_id: tuple(r)[1:7] for r in verdicts.collect()}
    assert got == {i: brute.profile(t) for i, t in texts.items()}
    left = {r.doc_id: r.text for r in without_recurring_lines(docs, recurring).collect()}
    assert recurring.count() == 2 and not any("several documents" in (t or "").lower() for t in left.values())
    assert line_frequency_rules(none)[0].count() == 0


def test_line_dedup(docs, texts, none):
    got = {r.doc_id: (r.n_lines, r.n_dropped, brute.sha(r.text)) for r in dedup_lines(docs, batches=6).collect()}
    assert got == brute.dedup_lines(texts)
    assert dedup_lines(none).count() == 0


def test_repeated_passages(docs, texts, none):
    rows = remove_repeated_passages(docs).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, brute.sha(" ".join(brute.WORD.findall(r.text)))) for r in rows}
    assert got == brute.repeated_passages(texts, 35)
    assert all(r.text == (texts[r.doc_id] or "") for r in rows if not r.n_removed)
    assert remove_repeated_passages(none).count() == 0


def test_texts_keep_their_lines_around_removed_passages(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    texts = {1: f"Head\n\n  one  two {passage}\nthree\n", 2: f"{passage}\n\nfour\tfive", 3: f"six\n{passage} seven", 4: f" eight {passage}\n",
             5: " left\n as  it is\n"}
    rows = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "Head\n\n  one  two\nthree\n", 2: "four\tfive", 3: "six\nseven", 4: " eight\n", 5: texts[5]}


def test_common_and_rare_keys_join_alike(spark, monkeypatch):
    monkeypatch.setattr(common, "HOT_SHARE", 4)
    rows = spark.createDataFrame([(i, 0 if i % 2 else i // 8) for i in range(200)], "id long, key long")
    counts = common.stored(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 3"), "counts")
    got = sorted(tuple(r) for r in common.join_counted(rows, counts, "key", "n").select("id", "key", "n").collect())
    keys = {i: 0 if i % 2 else i // 8 for i in range(200)}
    assert got == [(i, k, 104 if k == 0 else 4) for i, k in keys.items()]


def test_line_runs_leave_the_catalog(spark, docs):
    dedup_lines(docs).count()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_quality_model_finds_junk_it_has_no_labels_for(spark, none):
    # Invented junk of three kinds among plain sentences.
    pick = random.Random(3)
    common = ["the", "river", "runs", "past", "old", "stone", "houses", "and", "people", "walk", "slowly", "home"]
    rows = []
    for i in range(400):
        words = [pick.choice(common) for _ in range(60)]
        kind = i % 20
        text = {0: " ".join(w.upper() + "!!" for w in words), 1: " | ".join(words), 2: f"{words[0]} " * 60}.get(kind, " ".join(words) + ".")
        rows.append((i, text, "s", "x", "y"))
    got = {r.doc_id: r.kept for r in quality_model(spark.createDataFrame([*rows, (999, None, "s", "x", "y")], SCHEMA)).collect()}
    assert not got.pop(999)
    right = sum(kept == (i % 20 > 2) for i, kept in got.items())
    assert right >= 0.97 * len(got) and sum(got[i] for i in got if i % 20 > 2) >= 0.99 * 340
    assert quality_model(none).count() == 0


def test_quality_model_judges_scripts_without_blanks(spark):
    # Made-up strings of common words; every tenth one is junk of the same words.
    pick = random.Random(4)
    scripts = {"en": ["the ", "river ", "runs ", "past ", "old ", "stone ", "houses ", "and ", "people "], "zh": ["我们", "今天", "在", "城市", "看见", "河流", "，", "。"],
               "ja": ["私は", "今日", "町で", "川を", "見ました", "。", "そして"], "th": ["วันนี้", "เรา", "เห็น", "แม่น้ำ", "ใน", "เมือง "]}
    rows = []
    for i in range(1200):
        own = scripts["en" if i < 900 else list(scripts)[1 + i % 3]]
        words = [w for _ in range(12) for w in pick.sample(own[:-1], len(own) - 1) + own[-1:]]
        rows.append((i, "".join(w + " #|$ " if i % 10 == 0 else w for w in words), "s", "x", "y"))
    got = {r.doc_id: r.kept for r in quality_model(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept == (i % 10 > 0) for i, kept in got.items())


def test_licences(spark, none):
    wrapped = " ".join(TEXTS["BSD-3-Clause"]).replace(" the ", "\nthe ")
    rows = [(1, "Text |\nReleased under the MIT License.\nMore."), (2, wrapped), (3, " ".join(reversed(TEXTS["MIT"]))),
            (4, "\n\n".join(["Title", *TEXTS["MIT"]])), (5, None), (6, ""), (7, "A license to nothing."),
            (8, "Licensed under the Apache License, Version 2.0. All rights reserved.")]
    got = {(r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT"), (2, "BSD-3-Clause"), (4, "MIT"), (8, "Apache-2.0"), (8, "all-rights-reserved")}
    assert find_licences(none).count() == 0
    sentences = spark.createDataFrame([(s,) for _, own in rules() for s in own], "s string")
    missed = {r.s for r in sentences.where(~F.col("s").rlike(STEMS)).collect()}
    # A rule's document is read if any one of its sentences has a stem.
    assert all(set(own) - missed for _, own in rules())


def test_every_licence_rule_finds_its_own_text(spark):
    rows = [(i, " ".join(own)) for i, (_, own) in enumerate(rules())]
    got = {(r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, licence) for i, (licence, _) in enumerate(rules())} <= got


def test_licence_notices_of_source_files(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    rows = [(1, gpl), (2, mpl), (3, "// SPDX-License-Identifier: MIT\nint x;"), (4, "# SPDX-License-Identifier: GPL-3.0-only"),
            (5, "/* SPDX-License-Identifier: GPL-2.0+ */"), (6, "License: see below.\nMIT"), (7, "License: none. License: ISC"),
            (8, "License:MIT")]
    got = {(r.doc_id, r.licence, r.first_sentence, r.last_sentence, r.n_sentences)
           for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "GPL-3.0-or-later", 0, 3, 4), (2, "MPL-2.0", 0, 1, 2), (3, "MIT", 0, 1, 2), (4, "GPL-3.0", 0, 1, 2),
                   (5, "GPL-2.0-or-later", 0, 1, 2), (7, "ISC", 2, 3, 2), (8, "MIT", 0, 0, 1)}


def test_replaced_licences_go_per_document(spark):
    rows = [(1, "\n".join(TEXTS["BSD-3-Clause"])), (2, "\n".join(TEXTS["BSD-2-Clause"])), (3, "\n".join([*TEXTS["BSD-3-Clause"], *TEXTS["MIT"]]))]
    got = sorted((r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, "BSD-3-Clause"), (3, "MIT")]
