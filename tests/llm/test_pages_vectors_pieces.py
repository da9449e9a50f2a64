"""Page texts, vector groups and piece lattices against expected or plain results."""

from __future__ import annotations

import os

import brute
import numpy as np
import pyarrow as pa

from wattspread.llm import piece_lattice
from wattspread.llm.multi_index import similar_vectors
from wattspread.llm.piece_lattice import SPACE, Lattice, decode, encode_nbest
from wattspread.llm.queries import nbest_pieces
from wattspread.llm.site_templates import extract_main_text, main_text


def test_article_without_furniture():
    html = ("<html><head><title>T</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>Head &amp; more</h1>"
            "<p><b>First  line<br>goes on<p>Second<script>x('</p>')</script><div class=\"comments\"><article>Me too</article></div>"
            "<form>Send</form></article><footer>Foot</footer>")
    assert main_text(html) == "Head & more\nFirst line goes on\nSecond"
    assert main_text("") == "" and main_text("plain <b>text") == "plain text"


def test_class_names_do_not_condemn_the_text():
    # Invented pages whose articles and wrappers have class names that also mark furniture.
    text = "<h1>Title</h1><p>What the page is about"
    want = "Title\nWhat the page is about"
    assert main_text(f"<article class='post has-comments'>{text}</article><footer>{'Long foot ' * 50}</footer>") == want
    assert main_text(f"<main id=search>{text}</main>") == want
    assert main_text(f"<div class='layout has-sidebar'>{text}<div class=sidebar>More</div></div>") == want
    assert main_text(f"<div class='comments-open'>{text}</div><p class=ad>Buy") == want
    replies = f"<section class='list comments'><article>{'Me too ' * 50}</article></section>"
    assert main_text(f"<article>{text}{replies}</article>") == want
    assert main_text(f"<article>{text}</article>{replies}") == want
    assert main_text(f"<div>{text}</div>{replies}") == want


def test_site_templates_are_counted_per_host(spark):
    # Invented pages without article marks: only the recurring element tells template from text.
    rows = [(i, f"http://a.example/{i}", f"<body><div><span>Our shop</span></div><div>Text number {i}</div>") for i in range(8)]
    rows += [(20, "http://b.example/", "<body><div><span>Our shop</span></div>"), (21, None, None), (22, "x", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text number {i}" for i in range(8)} | {20: "Our shop", 21: "", 22: ""}


def test_templates_inside_articles(spark):
    # Invented pages: a notice and an author box without telling class names recur in every article of the host.
    def page(text):
        return (f"<body><main><div class=x1><p>Our offers</p></div><article><h1>{text}</h1><p>About <b>Paris</b> and {text}</p>"
                f"<ul><li>Salt<li>{text}</ul><div><p>Written by our staff</p></div></article></main>")
    rows = [(i, f"http://a.example/{i}", page(f"item {i}")) for i in range(8)]
    rows += [(i, f"http://a.example/{i}", page("reposted")) for i in range(20, 30)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    names = {i: f"item {i}" if i < 20 else "reposted" for i, *_ in rows}
    assert got == {i: f"{x}\nAbout Paris and {x}\nSalt\n{x}" for i, x in names.items()}


def test_headings_of_articles_stay_however_often_they_recur(spark):
    # Invented recipes: every page has the same headings and the same last sentence.
    rows = [(i, f"http://a.example/{i}", f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>Salt<li>Water {i}</ul><h2>Method</h2>"
             f"<p>Stir {i} times.</p><p>Serve warm.</p><section><p>More from our kitchen</p></section></article>") for i in range(30)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Dish {i}\nIngredients\nSalt\nWater {i}\nMethod\nStir {i} times.\nServe warm." for i in range(30)}
    assert extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").where("false")).count() == 0


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    near = base[:80] + rng.normal(size=(80, 16)) * 0.12
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([base, near, base[:5]]))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    match = x @ x.T >= 0.95
    np.fill_diagonal(match, False)
    own = brute.groups([(int(a), int(b)) for a, b in np.argwhere(match) if a < b], [i for i, _ in rows + odd])
    want = {i: (int(match[i].sum()) if i < len(rows) else 0, own[i]) for i, _ in rows + odd}
    exact = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table, reach=1.0).collect()}
    assert exact == want
    found = sum(r.n_links for r in similar_vectors(table).collect())
    assert found >= 0.9 * match.sum()
    assert similar_vectors(table.where("false")).count() == 0


def test_vector_search_widens_until_it_reaches_its_recall(spark):
    # In few dimensions the difference of two vectors often lies along the line between two codewords.
    x = np.random.default_rng(2).normal(size=(3000, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    rows = similar_vectors(table).orderBy("vec_id").collect()
    found = np.array([r.n_links for r in rows])
    sizes = np.bincount([r.component_id for r in rows], minlength=3000)
    assert all(r.n_links > 0 for r in rows if sizes[r.component_id] > 1)
    assert (found <= links).all() and (found[links > 0] / links[links > 0]).mean() >= 0.98


def test_nbest_pieces_match_enumeration_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice = Lattice(path)

    def every(text):
        if not text:
            return [(0.0, ())]
        return [(score + s, (i, *ids)) for n in range(1, len(text) + 1) if text[:n] in lattice.pieces
                for i, score in [lattice.pieces[text[:n]]] for s, ids in every(text[n:])]

    for word in ("▁there", "▁a", "hello"):
        best = sorted((-s for s, _ in every(word)))[:5]
        assert [-s for s, _ in lattice.best(word, 5)] == best
    rows = [(1, "there is a  house\nby the sea "), (2, ""), (3, None), (4, "漢字 \t é 🜚"), (5, "a b")]
    got = decode(encode_nbest(spark.createDataFrame(rows, "doc_id long, text string"), path, 3), path).collect()
    assert all(r.text == (dict(rows)[r.doc_id] or "") for r in got)
    short = [r.score for r in sorted(got, key=lambda r: r["rank"]) if r.doc_id == 5]
    assert short == sorted((s for s, _ in every(f"{SPACE}a{SPACE}b")), reverse=True)[:3]


def test_documents_get_five_segmentations(spark, scratch):
    spark.createDataFrame([(1, "there is a house by the sea")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sorted(r["rank"] for r in nbest_pieces(spark, scratch).collect()) == [1, 2, 3, 4, 5]


def test_words_stay_solved_when_the_cache_is_full(monkeypatch):
    solved, solve = [], Lattice.solve
    monkeypatch.setattr(piece_lattice, "CACHED", 4)
    monkeypatch.setattr(Lattice, "solve", lambda self, words: solved.extend(words) or solve(self, words))
    encode = piece_lattice._encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 2)
    texts = ["the house by the sea", "the house on the hill", "the tree"]
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [text]}) for i, text in enumerate(texts)]
    assert len([*encode(iter(batches))]) == 3
    assert sorted(solved) == sorted(f"{SPACE}{word}" for word in {*" ".join(texts).split()})
