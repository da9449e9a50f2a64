"""Main text of web pages, with site templates removed.

Elements are hashed with all they hold, in articles too.  Spark counts on how
many different pages of a host each hash occurs, and elements that recur on many
of them are deleted together with what is marked up as furniture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattspread.llm.common import session, stored, utf8

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|object|canvas)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                  "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
                  "tfoot th thead tr ul".split())
# In an article only these can be templates: its headings, paragraphs, lists and tables are its own, however often they recur.
CONTAINERS = frozenset("div section aside".split())
# A start tag on the left ends an open element on the right.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "body": ("head",), "option": ("option",)}
FURNITURE = frozenset("head nav footer aside form button menu dialog".split())
MARKED = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|"
    r"alert|popup|modal|newsletter|subscribe|signup|login|sidebar|menu|nav|navbar|navigation|breadcrumbs?|comments?|"
    r"discussion|respond|replies|share|sharing|social|related|recommended|footer|masthead|toolbar|pagination|search|"
    r"complementary|contentinfo)(?![a-z])", re.I)
# A class or id that begins so names readers' comments; "has-comments" only says something of the element.
COMMENTS = re.compile(r"(?:class|id)\s*=\s*(?:[\"'](?:[^\"'>]*\s)?)?(?:comments?|discussion|respond|replies)(?![a-z])", re.I)


class Element:
    __slots__ = ("tag", "marked", "named", "comments", "main", "holds_main", "children", "parent")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent, self.children = tag, parent, []
        self.named = tag not in FURNITURE and "=" in attributes and tag not in ("html", "body") and bool(MARKED.search(attributes))
        self.comments = self.named and bool(COMMENTS.search(attributes))
        self.holds_main = False
        self.main = tag in ("article", "main") or "role" in attributes and bool(re.search(r"role\s*=\s*[\"']?main\b", attributes))
        self.marked = tag in FURNITURE or self.named and (self.comments or not self.main)


def _spare(named: list[Element], chars: int) -> None:
    """Unmark elements that only their names mark and that hold most of the page's ``chars``.

    Comments may well be longer than what they are about, so they stay marked unless the page's title is among them.
    """
    sizes: dict[int, tuple[int, bool]] = {}
    for top in reversed(named):
        size, title, todo = 0, False, [top]
        while todo:
            node = todo.pop()
            if isinstance(node, str):
                size += len(node.strip())
            elif id(node) in sizes:
                size, title = size + sizes[id(node)][0], title or sizes[id(node)][1]
            else:
                title = title or node.tag == "h1"
                todo.extend(node.children)
        sizes[id(top)] = size, title
        if 2 * size > chars and (title or not top.comments):
            top.marked = top.comments = False


def parsed(html: str) -> Element:
    """The element tree of a page; missing end tags are made up for."""
    root = here = Element("", "", None)
    named, mains, at, chars = [], [], 0, 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            here.children.append(unescape(html[at:m.start()]))
            chars += len(here.children[-1].strip())
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        if m[2] or m[5]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            here = node.parent or here
            continue
        ends = ENDS.get(tag, ()) + (("p",) if tag in BLOCK else ())
        node = here
        while ends and node.parent and node.tag not in ends and (node.tag not in BLOCK):
            node = node.parent
        if node.parent and node.tag in ends:
            here = node.parent
        new = Element(tag, m[4] or m[7] or "", here)
        here.children.append(new)
        if new.named:
            named.append(new)
        if new.main:
            mains.append(new)
        if tag not in VOID:
            here = new
    if at < len(html) and not re.match(r"<[a-z/!]", html[at:at + 2], re.I):
        here.children.append(unescape(html[at:]))
        chars += len(here.children[-1].strip())
    _spare(named, chars)
    for node in mains:
        above = None if node.marked else node.parent
        while above and not above.holds_main:
            above.holds_main, above = True, above.parent
    return root


def articles(node: Element) -> list[Element]:
    """The outermost main elements that are no furniture (a reader's comment may be an article too)."""
    found, todo = [], [node]
    while todo:
        node = todo.pop()
        if node.main and not node.marked:
            found.append(node)
        elif node.tag != "aside" and not node.comments and not (node.marked and node.main):
            todo.extend(x for x in reversed(node.children) if not isinstance(x, str))
    return found


def hashes(root: Element) -> tuple[int, dict[int, tuple[int, int]]]:
    """A hash of the page, and by identity the hash of each element that can be a template and of the article or page around it.

    Furniture does not count, so that copies of an article are equal whatever advertisement stands in them.
    """
    own: dict[int, int] = {}
    around: dict[int, int] = {}
    todo = [(root, root, False)]
    while todo:
        node, unit, done = todo.pop()
        if not done:
            if node.marked and not node.holds_main:
                continue
            if node.main and not node.marked:
                unit = node
            todo.append((node, unit, True))
            todo.extend((x, unit, False) for x in node.children if not isinstance(x, str))
            continue
        parts = [" ".join(x.split()) if isinstance(x, str) else str(own.get(id(x), "")) for x in node.children]
        if any(parts) or node is root:
            x = xxh3_64_intdigest(f"{node.tag}\0{'\0'.join(parts)}")
            own[id(node)] = x - (1 << 64) if x >> 63 else x
            if node is not unit and not node.holds_main and node.tag not in ("html", "body") and (
                    unit is root or node.tag in CONTAINERS):
                around[id(node)] = id(unit)
    return own[id(root)], {node: (own[node], own[unit]) for node, unit in around.items()}


def main_text(html: str, templates: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's main text, one a line, without the elements whose hashes are ``templates``."""
    root = parsed(html)
    own = {node for node, (x, _) in hashes(root)[1].items() if x in templates} if templates else ()
    blocks, line = [], []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    for top in articles(root) or [root]:
        todo: list = [top]
        while todo:
            node = todo.pop()
            if node is None:
                end()
            elif isinstance(node, str):
                line.append(node)
            elif node is top or not (node.marked or id(node) in own or node.tag == "header" and not top.main):
                if node.tag == "br":
                    line.append(" ")
                if node.tag in BLOCK:
                    end()
                    todo.append(None)
                todo.extend(reversed(node.children))
        end()
    return "\n".join(blocks)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashes(parsed(h.decode("utf-8", "replace"))) for h in utf8(batch.column("html"))]
        # An element that stands in several articles of a page counts once there.
        held = [dict(sorted(own.values(), reverse=True)) for _, own in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("host"), pa.array([page for page, _ in found], pa.int64()),
             pa.array([list(x.items()) for x in held], pa.map_(pa.int64(), pa.int64()))], ["page_id", "host", "page", "subtrees"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.decode("utf-8", "replace"), frozenset(t or ()))
                 for h, t in zip(utf8(batch.column("html")), batch.column("templates").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``, one row per input row.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    An element is part of the site's template if it recurs on ``min_pages`` or
    more different pages of the host and on more than ``min_share`` of them.
    Copies of an article count once, so that reposted text stays.  In an article
    only containers can be templates, not its headings, paragraphs, lists or tables.
    A null or empty page has an empty text; pages without a host count as one
    host.
    """
    session(pages)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    found = stored(pages.select("page_id", "host", "html").mapInArrow(
        _subtrees, "page_id long, host string, page long, subtrees map<long, long>"), "subtrees")
    sizes = found.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    subtrees = found.select("page_id", "host", F.explode("subtrees").alias("subtree", "article"))
    recurring = stored(subtrees.groupBy("host", "subtree").agg(F.count_distinct("article").alias("n")).where(F.col("n") >= min_pages)
                       .join(sizes, "host").where(F.col("n") > min_share * F.col("pages")).select("host", "subtree"), "templates")
    own = subtrees.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("templates"))
    return pages.join(own, "page_id", "left").select("page_id", "url", "html", "templates").mapInArrow(
        _texts, "page_id long, url string, text string")
