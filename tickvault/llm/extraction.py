"""Main text of web pages by composite text density.

A page is read into a tree. A node's density is its characters per tag, lowered
where much of the text is links. The node whose children's densities sum highest
holds the article or a section of it; the least dense node on its way from the
body sets how dense other parts of the page must be to belong to the text too.
If the chosen node lies in an ``article`` or ``main`` element, the page itself
says where its text ends, and only parts within that element can belong to it.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag. Quotes enclose a value only after "="; a tag that never ends takes the rest of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
#: Elements whose content is no markup and never text of the page.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
    "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
#: Elements that never hold the article: controls and what is not shown.
NEVER = {"button", "select", "datalist", "label", "noscript", "template", "svg", "head"}
#: Elements that stand beside the article, unless most of the page is in them.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Elements that hold the article whatever they are called.
ALWAYS = {"html", "body", "main", "article"}
#: A name in class, id or role marks what stands beside an article if all of its words are here or in ``PLACES``.
BESIDE = {
    "ad", "ads", "adverts", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer",
    "header", "legal", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
    "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words for what readers wrote.
COMMENTS = {"comment", "comments", "commentlist", "disqus", "replies", "respond"}
#: Words for a place or a shape, which say nothing alone.
PLACES = {"area", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "left", "links", "list", "page", "right",
          "section", "site", "slot", "thread", "top", "wrapper"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A paragraph of so many characters is text, however dense the rest of the page is.
PARAGRAPH = 100
#: Elements by which a page says where its text is.
LANDMARKS = {"article", "main"}
#: What an open element ends when another of these begins.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


class Node:
    """An element: its own pieces in page order, and what its subtree counts up to."""

    __slots__ = ("tag", "beside", "comments", "pieces", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, beside: bool = False, comments: bool = False):
        self.tag, self.beside, self.comments, self.pieces = tag, beside or comments, comments, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def named(names: str) -> tuple[bool, bool]:
    """Whether one of an element's names marks something beside the article, and whether one marks reader comments."""
    beside = comments = False
    for name in names.lower().split():
        words = {word.rstrip("0123456789") for word in re.split(r"[_-]+", name)} - PLACES - {""}
        if words and words <= BESIDE | COMMENTS:
            beside, comments = True, comments or bool(words & COMMENTS)
    return beside, comments


def parse(page: str) -> Node:
    """The tree of a page; unclosed, misplaced and unknown tags are put up with."""
    root = Node("html")
    stack, at = [root], 0
    while True:
        match = MARKUP.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            stack[-1].pieces.append(html.unescape(text))
        if not match:
            return root
        at = match.end()
        closing, tag, rest = match.group(1), (match.group(2) or "").lower(), match.group(3) or ""
        if not tag:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag not in BLOCKS and stack[depth].tag in BLOCKS:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in BLOCKS and tag != "hr":
            # A paragraph ends where another block begins.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p":
                    del stack[depth:]
                    break
                if stack[depth].tag in BLOCKS:
                    break
        if tag in CLOSES:
            ends, within = CLOSES[tag]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in within:
                    break
                if stack[depth].tag in ends:
                    del stack[depth:]
                    break
        names = " ".join(x.strip("\"'") for x in NAMED.findall(rest)) if rest else ""
        beside, comments = named(names)
        node = Node(tag, tag in NEVER or tag in ASIDE or tag not in ALWAYS and (beside or bool(rest and HIDDEN.search(rest))),
                    comments and tag not in {"html", "body", "main"})
        stack[-1].pieces.append(node)
        if tag not in EMPTY and not rest.endswith("/"):
            stack.append(node)


def keep_wrappers(root: Node) -> None:
    """Take what stands beside the article by its name for a part of it where it holds most of the page's text.

    Reader comments may well be longer than the article, so they must also hold the page's heading or article.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(p for p in node.pieces if isinstance(p, Node) and p.tag not in NEVER)
    held: dict[int, int] = {}
    leading: set[int] = set()
    for node in reversed(nodes):
        held[id(node)] = sum(len("".join(p.split())) if isinstance(p, str) else held.get(id(p), 0) for p in node.pieces)
        if any(isinstance(p, Node) and (id(p) in leading or p.tag == "h1" or p.tag in LANDMARKS and not p.comments) for p in node.pieces):
            leading.add(id(node))
    for node in nodes:
        node.beside = node.beside and (held[id(node)] * 2 <= held[id(root)] or node.comments and id(node) not in leading)


def _ordered(root: Node) -> list[Node]:
    """Every node that may hold text, parents before children, without recursion."""
    found = [root]
    for node in found:
        found.extend(p for p in node.pieces if isinstance(p, Node) and not p.beside)
    return found


def density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    """Characters per tag, lowered by links; ``share`` is that of link text in the whole page."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + share * chars + math.e)
    adjusted = chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1)
    return chars / max(tags, 1) * max(0.0, math.log(adjusted)) / math.log(max(base, 1.0) + 1)


class Choice(NamedTuple):
    """What of a page is text: ids of the topmost nodes that are, and of those around the densest one, with the threshold for link blocks."""

    chosen: set[int]
    above: set[int]
    threshold: float


def _densest(nodes: Iterable[Node]) -> Node:
    """The node whose child blocks' densities sum highest; words in bold or a link are no child that could hold an article."""
    return max(nodes, key=lambda node: sum(p.density for p in node.pieces if isinstance(p, Node) and not p.beside and p.tag in BLOCKS))


def _landmark(node: Node | None, parent: dict[int, Node]) -> Node | None:
    """The outermost article that holds a node, else the outermost main element."""
    found = None
    while node is not None:
        if node.tag == "article" or node.tag == "main" and found is None:
            found = node
        node = parent.get(id(node))
    return found


def text_nodes(root: Node) -> Choice:
    """Choose the text of a page by density."""
    nodes = _ordered(root)
    parent = {id(child): node for node in nodes for child in node.pieces if isinstance(child, Node)}
    for node in reversed(nodes):
        for piece in node.pieces:
            if isinstance(piece, str):
                node.chars += len("".join(piece.split()))
            elif not piece.beside:
                node.chars += piece.chars
                node.tags += piece.tags + 1
                node.link_chars += piece.chars if piece.tag == "a" else piece.link_chars
                node.link_tags += piece.link_tags + (piece.tag == "a")
    share = root.link_chars / root.chars if root.chars else 0.0
    for node in nodes:
        node.density = density(node.chars, node.tags, node.link_chars, node.link_tags, share)
    around: set[int] = set()
    for node in nodes:
        if node.tag in LANDMARKS and node.chars and id(node) not in around:
            while (node := parent.get(id(node))) is not None and id(node) not in around:
                around.add(id(node))
    # First without the nodes around an article: their sum would take in what stands beside it.
    best = _densest(node for node in nodes if id(node) not in around or node.tag == "article")
    scope = _landmark(best, parent)
    if scope is None:
        best = _densest(nodes)
    threshold, node, above = best.density, best, set()
    while node is not None:
        threshold, node = min(threshold, node.density), parent.get(id(node))
        above.add(id(node))
    if scope is not None and scope.tag == "article":
        return Choice({id(scope)}, {id(scope)}, 0.0)
    enough = min(threshold, density(PARAGRAPH, 1, 0, 0, share))
    chosen, todo = {id(best)}, [scope or root]
    while todo:
        node = todo.pop()
        if node is best:
            continue
        inner = [p for p in node.pieces if isinstance(p, Node) and not p.beside]
        # A single block that stands apart, such as a notice, is no part of the text; a section has several.
        if (id(node) not in above and sum(p.tag in BLOCKS for p in inner) > 1 and node.density >= enough
                and node.chars and node.link_chars * 2 <= node.chars):
            chosen.add(id(node))
        else:
            todo.extend(inner)
    return Choice(chosen, above, threshold)


def blocks(root: Node, choice: Choice) -> Iterator[str]:
    """Text of the chosen subtrees by block in page order, white space as single spaces.

    Child blocks that are links for the most part and less dense than the
    threshold are left out. Elsewhere a heading stays if text follows it, and
    so does a long enough run of words that stands in no block beside the text.
    """
    run: list[str] = []
    headings: list[str] = []
    kept = heading = False
    plain = 0
    todo: list = [(root, False, False, False, False)]
    while todo:
        piece, inside, titled, linked, around = todo.pop()
        if isinstance(piece, str):
            run.append(piece)
            kept, heading = kept or inside, heading or titled
            plain += len(piece.strip()) if around and not linked else 0
            continue
        if piece is None or piece.tag in BLOCKS:
            if text := " ".join("".join(run).split()):
                if kept or not heading and plain >= max(PARAGRAPH, len(text) / 2):
                    yield from headings
                    yield text
                    headings = []
                else:
                    headings = [*headings, text] if heading else []
            run, plain, kept, heading = [], 0, False, False
        elif piece.tag == "br":
            run.append(" ")
        if piece is not None and not piece.beside:
            if piece.tag in BLOCKS:
                if inside and piece.density < choice.threshold and piece.link_chars * 2 > piece.chars:
                    continue
                todo.append((None, False, False, False, False))
                around = id(piece) in choice.above
            inside, titled, linked = inside or id(piece) in choice.chosen, titled or piece.tag in HEADINGS, linked or piece.tag == "a"
            todo.extend((p, inside, titled, linked, around) for p in reversed(piece.pieces))


def main_text(page: str | None) -> str:
    """The article of a page, its blocks parted by an empty line; empty if there is none."""
    root = parse(page or "")
    keep_wrappers(root)
    return "\n\n".join(blocks(root, text_nodes(root)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row; a NULL or empty ``html`` has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(np.array([len(t) for t in texts], np.int64))], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
