"""The main text of web pages, by boosted trees over the blocks of the page.

Each block element is described by its tag, its attribute words, its text and
link density, its depth and its siblings. The trees rate how likely it belongs
to the main text. One pass up and one down the tree then choose the best labels
in which nothing inside a dropped block is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.boosting import BoostedTrees, fit_trees
from tidewater.llm.page_layouts import known_labels, layout

TRAINING_PAGES = 600

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements by their part in a page.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "select", "button", "svg", "object"}
# Elements whose content is no markup: only their own end tag ends them.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I) for tag in ("script", "style", "noscript", "iframe", "textarea", "title")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
CLOSES_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
MAIN_TAGS = {"article", "main"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "blockquote", "pre"}
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "author", "banner", "branding", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "copyright", "disqus", "discussion", "footer", "gdpr", "header", "legal", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "overlay", "popular", "popup", "promo", "recommended", "related", "replies", "reply", "responses", "search", "share", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "tags", "toolbar", "topbar", "trending", "widget",
}
MAIN_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}


class Block:
    __slots__ = ("tag", "parent", "depth", "side", "main", "above_side", "above_main", "attributes", "text", "links", "inside", "children", "runs", "begins")

    def __init__(self, tag: str, parent: "Block | None", attributes: str, begins: int):
        self.tag, self.parent, self.begins = tag, parent, begins
        self.attributes, self.side, self.main = attributes, 0, 0
        for _, value in ATTRIBUTE.findall(attributes) if attributes else ():
            words = {w.lower() for w in WORD.findall(value)}
            self.side += len(words & SIDE_WORDS)
            self.main += len(words & MAIN_WORDS)
        self.side += 2 * (tag in SIDE_TAGS)
        self.main += 2 * (tag in MAIN_TAGS)
        self.depth = 0 if parent is None else parent.depth + 1
        self.above_side = 0 if parent is None else parent.above_side + parent.side
        self.above_main = 0 if parent is None else parent.above_main + parent.main
        self.text = self.links = self.inside = self.runs = 0
        self.children: list[Block] = []
        if parent is not None:
            parent.children.append(self)


def markup(page: str) -> Iterator[re.Match]:
    """The tags and comments of a page, without what looks like one inside a script or another element of raw text."""
    at = 0
    while m := TOKEN.search(page, at):
        yield m
        at = m.end()
        end = RAW_END.get((m[2] or "").lower())
        if end and not m[1] and not m[3].endswith("/"):
            found = end.search(page, at)
            at = found.start() if found else len(page)


def parse(page: str) -> tuple[list[Block], list[tuple[Block, str]]]:
    """The blocks of a page in order, and its runs of text with the block that each stands in."""
    root = Block("html", None, "", 0)
    blocks, runs, open_ = [root], [], [("html", root)]
    at, hidden, links, seen = 0, "", 0, 0
    pieces: list[str] = []

    def finish() -> None:
        nonlocal seen
        if pieces:
            value = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if value:
                block = open_[-1][1]
                runs.append((block, value))
                block.text += len(value)
                block.runs += 1
                seen += len(value)

    for m in markup(page):
        if hidden:
            if m[1] and m[2].lower() == hidden:
                hidden, at = "", m.end()
            continue
        if m.start() > at:
            piece = page[at : m.start()]
            pieces.append(piece)
            if links:
                open_[-1][1].links += len(piece)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN:
            hidden = "" if m[1] or m[3].endswith("/") else tag
        elif tag == "br":
            pieces.append(" ")
        elif tag in INLINE:
            links = max(0, links + (-1 if m[1] else 1)) if tag == "a" else links
        elif m[1]:
            if any(name == tag for name, _ in open_[1:]):
                finish()
                links = 0
                while open_.pop()[0] != tag:
                    pass
        else:
            finish()
            links = 0
            closing = CLOSES_ITSELF.get(tag) or ({"p"} if tag in CLOSES_PARAGRAPH else ())
            if open_[-1][0] in closing:
                open_.pop()
                if tag == "tr" and open_[-1][0] == "tr":
                    open_.pop()
            if tag not in VOID and tag not in ("html", "body", "head"):
                blocks.append(Block(tag, open_[-1][1], m[3], seen))
                open_.append((tag, blocks[-1]))
    if not hidden:
        pieces.append(page[at:])
    finish()
    return blocks, runs


def features(blocks: list[Block]) -> np.ndarray:
    """A row of numbers for each block."""
    text, links, count = ({id(b): value(b) for b in blocks} for value in (lambda b: b.text, lambda b: b.links, lambda b: 1))
    for b in reversed(blocks[1:]):
        for sums in (text, links, count):
            sums[id(b.parent)] += sums[id(b)]
    whole = max(text[id(blocks[0])], 1)
    telling = sum(b.side + b.main > 0 for b in blocks) / len(blocks)
    rows = []
    for b in blocks:
        size, siblings = text[id(b)], b.parent.children if b.parent else [b]
        near = text[id(b.parent)] if b.parent else whole
        above = b.parent or b
        rows.append((
            b.side, b.main, b.above_side, b.above_main, b.tag in TEXT_TAGS, b.tag in ("li", "ul", "ol"), b.depth,
            np.log1p(size), np.log1p(b.text), min(links[id(b)] / max(size, 1), 1.0), np.log1p(size / count[id(b)]), size / whole,
            size / max(near, 1), len(siblings), b.begins / whole,
            telling, links[id(above)] / max(text[id(above)], 1), max(text[id(c)] for c in siblings[:1] + siblings[-1:]) / whole,
        ))
    return np.array(rows, float)


def choose_blocks(blocks: list[Block], log_odds: np.ndarray) -> dict[int, bool]:
    """Which blocks to keep: the likeliest labels such that nothing inside a dropped side part is kept.

    A block passes judgement on to its children, is kept, or is dropped with
    everything inside. Below a kept block all are kept or dropped. A block with
    text of its own cannot pass.
    """
    odds = dict(zip(map(id, blocks), np.clip(log_odds, -8, 8).tolist()))
    best: dict[int, tuple[float, float, float]] = {}
    for b in reversed(blocks):
        weight = odds[id(b)] / 2
        below = [best[id(c)] for c in b.children]
        undecided = sum(max(c) for c in below) if not b.text else -np.inf
        keep = weight + sum(max(c[1], c[2]) for c in below)
        drop = -weight + sum(c[2] for c in below)
        best[id(b)] = (undecided, keep, drop)
    state: dict[int, int] = {}
    for b in blocks:
        above = state[id(b.parent)] if b.parent else 0
        allowed = {0: (0, 1, 2), 1: (1, 2), 2: (2,)}[above]
        state[id(b)] = max(allowed, key=lambda s: best[id(b)][s])
    return {k: s == 1 for k, s in state.items()}


@lru_cache
def page_model() -> BoostedTrees:
    """The trees, trained on ``TRAINING_PAGES`` made-up layouts."""
    x, y = [], []
    for seed in range(TRAINING_PAGES):
        blocks, _ = parse(layout(seed))
        labels = known_labels(blocks)
        told = [i for i, b in enumerate(blocks) if id(b) in labels]
        x.append(features(blocks)[told])
        y += [labels[id(blocks[i])] for i in told]
    return fit_trees(np.concatenate(x), np.array(y, float))


def extract(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    parsed = [parse(p) for p in pages]
    rated = model.log_odds(np.concatenate([features(blocks) for blocks, _ in parsed])) if parsed else []
    out, at = [], 0
    for blocks, runs in parsed:
        kept = choose_blocks(blocks, rated[at : at + len(blocks)])
        at += len(blocks)
        out.append("\n".join(text for block, text in runs if kept[id(block)]))
    return out


def main_text(page: Column, model: BoostedTrees | None = None) -> Column:
    """The article of a web page without menus, headers, footers, side parts, notices, adverts, forms and comments.

    The whole page is read. Character references are decoded, white space inside
    a block becomes one space, and blocks are joined by a line feed in page
    order. Empty for a null page and for one without such text.
    """
    model = model or page_model()

    @F.arrow_udf(T.StringType())
    def text(pages: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(pages), 200):
            out += extract([p or "" for p in pages.slice(at, 200).to_pylist()], model)
        return pa.array(out, pa.string())

    return text(page)
