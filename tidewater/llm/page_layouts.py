"""Made-up pages with known main text, from which the page extractor learns.

Every page is put together from a main part and the things that surround it on
real sites. ``data-main`` tells what belongs to the main text; only
:func:`known_labels` reads it. On half of the pages no name and hardly any tag tells
what a part is, so that the extractor learns from the structure too.
"""

from __future__ import annotations

import random
import re

MAIN_NAMES = ("content", "post", "entry-content", "article-body", "story", "main", "text", "post-body", "", "", "")
SIDE_PARTS = {
    "menu": (("nav", "div", "ul", "header"), ("menu", "navbar", "nav", "navigation", "breadcrumb", "topbar", ""), "links"),
    "head": (("header", "div"), ("header", "masthead", "site-header", "branding"), "mixed"),
    "side": (("aside", "div", "section"), ("sidebar", "widget", "related", "recommended", "popular", "trending"), "mixed"),
    "note": (("div", "section", "p"), ("cookie-notice", "consent", "banner", "notice", "newsletter", "subscribe", "popup", "alert"), "prose"),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "promo", "ad-slot"), "prose"),
    "form": (("form",), ("search", "login", "contact", ""), "mixed"),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "replies", "responses", "discussion"), "prose"),
    "foot": (("footer", "div"), ("footer", "copyright", "site-footer", "legal"), "mixed"),
    "share": (("div", "ul"), ("share", "social", "share-buttons", "tags"), "links"),
}
PLAIN_TAGS = {"links": ("div", "ul", "section"), "mixed": ("div", "section"), "prose": ("aside", "footer", "header")}
ABOVE, BELOW = ("menu", "head", "note", "advert", "form"), ("side", "note", "advert", "comments", "foot", "share", "form", "menu")


def _words(r: random.Random, low: int, high: int) -> str:
    return " ".join("".join(r.choices("aeiounstrldm", k=r.randint(1, 9))) for _ in range(r.randint(low, high)))


def _links(r: random.Random) -> str:
    return "".join(f'<li><a href="/x">{_words(r, 1, 4)}</a></li>' for _ in range(r.randint(1, 12)))


def _side(r: random.Random, kind: str, plain: bool) -> str:
    tags, names, filling = SIDE_PARTS[kind]
    if plain:
        tags, names = PLAIN_TAGS[filling], (f"c{r.randint(1, 99)}",)
    tag, name = r.choice(tags), r.choice(names)
    if not name and tag in ("div", "ul", "section"):
        name = names[0]
    inside = {
        "links": lambda: f"<ul>{_links(r)}</ul>" if tag != "ul" else _links(r),
        "prose": lambda: r.choice([_words(r, 3, 40), "".join(f"<p>{_words(r, 3, 60)}</p>" for _ in range(r.randint(1, 5)))]),
        "mixed": lambda: r.choice([_words(r, 2, 25), f"<h3>{_words(r, 1, 4)}</h3><ul>{_links(r)}</ul>", f"<p>{_words(r, 2, 20)}</p>"]),
    }[filling]()
    return f'<{tag} data-main="0" {r.choice(["class", "id"])}="{name}">{inside}</{tag}>'


def _main(r: random.Random, plain: bool) -> str:
    parts = [f"<h1>{_words(r, 2, 14)}</h1>"] if r.random() < 0.9 else []
    for _ in range(r.choice([1, 1, 2, 4, 8, 20])):
        parts.append(r.choices(
            [lambda: f"<p>{_words(r, 1, 12)}</p>", lambda: f"<p>{_words(r, 10, 150)}</p>", lambda: f"<h2>{_words(r, 1, 8)}</h2>",
             lambda: f"<ul>{''.join(f'<li>{_words(r, 2, 25)}</li>' for _ in range(r.randint(1, 6)))}</ul>",
             lambda: f"<blockquote>{_words(r, 5, 50)}</blockquote>",
             lambda: f'<p>{_words(r, 5, 30)} <a href="/y">{_words(r, 1, 4)}</a> {_words(r, 3, 30)}</p>',
             lambda: f"<table><tr><td>{_words(r, 1, 6)}</td><td>{_words(r, 1, 6)}</td></tr></table>",
             lambda: _side(r, r.choice(["advert", "share", "side", "note"]), plain)],
            [4, 8, 1, 1, 1, 2, 0.5, 0.7])[0]())
    tag = r.choice(["article", "article", "main", "div", "div", "section"])
    name = r.choice(MAIN_NAMES)
    if tag in ("div", "section") and not name and r.random() < 0.5:
        name = MAIN_NAMES[0]
    if plain:
        tag, name = r.choice(["article", "div", "div", "section"]), f"c{r.randint(1, 99)}"
    return f'<{tag} data-main="1" class="{name}">{"".join(parts)}</{tag}>'


def layout(seed: int) -> str:
    """One page; the same for the same seed."""
    r = random.Random(seed)
    plain = r.random() < 0.5
    if r.random() < 0.1:  # nothing but the text
        return f'<html><body><p data-main="1">{_words(r, 1, 60)}</p></body></html>' if plain else _main(r, plain)
    above = "".join(_side(r, k, plain) for k in ABOVE if r.random() < 0.5)
    below = "".join(_side(r, k, plain) for k in BELOW if r.random() < 0.5)
    body = above + _main(r, plain) + below
    for _ in range(r.randint(0, 2)):
        body = f'<div class="{"c1" if plain else r.choice(["page", "wrapper", "container", ""])}">{body}</div>'
    return f"<html><head><title>{_words(r, 2, 8)}</title></head><body>{body}</body></html>"


def known_labels(blocks: list) -> dict[int, int]:
    """Whether each parsed block of such a page is main text, by its ``id``; blocks outside all parts have no label."""
    labels: dict[int, int] = {}
    for b in blocks:
        told = re.search(r'data-main="(\d)"', b.attributes)
        if told:
            labels[id(b)] = int(told[1])
        elif id(b.parent) in labels:
            labels[id(b)] = labels[id(b.parent)]
    return labels
