"""Page layouts for training the main-text classifier.

A layout is a page of random words whose parts are known: an article, and
around and inside it menus, headers, footers, sidebars, notices, adverts, forms
and reader comments. Tags and class names vary as they do between sites, from
semantic tags to plain divs without a telling name. The attribute data-main
says whether a part belongs to the article; it is no input of the classifier.
"""

from __future__ import annotations

import random

# Per kind of part: tags and class names that sites use for it.
PARTS = {
    "nav": (["nav", "div", "ul"], ["menu", "navbar", "main-nav", "breadcrumbs", "pagination", "site-menu", ""]),
    "head": (["header", "div"], ["header", "masthead", "topbar", "site-branding", "page-header", ""]),
    "foot": (["footer", "div"], ["footer", "site-footer", "copyright", "legal", ""]),
    "side": (["aside", "div", "section"], ["sidebar", "widget", "related-posts", "trending", "right-rail", "share social", "tags"]),
    "notice": (["div", "section"], ["cookie-notice", "consent", "alert", "popup modal", "notice", "paywall"]),
    "ad": (["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo", "ad-slot banner"]),
    "form": (["form", "div"], ["newsletter", "subscribe", "search-form", "login", "signup"]),
    "comment": (["section", "div"], ["comments", "comment-list", "discussion", "replies", "respond comments"]),
    "article": (["article", "main", "div", "section"], ["content", "post", "entry-content", "article-body", "story", "main-text", "", "col-8"]),
}


def _words(draw: random.Random, least: int, most: int, end: str = ".") -> str:
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
    return " ".join(w + ("," if draw.random() < 0.08 else ". " if draw.random() < 0.07 else "") for w in words) + end


def _links(draw: random.Random, count: int) -> str:
    return "<ul>" + "".join(f'<li><a href="#">{_words(draw, 1, 3, "")}</a></li>' for _ in range(count)) + "</ul>"


def _filling(draw: random.Random, kind: str) -> str:
    if kind == "nav" or (kind in ("head", "foot", "side") and draw.random() < 0.6):
        return _links(draw, draw.randint(2, 12))
    if kind == "comment":
        return "".join(f"<div><b>{_words(draw, 1, 2, '')}</b><p>{_words(draw, 3, 60)}</p></div>" for _ in range(draw.randint(1, 8)))
    if kind == "form":
        return f"<label>{_words(draw, 1, 5, '')}</label><input><button>{_words(draw, 1, 2, '')}</button>"
    text = _words(draw, 2, 30)
    return draw.choice([text, f"<p>{text}</p>", f'<a href="#">{text}</a>', f"&copy; {text}"])


def _part(draw: random.Random, kind: str, inside: str, main: bool = False) -> str:
    tags, names = PARTS[kind]
    tag = draw.choice(tags)
    name = draw.choice(names)
    # A plain div needs a telling name for everything but menus and the article.
    if not name and tag == "div" and kind not in ("nav", "article"):
        name = names[0]
    label = f' class="{name}"' if name else ""
    return f'<{tag}{label} data-main="{int(main)}">{inside}</{tag}>'


def _article(draw: random.Random) -> str:
    title = f"<h1>{_words(draw, 2, 12, '')}</h1>"
    blocks = [f"<header>{title}</header>" if draw.random() < 0.15 else title]
    for _ in range(draw.choice([1, 2, 4, 8, 15])):
        text = _words(draw, *draw.choice([(1, 6), (10, 40), (40, 150)]))
        blocks.append(draw.choices([f"<p>{text}</p>", f"<h2>{_words(draw, 1, 6, '')}</h2>", f"<ul><li>{text}</li><li>{text}</li></ul>", f"<blockquote>{text}</blockquote>", f"<div>{text}</div>", f"<table><tr><td>{text}</td></tr></table>"], [20, 2, 1, 1, 1, 1])[0])
    for kind in ("ad", "side", "form", "notice"):
        if draw.random() < 0.12:
            blocks.insert(draw.randint(1, len(blocks)), _part(draw, kind, _filling(draw, kind)))
    return "".join(blocks)


def training_pages(count: int, seed: int = 7) -> list[str]:
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [k for k in ("notice", "head", "nav", "ad", "side", "form") if draw.random() < 0.45]
        after = [k for k in ("comment", "side", "ad", "form", "nav", "foot") if draw.random() < 0.45]
        parts = [_part(draw, k, _filling(draw, k)) for k in before]
        parts.append(_part(draw, "article", _article(draw), True))
        parts += [_part(draw, k, _filling(draw, k)) for k in after]
        page = "".join(parts)
        pages.append(f"<html><body>{f'<div class=wrapper>{page}</div>' if draw.random() < 0.4 else page}</body></html>")
    return pages
