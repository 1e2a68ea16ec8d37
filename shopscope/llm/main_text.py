"""Main text of web pages, by boosted trees over the nodes of the page.

Every block element is a node. Gradient-boosted trees give each node the
probability that it holds article text, from the density of text and links in
its subtree, the words of its tag, class, id and role and those of its
ancestors, its depth, and its place among its siblings. The page is then
decoded as a whole: the most probable choice is taken in which nothing below a
rejected node is kept, so ancestors and descendants never contradict each other.

The trees learn from generated layouts (see layouts.py), which takes the same
few seconds at every table size.

The text has its character references decoded. White space inside a block
becomes one space, and blocks are joined in page order by one space. Scripts,
styles and comments of the markup are never text. End tags that HTML lets pages
leave out are implied. A null or empty page has an empty text. Repeated rows give
repeated results, and an empty table an empty one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.boosting import BoostedTrees
from shopscope.llm.layouts import training_pages
from shopscope.llm.tables import corpus_table

TRAINING_PAGES = 1500

BLOCKS = frozenset(
    "address article aside blockquote body button dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header label legend li main nav ol option p pre section select summary table td textarea th tr ul".split()
)
UNSEEN = frozenset("head iframe noscript object script style svg template title".split())
# What a head may hold. Anything else ends it, as HTML lets pages leave out </head>.
HEAD = frozenset("base link meta noscript script style template title".split())
# Hidden elements with markup inside. One that is never closed does not hide the rest of its page.
CLOSED = frozenset("iframe noscript object svg template".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A new element of the first kind ends an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = BLOCKS - {"button", "label", "option", "select", "textarea"}
# Where the search for such an open element stops.
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}

# Words of tags, classes, ids and roles that tell what a part of a page is.
HINTS = (
    "article content main post entry story body text",
    "nav menu navbar navigation breadcrumb breadcrumbs pagination pager tabs toc",
    "header masthead topbar logo branding banner",
    "footer copyright legal colophon imprint contentinfo",
    "aside sidebar widget rail related recommended trending popular share social tags complementary",
    "cookie consent gdpr notice alert popup modal overlay paywall",
    "ad ads advert advertisement sponsor sponsored promo",
    "form newsletter subscribe signup login search button select textarea label",
    "comment comments reply replies respond discussion disqus",
)
_HINT_OF = {word: i for i, words in enumerate(HINTS) for word in words.split()}
_NAME = re.compile(r"[a-z]+")
_SHAPES = ("p", "h1", "h2", "li", "ul", "td", "div")


class _Page(HTMLParser):
    """Collects the block elements of a page and the text of each block."""

    def __init__(self, hidden: frozenset[str] = UNSEEN) -> None:
        super().__init__(convert_charrefs=True)
        self.hidden, self.unclosed = hidden, set()
        self.parent, self.tag, self.hints, self.main, self.depth = [0], ["page"], [0], [-1], [0]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.opened: Counter[str] = Counter()
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.linked = self.links = self.unseen = 0

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1][1], text, self.linked))
            self.text, self.linked = [], 0

    def _close(self, at: int) -> None:
        closing = self.open[at:]
        if any(tag in BLOCKS for tag, _ in closing):
            self.flush()
        self.unseen -= sum(tag in self.hidden for tag, _ in closing)
        self.links -= sum(tag == "a" for tag, _ in closing)
        self.unclosed.update(tag for tag, _ in closing[1:] if tag in CLOSED)
        self.opened.subtract(tag for tag, _ in closing)
        del self.open[at:]

    def _end_implied(self, tag: str) -> None:
        ended, scope = ENDS.get(tag, ()), SCOPES.get(tag, ())
        if not any(self.opened[name] for name in ended) and not (self.opened["p"] and tag in ENDS_PARAGRAPH):
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in ended or (name == "p" and tag in ENDS_PARAGRAPH):
                self._close(at)
                if name == "p" and ended:
                    self._end_implied(tag)
                return
            if name in scope or (name in BLOCKS and not ended):
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD:
            self._close(len(self.open) - 1)
        if tag in EMPTY:
            self.text.append(" ")
            return
        node = self.open[-1][1]
        if tag in BLOCKS:
            self._end_implied(tag)
            self.flush()
            node = len(self.tag)
            names, main = tag, self.main[self.open[-1][1]]
            for key, value in attrs:
                if key in ("class", "id", "role"):
                    names += f" {value}"
                elif key == "data-main":
                    main = int(value == "1")
            hints = 0
            for word in _NAME.findall(names.lower()):
                if word in _HINT_OF:
                    hints |= 1 << _HINT_OF[word]
            self.parent.append(self.open[-1][1])
            self.depth.append(self.depth[self.open[-1][1]] + 1)
            self.tag.append(tag)
            self.hints.append(hints)
            self.main.append(main)
        self.unseen += tag in self.hidden
        self.links += tag == "a"
        self.opened[tag] += 1
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def parse(html: str, hidden: frozenset[str] = UNSEEN) -> _Page:
    page = _Page(hidden)
    page.feed(html)
    page.close()
    page.flush()
    unclosed = (page.unclosed | {tag for tag, _ in page.open if tag in CLOSED}) & hidden
    return parse(html, hidden - unclosed) if unclosed else page


class Nodes:
    """The nodes of several pages in a row, with their features."""

    def __init__(self, pages: list[_Page]):
        counts = np.array([len(p.tag) for p in pages])
        self.first = np.cumsum(counts) - counts
        page = np.repeat(np.arange(len(pages)), counts)
        self.parent = np.concatenate([p.parent for p in pages]) + self.first[page]
        root = np.zeros(len(page), bool)
        root[self.first] = True
        depth = np.concatenate([p.depth for p in pages])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        self.page, self.depth = page, depth
        self._measure(pages, root)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over the subtree of every node."""
        total = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(total, self.parent[level], total[level])
        return total

    def _measure(self, pages: list[_Page], root: np.ndarray) -> None:
        size = len(self.page)
        chars, linked, blocks, marks = (np.zeros(size) for _ in range(4))
        place = np.full(size, np.inf)
        for start, page in zip(self.first, pages):
            at = 0
            for node, text, links in page.blocks:
                i = start + node
                chars[i] += len(text)
                linked[i] += min(links, len(text))
                blocks[i] += 1
                marks[i] += text.count(",") + text.count(".")
                place[i] = min(place[i], at)
                at += len(text)
        tags = np.array([t for p in pages for t in p.tag])
        hints = np.array([h for p in pages for h in p.hints])
        above = hints.copy()
        for level in self.levels[1:]:
            above[level] |= above[self.parent[level]]
        for level in self.levels[:0:-1]:
            np.minimum.at(place, self.parent[level], place[level])
        text, links, parts, stops, nodes = (self.sums(x) for x in (chars, linked, blocks, marks, np.ones(size)))
        whole = text[self.first][self.page]
        siblings = np.bincount(self.parent[~root], minlength=size)
        order = np.arange(size) - self.first[self.page]
        features = [
            self.depth, np.log1p(chars), np.log1p(text), text / nodes, links / (text + 1), text / (parts + 1), stops / (text + 1),
            siblings, siblings[self.parent], text / (text[self.parent] + 1), text / (whole + 1),
            np.where(np.isfinite(place), place, 0) / (whole + 1), order / (nodes[self.first][self.page] + 1),
        ]
        features += [tags == t for t in _SHAPES]
        features += [hints >> i & 1 for i in range(len(HINTS))]
        features += [above >> i & 1 for i in range(len(HINTS))]
        self.text = text
        self.features = np.stack([np.asarray(f, np.float64) for f in features], axis=1)

    def kept(self, chance: np.ndarray) -> np.ndarray:
        """The most probable choice of nodes in which a node is kept only if its parent is."""
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        reject = self.sums(np.log(1 - chance))
        keep = np.log(chance)
        for level in self.levels[:0:-1]:
            np.add.at(keep, self.parent[level], np.maximum(keep[level], reject[level]))
        chosen = keep > reject
        for level in self.levels[1:]:
            chosen[level] &= chosen[self.parent[level]]
        return chosen


def train(pages: int = TRAINING_PAGES) -> BoostedTrees:
    parsed = [parse(html) for html in training_pages(pages)]
    nodes = Nodes(parsed)
    main = np.array([m for p in parsed for m in p.main])
    # A container outside all marked parts holds the article, so it has to stay.
    use = nodes.text > 0
    return BoostedTrees().fit(nodes.features[use], (main != 0)[use].astype(float))


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    parsed = [parse(html) for html in pages]
    if not parsed:
        return []
    nodes = Nodes(parsed)
    chosen = nodes.kept(trees.predict(nodes.features))
    return [" ".join(text for node, text, _ in page.blocks if chosen[start + node]) for start, page in zip(nodes.first, parsed)]


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The rows of pages without their html, and the main text as column `text`."""
    shared = pages.sparkSession.sparkContext.broadcast(train())
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = main_texts([h.as_py() or "" for h in part.column(html_col)], shared.value)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], pa.array(texts, pa.string())], names=[*others, "text"])

    schema = pages.select(*others).schema.add("text", "string")
    return pages.select(*others, html_col).mapInArrow(run, schema)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
