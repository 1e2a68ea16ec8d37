"""Main text of pages that leave out end tags, as HTML allows."""

from __future__ import annotations

import os
import re
import time

import pytest

from shopscope.llm import main_text
from shopscope.llm.tables import corpus_table


@pytest.fixture(scope="module")
def trees():
    return main_text.train()


@pytest.fixture(scope="module")
def pages(spark, data_root):
    rows = corpus_table(spark, os.path.join(data_root, "sf0.01"), "pages").where("html is not null").orderBy("page_id").collect()
    return [r.html for r in rows]


def _letters(markup: str) -> str:
    """Letters of the article element outside scripts and comments of the markup."""
    article = re.search(r"(?s)<article.*</article>", markup)
    return re.sub(r"(?s)<(script|style).*?</\1>|<!--.*?-->|<[^>]*>|&[#\w]+;|[^A-Za-z]", "", article[0]) if article else ""


def test_text_of_given_pages_is_their_article(trees, pages):
    plain = [(h, _letters(h)) for h in pages if "<article" in h]
    texts = main_text.main_texts([h for h, _ in plain], trees)
    same = sum(re.sub("[^A-Za-z]", "", t) == want for t, (_, want) in zip(texts, plain))
    assert plain and same > 0.95 * len(plain)


def test_omitted_end_tags_lose_no_text(trees, pages):
    want = main_text.main_texts(pages, trees)
    assert main_text.main_texts([h.replace("</head>", "") for h in pages], trees) == want
    assert main_text.main_texts([h.replace("</head><body>", "") for h in pages], trees) == want
    for tag in ("object", "svg", "noscript"):
        assert main_text.main_texts([h.replace("<body>", f"<body><{tag}>") for h in pages], trees) == want


def test_unmatched_tags_take_linear_time():
    begin = time.perf_counter()
    main_text.parse("<i>" * 16_000 + "</b>" * 16_000)
    main_text.parse("<div>" * 16_000 + "<li></li>" * 16_000)
    assert time.perf_counter() - begin < 3
