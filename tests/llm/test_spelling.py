"""Spelling variants against an index of all words with one letter left out."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shopscope.llm.spelling import spelling_variants


def _near(words: set[str]) -> dict[str, set[str]]:
    holes, near = defaultdict(set), {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            holes[w[:i], w[i + 1 :]].add(w)
            if (shorter := w[:i] + w[i + 1 :]) in near:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in holes.values():
        for w in group:
            near[w] |= group - {w}
    return near


def _expected(texts: list[str | None], min_chars: int, ratio: int) -> set[tuple]:
    folded = ("".join(c.lower() if c.isascii() else c for c in t or "") for t in texts)
    counts = Counter(w for t in folded for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= min_chars)
    counts = {w: n for w, n in counts.items() if n > 1}
    near, form = _near(set(counts)), {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, n, len(near[w]), form.get(w), counts[form[w]] if w in form else None, root))
    return rows


def _misspelt(draw: random.Random, word: str) -> str:
    at, new = draw.randrange(len(word) + 1), draw.choice("abÉß")
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])


def test_variants_match_an_index_of_left_out_letters(spark):
    # Made-up words over few letters, so that many are near each other, with chains of rarer misspellings.
    draw = random.Random(2)
    texts: list[str | None] = [None, "", "123 --", "x" * 5000 + " " + "x" * 5000, "x" * 4999 + "! " + "x" * 4999]
    for _ in range(150):
        word = "".join(draw.choices("abcÀé", k=draw.randint(5, 10)))
        rare = _misspelt(draw, word)
        texts.append(" ".join([word] * draw.choice([3, 40, 400]) + [rare.upper()] * draw.choice([2, 20]) + [_misspelt(draw, rare)] * 2))
    docs = spark.createDataFrame([(t, "z") for t in texts], "text string, word string").repartition(4)
    for min_chars, ratio in ((7, 10), (1, 3)):
        want = _expected(texts, min_chars, ratio)
        got = spelling_variants(docs, min_chars=min_chars, ratio=ratio).collect()
        assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == want and len(got) == len(want)
        assert any(r.form != r.root for r in got if r.form), "some forms are variants themselves"


def test_empty_table(no_docs):
    assert spelling_variants(no_docs).count() == 0
