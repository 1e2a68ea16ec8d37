"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from shopscope.llm import exact_dedup, near_dedup, repeats
from shopscope.llm.components import connected_components
from shopscope.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want
    assert got[12][0] == 12, "only A-Z are folded, so other capitals tell texts apart"


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall(text or "")
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_are_the_components_of_similar_pairs(docs, texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == label


def test_large_group_without_a_common_hub_is_linked(spark):
    """A chain of versions, each a small edit of the one before, is one class."""
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(40):
        words = [*words]
        words[(i * 5) % 200] = f"edit{i}"
        rows.append((i, " ".join(words)))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}


def test_repeated_line_does_not_hide_a_near_copy(spark):
    # Made-up pairs: 64 different words, and the same with a line of 8 words 200 times after them.
    rows = []
    for i in range(0, 60, 2):
        text = " ".join(f"w{i}x{k}" for k in range(64))
        rows += [(i, text), (i + 1, text + ("\n" + " ".join(f"r{i}x{k}" for k in range(8))) * 200)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(60)}


def test_signatures_estimate_the_probability_jaccard_of_weighted_sets():
    a = {x: 1.0 + x % 3 for x in range(60)}
    b = {x: 1.0 + x % 2 for x in range(20, 80)}
    both = a.keys() & b.keys()
    want = sum(1 / sum(max(a.get(y, 0) / a[x], b.get(y, 0) / b[x]) for y in a.keys() | b.keys()) for x in both)
    elements = mix(np.array([*a, *b], np.uint64))
    rows = near_dedup.signatures(np.array([0, 60, 120]), elements, np.array([*a.values(), *b.values()]), 20_000)
    assert abs((rows[0] == rows[1]).mean() - want) < 0.02


def test_blocked_comparison_joins_classes_once():
    sets = pa.array([[1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 7], [9]], pa.list_(pa.int32()))
    everyone = np.ones(4, bool)
    assert near_dedup.joining_links(sets, np.arange(4), everyone, everyone, 0.8) == [(0, 1), (0, 2)]


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.id: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)} | {i: 200 for i in (200, 201, 202)}
    assert got == want


def test_repeated_passages_match_a_full_window_index(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        covered = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want[i] = (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))
    assert want[10][1] == 100
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()} == want


def test_difference_covers_reach_every_shift():
    for period, cover in repeats.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_empty_tables_give_empty_results(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0
