"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from shopscope.llm import simhash


def _fingerprint(text: str | None) -> int:
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values: np.ndarray, ids: np.ndarray, radius: int) -> np.ndarray:
    near = np.bitwise_count(values[:, None] ^ values) <= radius
    while True:
        smallest = np.where(near, ids[None, :], 1 << 60).min(axis=1)
        if (smallest == ids).all():
            return ids
        ids = smallest


def test_components_match_all_pairs(docs, texts):
    values = np.array([_fingerprint(t) for t in texts.values()], np.uint64)
    want = _components(values, np.array(list(texts)), simhash.RADIUS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_components(docs).collect()}
    assert got == {i: (f"{v:016x}", c) for i, v, c in zip(texts, values.tolist(), want)}
    assert got[1][1] == got[2][1] == got[3][1] == 1, "texts without words are linked like others"


def test_repeated_rows_and_missing_ids_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text), (5, text), (None, text), (9, text.upper()), (None, "alone here")]
    got = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("5", "5"), ("5", "5"), ("9", "5"), ("None", "5"), ("None", "None")]


def test_no_link_is_lost_between_tiles(spark):
    """Random fingerprints with planted neighbours, in tiles far smaller than one population count."""
    draw = np.random.default_rng(3)
    values = draw.integers(0, 1 << 63, 1500, dtype=np.uint64)
    for i in range(0, 900, 2):
        flips = draw.choice(64, draw.integers(1, 6), replace=False)
        values[i + 1] = values[i] ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))
    values = np.unique(values)
    distinct = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.close_fingerprints(distinct, tile=40).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    label = np.arange(len(values))
    for a, b in links:
        old, new = label[place[a]], label[place[b]]
        label[label == old] = new
    want = _components(values, np.arange(len(values)), simhash.RADIUS)
    assert len({*zip(label.tolist(), want.tolist())}) == len({*label.tolist()}) == len({*want.tolist()})


def test_dense_cluster_gives_few_links():
    """All 2081 values within two bits of one another's centre: a link per member, not per pair."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    values = np.unique(np.append(bits[:, None] | bits, np.uint64(0)))
    links = simhash.joining_links(values, values, 4)
    assert len(values) - 1 <= links.shape[1] < 2 * len(values)


def test_empty_table(no_docs):
    assert simhash.simhash_components(no_docs).count() == 0
