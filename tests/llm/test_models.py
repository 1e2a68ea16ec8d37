"""Toxicity, main text, nearest neighbours, mixing and packing."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm import gru, layouts, main_text, mixing, neighbours, packing, toxicity
from shopscope.llm.tables import corpus_table


def test_network_gradients_match_finite_differences():
    draw = np.random.default_rng(1)
    x, target = draw.normal(size=(5, 7, 3)), (draw.random(7) > 0.5).astype(float)
    mask = (np.arange(5)[:, None] < draw.integers(1, 6, 7)).astype(float)
    weights = {k: w.astype(float) for k, w in gru.new_weights(3, 4).items()}
    grads = gru.gradients(x, mask, target, weights)
    for name, w in weights.items():
        at = tuple(draw.integers(0, n) for n in w.shape)
        loss = []
        for move in (1e-3, -2e-3):
            w[at] += move
            logit = gru.logits(x, mask, weights)
            loss.append(np.mean(np.logaddexp(0, logit) - target * logit))
        w[at] += 1e-3
        assert abs((loss[0] - loss[1]) / 2e-3 - grads[name][at]) < 1e-3


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = toxicity.toxicity_job(spark, folder).where("held_out").join(corpus_table(spark, folder, "labels"), "doc_id").where("toxic is not null")
    found = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] / (found[1, 1] + found.get((1, 0), 0)) > 0.85
    assert found.get((0, 1), 0) / (found[0, 0] + found.get((0, 1), 0)) < 0.02


def test_toxicity_handles_odd_texts_and_missing_labels(spark, docs, no_docs, texts):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, none)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert scores.keys() == texts.keys() and scores[1] == scores[2] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.without_toxic(docs, model, 1.1).columns == docs.columns
    assert toxicity.without_toxic(docs, model, 1.1).count() == len(texts)
    assert toxicity.toxicity_scores(no_docs, model).count() == 0


def test_main_text_of_layouts_never_trained_on():
    trees = main_text.train()
    pages = [main_text.parse(html) for html in layouts.training_pages(200, seed=99)]
    nodes = main_text.Nodes(pages)
    chosen = nodes.kept(trees.predict(nodes.features))
    right = [all(chosen[a + n] == (p.main[n] == 1) for n, _, _ in p.blocks) for a, p in zip(nodes.first, pages)]
    assert np.mean(right) > 0.95
    below = np.flatnonzero(chosen)
    assert chosen[nodes.parent[below]].all(), "nothing is kept below a rejected node"


def test_main_text_of_odd_pages(spark):
    page = """<!DOCTYPE html><title>T</title><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>First,  long
    <b>para</b>graph with words.<p>Second one<script>var x="<p>no</p>"</script> &eacute;nd.<!-- no --></article><footer>&copy; foot</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div>" * 300 + "deep text, with some words.")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B First, long paragraph with words. Second one énd."
    assert got[2] == got[3] == "" and set(got) == {1, 2, 3, 4}


def test_exact_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(1500, 8))]
    vectors += [vectors[0]] * 20 + [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0"), relax=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    points = np.array(vectors[:1520])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    for q in range(0, 1520, 100):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        assert got[q] == list(np.lexsort((np.arange(1520), -score))[:5])
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_rates_meet_the_targets_and_stay_nonnegative(spark):
    draw = random.Random(2)
    rows = []
    for i in range(500):
        p = draw.random()
        rows.append((i, draw.randint(0, 900), [p, 1 - p]))
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    rated = mixing.fit_rates(members, [0.8, 0.2], steps=40).collect()
    total = sum(r.n_tokens for r in rated)
    assert min(r.rate for r in rated) == 0
    assert abs(sum(r.n_tokens * r.rate * r.posterior[0] for r in rated) / total - 0.8) < 0.01
    assert abs(sum(r.n_tokens * r.rate * r.posterior[1] for r in rated) / total - 0.2) < 0.01


def _least_miss(tokens: np.ndarray, posterior: np.ndarray, targets: np.ndarray) -> float:
    """Smallest miss that nonnegative rates can reach, by many plain projected-gradient steps."""
    share, rate = tokens / tokens.sum(), np.ones(len(tokens))
    step = 1 / np.linalg.eigvalsh((posterior * share[:, None]).T @ posterior)[-1]
    for _ in range(50_000):
        rate = np.maximum(0, rate - step * posterior @ ((share * rate) @ posterior - targets))
    return np.linalg.norm((share * rate) @ posterior - targets)


def test_rates_come_near_targets_that_cannot_be_met(spark):
    """No document is surer than 0.8 of its domain, so a share of 0.95 is out of reach."""
    draw = np.random.default_rng(4)
    tokens, sure = draw.integers(1, 900, 400), draw.uniform(0.2, 0.8, 400)
    posterior, targets = np.stack([sure, 1 - sure], axis=1), np.array([0.95, 0.05])
    rows = [(i, int(tokens[i]), posterior[i].tolist()) for i in range(400)]
    members = mixing.materialize(spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>"), "members")
    misses = []
    for steps in (0, 1, 3, mixing.STEPS):
        with pytest.warns(UserWarning, match="targets not met"):
            rate = np.array([r.rate for r in mixing.fit_rates(members, targets.tolist(), steps).orderBy("doc_id").collect()])
        misses.append(np.linalg.norm((tokens * rate) @ posterior / tokens.sum() - targets))
    assert misses == sorted(misses, reverse=True), "no step makes the miss larger"
    assert misses[-1] < _least_miss(tokens, posterior, targets) + 0.05


def test_repetition_late_in_a_long_text_counts(spark):
    # Made-up text: 2,000 different words, then one line over and over.
    text = " ".join(f"word{i}" for i in range(2000)) + "\nbuy one get one" * 3000
    shape = mixing.text_shape(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert abs(shape.distinct - len(set(text.split())) / len(text.split())) < 1e-9


def test_mixing_of_odd_documents(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([(5, 1), (9, 0), (10, 0), (11, 1), (99, 1), (4, None)], "doc_id long, quality int")
    mixed = mixing.mix_documents(docs, labels, "quality", {0: 0.5, 1: 0.5}).collect()
    assert {r.doc_id for r in mixed} == set(texts) and all(r.rate >= 0 for r in mixed)
    assert mixing.mix_documents(no_docs, labels, "quality", {0: 0.5, 1: 0.5}).count() == 0


def test_packing_keeps_every_token(docs, no_docs):
    sequences = packing.pack_documents(docs, capacities=(64, 128, 1000)).collect()
    tokens: dict[int, int] = {}
    for s in sequences:
        at = 0
        for piece in s.pieces:
            assert piece.offset == at
            assert piece.first_token % 1000 == 0
            at += piece.n_tokens
            tokens[piece.doc_id] = tokens.get(piece.doc_id, 0) + piece.n_tokens
        assert at == s.n_tokens <= s.capacity
        assert s.capacity == min(c for c in (64, 128, 1000) if c >= at), "each sequence is as short as its contents allow"
    want = {r.doc_id: r.n for r in docs.select("doc_id", packing.word_count(F.col("text")).alias("n")).where("n > 0").collect()}
    assert tokens == want
    assert packing.pack_documents(no_docs).count() == 0


def test_sequences_open_at_the_length_that_pieces_fill_best():
    _, _, final = packing.pack_pieces(np.full(301, 600), packing.CAPACITIES)
    assert sorted(final) == [1024] + [2048] * 100

    # Pieces of 509 fill short sequences, while those of 600 need longer ones.
    sizes = np.array([600] * 300 + [509] * 2000)
    sequence, _, final = packing.pack_pieces(sizes, packing.CAPACITIES)
    assert (np.bincount(sequence, sizes) <= final).all()
    assert sorted(final) == [512] * 2000 + [2048] * 100
