"""Recommendations agree with their reference SQL, in one block of products and in many."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from compare import assert_same_rows
from shopscope.plans.recommendations import PRODUCT_RECOMMENDATIONS_SQL, product_recommendations_job, purchases, recommend


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_same_rows(product_recommendations_job(spark, data_dir), PRODUCT_RECOMMENDATIONS_SQL, data_dir) > 0


def _expected(bought: dict[int, set[str]]) -> set[tuple]:
    n, both = Counter(), Counter()
    for basket in bought.values():
        n.update(basket)
        both.update((p, q) for p in basket for q in basket if p != q)
    rows = set()
    for customer, basket in bought.items():
        scores: dict[str, float] = defaultdict(float)
        for (p, q), count in both.items():
            if q in basket and p not in basket:
                scores[p] += count / math.sqrt(n[p] * n[q])
        best = sorted((-math.floor(s * 1e6 + 0.5) / 1e6, p) for p, s in scores.items())[:5]
        rows |= {(customer, i, p, -s) for i, (s, p) in enumerate(best, 1)}
    return rows


def test_small_blocks_and_a_customer_who_bought_everything(spark):
    # Made-up purchases: equal scores, a customer with the whole catalogue, one who shares no product, an unknown one.
    bought = {c: {f"p{(c * k) % 23}" for k in range(1, 2 + c % 6)} for c in range(1, 60)}
    bought[100] = {f"p{i}" for i in range(23)} | {"É", "Z"}
    bought[101] = {"alone"}
    sales = spark.createDataFrame([(c, p) for c, basket in bought.items() for p in basket] * 2 + [(999, "p1"), (None, "p1")], "customer_id long, product_sku string")
    customers = spark.createDataFrame([(c,) for c in [*bought, *bought, 500]], "customer_id long")
    want = _expected(bought)
    assert {r[0] for r in want} == bought.keys() - {100, 101}
    for cells in (1 << 24, 200):
        rows = recommend(purchases(sales, customers), cells=cells).collect()
        assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_no_purchases(spark):
    assert recommend(spark.createDataFrame([], "customer_id long, product_sku string")).count() == 0
