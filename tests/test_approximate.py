"""Approximate reports stay inside their error bounds; itemsets match a brute-force count.

The exact values come from the reference SQL run in DuckDB over the same
tables, so every bound is checked against the true answer.
"""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import pytest

from compare import duckdb_rows
from shopscope.plans import approximate, rfm
from shopscope.plans.sales import ENRICHED_SALES_SQL

FOLDERS = ["sf0.01", "odd"]
_LINES = f"WITH enriched_sales AS ({ENRICHED_SALES_SQL})"


def _rank_ok(value, ordered, p):
    """value is one of ordered, at some 1-based position i with |i - p n| <= 0.01 n + 1."""
    n = len(ordered)
    return any(v == value and abs(i - p * n) <= 0.01 * n + 1 for i, v in enumerate(ordered, start=1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, exact = duckdb_rows(
        f"""{_LINES} SELECT CAST(date_trunc('month', transaction_date) AS DATE), product_category,
                   COUNT(DISTINCT customer_id)
            FROM enriched_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2""",
        d,
    )
    want = {(m, c): n for m, c, n in exact}
    got = {(r.month, r.product_category): r.customers for r in approximate.approx_distinct_customers_by_month_job(spark, d).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert got[key] == n if n <= 100 else abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoice_quantiles_within_rank_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, exact = duckdb_rows(
        f"""{_LINES} SELECT product_category, list(invoice_value ORDER BY invoice_value)
            FROM enriched_sales WHERE invoice_value IS NOT NULL GROUP BY 1""",
        d,
    )
    values = dict(exact)
    got = approximate.approx_invoice_quantiles_by_category_job(spark, d).collect()
    assert {r.product_category for r in got} == set(values)
    for r in got:
        ordered = values[r.product_category]
        assert r.lines == len(ordered)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, ordered, p), (r.product_category, p, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_found_and_estimated(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, exact = duckdb_rows("SELECT product_sku, COUNT(*) FROM online_sales GROUP BY 1", d)
    counts = dict(exact)
    n = sum(counts.values())
    got = {r.product_sku: r.lines for r in approximate.approx_top_products_job(spark, d).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    for sku, estimate in got.items():
        assert counts[sku] >= 0.005 * n
        assert abs(estimate - counts[sku]) <= 0.005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_cut_points_within_rank_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    names, exact = duckdb_rows(rfm.RFM_RECENCY_SQL, d)
    row = rfm.rfm_cutpoints_approx_job(spark, d).first()
    for metric, prefix in rfm.METRIC_PREFIX.items():
        ordered = sorted(r[names.index(metric)] for r in exact if r[names.index(metric)] is not None)
        cuts = [row[f"{prefix}{int(p * 100)}"] for p in rfm.QUARTILES]
        assert cuts == sorted(cuts)
        for p, v in zip(rfm.QUARTILES, cuts):
            assert _rank_ok(v, ordered, p), (metric, p, v)


def _brute_force_itemsets(sets, min_count):
    """Apriori over Python sets: every itemset held by at least min_count transactions."""
    found = {}
    level = [frozenset([i]) for i in {i for s in sets for i in s}]
    while level:
        counts = Counter()
        for s in sets:
            for candidate in level:
                if candidate <= s:
                    counts[candidate] += 1
        frequent = {c: k for c, k in counts.items() if k >= min_count}
        found.update(frequent)
        keys = list(frequent)
        level = list({a | b for a, b in combinations(keys, 2) if len(a | b) == len(a) + 1})
    return found
