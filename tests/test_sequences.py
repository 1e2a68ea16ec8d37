"""Purchase sequences against a plain search through every customer's dates."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from compare import duckdb_rows
from shopscope.plans import sequences
from shopscope.plans.sequences import dated_purchases, purchase_sequences, purchase_sequences_job


def _expected(rows: list[tuple], share: float) -> dict[tuple, tuple]:
    dates = defaultdict(lambda: defaultdict(set))
    for customer, product, day in rows:
        dates[customer][product].add(day)
    bought, counts = Counter(p for products in dates.values() for p in products), Counter()
    least = max(2, share * len(dates))
    for products in dates.values():
        kept = {p: d for p, d in products.items() if bought[p] >= least}
        ends = {(p,): d for p, d in kept.items()}
        for _ in range(2):
            longer = {}
            for sequence, last in ends.items():
                for p, days in kept.items():
                    if then := {d for d in days if any(0 < (d - e).days <= 30 for e in last)}:
                        longer[*sequence, p] = then
            counts.update(longer.keys())
            ends = longer
    before = {**{(p,): n for p, n in bought.items()}, **counts}
    return {s: (n, round(n / len(dates), 9), round(n / before[s[:-1]], 9)) for s, n in counts.items() if n >= least}


def _rows(df) -> dict[tuple, tuple]:
    return {tuple(r.products): (r.customers, round(r.support, 9), round(r.next_rate, 9)) for r in df.collect()}


def test_small_tables_match_a_plain_search(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    _, rows = duckdb_rows(
        """SELECT DISTINCT customer_id, product_sku, transaction_date FROM online_sales
           WHERE transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers_data)""",
        data_dir,
    )
    want = _expected(rows, 0.02)
    assert _rows(purchase_sequences_job(spark, data_dir)) == want and {len(s) for s in want} == {2, 3}


def test_daily_buyer_and_edges_of_the_gap(spark):
    # Made-up purchases: one customer buys every product every day; dates exactly 30 and 31 days apart; repeats.
    draw, first = random.Random(1), dt.date(2020, 1, 1)
    rows = [(0, f"p{p}", first + dt.timedelta(d)) for p in range(12) for d in range(100)]
    rows += [(1, "p1", first), (1, "p2", first + dt.timedelta(30)), (2, "p1", first), (2, "p2", first + dt.timedelta(31)), (3, "p1", first), (3, "p1", first + dt.timedelta(3))]
    rows += [(c, f"p{draw.randrange(12)}", first + dt.timedelta(draw.randrange(200))) for c in range(4, 30) for _ in range(15)]
    sales = spark.createDataFrame([*rows, *rows[-50:], (99, "p1", first), (1, "p1", None)], "customer_id long, product_sku string, transaction_date date")
    customers = spark.createDataFrame([(c,) for c in range(40)] * 2, "customer_id long")
    assert _rows(purchase_sequences(dated_purchases(sales, customers), min_share=0.1)) == _expected(rows, 0.1)
    assert purchase_sequences(dated_purchases(sales.limit(0), customers)).count() == 0


def test_only_customers_with_many_nearby_purchases_are_taken_alone(monkeypatch):
    # Made-up purchases: customer 0 buys both products every day, the others buy one and then the other.
    rows = [(0, d, p) for d in range(60) for p in (0, 1)] + [(c, 40 * c + d, p) for c in range(1, 200) for d, p in ((0, 0), (30, 1), (30, 1))]
    table = pa.table(dict(zip(("customer_id", "day", "product"), map(list, zip(*rows)))))
    followed, alone = sequences.followed, []
    monkeypatch.setattr(sequences, "followed", lambda days, *rest: alone.append(len(days)) or followed(days, *rest))
    pairs = sequences._count_sequences(30, 2, None)(table)
    assert pairs.to_pydict() == {"code": [0, 1, 2, 3], "customers": [1, 200, 1, 1]}
    triples = sequences._count_sequences(30, 2, np.ones((2, 2), bool))(table)
    assert triples.to_pydict() == {"code": [*range(8)], "customers": [1] * 8}
    assert alone == [120, 120]
