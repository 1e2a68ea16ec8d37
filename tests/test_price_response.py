"""Price elasticities against one dense least-squares fit over all products and months."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from compare import duckdb_rows
from shopscope.plans.price_response import price_response, price_response_job


def _dense_fit(rows: list[tuple[str, object, float, float]]) -> dict[str, float | None]:
    """Elasticity per product from rows (product, month, units, price); null if the solutions differ in it."""
    products, months = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design, units = np.zeros((len(rows), 2 * len(products) + len(months))), np.log([float(r[2]) for r in rows])
    for i, (product, month, _, price) in enumerate(rows):
        p = products.index(product)
        design[i, [2 * p, 2 * p + 1, 2 * len(products) + months.index(month)]] = 1, np.log(float(price)), 1
    # Empty rows make the decomposition return every direction, also those that no row settles.
    _, sizes, vectors = np.linalg.svd(np.vstack([design, np.zeros((design.shape[1], design.shape[1]))]), full_matrices=False)
    rank = int((sizes > 1e-9 * sizes[0]).sum())
    solution, free = np.linalg.lstsq(design, units, rcond=1e-10)[0], vectors[rank:]
    return {p: None if np.abs(free[:, 2 * i + 1]).max(initial=0) > 1e-7 else solution[2 * i + 1] for i, p in enumerate(products)}


def _same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for product, value in want.items():
        assert got[product] == (None if value is None else pytest.approx(value, abs=1e-6, rel=1e-6)), product


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_a_dense_fit(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, rows = duckdb_rows(
        """SELECT product_sku, date_trunc('month', transaction_date), SUM(quantity), SUM(quantity * avg_price)::DECIMAL(38,2)
           FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM online_sales)
           WHERE transaction_date IS NOT NULL AND quantity > 0 AND avg_price > 0 GROUP BY 1, 2""",
        data_dir,
    )
    # Half cents are rounded up in decimals, since a double may hold them too small.
    rows = [(sku, month, units, (paid / int(units)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for sku, month, units, paid in rows]
    got = price_response_job(spark, data_dir).collect()
    _same({r.product_sku: r.elasticity for r in got}, _dense_fit(rows))
    assert sum(r.months for r in got) == len(rows) and any(r.elasticity is not None for r in got)


def test_unsettled_products_are_null(spark):
    # Made-up months: a and b share months; c's months are its own, so no other product tells their season.
    rows = [("a", m, 10 * m, 5.0 + m % 3) for m in range(1, 7)] + [("b", m, 90 + m * m, 8.0 - m % 2) for m in range(1, 7)]
    rows += [("c", 9, 5, 1.0), ("c", 10, 7, 2.0), ("c", 11, 8, 2.5), ("flat", 1, 3, 4.0), ("flat", 2, 4, 4.0), ("once", 3, 1, 1.0)]
    table = spark.createDataFrame([(p, dt.date(2020, m, 1), u, price) for p, m, u, price in rows], "product_sku string, month date, units long, price double")
    got = {r.product_sku: r.elasticity for r in price_response(table).collect()}
    _same(got, _dense_fit(rows))
    assert {p for p, e in got.items() if e is None} == {"c", "flat", "once"}
    assert price_response(table.limit(0)).count() == 0
