"""Lapse curves against SQL, and life stages against a plain fit that goes through customers one by one."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from compare import assert_same_rows
from shopscope.plans import lapse, life_stages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lapse_curves_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_same_rows(lapse.customer_lapse_curves_job(spark, data_dir), lapse.CUSTOMER_LAPSE_CURVES_SQL, data_dir) > 0


def test_returning_customers_have_lapsed_once(spark):
    first = dt.date(2020, 1, 1)
    # Made-up dates: back on day 90, back a day too late, bought once and long ago, still active.
    rows = [(1, 0), (1, 90), (1, 180), (2, 0), (2, 91), (3, 10), (4, 150), (4, 200)]
    dates = spark.createDataFrame([(c, first + dt.timedelta(n), "F") for c, n in rows], "customer_id long, transaction_date date, gender string")
    lives = {r.customer_id: (r.days, r.lapsed) for r in lapse.lifetimes(dates).collect()}
    assert lives == {1: (200, False), 2: (90, True), 3: (90, True), 4: (50, False)}
    assert [tuple(r) for r in lapse.survival_curves(lapse.lifetimes(dates)).collect()] == [("F", 90, 3, 2, pytest.approx(1 / 3))]


def _one_by_one(histories: list[str], rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, move, emit = life_stages.START.start, life_stages.START.move, life_stages.START.emit
    for _ in range(rounds):
        starts, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 3))
        for history in histories:
            seen = [int(x) for x in history]
            ahead = [start * emit[:, seen[0]]]
            for x in seen[1:]:
                ahead.append(ahead[-1] @ move * emit[:, x])
            back = [np.ones(3)]
            for x in reversed(seen[1:]):
                back.insert(0, move @ (emit[:, x] * back[0]))
            chance = ahead[-1].sum()
            starts += ahead[0] * back[0] / chance
            for i, x in enumerate(seen):
                emits[:, x] += ahead[i] * back[i] / chance
                if i:
                    moves += ahead[i - 1][:, None] * move * emit[:, x] * back[i] / chance
        start, move, emit = starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True)
    return start, move, emit


def test_distributed_fit_equals_a_plain_one(spark):
    draw = random.Random(3)
    histories = [draw.choice("12") + "".join(draw.choices("012", [w, 2, 1], k=draw.randint(0, 8))) for w in (1, 9) for _ in range(60)]
    counted = {h: histories.count(h) for h in histories}
    table = spark.createDataFrame(list(counted.items()), "history string, customers long").repartition(3)
    model = life_stages.fit_stages(table, rounds=8)
    for got, want in zip((model.start, model.move, model.emit), _one_by_one(histories, 8)):
        assert np.allclose(got, want, atol=1e-9)


def test_histories_and_places(spark, data_root):
    day = dt.date
    # Made-up dates: two days in one month, a gap, a repeated line, an unknown customer, a missing date.
    sales = [(1, day(2019, 11, 3)), (1, day(2019, 11, 9)), (1, day(2020, 2, 1)), (1, day(2020, 2, 1)), (2, day(2020, 2, 28)), (9, day(2020, 5, 1)), (2, None)]
    tables = spark.createDataFrame(sales, "customer_id long, transaction_date date"), spark.createDataFrame([(1,), (2,), (2,), (3,)], "customer_id long")
    histories = life_stages.monthly_histories(*tables)
    assert {r.customer_id: r.history for r in histories.collect()} == {1: "2001", 2: "1"}
    placed = {r.customer_id: r for r in life_stages.place_customers(histories, histories.select("history").distinct(), life_stages.START).collect()}
    assert placed[1].months == 4 and placed[2].months == 1
    assert (placed[2].p1, placed[2].p2, placed[2].p3, placed[2].stage) == (round(0.08 / 0.88, 4), round(0.4 / 0.88, 4), round(0.4 / 0.88, 4), 2)
    rows = life_stages.customer_life_stages_job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(abs(r.p1 + r.p2 + r.p3 - 1) < 2e-4 and r.stage in (1, 2, 3) for r in rows)
