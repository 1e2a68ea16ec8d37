"""Lapse alerts from lines that land in several files, with a stop in between.

The lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from shopscope.sources.schemas import SCHEMAS
from shopscope.streaming.lapsed_customers import run_lapsed_customers

UTC = dt.timezone.utc
JAN1, JAN20, MAY1, MAY9 = dt.date(2019, 1, 1), dt.date(2019, 1, 20), dt.date(2019, 5, 1), dt.date(2019, 5, 9)
DUE = dt.datetime(2019, 4, 2, tzinfo=UTC)  # of a purchase on 1 January


def _at(day, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


FILES = [
    [
        (1, JAN1, _at(JAN1)),
        (1, JAN1, _at(JAN1)),
        (2, JAN1, _at(JAN1)),
        (3, JAN1, _at(JAN1)),
        (4, JAN1, _at(JAN1)),
        (9, JAN1, _at(JAN1)),  # not a known customer
        (None, JAN1, _at(JAN1)),
        (2, None, _at(JAN20)),
    ],
    # Arrives one second before customer 2 is due, and just when customer 3 is.
    [(2, JAN20, DUE - dt.timedelta(seconds=1)), (3, JAN20, DUE)],
    # Customer 1 comes back; an earlier purchase turns up later. The last arrival is when 20 January falls due.
    [(1, MAY9, _at(MAY9))],
    [(1, MAY1, _at(MAY9, 13)), (5, MAY9, _at(MAY9, 13))],
]


def _land(spark, landing, rows):
    rows = [(c, 1, d, "S", "Cup", "Kitchen", 1, None, None, None, t) for c, d, t in rows]
    spark.createDataFrame(rows, SCHEMAS["online_sales"]).coalesce(1).write.mode("append").parquet(landing)


def _alerts(df):
    return sorted((r.customer_id, r.last_purchase_date, r.due, r.returned_on) for r in df.selectExpr("*", "unix_seconds(due_at) as due").collect())


def test_alerts_survive_a_stop_and_tell_who_came_back(spark, scratch_dir):
    landing, sink, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "sink", "checkpoint"))
    customers = [(c, "F", "Chicago", 1) for c in (1, 2, 3, 4, 5, 5)]
    spark.createDataFrame(customers, SCHEMAS["customers_data"]).write.parquet(os.path.join(scratch_dir, "customers_data.parquet"))

    def run():
        return _alerts(run_lapsed_customers(spark, landing, scratch_dir, sink, checkpoint))

    due, later = int(DUE.timestamp()), int((DUE + dt.timedelta(days=19)).timestamp())
    _land(spark, landing, FILES[0])
    assert run() == []
    _land(spark, landing, FILES[1])
    assert run() == [(1, JAN1, due, None), (3, JAN1, due, JAN20), (4, JAN1, due, None)]
    _land(spark, landing, FILES[2])
    _land(spark, landing, FILES[3])
    want = [
        (1, JAN1, due, MAY1),
        (2, JAN20, later, None),
        (3, JAN1, due, JAN20),
        (3, JAN20, later, None),
        (4, JAN1, due, None),
    ]
    assert run() == want
    assert run() == want
