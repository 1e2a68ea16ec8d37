"""Activity from merged daily sketches against exact counts and ranks."""

from __future__ import annotations

import bisect
import datetime as dt
import os
from collections import defaultdict

import pytest

from compare import duckdb_rows
from shopscope.plans import rolling
from shopscope.plans.sales import ENRICHED_SALES_SQL


def _within(value, ordered: list, p: float) -> bool:
    """value is in the sorted list, at a place at most 1% and 1 from the wanted one."""
    n, low, high = len(ordered), bisect.bisect_left(ordered, value) + 1, bisect.bisect_right(ordered, value)
    nearest = min(max(low, p * n), high)
    return low <= high and abs(nearest - p * n) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windows_against_exact_values(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, rows = duckdb_rows(f"SELECT transaction_date, customer_id, invoice_value FROM ({ENRICHED_SALES_SQL}) WHERE transaction_date IS NOT NULL", data_dir)
    by_day = defaultdict(list)
    for day, customer, value in rows:
        by_day[day].append((customer, value))
    got = {(r.day, r.window_days): r for r in rolling.rolling_customer_activity_job(spark, data_dir).collect()}
    first, last = min(by_day), max(by_day)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    assert got.keys() == {(d, w) for d in days for w in rolling.WINDOWS}
    for day in days[::5]:
        for window in rolling.WINDOWS:
            seen = [x for i in range(window) for x in by_day.get(day - dt.timedelta(i), [])]
            row, values = got[day, window], sorted(v for _, v in seen if v is not None)
            assert row.lines == len(seen) and row.customers == len({c for c, _ in seen})
            assert _within(row.median_value, values, 0.5) and _within(row.p90_value, values, 0.9)


def test_many_customers_and_empty_periods(spark):
    day = dt.date(2020, 1, 1)
    lines = spark.range(200_000).selectExpr("id % 60000 as customer_id", "date_add(date'2020-01-01', cast(id % 2 as int) * 20) as transaction_date", "cast(id % 1000 as decimal(18,2)) as invoice_value")
    summaries = rolling.daily_summaries(lines)
    periods = spark.createDataFrame([(day, day + dt.timedelta(20)), (day + dt.timedelta(1), day + dt.timedelta(9))], "first date, last date")
    whole, empty = rolling.period_activity(summaries, periods).orderBy("first").collect()
    assert whole.lines == 200_000 and abs(whole.customers - 60_000) < 3000 and abs(whole.median_value - 500) <= 11
    assert tuple(empty)[2:] == (0, 0, None, None)
    assert rolling.every_day(summaries.limit(0)).count() == 0
