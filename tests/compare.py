"""Compare a Spark result with the same statement run in DuckDB.

Rows are compared as multisets after bringing values to one form: decimals
as exact Decimals, doubles to 9 significant digits, timestamps as naive UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("online_sales", "customers_data", "tax_amount", "discount_coupon")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("0.00000001")).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def assert_same_rows(df, sql: str, data_dir: str, columns: list[str] | None = None) -> int:
    """Spark DataFrame df and the SQL give the same multiset of rows."""
    names, expected = duckdb_rows(sql, data_dir)
    columns = columns or df.columns
    assert [c for c in columns if c not in names] == [], f"SQL lacks columns of {columns}: {names}"
    idx = [names.index(c) for c in columns]
    want = Counter(tuple(canon(r[i]) for i in idx) for r in expected)
    got = Counter(tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
