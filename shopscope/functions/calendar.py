"""Calendar helpers: month buckets, month names and month offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: str | Column = "transaction_date") -> Column:
    """First day of the date's month, as a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def month_abbrev(date_col: str | Column = "transaction_date") -> Column:
    """English three-letter month name, 'Jan' ... 'Dec'."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "MMM")


def month_offset(month: str | Column, start: str | Column) -> Column:
    """Whole calendar months from start to month; both are first days of a month."""
    m = F.col(month) if isinstance(month, str) else month
    s = F.col(start) if isinstance(start, str) else start
    return ((F.year(m) - F.year(s)) * 12 + F.month(m) - F.month(s)).cast("int")
