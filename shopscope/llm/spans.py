"""Digest columns of found spans, given as arrays of structs with kind, start and end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kind_count(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def digest(spans: Column) -> Column:
    return F.sha2(F.encode(listed(spans), "UTF-8"), 256)
