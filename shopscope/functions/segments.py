"""RFM scoring and segment naming rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names by recency score (rows) and combined frequency-spend score
# (columns 1 to 4), spelled as the business reports them.
SEGMENT_MATRIX = {
    4: ["Recent Customers", "Potential Loyalists", "Loyal Customers", "Top Customers"],
    3: ["Recent Customers", "Customers Needing Attention", "Potential Loyalists", "Loyal Customers"],
    2: ["Hibernating", "Customers Needing Attention", "Customers Needing Attention", "At Risk"],
    1: ["Lost", "Hibernating", "At Risk", "Cant Lose Them"],
}


def ascending_score(value: str, cuts: list[str]) -> Column:
    """1 when value <= first cut, 2 when <= second, ...; null when no cut holds."""
    v = F.col(value)
    expr = None
    for score, cut in enumerate(cuts, start=1):
        cond = v <= F.col(cut)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.cast("long")


def descending_score(value: str, cuts: list[str]) -> Column:
    """Reversed score: the smallest values (most recent buyers) get the highest score."""
    v = F.col(value)
    expr = None
    top = len(cuts)
    for i, cut in enumerate(cuts):
        cond = v <= F.col(cut)
        expr = F.when(cond, F.lit(top - i)) if expr is None else expr.when(cond, F.lit(top - i))
    return expr.cast("long")


def combined_score(a: str, b: str) -> Column:
    """Mean of two integer scores, halves rounded up: (a + b + 1) div 2."""
    return F.floor((F.col(a) + F.col(b) + F.lit(1)) / F.lit(2)).cast("long")


def segment_name(r_score: str = "r_score", fm_score: str = "fm_score") -> Column:
    """Segment from the matrix; null when a score is null or outside 1-4."""
    expr = None
    for r, names in SEGMENT_MATRIX.items():
        for fm, name in enumerate(names, start=1):
            cond = (F.col(r_score) == r) & (F.col(fm_score) == fm)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
