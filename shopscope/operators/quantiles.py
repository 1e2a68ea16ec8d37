"""Quantile cut points over a large column, exact or approximate.

Exact selection: the value at 1-based position ceil(p * n) of the sorted
non-null values. A global sort or a single-task percentile would funnel every
value through one task, so the exact cut is found in three bounded passes:

1. one aggregate builds a mergeable quantile sketch (rank error at most
   n / accuracy) and brackets each wanted position between two sketch answers
   taken a few error widths below and above it;
2. one aggregate counts, per cut, the values strictly below its bracket;
3. only the values inside a bracket (about 8 n / accuracy of them, fewer after
   ties collapse) are grouped, ranked and scanned for the cut.

Every step is a distributed aggregate or a small window, and the result is a
one-row DataFrame that later steps join with a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10_000
# Bracket half-width in sketch error widths; the sketch guarantees one.
_MARGIN = 4


def cut_name(prefix: str, p: float) -> str:
    return f"{prefix}{int(round(p * 100))}"


def _common_type(df: DataFrame, columns: Sequence[str]) -> T.DataType:
    scale = 0
    for c in columns:
        dt = df.schema[c].dataType
        if isinstance(dt, T.DecimalType):
            scale = max(scale, dt.scale)
        elif not isinstance(dt, (T.IntegralType,)):
            raise TypeError(f"exact quantiles need integral or decimal columns, {c} is {dt}")
    return T.DecimalType(38, scale)


def exact_quantiles(
    df: DataFrame,
    columns: dict[str, str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    from_top: bool = False,
) -> DataFrame:
    """One row of exact cuts: for column c with prefix x, columns x25, x50 ...

    columns maps each input column to the prefix of its cut columns. Cuts of a
    column with no non-null values are null. With from_top the cut for p is
    the value at position ceil(p * n) counted from the largest value down.
    """
    eps = 1.0 / accuracy
    names = list(columns)
    common = _common_type(df, names)
    values = df.select(*[F.col(c).cast(common).alias(f"_v{i}") for i, c in enumerate(names)])

    # Pass 1: counts, extremes and bracketing sketch answers, one row.
    ascending = [1.0 - p if from_top else p for p in probs]
    lows = [max(0.0, q - _MARGIN * eps) for q in ascending]
    highs = [min(1.0, q + _MARGIN * eps) for q in ascending]
    sketch_aggs = []
    for i in range(len(names)):
        v = F.col(f"_v{i}")
        sketch_aggs += [
            F.count(v).alias(f"_n{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
            F.percentile_approx(v, lows + highs, accuracy).alias(f"_q{i}"),
        ]
    sketch = values.agg(*sketch_aggs)
    bounds_cols = []
    for i in range(len(names)):
        n = F.col(f"_n{i}")
        for j, p in enumerate(probs):
            lo = F.col(f"_min{i}") if lows[j] == 0.0 else F.col(f"_q{i}")[j]
            hi = F.col(f"_max{i}") if highs[j] == 1.0 else F.col(f"_q{i}")[len(probs) + j]
            k = F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(str(p)))).cast("long")
            if from_top:
                k = n - k + F.lit(1)
            bounds_cols += [
                k.alias(f"_k{i}_{j}"),
                lo.cast(common).alias(f"_lo{i}_{j}"),
                hi.cast(common).alias(f"_hi{i}_{j}"),
            ]
    bounds = F.broadcast(sketch.select(*bounds_cols))

    # Pass 2: values strictly below each bracket.
    with_bounds = values.crossJoin(bounds)
    below = with_bounds.agg(
        *[
            F.count(F.when(F.col(f"_v{i}") < F.col(f"_lo{i}_{j}"), 1)).alias(f"_below{i}_{j}")
            for i in range(len(names))
            for j in range(len(probs))
        ]
    )

    # Pass 3: the bracketed values, grouped, ranked within each cut.
    cuts = F.array(
        *[
            F.when(
                (F.col(f"_v{i}") >= F.col(f"_lo{i}_{j}")) & (F.col(f"_v{i}") <= F.col(f"_hi{i}_{j}")),
                F.struct(F.lit(i * len(probs) + j).alias("cut"), F.col(f"_v{i}").alias("v")),
            )
            for i in range(len(names))
            for j in range(len(probs))
        ]
    )
    candidates = (
        with_bounds.select(F.explode(cuts).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("_c.cut", "_c.v")
        .groupBy("cut", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    targets = F.broadcast(
        below.crossJoin(bounds).select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(i * len(probs) + j).alias("cut"),
                            F.col(f"_below{i}_{j}").alias("below"),
                            F.col(f"_k{i}_{j}").alias("k"),
                        )
                        for i in range(len(names))
                        for j in range(len(probs))
                    ]
                )
            ).alias("_t")
        ).select("_t.*")
    )
    running = Window.partitionBy("cut").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        candidates.join(targets, "cut")
        .withColumn("_upto", F.col("below") + F.sum("cnt").over(running))
        .groupBy("cut")
        .agg(F.min(F.when(F.col("_upto") >= F.col("k"), F.col("v"))).alias("v"), F.min("below").alias("below"), F.min("k").alias("k"))
    )
    # A cut below or above its bracket would be wrong, so fail loudly instead.
    # The bounds are values of the column, so every bracket holds at least one.
    checked = ranked.select(
        "cut",
        F.when((F.col("below") < F.col("k")) & F.col("v").isNotNull(), F.col("v"))
        .otherwise(F.raise_error(F.lit("quantile bracket missed its target")))
        .cast(common)
        .alias("v"),
    )
    row = checked.agg(
        *[
            F.max(F.when(F.col("cut") == i * len(probs) + j, F.col("v"))).alias(f"_cut{i}_{j}")
            for i in range(len(names))
            for j in range(len(probs))
        ]
    )
    return row.select(
        *[
            F.col(f"_cut{i}_{j}").cast(df.schema[c].dataType).alias(cut_name(columns[c], p))
            for i, c in enumerate(names)
            for j, p in enumerate(probs)
        ]
    )


def approx_quantiles(
    df: DataFrame,
    columns: dict[str, str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row of sketch cuts with rank error at most n / accuracy.

    Each cut is a value of the column; all cuts come from one pass over df.
    """
    aggs = [F.percentile_approx(F.col(c), list(probs), accuracy).alias(f"_q{i}") for i, c in enumerate(columns)]
    sketch = df.agg(*aggs)
    return sketch.select(
        *[
            F.col(f"_q{i}")[j].cast(df.schema[c].dataType).alias(cut_name(prefix, p))
            for i, (c, prefix) in enumerate(columns.items())
            for j, p in enumerate(probs)
        ]
    )
