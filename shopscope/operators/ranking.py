"""Global positions and running totals without a single-partition window.

A window with an ORDER BY but no PARTITION BY sends every row to one task.
Here rows are first placed in ordered buckets by a numeric sort key, using
sketch boundaries fetched once (a bounded list of `buckets` values). Inside a
bucket the window runs per bucket; per-bucket totals (one row per bucket) give
each bucket's offset. Equal keys always share a bucket, so ties and
tie-breaking columns are ordered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize

DEFAULT_BUCKETS = 256


def _boundaries(df: DataFrame, key: str, buckets: int) -> list:
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(key), probs, 10_000).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted(set(values))


def bucket_of(key: str, bounds: list, descending: bool) -> Column:
    """Bucket number, increasing along the wanted order of `key`."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    if descending:
        return F.size(F.filter(arr, lambda b: b > F.col(key)))
    return F.size(F.filter(arr, lambda b: b < F.col(key)))


def running_totals(
    df: DataFrame,
    key: str,
    tie_breakers: list[Column],
    value: str | None = None,
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds _position (1-based place in the global order of key, then tie
    breakers) and, with value, _running (sum of value up to and including the
    row). Rows with a null key are dropped; callers handle them separately."""
    rows = df.where(F.col(key).isNotNull())
    bounds = _boundaries(rows, key, buckets)
    order_key = F.col(key).desc() if descending else F.col(key).asc()
    bucketed = rows.withColumn("_bucket", bucket_of(key, bounds, descending))
    amount = F.col(value) if value is not None else F.lit(0)
    totals = bucketed.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_bucket_rows"), F.sum(amount).alias("_bucket_sum")
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: this window is over at most `buckets` rows.
    offsets = F.broadcast(
        totals.select(
            "_bucket",
            F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_sum_before"),
        )
    )
    inside = Window.partitionBy("_bucket").orderBy(order_key, *tie_breakers)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(offsets, "_bucket").withColumn(
        "_position", (F.col("_rows_before") + F.row_number().over(inside)).cast("long")
    )
    if value is not None:
        out = out.withColumn("_running", F.col("_sum_before") + F.sum(amount).over(upto))
    return out.drop("_bucket", "_rows_before", "_sum_before")


def rank_descending(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds _rank = 1 + number of rows with a larger key; null keys rank last."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_totals(counts, key, [], value="_cnt", descending=True, buckets=buckets)
    ranks = ranked.select(key, (F.col("_running") - F.col("_cnt") + F.lit(1)).cast("long").alias("_rank"))
    non_null = F.broadcast(df.agg(F.count(key).alias("_non_null")))
    return (
        df.join(ranks, key, "left")
        .crossJoin(non_null)
        .withColumn("_rank", F.coalesce(F.col("_rank"), F.col("_non_null") + F.lit(1)).cast("long"))
        .drop("_non_null")
    )


def number_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds `name`: each row's 1-based place in the given order over all rows.

    Spark's range partitioning places the rows by all order columns together,
    so a frequent first value is spread as well. The placed rows are written
    once, so that the counts and the numbers see the same placement.
    """
    placed = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: this window is over as many rows as there are partitions.
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = offsets.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*order)
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_before") + F.row_number().over(inside)).cast("long")).drop("_part", "_before")
