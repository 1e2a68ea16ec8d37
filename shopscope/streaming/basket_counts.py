"""Basket label counts kept current while order lines stream in.

An order's label comes from its three cheapest lines, and an order's lines
may arrive over several batches. The job keeps, per batch, only the three
cheapest lines of each order within that batch: the three cheapest of an
order overall are always among the union of those. Customers of unnumbered
orders are kept too, since each of them forms a basket of its own.

For each batch, only orders with new lines are relabelled. Their labels
before the batch are subtracted from the counts and their labels after it
are added, so the work per batch follows the size of the batch and of the
orders it touches, not of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize
from shopscope.plans.baskets import SLOTS, basket_label, fill_slots, product_ranks, size_class
from shopscope.streaming.priced_lines import priced_stream
from shopscope.streaming.state import BatchState, null_safe_keys, priced_once

CANDIDATES = (
    "unique_transaction_id string, customer_id bigint, product_sku string, "
    "product_description string, avg_price decimal(12,2), product_category string"
)
UNNUMBERED = "customer_id bigint, unique_transaction_id string"
COUNTS = "market_basket_name string, product_combination string, number_of_occurence bigint"

_CANDIDATE_COLUMNS = [
    "unique_transaction_id", "customer_id", "product_sku", "product_description", "avg_price", "product_category"
]


def _labels(candidates: DataFrame, unnumbered: DataFrame, sign: int) -> DataFrame:
    """Signed count of each basket label over the given orders."""
    baskets = fill_slots(product_ranks(candidates, SLOTS), unnumbered)
    return baskets.select(
        basket_label().alias("market_basket_name"),
        size_class().alias("product_combination"),
        F.lit(sign).cast("long").alias("number_of_occurence"),
    )


class BasketCountsMerge:
    """foreachBatch function folding one batch of priced lines into the counts."""

    def __init__(self, state_dir: str):
        self.state = BatchState(state_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.state.done(spark, "counts", batch_id):
            return
        state = self.state
        lines = batch.select(*_CANDIDATE_COLUMNS)
        # The three cheapest lines of each order within this batch.
        fresh = state.write(
            product_ranks(lines, SLOTS).select(*_CANDIDATE_COLUMNS), "candidates", batch_id
        )
        seen_unnumbered = state.appended_before(spark, "unnumbered", batch_id, UNNUMBERED)
        batch_unnumbered = (
            lines.where(F.col("unique_transaction_id").isNull())
            .select("customer_id", "unique_transaction_id")
            .distinct()
        )
        new_unnumbered = state.write(
            batch_unnumbered.join(seen_unnumbered, "customer_id", "left_anti"), "unnumbered", batch_id
        )

        touched = fresh.select("unique_transaction_id")
        seen = state.appended_before(spark, "candidates", batch_id, CANDIDATES)
        # Few orders get lines in several batches. Their earlier lines are searched for once and serve both labels.
        old = materialize(
            seen.join(touched, null_safe_keys(seen, touched, ["unique_transaction_id"]), "left_semi"), "earlier_lines"
        )
        # Customers of unnumbered orders count only when that group is touched; its earlier lines are then among the old ones.
        touched_unnumbered = seen_unnumbered.join(
            old, null_safe_keys(seen_unnumbered, old, ["unique_transaction_id"]), "left_semi"
        )

        before = _labels(old, touched_unnumbered, -1)
        after = _labels(old.unionByName(fresh), touched_unnumbered.unionByName(new_unnumbered), 1)
        previous = state.latest(spark, "counts", COUNTS, below=batch_id)
        counts = (
            previous.unionByName(before)
            .unionByName(after)
            .groupBy("market_basket_name", "product_combination")
            .agg(F.sum("number_of_occurence").cast("long").alias("number_of_occurence"))
            .where(F.col("number_of_occurence") != 0)
        )
        state.write(counts, "counts", batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.state.latest(spark, "counts", COUNTS)


def run_basket_counts(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fold every landed file into the basket counts, then stop; returns the counts."""
    merge = BasketCountsMerge(state_dir)
    query = (
        priced_stream(spark, landing_dir, tables_dir, files_per_batch)
        .select(*_CANDIDATE_COLUMNS)
        .writeStream.foreachBatch(priced_once(merge))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merge.current(spark)
