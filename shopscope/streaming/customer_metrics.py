"""Per-customer last purchase, order count and spend, merged batch by batch.

Each micro-batch of priced lines is merged into the customer table keyed by
customer_id. The table is kept as versions, one folder per batch id, each
complete only once Spark has written its _SUCCESS marker. A batch that is
run again after a stop finds its version committed and changes nothing; a
batch stopped halfway is recomputed from the previous version.

An order can arrive in several batches, so the distinct orders seen so far
are kept as a second table, partitioned by the batch that first saw them;
only orders new to it raise a customer's frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.pricing import TOTAL
from shopscope.sources.sinks import is_committed, latest_committed_batch
from shopscope.streaming.priced_lines import priced_stream
from shopscope.streaming.state import priced_once

METRICS_SCHEMA = "customer_id bigint, last_purchase_date date, frequency bigint, monetary decimal(38,2)"


def _version(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def _add_money(a: str, b: str) -> F.Column:
    """Sum of two nullable totals; null only when both are null."""
    return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    ).cast(TOTAL)


class CustomerMetricsMerge:
    """foreachBatch function merging one batch of priced lines into the table."""

    def __init__(self, state_dir: str):
        self.customers_root = f"{state_dir}/customers"
        self.orders_root = f"{state_dir}/orders"

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        last = latest_committed_batch(spark, self.customers_root, below=batch_id)
        if last is None:
            return spark.createDataFrame([], METRICS_SCHEMA)
        return spark.read.parquet(_version(self.customers_root, last))

    def seen_orders(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if latest_committed_batch(spark, self.customers_root, below=batch_id) is None:
            return spark.createDataFrame([], "customer_id bigint, unique_transaction_id string")
        return (
            spark.read.parquet(self.orders_root)
            .where(F.col("batch") < batch_id)
            .select("customer_id", "unique_transaction_id")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = _version(self.customers_root, batch_id)
        if is_committed(spark, target):
            return
        orders = batch.where(F.col("unique_transaction_id").isNotNull()).select(
            "customer_id", "unique_transaction_id"
        ).distinct()
        new_orders = orders.join(self.seen_orders(spark, batch_id), ["customer_id", "unique_transaction_id"], "left_anti")
        new_orders.write.mode("overwrite").parquet(f"{self.orders_root}/batch={batch_id}")

        fresh = spark.read.parquet(f"{self.orders_root}/batch={batch_id}")
        per_customer = batch.groupBy("customer_id").agg(
            F.max("transaction_date").alias("_date"),
            F.sum("invoice_value").cast(TOTAL).alias("_spend"),
        )
        new_counts = fresh.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
        delta = per_customer.join(new_counts, "customer_id", "left")
        merged = self.previous(spark, batch_id).join(delta, "customer_id", "full").select(
            "customer_id",
            F.greatest("last_purchase_date", "_date").alias("last_purchase_date"),
            (F.coalesce(F.col("frequency"), F.lit(0)) + F.coalesce(F.col("_orders"), F.lit(0)))
            .cast("long")
            .alias("frequency"),
            _add_money("monetary", "_spend").alias("monetary"),
        )
        merged.write.mode("overwrite").parquet(target)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest committed version of the customer table."""
        last = latest_committed_batch(spark, self.customers_root)
        if last is None:
            return spark.createDataFrame([], METRICS_SCHEMA)
        return spark.read.parquet(_version(self.customers_root, last))


def run_customer_metrics(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge every landed batch into the customer table; returns the table."""
    merge = CustomerMetricsMerge(state_dir)
    query = (
        priced_stream(spark, landing_dir, tables_dir, files_per_batch)
        .select("customer_id", "unique_transaction_id", "transaction_date", "invoice_value")
        .writeStream.foreachBatch(priced_once(merge))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merge.current(spark)
