"""Per-batch state tables for foreachBatch jobs.

A job keeps two kinds of table below its state folder:

- append-only tables, one `batch=<id>` folder per micro-batch holding only
  what that batch added, read back with a filter on the batch column so Spark
  prunes to the folders of earlier batches;
- result tables, a complete version per batch in its own `batch=<id>` folder.

Every folder is finished only when Spark has written its _SUCCESS marker. A
batch whose result version is committed is skipped when Spark replays it
after a stop; a batch stopped halfway overwrites its own folders, and reads
only folders of earlier batches, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.sources.sinks import is_committed, latest_committed_batch


def priced_once(merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """merge as a foreachBatch function whose batch is read and priced once, however often merge uses it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    return run


class BatchState:
    def __init__(self, state_dir: str):
        self.root = state_dir.rstrip("/")

    def folder(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch={batch_id:012d}"

    def done(self, spark: SparkSession, table: str, batch_id: int) -> bool:
        return is_committed(spark, self.folder(table, batch_id))

    def write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write the batch's folder of a table and read it back."""
        path = self.folder(table, batch_id)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def appended_before(self, spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
        """Rows that batches before batch_id appended to an append-only table."""
        empty = spark.createDataFrame([], schema)
        if latest_committed_batch(spark, self.folder(table), below=batch_id) is None:
            return empty
        return spark.read.parquet(self.folder(table)).where(F.col("batch") < batch_id).select(*empty.columns)

    def latest(self, spark: SparkSession, table: str, schema: str, below: int | None = None) -> DataFrame:
        """The newest committed version of a result table, optionally before a batch."""
        last = latest_committed_batch(spark, self.folder(table), below=below)
        if last is None:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.folder(table, last))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> F.Column:
    """Join condition matching keys equal or both null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
