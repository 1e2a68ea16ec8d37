"""Write an intermediate result once so that later steps read it, not its lineage.

Spark re-runs the whole lineage of a DataFrame for every branch of a plan
that uses it. A per-customer table feeding cut points, scores and a join back
onto the order lines would otherwise rescan and re-join the fact table for
each branch. Written as Parquet below the cluster's shared checkpoint folder,
the work runs once, later reads take only the columns they need, and the files
survive the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopscope.session import new_work_dir, setting

# Spark then deletes the shuffle files of the write when it ends, so a job of
# many steps holds the shuffles of one step at a time on the executors' disks.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """df written as Parquet in a new folder below the checkpoint root, and read back."""
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    with setting(spark, _DROP_SHUFFLES, "true"):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
