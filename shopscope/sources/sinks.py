"""Table output with all-or-nothing publication.

Each write of a table goes to a new run folder below the table's root. Spark
writes its _SUCCESS marker only after the job has committed every task, so a
stopped or failed run leaves a folder without the marker, and readers skip
it. A rerun writes another folder; nothing is appended to or overwritten in
place, so a table is never seen with missing or doubled rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopscope.session import checkpoint_root

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def run_folder(table_root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_root.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write df as a new complete version of the table; returns its folder."""
    folder = run_folder(table_root)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def published(df: DataFrame, name: str) -> DataFrame:
    """df as the new version of the shared table `name`, read back from there."""
    spark = df.sparkSession
    folder = publish(df, f"{checkpoint_root(spark).rstrip('/')}/shopscope/tables/{name}")
    return spark.read.schema(df.schema).parquet(folder)


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    committed = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)):
            committed.append(status.getPath().toString())
    return max(committed) if committed else None


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    folder = latest_version(spark, table_root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(folder)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to folder finished and wrote its marker."""
    fs, path = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, SUCCESS))


def latest_committed_batch(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Largest batch id of a committed `batch=<id>` folder under root, optionally below a bound."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return None
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        batch_id = int(name[len("batch=") :])
        if below is not None and batch_id >= below:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)):
            found.append(batch_id)
    return max(found) if found else None
