"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins at runtime: it splits skewed shuffle
# partitions (one corporate account holds a large share of all lines) and
# merges small ones. The jobs switch it on explicitly rather than trusting
# whatever the session came with.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join also where a later aggregation could have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Whole order lines are written more than once in a job; zstd takes less disk than Spark's default.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Order lines take about 14 bytes each in a file but several hundred in a task
# that groups or sorts them. Spark's default split of 128 MB would hold about
# nine million of them and fill several GB of memory, or spill. In the same way,
# the lines of one account fill GBs before Spark's default calls them skewed.
_AT_MOST = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 64 << 20,
}


def tune(spark: SparkSession) -> SparkSession:
    """Switch on what the jobs rely on; smaller sizes that the session came with are kept."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in _AT_MOST.items():
        if in_bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session with one setting changed, which is put back afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "shopscope",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session for command-line runs and tests; clusters pass their own.

    checkpoint_dir becomes spark.checkpoint.dir, the folder intermediate
    tables are written to; on a cluster it must be shared by all executors.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from spark.checkpoint.dir, or from a checkpoint folder set on the
    context. Jobs that write intermediate tables or streaming progress put them
    below it, so an executor loss never loses state kept on one machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # A single-machine session may keep its work in a folder of its own;
        # on a cluster a machine-local folder would be lost with its executor.
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shopscope-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def lasting_root(spark: SparkSession) -> str:
    """The shared folder for tables that later sessions go on with.

    Spark gives every session a checkpoint folder of its own below the one that
    spark.checkpoint.dir names; such tables lie beside these.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shopscope/{name}/{uuid.uuid4().hex}"

