"""Arrays of many small entries, moved between tasks as few packed rows.

A row per entry would cost more than the entry itself. Entries are therefore
sorted into buckets inside the task and leave it as one row per bucket, with
one array per column. Each bucket is then one group of a grouped Arrow
function. There are as many buckets as the session has shuffle partitions, so
their size stays the same as data and partitions grow together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that occurs, holding its entries of every column in order."""
    order = np.argsort(bucket, kind="stable")
    present, counts = np.unique(bucket, return_counts=True)
    bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *lists], names=["bucket", *columns])


def unpack(table: pa.Table, column: str) -> np.ndarray:
    """All entries of a column of packed rows."""
    return np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy(zero_copy_only=False) for c in table.column(column).chunks]]).astype(
        table.schema.field(column).type.value_type.to_pandas_dtype()
    )


def lists_of(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """A list column whose i-th row is values[first[i]:first[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries have a key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found
