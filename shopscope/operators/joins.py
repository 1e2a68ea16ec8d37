"""Join policy: which side of a join may be copied to every executor.

Lookup tables (tax rates, the coupon calendar) are small by nature, and the
customer table is small on small data and large on large data. None of them
carries a broadcast hint. Spark broadcasts a side only when its estimated
size is below spark.sql.autoBroadcastJoinThreshold, and adaptive execution
re-checks the real size of each shuffled side at runtime
(spark.sql.adaptive.autoBroadcastJoinThreshold) before turning a shuffled
join into a broadcast one. A side that grows past those limits is joined by
shuffling both sides on the key; skewed keys are then split by adaptive
skew-join handling. Deciding from sizes costs no extra job before the query.

The one exception is a one-row global aggregate, whose size is fixed by its
shape: it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast hint for a global aggregate, which has exactly one row."""
    return F.broadcast(df)


SALTS = 16


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: list[str], how: str = "inner", salts: int = SALTS) -> DataFrame:
    """rows joined to a narrow lookup with unique keys, where one key may hold a large part of all rows.

    Rows of one key are dealt over several tasks by a salt, and every lookup
    row is repeated once per salt. The salt is a hash of the columns spread_by,
    which should differ between rows of one key; a task that runs again deals
    its rows the same way. The salt also keeps a following aggregation by the
    same keys from reusing this partitioning, so that it combines rows before
    its own shuffle.

    The copies come from a join with the salts. Spark sizes a join by both sides,
    but an exploded array like its input, and would then broadcast many times
    the rows that its threshold allows.
    """
    return with_salt(rows, spread_by, salts).join(copy_per_salt(lookup, salts), [*keys, "_salt"], how).drop("_salt")


def with_salt(rows: DataFrame, spread_by: list[str], salts: int = SALTS) -> DataFrame:
    """rows with _salt, a number below `salts` that depends only on the columns spread_by."""
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))


def copy_per_salt(lookup: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every lookup row once for each _salt that with_salt gives."""
    return lookup.crossJoin(lookup.sparkSession.range(salts).select(F.col("id").cast("int").alias("_salt")))
