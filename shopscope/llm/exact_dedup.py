"""Exact duplicates by progressive refinement.

Rows are told apart by the cheapest sign that can do it: first the length of
the text, then a hash of its beginning, and only for rows that still share
both with another row a SHA-256 of the whole text. Everything up to that point
moves a few bytes per row. All steps are Spark SQL functions and aggregations
that combine inside each task before the shuffle, so a group that holds a
large part of all rows does not gather in one task.

Texts are equal when identical after lower-casing the letters A-Z. A null text
counts as empty. Of equal texts the row with the largest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import corpus_table
from shopscope.operators.joins import join_spread
from shopscope.operators.materialize import materialize

PREFIX_CHARS = 200
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate() and the same for plain ASCII text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_hash(text: Column) -> Column:
    return F.sha2(F.encode(normalised(text), "UTF-8"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: id, keep_id, group_size, kept and hash.

    keep_id is the id of the row that stays for this text (the row itself when
    its text occurs once), and hash the SHA-256 of the normalised text. Repeated
    rows count each time; several rows with the id that stays are all marked as
    kept, since their ids don't tell them apart. A row without an id is in a
    group of its own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    signs = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.octet_length(text).alias("size"),
            F.xxhash64(normalised(F.substring(text, 1, PREFIX_CHARS))).alias("prefix"),
        ),
        "text_signs",
    )
    shared_size = signs.groupBy("size").count().where("count > 1").select("size")
    shared_prefix = (
        join_spread(signs, shared_size, ["size"], ["id"], "left_semi").groupBy("size", "prefix").count().where("count > 1").select("size", "prefix")
    )
    open_rows = materialize(join_spread(signs, shared_prefix, ["size", "prefix"], ["id"], "left_semi").select("id"), "open_rows").hint("shuffle_hash")

    # The texts pass by the small table of open ids; they are neither sorted nor kept.
    bodies = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    hashed = materialize(bodies.join(open_rows, "id", "left_semi").select("id", text_hash(F.col("body")).alias("hash")), "text_hashes")
    groups = hashed.groupBy("hash").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copies = join_spread(hashed, groups, ["hash"], ["id"]).select("id", "keep_id", "group_size", "hash")
    # Spark reads the texts of these rows only if the caller uses their hash.
    single = bodies.select("id", text_hash(F.col("body")).alias("hash")).join(open_rows, "id", "left_anti")
    rows = copies.union(single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "hash"))
    return rows.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("id")).alias("kept"), "hash")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one row for every text: the one with the largest id."""
    found = materialize(exact_duplicates(docs, id_col, text_col).select(F.col(id_col).alias("_id"), "kept", F.col("hash").alias("_hash")), "exact_groups")
    repeated = found.groupBy("_id").count().where("count > 1 and _id is not null").select("_id")
    by_id = docs[id_col] == F.col("_id")
    if repeated.isEmpty():
        return docs.join(found.where("not kept").select("_id").hint("shuffle_hash"), by_id, "left_anti")
    # Where several rows have one id, only id and text together tell what to drop.
    repeated = materialize(repeated, "repeated_ids")
    once = found.join(repeated, "_id", "left_anti").where("not kept").select("_id")
    rest = docs.join(once, by_id, "left_anti").join(repeated, by_id, "left_anti")
    again = docs.join(repeated, by_id, "left_semi").withColumn("_text_hash", text_hash(F.col(text_col)))
    dropped = found.where("not kept").select("_id", "_hash").distinct()
    stay = again.join(dropped, by_id & (F.col("_text_hash") == F.col("_hash")), "left_anti").dropDuplicates([id_col, "_text_hash"])
    return rest.union(stay.drop("_text_hash"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, the size of its group and a digest of the text."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents")).withColumnRenamed("hash", "text_sha256")
