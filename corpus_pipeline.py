"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one starts, so a lost executor or a failed stage never
repeats earlier work. The first four stages return whole document rows; the
last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from shopscope.llm.tables import corpus_table
from shopscope.operators.materialize import materialize


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of docs whose doc_id is (left_semi) or is not (left_anti) in the one column of ids."""
    listed = ids.toDF("_listed_id").hint("shuffle_hash")
    return docs.join(listed, F.col("doc_id") == F.col("_listed_id"), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    model = toxicity.fit(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return _with_ids(docs, near_dedup.near_duplicates(docs).where("doc_id <> class_id").select("doc_id"), "left_anti")


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the quality classes reach their shares of all tokens."""
    mix = mixing.mix_documents(docs, corpus_table(spark, sf_dir, "labels"), "quality", mixing.QUALITY_TARGETS)
    copies = mix.where("copies > 0").select(F.col("doc_id").alias("_mixed_id"), F.sequence(F.lit(1), "copies").alias("_copies"))
    mixed = docs.join(copies.hint("shuffle_hash"), F.col("doc_id") == F.col("_mixed_id"))
    return mixed.withColumn("_copy", F.explode("_copies")).select(*[docs[c] for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of several lengths, as lists of the documents' pieces."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_quality),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
