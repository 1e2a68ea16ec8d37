"""Mixing documents so that domains reach target shares of all tokens.

Documents belong to domains softly. A classifier trained on a table of
labelled documents gives each one a posterior probability per domain. Each
document then gets a rate: how often it should occur in the mix. The rates are
nonnegative and fitted by projected-gradient least squares, starting at 1, so
that the expected tokens of every domain match the target. A step changes the
rate of a document by its posteriors times one number per domain, so only such
numbers pass between the tasks and Spark's driver, and each step reads the
small table of posteriors once.

The classifier reads the shape of a text (lengths, shares of letters, digits,
marks and spaces, repeated words), which is cheap and works for all languages.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.packing import word_count
from shopscope.llm.tables import corpus_table
from shopscope.operators.materialize import materialize

TRAINING_DOCS = 20_000
STEPS = 30
# Shares of all tokens: a miss that counts as none, a gain that ends the fit, and a miss that is reported.
EXACT, SETTLED, NOTABLE_MISS = 1e-6, 1e-4, 0.01
# Shares of all tokens for documents labelled as low and high quality.
QUALITY_TARGETS = {0: 0.1, 1: 0.9}

_SHAPE = ["log_chars", "word_chars", "letters", "digits", "marks", "capitals", "lines", "distinct"]


def text_shape(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens and the shape features of every document."""
    text = F.coalesce("text", F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / chars

    words = word_count(text)
    pieces = F.split(text, r"\s+")
    return docs.select(
        F.col("doc_id"),
        words.cast("long").alias("n_tokens"),
        F.log(chars).alias("log_chars"),
        (chars / F.greatest(words, F.lit(1))).alias("word_chars"),
        share(r"[\p{L}]+").alias("letters"),
        share("[0-9]+").alias("digits"),
        share(r"[^\p{L}0-9\s.,]+").alias("marks"),
        share("[A-Z]+").alias("capitals"),
        share("\n+").alias("lines"),
        (F.size(F.array_distinct(pieces)) / F.size(pieces)).alias("distinct"),
    )


def domain_posteriors(docs: DataFrame, labels: DataFrame, label_col: str, domains: list[int], training_docs: int = TRAINING_DOCS) -> DataFrame:
    """doc_id, n_tokens and one posterior per domain, in the order of domains.

    labels has doc_id and a label column holding domains. At most training_docs
    of its rows are used, chosen by a hash of their id. If they show fewer than
    two domains, every document belongs to all domains equally.
    """
    features = materialize(VectorAssembler(inputCols=_SHAPE, outputCol="features").transform(text_shape(docs)).select("doc_id", "n_tokens", "features"), "text_shapes")
    index = F.array_position(F.array(*map(F.lit, domains)), F.col(label_col).cast("int")) - 1
    known = labels.where("doc_id is not null").select("doc_id", index.cast("double").alias("domain")).where("domain >= 0")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    sample = materialize(features.join(F.broadcast(chosen), "doc_id"), "labelled_shapes")
    seen = [int(row.domain) for row in sample.select("domain").distinct().collect()]
    if len(seen) < 2:
        even = F.array(*[F.lit(1.0 / len(domains))] * len(domains))
        return features.select("doc_id", "n_tokens", even.alias("posterior"))
    model = LogisticRegression(labelCol="domain", family="multinomial", regParam=1e-4, maxIter=50).fit(sample)
    found = vector_to_array("probability")
    padded = F.concat(found, F.array_repeat(F.lit(0.0), len(domains) - model.numClasses))
    return model.transform(features).select("doc_id", "n_tokens", padded.alias("posterior"))


def _rate(steps: list[list[float]]) -> Column:
    """Rate after the given steps, each kept at zero or more."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    return F.aggregate(moves, rate, lambda r, step: F.greatest(F.lit(0.0), r - F.aggregate(F.zip_with(step, "posterior", lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)))


def fit_rates(members: DataFrame, targets: list[float], steps: int = STEPS) -> DataFrame:
    """members(doc_id, n_tokens, posterior) with a rate per document.

    targets are the wanted shares of all tokens, which stay the same in total.
    A step follows the gradient of the squared misses, scaled by the overlap of
    the domains among documents whose rate is above zero. A step that would make
    the miss larger is shortened, and at last replaced by a plain gradient step
    too short to do so, so the miss never rises. The fit ends when a step gains
    next to nothing, or after the given number of steps. Where the targets cannot
    be met, a warning tells how much is left.
    """
    size = len(targets)

    def measure(taken: list[list[float]]) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens in all, misses, and overlaps among documents above zero and among all."""
        rated = members.withColumn("rate", _rate(taken))
        mass = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("posterior")[i]) for i in range(size)]
        live = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        cells = [F.col("posterior")[i] * F.col("posterior")[j] for i in range(size) for j in range(size)]
        total, *sums = rated.agg(F.sum("n_tokens"), *mass, *[F.sum(live * c) for c in cells], *[F.sum(F.col("n_tokens") * c) for c in cells]).first()
        if not total:
            return 0.0, np.zeros(size), np.eye(size), np.eye(size)
        values = np.array(sums, float)
        overlap = values[size:].reshape(2, size, size)
        return float(total), values[:size] - np.array(targets) * total, *overlap

    taken: list[list[float]] = []
    total, miss, live, overlap = measure(taken)
    for _ in range(steps):
        left = np.linalg.norm(miss)
        if left <= EXACT * total:
            break
        scaled = np.linalg.pinv(live, rcond=1e-9) @ miss
        long = 8 * miss / np.linalg.eigvalsh(live)[-1]
        for step in (scaled, scaled / 4, long, miss / np.linalg.eigvalsh(overlap)[-1]):
            tried = [*taken, [float(x) for x in step]]
            measured = measure(tried)
            fall = left - np.linalg.norm(measured[1])
            if fall > 0:
                break
        if fall > 0:
            taken, (_, miss, live, overlap) = tried, measured
        if fall <= SETTLED * total:
            break
    if np.abs(miss).max() > NOTABLE_MISS * total:
        warnings.warn(f"mixing targets not met: a domain is off by {np.abs(miss).max() / total:.1%} of all tokens", stacklevel=2)
    return members.withColumn("rate", _rate(taken))


def mix_documents(docs: DataFrame, labels: DataFrame, label_col: str, targets: dict[int, float]) -> DataFrame:
    """One row per document: doc_id, n_tokens, posterior, rate, and copies.

    copies is the rate rounded up or down by a hash of the id, so that the
    expected number of copies is the rate and a rerun gives the same mix.
    """
    domains = sorted(targets)
    share = sum(targets.values())
    members = materialize(domain_posteriors(docs, labels, label_col, domains), "posteriors")
    rated = fit_rates(members, [targets[d] / share for d in domains])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document should occur for the quality classes to reach their shares of all tokens."""
    docs = corpus_table(spark, data_dir, "documents")
    return mix_documents(docs, corpus_table(spark, data_dir, "labels"), "quality", QUALITY_TARGETS)
