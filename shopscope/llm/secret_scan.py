"""Secrets in versioned texts, scanned once per content and rule set.

Every historical version of a file is addressed by the SHA-256 of its content.
A ledger table remembers which contents have been scanned under which rule
version, with what was found. A run scans only pairs of content and rule
version that the ledger lacks, appends them in one committed write, and joins
the findings back to every path that ever held the content. A copied or
unchanged file is therefore never scanned twice, and a changed rule set rescans
everything under its new version.

All steps are Spark SQL functions. Positions count code points from 0, with
the end exclusive. A null text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.spans import digest, kind_count, listed, of_kinds
from shopscope.llm.tables import corpus_table
from shopscope.operators.materialize import materialize
from shopscope.session import lasting_root


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the given group of a match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULE_VERSION = "2"

# Kinds in the order in which findings at one position are listed.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + EXTRA_RULES

_FINDING = "struct<start:int,rank:int,kind:string,end:int>"


def _parts(text: Column, rule: Rule) -> Column:
    """Per match of the rule: code points before it since the last match, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    counted = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m) >= rule.min_length)
    return F.when(text.rlike(rule.pattern), F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), counted.alias("counted")))


def scan_texts(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, text) to (blob, findings): all findings of each text by position, then by order of the rules.

    Rows that repeat a blob give one row.
    """
    found = F.filter(
        F.array(
            *[
                F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), _parts(F.col("text"), r).alias("parts"))
                for i, r in enumerate(rules)
            ]
        ),
        lambda x: x["parts"].isNotNull(),
    )
    # The row number is drawn before a text becomes several rows.
    numbered = blobs.select("blob", "text", F.monotonically_increasing_id().alias("row"))
    per_rule = numbered.select("blob", "row", F.explode_outer(found).alias("hit"))
    parts = per_rule.select("blob", "row", "hit.rank", "hit.kind", F.posexplode_outer("hit.parts").alias("nth", "part")).repartition("blob")
    # A match ends where all gaps and matches up to it end.
    end = F.sum(F.expr("part.gap + part.length")).over(Window.partitionBy("blob", "row", "rank").orderBy("nth"))
    spans = parts.select("blob", "row", "rank", "kind", "part.counted", end.cast("int").alias("end"), F.col("part.length").alias("length"))
    finding = F.struct((F.col("end") - F.col("length")).alias("start"), "rank", "kind", "end")
    listed = spans.groupBy("blob", "row").agg(F.sort_array(F.collect_list(F.when(F.col("counted"), finding))).cast(f"array<{_FINDING}>").alias("findings"))
    return listed.groupBy("blob").agg(F.min("findings").alias("findings"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger's rows; an empty table before the first run."""
    schema = f"blob string, rule_version string, findings array<{_FINDING}>"
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger_dir)


def scan_versions(
    versions: DataFrame,
    ledger_dir: str,
    path_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    rule_version: str = RULE_VERSION,
) -> DataFrame:
    """One row per version of a path, with the findings in its content.

    path_col names the version; repeated rows are listed again, each with the
    findings of its own text. The ledger at ledger_dir is extended by what this
    run had to scan. Runs at the same time may both scan a content and append it;
    readers take one row per content. An empty table gives an empty result.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    paths = versions.select(F.col(path_col).alias("path"), F.sha2(F.encode(text, "UTF-8"), 256).alias("blob"))
    known = read_ledger(spark, ledger_dir).where(F.col("rule_version") == rule_version)
    unseen = materialize(paths.groupBy("blob").agg(F.min("path").alias("path")).join(known.select("blob"), "blob", "left_anti"), "unseen_blobs")
    if not unseen.isEmpty():
        # One path stands for each unseen content; the texts pass by the small table of those paths.
        texts = versions.select(F.col(path_col).alias("path"), text.alias("text"), F.sha2(F.encode(text, "UTF-8"), 256).alias("blob"))
        blobs = texts.join(unseen.hint("shuffle_hash"), F.struct(texts["blob"], texts["path"]).eqNullSafe(F.struct(unseen["blob"], unseen["path"])), "left_semi")
        scanned = scan_texts(blobs, rules).select("blob", F.lit(rule_version).alias("rule_version"), "findings")
        scanned.write.mode("append").parquet(ledger_dir)
    # Most contents hold no secret, so only those with findings take part in the join.
    found = read_ledger(spark, ledger_dir).where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
    found = found.groupBy("blob").agg(F.min("findings").alias("findings"))
    return paths.join(found.select("blob", "findings"), "blob", "left").select(
        F.col("path").alias(path_col), "blob", F.coalesce("findings", F.array().cast(f"array<{_FINDING}>")).alias("findings")
    )


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their positions, and all positions.

    The ledger stays in the shared folder, so a later run scans new contents only.
    """
    docs = corpus_table(spark, data_dir, "documents")
    found = scan_versions(docs, f"{lasting_root(spark)}/shopscope/secret_ledger")
    findings = F.col("findings")
    kinds = tuple(rule.kind for rule in BASE_RULES)
    counts = [kind_count(findings, kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, digest(of_kinds(findings, kinds)).alias("base_sha256"), listed(findings).alias("spans"))
