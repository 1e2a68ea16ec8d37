"""Fill-in-the-middle training texts, cut by counted regular expressions.

A model learns to fill a gap when it reads what stands before and after the gap
first and the missing middle last. Each text is cut at two random places between
units, where a unit is a run of letters or any other single character. The
number of units is counted, two cuts a <= b are drawn from a hash of the row's
id, and one pattern with exactly a units in its first group and b - a in its
second then captures prefix, middle and suffix in a single match. Its
quantifiers are possessive, so a match never goes back over a text and takes
linear time and constant stack space.

A text is left plain if it is empty or null, if it holds a marker itself, or by
chance. Otherwise the parts are written as <P>prefix<S>suffix<M>middle ("psm")
or <S>suffix<P>prefix<M>middle ("spm"). The same id always gives the same cuts,
whatever the text is and however often a task runs; a null id counts as an empty
one. Repeated rows are cut alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "<[PSM]>"
_UNIT = "[A-Za-z]+|[^A-Za-z]"
# The same unit for use below a count: it never gives back letters it has taken.
_WHOLE_UNIT = "(?:[A-Za-z]++|[^A-Za-z])"

# Of 100 texts, how many are cut, and of 100 cut ones, how many begin with the suffix.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20


def _draw(digest: Column, i: int) -> Column:
    """The i-th group of eight hexadecimal digits of a digest, as a number."""
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def _counted(units: Column) -> Column:
    return F.concat(F.lit(f"({_WHOLE_UNIT}{{"), units.cast("string"), F.lit("}+)"))


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    cut_percent: int = CUT_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """One row per row of docs: its id, n (units), form and output.

    form is plain, psm or spm, and output is the training text.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    counted = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.sha2(F.encode(name, "UTF-8"), 256).alias("digest"),
    ).withColumn("n", F.regexp_count("text", F.lit(_UNIT)).cast("long"))
    plain = (F.col("n") == 0) | F.col("text").rlike(_MARKER) | (_draw(F.col("digest"), 2) % 100 >= cut_percent)
    form = F.when(plain, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [_draw(F.col("digest"), i) % (F.col("n") + 1) for i in (0, 1)]
    drawn = counted.select("id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.concat(F.lit(r"(?s)\A"), _counted(F.col("a")), _counted(F.col("b") - F.col("a")), F.lit(r"(.*+)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return drawn.select(F.col("id").alias(id_col), "n", "form", output.alias("output"))


def restore(made: DataFrame) -> DataFrame:
    """made with the columns prefix, middle and suffix, null where a text is plain, and the original text."""
    pieces = made.withColumn("_pieces", F.split("output", _MARKER, -1))
    first, second, last = (F.get("_pieces", F.lit(i)) for i in (1, 2, 3))
    psm, spm = F.col("form") == "psm", F.col("form") == "spm"
    cut = pieces.select(
        *made.columns,
        F.when(psm, first).when(spm, second).alias("prefix"),
        F.when(psm | spm, last).alias("middle"),
        F.when(psm, second).when(spm, first).alias("suffix"),
    )
    return cut.withColumn("text", F.coalesce(F.concat("prefix", "middle", "suffix"), "output"))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with digests of the training text and of the text rebuilt from it."""
    made = restore(fill_in_middle(corpus_table(spark, data_dir, "documents")))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("restored_sha256"),
    )
