"""Spelling variants: words that differ from a much more frequent word by one edit.

Candidates come from sorted vocabulary lists. If two words are one inserted,
deleted or replaced letter apart, the edit leaves the first or the last half of
the shorter word alone. Every word therefore enters a list of words that begin
alike and a list, spelled backwards, of words that end alike, once for each
length the shorter word can have. A task sorts its lists, and words next to each
other share a prefix: the rows of the edit matrix that belong to the prefix are
computed once for the whole range of words that share it, in a band of three
cells, and a range whose prefix is already more than one edit away is skipped
with all its words. This runs for all words of a task at once, in numpy.

A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z are folded to
lower case. Null texts have no words, repeated rows count each time, and an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.packed import bucket_count
from shopscope.operators.materialize import materialize

LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS = 7
MIN_COUNT = 2
# A form occurs at least this many times as often as its variant.
FORM_RATIO = 10
# Different words that a task holds before it hands their counts on, and words it looks up at once.
_HELD = 100_000
_ASKED = 10_000


def vocabulary(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for every word of at least min_chars letters that occurs at least min_count times."""
    word = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes changes A-Z only.
                seen.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > _HELD:
                    yield counts()
                    seen.clear()
        yield counts()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, one row each, with zeros behind them."""
    letters = np.zeros((len(words), width), np.uint32)
    letters[np.arange(width) < np.array([len(w) for w in words])[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return letters


def one_edit_apart(letters: np.ndarray, asking: np.ndarray, given: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (asking, other) of all words one edit apart that share their first `given` letters.

    letters holds different words in sorted order, zeros behind them. The band is
    the edit distance between the prefix of a range of words and the prefixes of
    the asking word that are one letter shorter, as long, and one letter longer;
    2 stands for everything above 1.
    """
    count, width = letters.shape
    sizes = np.count_nonzero(letters, axis=1)
    differ = letters[1:] != letters[:-1]
    shared = np.append(-1, np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    # A range begins where a word shares fewer letters with the one before it.
    begins = np.flatnonzero(shared < given)
    word, begin = asking, begins[np.searchsorted(begins, asking, "right") - 1]
    band = np.tile(np.array([1 if given else 2, 0, 1], np.int8), (len(asking), 1))
    found = [(word[:0], word[:0])]
    for depth in range(given + 1, width + 1):
        # From every open range to the ranges inside it that share one letter more.
        below = np.flatnonzero(shared < depth)
        ends = np.append(begins[1:], count)[np.searchsorted(begins, begin)]
        low, high = np.searchsorted(below, begin), np.searchsorted(below, ends)
        inside = high - low
        at = np.arange(inside.sum()) + np.repeat(low - np.cumsum(inside) + inside, inside)
        word, begin, old, begins = np.repeat(word, inside), below[at], np.repeat(band, inside, axis=0), below
        letter = letters[begin, depth - 1]
        band = np.empty_like(old)
        for k in range(3):
            own = letters[word, min(max(depth + k - 2, 0), width - 1)]
            cell = old[:, k] + (own != letter)
            if k < 2:
                cell = np.minimum(cell, old[:, k + 1] + 1)
            if k > 0:
                cell = np.minimum(cell, band[:, k - 1] + 1)
            band[:, k] = np.minimum(cell, 2)
        # A word that ends here is the first of its range.
        longer = sizes[word] - depth
        ended = np.flatnonzero((sizes[begin] == depth) & (np.abs(longer) <= 1))
        ended = ended[band[ended, longer[ended] + 1] == 1]
        found.append((word[ended], begin[ended]))
        going = (band.min(axis=1) <= 1) & (letter > 0)
        word, begin, band = word[going], begin[going], band[going]
        if not len(word):
            break
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _near_in_list(listed: list[str], n: np.ndarray, shorter: int, back: bool) -> pa.RecordBatch:
    """Per word of a sorted list with near words: how many, and the one that occurs most."""
    letters, half = _letters(listed, shorter + 2), shorter // 2
    parts = [one_edit_apart(letters, np.arange(at, min(at + _ASKED, len(listed))), half) for at in range(0, len(listed), _ASKED)]
    a, b = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    # Two words of the greater length meet in the lists of that length.
    sizes = np.count_nonzero(letters, axis=1)
    use = np.minimum(sizes[a], sizes[b]) == shorter
    words = listed
    if back:
        # Words that also begin alike have met in a list of such words.
        words = [w[::-1] for w in listed]
        forward = _letters(words, shorter + 2)[:, :half]
        use &= (forward[a] != forward[b]).any(axis=1)
    a, b = a[use], b[use]
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    near, first, counts = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][first]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in near], pa.string()), pa.array(counts), pa.array([words[i] for i in best], pa.string()), pa.array(n[best])],
        names=["word", "n_near", "form", "form_n"],
    )


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the words of every list; rows come sorted by shorter, back and listed."""

    def look_up(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        kind = rows.column("shorter").to_numpy() * 2 + rows.column("back").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(rows)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                part = rows.slice(a, b - a)
                yield _near_in_list(part.column("listed").to_pylist(), part.column("n").to_numpy(), int(kind[a] // 2), bool(kind[a] % 2))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _HELD:
            rows = pa.Table.from_batches(held)
            # The last list may go on in the next batch.
            changes = np.flatnonzero(np.diff(rows.column("list").to_numpy()))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            yield from look_up(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
    if held:
        yield from look_up(pa.Table.from_batches(held))


def near_words(words: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(word, n_near, form, form_n) for every word of words(word, n) that has near words.

    form is the near word that occurs most; of several, the first in code-point order.
    """
    length = F.length("word")
    # A list holds words of the shorter length and words one letter longer.
    sized = words.withColumn("shorter", F.explode(F.array(length, length - 1))).where(F.col("shorter") >= min_chars)
    both = sized.withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
    listed = both.withColumn("listed", F.when(F.col("back") == 1, F.reverse("word")).otherwise(F.col("word")))
    key = F.substring("listed", F.lit(1), F.expr("shorter div 2").cast("int"))
    lists = listed.select("shorter", "back", "listed", "n", F.xxhash64("shorter", "back", key).alias("list"))
    # Little data and much work: the number of tasks is fixed, whatever the size.
    dealt = lists.repartition(4 * bucket_count(words.sparkSession), "list").sortWithinPartitions("shorter", "back", "listed")
    found = dealt.mapInArrow(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from forms(word, form), following forms to the last; each round doubles the steps."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """One row per word of the vocabulary: word, n, n_near, form, form_n and root.

    form is the most frequent near word if it occurs at least `ratio` times as
    often as the word, and null otherwise. root is where the forms of forms end.
    """
    words = materialize(vocabulary(docs, text_col, min_chars, min_count), "vocabulary")
    near = near_words(words, min_chars)
    fits = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("form")).alias("form"), F.when(fits, F.col("form_n")).alias("form_n")
    )
    found = materialize(found, "near_words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
