"""Fill-in-the-middle texts: exact round trips, and cuts made by hand in plain Python."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from shopscope.llm.fill_middle import fill_in_middle, restore

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")


def _expected(doc_id: int | None, text: str | None) -> tuple[int, str, str]:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", text
    a, b = sorted(x % (len(units) + 1) for x in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_a_plain_version(docs, texts):
    got = {r.doc_id: (r.n, r.form, r.output) for r in fill_in_middle(docs).collect()}
    assert got == {i: _expected(i, t) for i, t in texts.items()}


def test_texts_are_rebuilt_exactly(spark):
    # Made up: markers inside texts, characters of replacement patterns, letters beyond the basic plane, line ends.
    odd = ["<P>a", "a<S", "S>b <", "$1 \\2 ${x}", "\U0001f600\U0001d400 x", "a\r\n b", "é" * 50, "<", "x"]
    rows = [(i, odd[i % len(odd)]) for i in range(400)] + [(None, "no id"), (7, "one id twice"), (7, "one id twice")]
    made = restore(fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert sorted((r.doc_id or -1, r.text) for r in made) == sorted((i or -1, t) for i, t in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert all(r.form == "plain" for r in made if r.text == "<P>a")
    assert all((r.prefix is None) == (r.form == "plain") for r in made)
    for r in made:
        assert (r.n, r.form, r.output) == _expected(r.doc_id, r.text)


def test_share_of_forms_follows_the_settings(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(docs, seed=3, cut_percent=50, suffix_first_percent=50).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 2500) < 200 and abs(forms["spm"] - 1250) < 150


def test_empty_table(no_docs):
    assert restore(fill_in_middle(no_docs)).count() == 0
