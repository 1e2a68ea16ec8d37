"""Small documents with the odd cases that every corpus operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size int, label string"


def made_up_text(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: nulls, empty ones, copies that differ in case, near copies, shared passages, one very long text."""
    draw = random.Random(5)
    long = made_up_text(draw, 120)
    words = long.split()
    passage = made_up_text(draw, 50)
    return {
        1: None,
        2: "",
        3: " \n\t",
        4: "one",
        5: long,
        6: long,
        7: long.upper(),
        8: " ".join([*words[:60], "changed", *words[61:]]),
        9: made_up_text(draw, 30) + "\n" + passage + " tail",
        10: passage + " " + passage,
        11: made_up_text(draw, 20_000),
        12: "ÄÖ " + long,
        13: "äö " + long,
        14: "x" * 100_000,
        15: made_up_text(draw, 34),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with extra columns whose names the operators use inside."""
    rows = [(i, t, None if i % 3 == 0 else "en", None, len(t or ""), 7, 1, "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
