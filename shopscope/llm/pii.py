"""Personal data in texts.

Regular expressions propose spans. Validators then confirm them: value ranges,
digit counts, the Luhn sum of card numbers and the mod-97 rule of IBANs. Words
shortly before a span raise its score, so that forms which are ambiguous alone,
such as a phone number without country code, count only in a fitting context.

Every pattern runs in time linear in the text, also on long runs of digits or
letters. Positions count code points from 0, with the end exclusive. A null or
empty text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.spans import digest, kind_count, listed, of_kinds
from shopscope.llm.tables import corpus_table

# Kinds in the order in which spans at one position are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "national_id", "local_phone")
KINDS = BASE_KINDS + EXTRA_KINDS

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])")

# Score of a confirmed span by kind, before its context is read.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3, "local_phone": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
    "national_id": ("ssn", "social", "security", "id"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
THRESHOLD = 0.5
_WORD = re.compile(r"[a-z]+")

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def luhn_valid(digits: str) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(doubled[int(d)] for d in digits[-2::-2])) % 10 == 0


def iban_valid(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    taken = 0
    for host in MAIL_HOST.finditer(text):
        at = host.start()
        before = text[max(taken, text.rfind("@", 0, at) + 1) : at]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        if name:
            yield at - name, host.end()
            taken = host.end()


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _digits(m.group())
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", m.start(), m.end()
    for m in IBAN.finditer(text):
        if iban_valid(m.group()):
            yield "iban", m.start(), m.end()
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


def _score(text: str, kind: str, start: int) -> float:
    near = _WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())
    return min(1.0, SCORES[kind] + CONTEXT_GAIN * any(w in CONTEXT[kind] for w in near))


def find_spans(text: str) -> list[dict]:
    """All spans of a text by position, then by kind."""
    found = [("email", s, e) for s, e in _emails(text)] if "@" in text else []
    found += _numbers(text)
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    base = [x for x in found if x[0] in BASE_KINDS]
    spans = []
    for kind, start, end in found:
        score = _score(text, kind, start)
        extra = kind in EXTRA_KINDS
        if extra and (score < THRESHOLD or any(start < e and s < end for _, s, e in base)):
            continue
        spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(spans, key=lambda x: (x["start"], KINDS.index(x["kind"])))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id and an array of spans (kind, start, end, score)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], names=["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {id_type}, spans array<struct<kind:string,start:int,end:int,score:double>>")
    return found.select(F.col("id").alias(id_col), "spans")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their positions, and all positions."""
    found = personal_data(corpus_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    counts = [kind_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, digest(of_kinds(spans, BASE_KINDS)).alias("base_sha256"), listed(spans).alias("spans"))
