"""Personal data and secrets against plain patterns, on values made up for the tests."""

from __future__ import annotations

import re
import tempfile

import pytest

from shopscope.llm import pii, secret_scan

# All names, numbers and keys below are made up.
SAMPLES = [
    None,
    "",
    "mail jo.doe+x@mail.example.com, then a@b and x@y.z@w.v",
    "hosts 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5 and 00001.2.3.4",
    "card 4539 1488 0343 6467 or 4539148803436468, é 4539-1488-0343-6467",
    "call +1 (212) 555-0199. or +12 34, tel (212) 555-0199",
    "iban GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
    "password=abc token: 'abcdefghijkl' API_KEY = secret=abcdefghijklm Secret:0123456789abcdef01",
    "AKIAABCDEFGHIJKLMN AKIASHORT deadbeefdeadbeef DEADBEEFDEADBEEF ü deadbeefdeadbeef0",
    "a" * 50_000 + "@" + "1" * 50_000,
]


def _listed(spans) -> list[tuple[str, int, int]]:
    return [(s["kind"], s["start"], s["end"]) for s in spans]


def test_personal_data_matches_plain_patterns():
    def digits(m: re.Match) -> str:
        return re.sub(r"\D", "", m.group())

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and pii.luhn_valid(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for text in SAMPLES[1:-1]:
        want = [(k, m.start(), m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m)]
        got = [s for s in _listed(pii.find_spans(text)) if s[0] in pii.BASE_KINDS]
        assert sorted(got) == sorted(want), text


def test_checksums_and_context_add_spans():
    assert [k for k, _, _ in _listed(pii.find_spans(SAMPLES[6]))] == ["iban"]
    assert "local_phone" in [k for k, _, _ in _listed(pii.find_spans(SAMPLES[5]))]
    assert pii.find_spans("code (212) 555-0199") == []


@pytest.fixture(scope="module")
def versions(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate([*SAMPLES, SAMPLES[8]])], "doc_id long, text string")


def test_jobs_return_every_document(versions):
    assert {r.doc_id: len(r.spans) for r in pii.personal_data(versions).collect()}[2] == 2
    assert pii.personal_data(versions.limit(0)).count() == 0


def test_secrets_match_plain_patterns_and_are_scanned_once(spark, versions):
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/table"
    plain = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m.group(2)) > 11),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m.group()) > 17),
        "hex": ("[0-9a-f]+", lambda m: len(m.group()) > 15),
    }
    found = {r.doc_id: _listed(r.findings) for r in secret_scan.scan_versions(versions, ledger).collect()}
    for i, text in enumerate([*SAMPLES, SAMPLES[8]]):
        want = [(m.start(), n, k, m.end()) for n, (k, (p, ok)) in enumerate(plain.items()) for m in re.finditer(p, text or "") if ok(m)]
        assert found[i] == [(k, a, b) for a, _, k, b in sorted(want)], text
    scanned = secret_scan.read_ledger(spark, ledger).count()
    assert scanned == len({t or "" for t in SAMPLES})
    again = {r.doc_id: _listed(r.findings) for r in secret_scan.scan_versions(versions, ledger).collect()}
    assert again == found and secret_scan.read_ledger(spark, ledger).count() == scanned
    secret_scan.scan_versions(versions, ledger, rule_version="next").count()
    assert secret_scan.read_ledger(spark, ledger).count() == 2 * scanned
