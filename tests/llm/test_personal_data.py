"""Personal data against plain Python searches, on made-up names and numbers."""

import re

import pytest

from larder.llm.personal_data import find_personal_data

MAIN = ("email", "ip", "card", "phone")


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def expected(text):
    """Spans of the four main kinds by the plain patterns."""
    searches = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
    ]
    found = [
        (m.start(), rank, m.end()) for rank, (pattern, passes) in enumerate(searches)
        for m in re.finditer(pattern, text or "") if passes(m[0])
    ]
    return [(MAIN[rank], start, end) for start, rank, end in sorted(found)]


TEXTS = [
    None, "", " ", "nothing here", "a@b.c_d@e.f x@y z@z.", "1.2.3.4.5.6.7.8.9 and 256.1.1.1 and 0000.0.0.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111", "é+1 (555) 555-0123 ü 😀 a.b@c.de",
    "+1 2 3 4 5 6 7 8 9 ) +12345678901234567", "1-" * 300, "12.34.56.78 4111111111111111 x@y.z " * 400,
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(k, t, "clash", 1) for k, t in enumerate(TEXTS)] + [(4, TEXTS[4], "clash", 1), (None, TEXTS[4], None, 1)]
    return find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, email string, spans int")).collect()


def test_main_kinds_equal_plain_searches(found):
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = TEXTS[4 if row.doc_id is None else row.doc_id]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in MAIN] == expected(text)
        assert all(0.5 <= s.score <= 1 for s in row.spans)


def test_checksums_and_context_decide(spark):
    texts = [
        "IBAN DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432", "IBAN DE88 3704 0044 0532 0130 00",
        "my social security number: 123-45-6789", "part 123-45-6789", "version 1.2.3.4", "the server is 1.2.3.4",
    ]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_score=0.3)
    kinds = {r.doc_id: [(s.kind, s.score) for s in r.spans] for r in rows.collect()}
    assert kinds == {
        0: [("iban", 0.9), ("iban", 0.7)], 1: [], 2: [("ssn", 0.5)], 3: [("ssn", 0.3)], 4: [("ip", 0.5)], 5: [("ip", 0.8)],
    }


def test_long_runs_take_linear_time(spark):
    texts = ["1" * 1_000_000, "a" * 1_000_000 + "@" + "b" * 1_000_000, "+1 " + "(" * 1_000_000, "7.7.7.7 " * 20_000]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.spans) for r in rows} == {0: 0, 1: 0, 2: 0, 3: 20_000}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
