"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import re
import time

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from seamwise.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    SpanFinder,
    find_personal_data,
    redact_personal_data,
)
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table

FRAGMENTS = [
    *"a_@.+- (01😀",
    "a@b.c",
    "1.2",
    "256",
    "+49 30 1234",
    "4111111111111111",
    " order ",
]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, span: str) -> bool:
        digits = [int(char) for char in span if char.isdigit()]
        luhn = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in span.split("."))
        return {
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def find_spans_by_kind(text: str) -> dict[str, tuple]:
    return {
        span.kind: (text[span.start : span.end], span.score)
        for span in SpanFinder().spans(pa.array([text]))[0]
    }


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(max_examples=500, deadline=None, database=None)
def test_high_confidence_recognizers_match_reference_implementation(parts):
    text = "".join(parts)
    assert [
        span[:3]
        for span in SpanFinder(HIGH_CONFIDENCE_RECOGNIZERS).spans(pa.array([text]))[0]
    ] == reference_spans(text)


def test_email_pattern_matches_adjacent_addresses():
    assert regex.findall(HIGH_CONFIDENCE_RECOGNIZERS[0].pattern, "a@b.c_d@e.f") == [
        "a@b.c",
        "_d@e.f",
    ]


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        ("card", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "BE68 5390 0754 7034", "BE68 5390 0754 7035"),
        ("spanish_id", "12345678Z", "12345678A"),
        ("ssn", "078-05-1120", "666-05-1120"),
        ("ipv6", "2001:db8::8a2e:370", "12:30:45"),
    ],
)
def test_validators_accept_only_valid_values(kind, good, bad):
    assert find_spans_by_kind(f"see {good} EUR")[kind][0] == good
    assert kind not in find_spans_by_kind(f"see {bad} EUR")


def test_context_words_adjust_confidence_score():
    scores = [
        find_spans_by_kind(f"{word} 192.0.2.1")["ip"][1]
        for word in ("Server", "see", "version", "server" + " x" * 40)
    ]
    assert scores == [1.0, 0.7, 0.5, 0.7]
    assert (
        find_spans_by_kind("202-555-0143")
        == find_spans_by_kind("011000015")
        == find_spans_by_kind("invoice 078-05-1120")
        == {}
    )
    assert find_spans_by_kind("Call (202) 555-0143") == {
        "local_phone": ("(202) 555-0143", 0.7)
    }
    assert find_spans_by_kind("011000015 is the routing number") == {
        "bank_routing": ("011000015", 0.55)
    }


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert list(
        find_spans_by_kind(
            "a" * 500_000
            + " @ "
            + "1" * 500_000
            + " x 1.2.3.4 "
            + "0" * 9000
            + "9.1.1.999"
        )
    ) == ["ip"]
    assert time.process_time() - start_time < 20


def test_detection_and_redaction_handle_edge_case_rows(spark):
    texts = [
        "é ann@example.org, +1 202 555 0143.",
        "1.2.3.4@example.org!",
        "1.2.3.4@example.org!",
        *EDGE_CASE_TEXTS,
    ]
    records = [(doc_id, text, "mine") for doc_id, text in enumerate(texts)]
    documents_df = table(
        spark, records, "doc_id BIGINT, text STRING, personal_data STRING"
    )
    span_starts = [
        starts
        for _, starts in rows(
            find_personal_data(documents_df), "doc_id", "personal_data.start"
        )
    ]
    assert span_starts == [[2, 19], [0, 0], [0, 0], *[[]] * len(EDGE_CASE_TEXTS)]
    redacted = [
        (0, "é <EMAIL>, <PHONE>.", "mine"),
        (1, "<EMAIL>!", "mine"),
        (2, "<EMAIL>!", "mine"),
    ]
    assert rows(redact_personal_data(documents_df)) == redacted + records[3:]
    assert find_personal_data(documents_df.limit(0)).collect() == []
