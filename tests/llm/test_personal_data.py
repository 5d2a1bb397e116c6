"""Test anchor-based PII detection against plain regexes. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexloom.llm.personal_data import BASE_KINDS, personal_spans, redact_personal_data
from indexloom.llm.queries import personal_data_spans, read_table
from tests.llm.support import make_documents_df
from tests.support import collect_sorted_rows, sample_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda span: span[1],
    )


FRAGMENTS = [
    *"@@..  -+()_0İ😀:",
    "a",
    "B.c",
    "1.2",
    "255",
    "256",
    "007",
    "4111",
    "1111",
    "+1",
    "000000",
    "tel ",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span for span in personal_spans(text) if span[0] in BASE_KINDS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("kind", "before", "item"),
    [
        ("mailbox", "write to ", "jo.doe [at] example [dot] org"),
        ("url", "see ", "https://jo:pw@localhost/x"),
        ("url", "see ", "http://example.org/?a=b&access_token=abc"),
        ("ipv6", "from ", "2001:db8::1f"),
        ("tel", "Phone: ", "(555) 010-9999"),
        ("iban", "IBAN ", "GB82 WEST 1234 5698 7654 32"),
        ("iban", "pay to ", "DE89370400440532013000"),
        ("key", "use ", "ghp_" + "madeup0" * 5),
        ("ssn", "Social Security number: ", "078-05-1120"),
        ("account", "Account no. ", "12345678"),
        ("secret", 'API_KEY = "', "made-up-key-123"),
    ],
)
def test_detects_exact_spans_from_context_keywords_and_formats(kind, before, item):
    assert personal_spans(f'😀 {before}{item}", and so on') == [
        (kind, 2 + len(before), 2 + len(before + item))
    ]


def test_no_false_positives_on_pii_like_text():
    text = """The hotel 1234567 opens at 10:30:15; see https://example.org/a?b=c or std::vector::add. Token: gratitude.
    IBAN GB82 WEST 1234 5698 7654 33, SSN 000-12-3456, card 4111 1111 1111 1112, version 1.2.3.256, me@home, +1 2."""
    assert personal_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "9", "1.", "@", "a@", "+1", ":", "a://", "token=", "1 ", "a1", "akia"]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    text = unit * 100_000 + " jo@example.org"
    assert ("email", len(text) - 14, len(text)) in personal_spans(text)
    assert time.process_time() - start_time < 5


def test_redaction_merges_overlapping_spans(spark):
    docs_df = make_documents_df(
        spark, ["é +4111111111111111@example.org, 10.0.0.1.", "clean", None]
    )
    assert collect_sorted_rows(redact_personal_data(docs_df)) == [
        (0, "é [EMAIL], [IP]."),
        (1, "clean"),
        (2, ""),
    ]


def test_sample_document_counts_and_digests_match_reference(spark):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir("sf0.01"), "documents"), "doc_id", "text"
    ):
        spans = reference_pii_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
                digest,
            )
        )
    actual = collect_sorted_rows(personal_data_spans(spark, sample_dir("sf0.01")))
    assert [row[:-1] for row in actual] == expected and any(
        "secret:" in row[-1] for row in actual
    )
