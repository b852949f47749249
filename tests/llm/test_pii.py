"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import queries
from foldsmith.llm.pii import find_pii, redact_pii
from foldsmith.llm.pii_parsers import BASE_KINDS, build_anchor_automaton, find_spans
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

ANCHOR_AUTOMATON = build_anchor_automaton()
TEXT_FRAGMENTS = [
    *"@..+- ()a_é٣0179",
    "255",
    "256",
    "1.2",
    "x.y",
    "a@b",
    "+1",
    "4111 1111",
    "11111111",
    "0000",
    "🙂",
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_anchor_search_matches_reference_regexes(text):
    assert [
        span for span in find_spans(text, ANCHOR_AUTOMATON) if span[0] in BASE_KINDS
    ] == brute_force.base_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("a@b.c@d.e, x@y", [("email", "a@b.c")]),
        ("1.2.3.4.5.6.7.8 and 999.1.2.3.4", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        (
            "4111-1111-1111-1111 or 4111 1111 1111 1112",
            [("card", "4111-1111-1111-1111")],
        ),
        ("🙂 +1 (555) 010-9999. +12345", [("phone", "+1 (555) 010-9999")]),
        (
            "see HTTPS://host.test/~ann/cv. or https://host.test/docs",
            [("url", "HTTPS://host.test/~ann/cv")],
        ),
        ("sftp://ann:pw@host/x", [("url", "sftp://ann:pw@host/x")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        (
            "Account no. 12-345678; take into account 12 things",
            [("account", "12-345678")],
        ),
        ("SSN 078-05-1120, ssn 666-05-1120", [("ssn", "078-05-1120")]),
        ('api_key = "0123abcd4567"; a token: something', [("secret", "0123abcd4567")]),
        ("9" * 6000 + ".1.1.1", []),
    ],
    ids=lambda value: value[:12] if isinstance(value, str) else "",
)
def test_span_boundaries_and_validation(text, found):
    assert [
        (kind, text[start:end])
        for kind, start, end in find_spans(text, ANCHOR_AUTOMATON)
    ] == found


def test_redaction_preserves_all_rows_and_columns(spark):
    pii_text = "é ann@host.test, +4111111111111111@host.test and 10.0.0.1"
    docs_df = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, pii_text, pii_text]]
    )
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*EDGE_CASE_TEXTS, *["é <EMAIL>, <EMAIL> and <IP>"] * 2]
    assert sorted((row.text for row in redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert sorted(len(row.spans) for row in find_pii(docs_df).collect()) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [4, 4]
    assert (
        find_pii(documents(spark, [])).count()
        == redact_pii(documents(spark, [])).count()
        == 0
    )


def test_query_hashes_and_counts_base_spans(spark, tiny_dir, given_texts):
    rows = queries.personal_data(spark, tiny_dir).collect()
    assert len(rows) == len(given_texts) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.base_spans(given_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
