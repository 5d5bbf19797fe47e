"""Tests for PII detection and redaction. All names, numbers and keys are synthetic."""

import re
import time
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from nightledger.llm.pii.detect import detect_pii_spans
from nightledger.llm.pii.labelers import LABELERS, extract_evidence
from nightledger.llm.pii.model import SpanModel, estimate_reliabilities
from nightledger.llm.pii.spans import PII_PREFILTER_PATTERN, find_spans
from nightledger.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_survive,
    collect_by_id,
    corpus_database,
    make_documents,
    generate_text,
    with_clashing_columns,
)

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KEY = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"
PII_CASES = [
    ("Paid by card {} today", "account", "4539 1488 0343 6460"),
    ("IBAN: {}.", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("Her SSN is {}", "identity", "123-45-6789"),
    ("Please call {} now", "telephone", "(202) 555-0143"),
    ("She was born on {}", "birthday", "14.07.1985"),
    ("He lives at {} now", "address", "221 Maple Street"),
    ('token = "{}"', "secret", KEY),
    ("write to {} please", "mailbox", "jo.doe [at] example [dot] com"),
    ("signed by {}", "name", "Maria Garcia"),
    ("Ask Dr. {} first", "name", "Zorn Quillby"),
]
NON_PII_TEXTS = [
    "See ISBN 9780306406150 for more",
    "Your order 7301928374650192 has left",
    f"Fixed in commit {KEY}",
    "Type 0000 0000 0000 0001 here",
    "Released on 2024-03-01",
    "Under the GNU General Public License, version 3",
    "Visit Saint Peter Lake",
    "Chapter 12 Some Other Things",
]


def find_reference_base_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = (
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    texts = [template.format(value) for template, _, value in PII_CASES] + NON_PII_TEXTS
    evidence = [
        extract_evidence(text, span) for text in texts for span in find_spans(text)
    ]
    return SpanModel.fit(np.array(evidence), np.full(len(evidence), 100.0))


FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.co",
    "+",
    " ",
    "-",
    "(",
    "1",
    "25",
    "256",
    "007",
    "1.2.",
    "🙂",
    "٣",
]
FRAGMENTS += [
    "4111111111111111",
    "4111 1111-",
    "+1 202 555 0",
    " " * 101,
    "x" * 101,
    "a@b.c",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join))
@settings(max_examples=1_500, deadline=None)
def test_base_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if span.is_base] == find_reference_base_spans(
        text
    )
    assert len(set(spans)) == len(spans)
    assert re.search(PII_PREFILTER_PATTERN, text) or not spans


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "a.", "+1 ", "1.", "Ab ", "a1-", "a(at)", "é"]
)
def test_long_repetitive_texts_are_searched_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + " @x.y 1")
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(("frame", "kind", "value"), PII_CASES)
def test_classifier_detects_spans_missed_by_base_rules(model, frame, kind, value):
    text = frame.format(value)
    assert [(s.kind, text[s.start : s.end]) for s in detect_pii_spans(text, model)] == [
        (kind, value)
    ]


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_classifier_rejects_non_pii_candidates(model, text):
    assert find_spans(text) and not detect_pii_spans(text, model)


def make_name_texts(template):
    """Build a synthetic corpus of non-PII texts and the template filled with common names."""
    names = product(
        ("Maria", "John", "Olga", "Wei", "Anna"), ("Garcia", "Smith", "Khan", "Weber")
    )
    texts = [template.format(" ".join(name)) for name in names]
    texts += [
        f"{generate_text(n, 5)[:-1]} near {generate_text(50 + n, 2).title()}"
        for n in range(40)
    ]
    return texts + NON_PII_TEXTS


@pytest.mark.parametrize(
    ("corpus", "expected"),
    [
        pytest.param(make_name_texts("signed by {}"), "[NAME]", id="known context"),
        pytest.param(
            [f"Dr. Zorn Quillby {generate_text(n, 3).lower()}" for n in range(40)]
            + make_name_texts("sent by {}"),
            "[NAME]",
            id="known words",
        ),
        pytest.param(
            make_name_texts("many thanks to {}"), "Zorn Quillby", id="unknown context"
        ),
        pytest.param(
            make_name_texts("signed by {} Bank"),
            "Zorn Quillby",
            id="impersonal context",
        ),
    ],
)
def test_span_without_labeler_votes_is_classified_from_training_corpus(
    spark, corpus, expected
):
    text = "signed by Zorn Quillby"
    non_pii_text = "a walk through Green Valley"
    assert not any(extract_evidence(text, *find_spans(text))[: len(LABELERS)])
    docs_df = make_documents(spark, [text, non_pii_text, *corpus])
    redacted = collect_by_id(
        redact_personal_data(docs_df, fit_span_model(docs_df)), "text"
    )
    assert (redacted[0], redacted[1]) == (f"signed by {expected}", non_pii_text)


def test_training_on_birth_dates_does_not_flag_other_dates(spark):
    templates = "She was born on {}", "dob {}", "his birthday is {}", "Released on {}"
    texts = [
        template.format(f"{day}.07.19{day + 50}")
        for template in templates
        for day in range(1, 31)
    ]
    docs_df = make_documents(spark, texts)
    spans_by_id = collect_by_id(
        find_personal_data(docs_df, fit_span_model(docs_df)), "spans"
    )
    assert {doc_id for doc_id, spans in spans_by_id.items() if spans} == set(range(90))


def test_distributed_training_matches_driver_training(stressed):
    docs_df = make_documents(stressed, make_name_texts("signed by {}") * 2)
    driver_model = fit_span_model(docs_df)
    distributed_model = fit_span_model(docs_df, rows_per_process=25)
    assert distributed_model.reliabilities == pytest.approx(driver_model.reliabilities)
    assert np.allclose(
        distributed_model.coefficients, driver_model.coefficients, atol=1e-3
    )
    assert detect_pii_spans("signed by Zorn Quillby", distributed_model) == [
        ("name", 10, 22, False)
    ]


@pytest.mark.parametrize("length", [200, 256, 100_000])
@pytest.mark.parametrize(("prefix", "unit"), [("", KEY), ("own_key-", "Zq7x")])
def test_detects_secrets_of_any_length_by_format(model, prefix, unit, length):
    # The keys are synthetic.
    key = (prefix + unit * length)[:length]
    assert detect_pii_spans(f"use {key} here", model) == [
        ("secret", 4, 4 + length, False)
    ]


@pytest.mark.parametrize("unit", ["a1", "a1_", "a1" * 15 + "_"])
def test_rejects_long_non_secret_candidates_in_linear_time(model, unit):
    text = unit * 100_000 + "--"
    start_time = time.process_time()
    assert find_spans(text) and not detect_pii_spans(text, model)
    assert time.process_time() - start_time < 20


def test_base_spans_are_kept_regardless_of_labeler_votes(model):
    assert detect_pii_spans("version 1.1.1.1", model) == [("ip", 8, 15, True)]


def test_estimates_reliabilities_from_labeler_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.98, 0.9, 0.7, 0.5])
    is_correct = rng.random((5_000, 4)) < true_reliabilities
    votes = rng.choice([-1, 1], (5_000, 1)) * np.where(is_correct, 1, -1)
    votes[rng.random(votes.shape) < 0.2] = 0
    estimates = estimate_reliabilities(votes, np.ones(5_000), np.full(4, 0.8))
    assert estimates[0] > estimates[1] > 0.8 > estimates[2] > estimates[3]
    assert estimates == pytest.approx(true_reliabilities, abs=0.2)


def test_sample_query_returns_base_spans_and_secrets(spark, sample):
    texts = dict(
        corpus_database(sample).execute("SELECT doc_id, text FROM documents").fetchall()
    )
    rows = personal_data_spans(spark, sample).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = find_reference_base_spans(texts[doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_PATTERNS
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert spans.count("secret") == len(
            re.findall('token = "[0-9a-f]{40}"', texts[doc_id])
        )
        assert re.search("[0-9]{2}", texts[doc_id]) or not spans


def test_redaction_replaces_spans_and_preserves_other_text(spark):
    long_text = generate_text(1, 100_000)
    pii_text = "🙂 jo@example.com, +1 202.255.201.143 x 4111-1111-1111-1111."
    docs_df = with_clashing_columns(
        make_documents(
            spark, [pii_text, pii_text, f"{long_text} {pii_text}", *EDGE_CASE_TEXTS]
        )
    )
    span_model = fit_span_model(docs_df)
    expected = "🙂 [EMAIL], [PHONE] x [CARD]."
    redacted_df = redact_personal_data(docs_df, span_model)
    assert collect_by_id(redacted_df, "text") == dict(
        enumerate([expected, expected, f"{long_text} {expected}", *EDGE_CASE_TEXTS])
    )
    assert redacted_df.columns == docs_df.columns
    assert_columns_survive(find_personal_data(docs_df, span_model), "spans")


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert find_personal_data(empty_df, fit_span_model(empty_df)).isEmpty()
