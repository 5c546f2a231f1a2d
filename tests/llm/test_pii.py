"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmograph.llm import queries
from firmograph.llm.pii import (
    estimate_reliabilities,
    find_pii,
    fit_pii_model,
    redact_pii,
)
from firmograph.llm.pii_labelers import (
    BASE_KINDS,
    vote_bitmask,
    find_base_spans,
    find_candidate_spans,
)
from tests.llm.corpus import SAMPLE, collect_sorted_rows, create_documents_df


def find_reference_base_spans(text: str) -> list[tuple]:
    """Find base PII spans with conventional regexes, as a reference implementation."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 10 <= len(extract_digits(phone)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255.",
    "0256.",
    "1.1",
    "😀",
    "٣",
    "x@y.z",
    "4111",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111 1111 1111 1111", "+1 555 0100"]),
        max_size=14,
    )
)
def test_base_spans_match_reference_regexes(fragments):
    assert find_base_spans("".join(fragments)) == find_reference_base_spans(
        "".join(fragments)
    )


def test_recovers_labeler_reliabilities_from_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def generate_redaction_cases(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (sentence, expected redacted sentence) pairs."""
    rng, pairs = random.Random(seed), []

    def generate_digits(size):
        return "".join(rng.choices("12345678", k=size))

    for _ in range(count):
        known_name = (
            f"{rng.choice(['Anna', 'John', 'Marie'])} {rng.choice(['Smith', 'Weber'])}"
        )
        unknown_name = "".join(rng.choices(["ka", "lo", "mi", "ru", "te"], k=4)).title()
        cases = [
            ("Our thanks to {} for the help.", known_name, "NAME"),
            ("We met Mr. {} there.", unknown_name, "NAME"),
            (
                "The tenant lives at {}, upstairs.",
                f"{generate_digits(2)} {unknown_name} Street",
                "ADDRESS",
            ),
            (
                "The pupil was born on {} at home.",
                f"19{generate_digits(2)}-03-1{generate_digits(1)}",
                "BIRTHDATE",
            ),
            (
                "Please call {} today.",
                f"(2{generate_digits(2)}) 555-01{generate_digits(2)}",
                "TEL",
            ),
            (
                "My SSN is {}.",
                f"1{generate_digits(2)}-{generate_digits(2)}-{generate_digits(4)}",
                "SSN",
            ),
            ("Pay to account {} now.", generate_digits(10), "ACCOUNT"),
            (
                "Just write to {} soon.",
                f"{unknown_name.lower()} [at] example [dot] org",
                "MAILBOX",
            ),
            ("It is sold by {} only.", f"{unknown_name} Software Company", None),
            ("See invoice {} for that.", generate_digits(10), None),
            (
                "The release of {} is out.",
                f"20{generate_digits(2)}-03-1{generate_digits(1)}",
                None,
            ),
            ("They sang {} twice.", f"{unknown_name} Blue", None),
        ]
        pairs += [
            (template.format(value), template.format(f"<{kind}>" if kind else value))
            for template, value, kind in cases
        ]
    return pairs


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        create_documents_df(
            spark, [None, *(text for text, _ in generate_redaction_cases(0, 40))]
        )
    )


def test_redacts_only_pii_in_held_out_sentences(spark, model):
    texts, expected = zip(*generate_redaction_cases(1, 20))
    redacted_rows = collect_sorted_rows(
        redact_pii(create_documents_df(spark, texts), model), "doc_id", "text"
    )
    assert redacted_rows == list(enumerate(expected))


def test_classifier_detects_span_when_all_labelers_abstain(model):
    text = "Our thanks to Zorvan Quellik for the help."
    assert [vote_bitmask(span) for span in find_candidate_spans(text)] == [0]
    assert model.spans(text) == [("name", 14, 28)]


def test_handles_edge_case_rows(spark, model):
    pathological_text = " ".join(
        ["a" * 300_000 + "@", "1" * 300_000, "1 " * 100_000, "Aa " * 1000, "[at] "]
    )
    rows = [
        (None, None),
        (0, ""),
        (1, "😀 1.2.3.4@a.test"),
        (2, pathological_text + "b@c.test"),
    ]
    docs_df = create_documents_df(spark, rows + rows[2:3]).selectExpr(
        "*", "'mine' AS pii"
    )
    pii_rows = collect_sorted_rows(find_pii(docs_df, model), "doc_id", "pii")
    assert pii_rows == [
        (None, []),
        (0, []),
        *[(1, [("email", 2, 16), ("ip", 2, 9)])] * 2,
        (2, [("email", len(pathological_text), len(pathological_text) + 8)]),
    ]
    redacted_rows = collect_sorted_rows(redact_pii(docs_df, model), "doc_id", "text")
    assert redacted_rows == [
        (None, None),
        (0, ""),
        *[(1, "😀 <EMAIL>")] * 2,
        (2, pathological_text + "<EMAIL>"),
    ]


def test_model_fitted_on_empty_input_detects_only_base_spans(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_pii_model(empty_df)
    assert model.spans("Mr. John Smith, a@b.test") == [("email", 16, 24)]
    assert find_pii(empty_df, model).count() == 0


def test_sample_query_preserves_base_spans_and_ignores_plain_prose(spark):
    texts = dict(
        queries.read_corpus(spark, SAMPLE, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.pii_spans(spark, SAMPLE).collect()
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
    for row in rows:
        spans = find_reference_base_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in BASE_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
