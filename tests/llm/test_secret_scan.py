"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import random
import string

import pytest

from firmograph.llm.queries import read_corpus
from firmograph.llm.secret_scan import find_candidates, fit_secret_filter, scan_secrets
from tests.llm.corpus import (
    SAMPLE,
    create_documents_df,
    sort_rows,
    uses_python_execution,
)

SCHEMA = "doc_id long, text string, source string"


def create_snippets_df(spark, seed: int, count: int):
    """Create snippets where even IDs contain a secret. Some pairs differ only by path or context."""
    rng, rows = random.Random(seed), []

    def generate_token(alphabet=string.ascii_letters + string.digits):
        return "".join(rng.choices(alphabet, k=rng.randrange(24, 48)))

    for _ in range(count):
        words = rng.sample(
            ["Request", "Handler", "Factory", "Session", "Default", "Buffer"], 4
        )
        rows += [
            (f'api_key = "{generate_token()}"', "config/app.yaml"),
            (f'api_key = "{generate_token()}"', "tests/fixtures/app.py"),
            (f"token: {generate_token('0123456789abcdef')}", "src/app.py"),
            (f"commit: {generate_token('0123456789abcdef')}", "src/app.py"),
            (f"see ghp_{generate_token()}{generate_token()} there", "notes.txt"),
            (f"see {''.join(words)} there", "notes.txt"),
            (f"password={generate_token()[:12]}", "src/app.py"),
            (f"password=your_{words[0].lower()}_here", "src/app.py"),
        ]
    return create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


def label_candidates(docs_df):
    return find_candidates(docs_df).selectExpr("*", "doc_id % 2 = 0 AS is_secret")


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_filter(label_candidates(create_snippets_df(spark, 0, 60)))


def test_forest_rejects_held_out_false_positives(spark, forest):
    findings = scan_secrets(create_snippets_df(spark, 1, 40), forest).collect()
    assert sorted(row.doc_id for row in findings) == list(range(320))
    assert sum(row.is_secret == (row.doc_id % 2 == 0) for row in findings) >= 0.97 * 320
    assert all(0 <= row.score <= 1 and len(row.preview) <= 5 for row in findings)


def test_candidate_offsets_use_code_points(spark):
    kind_by_value = {
        "s3cr3t-pw": "generic",
        "AKIA" + "Q7" * 8: "aws_access_key",
        "hunter22": "generic",
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----": "private_key",
    }
    text = "😀 pwd = '{}' é {} url=https://bob:{}@db.test/ {} end".format(
        *kind_by_value
    )
    candidates = (
        find_candidates(create_documents_df(spark, [(0, text, "a")], SCHEMA))
        .orderBy("start")
        .collect()
    )
    assert [(row.value, row.kind) for row in candidates] == list(kind_by_value.items())
    assert all(text[row.start : row.end] == row.value for row in candidates)
    assert (candidates[0].before, candidates[0].after) == ("😀 pwd = '", "' é ")


def test_handles_edge_case_rows(spark, forest):
    secret_line = "token: 9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    filler = "plain words " * 100_000
    rows = [
        (None, secret_line, None),
        (1, None, "a"),
        (2, "", "a"),
        (3, filler + secret_line, "a"),
    ]
    rows += [*[(4, secret_line, "a")] * 2, (5, "a" * 500_000, "a")]
    docs_df = create_documents_df(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS path", "'mine' AS value"
    )
    findings_df = scan_secrets(docs_df, forest).select(
        "doc_id", "path", "start", "end", "is_secret"
    )
    assert sort_rows(findings_df.collect()) == [
        (None, "", 7, 39, True),
        (3, "a", len(filler) + 7, len(filler) + 39, True),
        (4, "a", 7, 39, True),
        (5, "a", 0, 500_000, False),
    ]


def test_handles_empty_scan_and_training_inputs(spark, forest):
    empty_df = create_snippets_df(spark, 0, 0)
    assert scan_secrets(empty_df, forest).count() == 0
    untrained_forest = fit_secret_filter(label_candidates(empty_df))
    assert (
        scan_secrets(create_snippets_df(spark, 0, 1), untrained_forest)
        .filter("is_secret")
        .count()
        == 0
    )


def test_scan_avoids_python_execution(spark, forest):
    assert not uses_python_execution(
        scan_secrets(read_corpus(spark, SAMPLE, "documents"), forest)
    )
