import random

import pytest

from firmograph.llm import queries
from firmograph.llm.queries import URL_RULES
from firmograph.llm.trees import entropy
from firmograph.llm.urls import fit_url_model, classify_urls, label_urls_from_lists
from tests.llm.corpus import (
    SAMPLE,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    uses_python_execution,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic allowed URLs and three blocked types that differ only in lexical features."""
    rng = random.Random(seed)

    def generate_word(alphabet="aeinrst", size=6):
        return "".join(rng.choices(alphabet, k=size + rng.randrange(3)))

    rows = []
    for _ in range(count):
        blocked_urls = [
            f"http://{generate_word('bcdfgx0123456789', 14)}.test/{generate_word()}",
            f"https://{generate_word()}.test/{generate_word()}?"
            + "&".join(f"{generate_word(size=1)}=1" for _ in range(6)),
            f"https://{generate_word()}.invalid/{generate_word()}",
        ]
        allowed_url = f"https://{generate_word()}.{rng.choice(['test', 'example'])}/{generate_word()}/{generate_word()}"
        rows += [
            (rng.choice(blocked_urls), True),
            (allowed_url[: rng.randrange(28, 50)], False),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_urls(0, 300), (None, True), ("x", None)]
    return fit_url_model(create_documents_df(spark, rows, LABELLED_URL_SCHEMA))


def test_model_classifies_held_out_urls(spark, model):
    verdicts_df = classify_urls(
        create_documents_df(spark, generate_labelled_urls(1, 200), LABELLED_URL_SCHEMA),
        model,
        {},
    )
    correct = [
        blocked == (verdict == "block")
        for blocked, verdict in collect_sorted_rows(verdicts_df, "blocked", "verdict")
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://org/", "org", "/", "org/"),
        ("http://example.org?next=/es/", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("x://É.com/de/?u=http://example.org/", "É.com", "/de/", "com/de/"),
        (
            "://a.com/fr/\n" + "x" * 100_000,
            "a.com",
            "/fr/\n" + "x" * 100_000,
            "com/fr/",
        ),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages_df = create_documents_df(
        spark, [(case[0], "mine") for case in cases], "url string, host string"
    )
    rows = collect_sorted_rows(
        classify_urls(pages_df, model, URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[:4] for row in rows] == sort_rows(cases)
    for *_, rule, verdict in rows:
        assert verdict == URL_RULES[rule] if rule else verdict in ("allow", "block")


def test_labels_training_examples_from_lists(spark):
    urls = [
        "http://best-casino.org/",
        "http://alphabets.org/",
        "http://a.com/de/",
        None,
    ]
    labelled_df = label_urls_from_lists(
        create_documents_df(spark, urls, "id long, url string"), URL_RULES
    )
    assert sort_rows(labelled_df.collect()) == [(urls[1], False), (urls[0], True)]


def test_allows_all_urls_without_training_examples(spark, model):
    empty_df = create_documents_df(spark, [], LABELLED_URL_SCHEMA)
    pages_df = create_documents_df(
        spark, generate_labelled_urls(2, 3), LABELLED_URL_SCHEMA
    )
    assert set(
        collect_sorted_rows(
            classify_urls(pages_df, fit_url_model(empty_df), {}), "verdict"
        )
    ) == {("allow",)}
    assert classify_urls(empty_df, model, URL_RULES).count() == 0


def test_entropy(spark):
    texts_df = spark.createDataFrame(
        [("",), ("aaaa",), ("abab",), ("a😀cd",)], "text string"
    )
    assert [row[0] for row in texts_df.selectExpr(entropy("text")).collect()] == [
        0,
        0,
        1,
        2,
    ]


def test_sample_query_blocks_unwanted_hosts_without_python_execution(spark):
    verdicts_df = queries.url_filter_decisions(spark, SAMPLE)
    assert not uses_python_execution(verdicts_df)
    model_verdicts = verdicts_df.filter("rule IS NULL").collect()
    assert {row.verdict for row in model_verdicts} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in model_verdicts)
