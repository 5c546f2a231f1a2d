"""Tests that approximate reports match exact results within their error bounds."""

import math
from collections import defaultdict

from firmograph.operators.feed_reports import hot_keys
from firmograph.queries import feed as queries
from tests.building import make_feed, make_feed_row, raw
from tests.comparing import collect_by_key, parametrize_queries, collect_rows


@parametrize_queries(queries.hot_keys_sampled)
def test_sampled_hot_key_counts_are_within_tolerance(result, sql):
    exact_counts = {
        row["ent_key"]: row["line_count"] for row in sql.rows("key_histogram")
    }
    ranked_rows = sorted(collect_rows(result), key=lambda row: row["key_rank"])
    estimates = {row["ent_key"]: row["estimated_lines"] for row in ranked_rows}

    assert [row["key_rank"] for row in ranked_rows] == list(range(1, 11))
    assert list(estimates) == sorted(estimates, key=lambda key: (-estimates[key], key))
    for key, count in exact_counts.items():
        tolerance = 3 + 3 * math.sqrt(count)
        if key in estimates:
            assert abs(estimates[key] - count) <= tolerance
        else:
            assert count - tolerance <= min(estimates.values())


def test_full_sample_returns_exact_counts(spark):
    lines = make_feed(
        spark,
        make_feed_row("a", "empty"),
        make_feed_row("b", None),
        make_feed_row("b", " "),
        make_feed_row("c", "x"),
        raw("a|{"),
    )
    assert hot_keys(lines, 1.0).collect() == [
        ("", 1, 2.0),
        ("empty", 2, 1.0),
        ("x", 3, 1.0),
    ]


@parametrize_queries(queries.collection_size_estimates)
def test_size_estimates_are_within_tolerance(result, sql):
    lines_by_collection = defaultdict(list)
    for row in sql.rows("clean_lines"):
        lines_by_collection[row["collection"]].append(row)
    estimates = collect_by_key(result, "collection")

    assert estimates.keys() == lines_by_collection.keys()
    for name, lines in lines_by_collection.items():
        actual, lengths = estimates[name], [len(row["raw_line"]) for row in lines]
        assert (actual["line_count"], actual["max_length"]) == (
            len(lines),
            max(lengths),
        )
        for metric, column in (
            ("entity_estimate", "ent_id"),
            ("document_estimate", "doc_id"),
        ):
            distinct_count = len({row[column] for row in lines} - {None})
            assert abs(actual[metric] - distinct_count) <= max(2, 0.05 * distinct_count)
        for metric, quantile in (("median_length", 0.5), ("p99_length", 0.99)):
            assert actual[metric] in lengths
            assert sum(n < actual[metric] for n in lengths) <= (quantile + 0.005) * len(
                lines
            )
            assert sum(n <= actual[metric] for n in lengths) >= (
                quantile - 0.005
            ) * len(lines)
