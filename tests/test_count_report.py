"""Tests that the completeness report avoids memory-intensive explodes and joins."""

from firmograph.operators.company_reports import count_report
from tests.building import make_clean_lines, make_feed_row
from tests.test_scale import get_executed_plan


def test_counts_distinct_field_names_without_explode(spark):
    rows = [
        make_feed_row("ent", "hot", **{f"f{n % 9}": n, f"g{n % 31}": n})
        for n in range(300)
    ]
    lines = make_clean_lines(spark, *rows, make_feed_row("ent", "bare"))
    report = count_report(lines).select("ent_id", "ent_field_count")
    assert sorted(report.collect()) == [("bare", 1), ("hot", 41)]
    assert "Generate" not in get_executed_plan(report)


def test_combines_masters_and_children_without_join(spark):
    masters = [
        make_feed_row("ent", "a", updatedAt=5),
        make_feed_row("ent", "a", createdAt=9),
        make_feed_row("ent", "b"),
    ]
    news = [
        make_feed_row("ent_news", ent_id, doc_id, updatedAt=7)
        for ent_id in ("a", "orphan")
        for doc_id in "112"
    ]
    report = count_report(make_clean_lines(spark, *masters, *news)).selectExpr(
        "ent_id", "unix_seconds(ent_time)", "collection_count", "children.record_count"
    )
    assert sorted(report.collect()) == [("a", 5, 2, [2]), ("b", None, 1, [])]
    assert "Join" not in get_executed_plan(report)
