"""Tests for merging child document versions within a single load."""

from firmograph.operators.live_documents import merge_child_lines
from tests.building import make_clean_lines, make_feed_row, november
from tests.test_scale import get_executed_plan


def test_merges_versions_per_field_without_explode(spark):
    lines = make_clean_lines(
        spark,
        make_feed_row("ent_cert", "a", "1", certType="older", certNo="7", updatedAt=1),
        make_feed_row("ent_cert", "a", "1", certType="newer", certNo=" ", updatedAt=2),
        make_feed_row("ent_cert", "a", "1", certType="undated", certNo="9"),
        make_feed_row("ent_cert", "a", "2"),
    )
    companies = spark.createDataFrame(
        [("a", november(21))], "ent_id string, since date"
    )
    merged = merge_child_lines(lines, companies).select(
        "doc_id", "fields.certType", "fields.certNo"
    )
    assert sorted(merged.collect()) == [("1", "newer", "7"), ("2", None, None)]
    assert "explode" not in get_executed_plan(merged)
