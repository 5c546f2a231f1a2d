"""Tests for merging newly crawled master records into stored ones."""

from firmograph.operators.masters import overlay_masters
from tests.test_scale import get_executed_plan


def test_overlay_sorts_fields_only_once(spark):
    schema = "ent_id string, field_name string, field_value string"
    stored_rows = [
        ("a", "dom", "there"),
        ("a", "entName", "first"),
        ("a", "regNo", "1"),
    ]
    new_rows = [
        ("a", "dom", "here"),
        ("a", "entName", "next"),
        ("a", "x", "2"),
        ("b", "x", "3"),
    ]
    masters = (spark.createDataFrame(rows, schema) for rows in (stored_rows, new_rows))
    merged = overlay_masters(*masters, ["dom", "regNo"])
    assert sorted(merged.collect()) == [
        ("a", "dom", "here", "new"),
        ("a", "entName", "first", "old"),
        ("a", "regNo", "1", "old"),
        ("b", "x", "3", "new"),
    ]
    assert get_executed_plan(merged).count("Sort [") == 1
