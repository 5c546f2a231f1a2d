"""Tests for the daily refresh's file scans and its handling of edge-case lines."""

import re

import pytest

from firmograph.operators import industries
from firmograph.plans import profiles
from firmograph.sources.store import Store
from tests.building import AS_OF, make_feed, make_feed_row, raw, setting, table
from tests.test_scale import get_executed_plan


@pytest.fixture
def built(spark, tmp_path):
    """Return a populated profile store and a function that refreshes it from export lines."""
    tree = table(spark, "industry_tree", [])
    rules = table(spark, "match_rules", [])
    # The malformed lines are synthetic test data.
    edge_cases = [
        raw(None),
        raw(""),
        raw("ent|{"),
        make_feed_row("ent_brand", None, "1"),
        make_feed_row("other", "a"),
    ]
    base = make_feed(
        spark,
        *edge_cases,
        make_feed_row("ent", "a"),
        make_feed_row("ent", "still"),
        *[make_feed_row("ent_brand", "a", "1")] * 2,
        make_feed_row("ent_brand", "a", "rejected", updatedAt="never"),
        make_feed_row("ent_brand", "orphan", "1"),
    )
    store = Store(spark, tmp_path / "store")
    profiles.profile_job(base, tree, rules, AS_OF, store)

    def refresh(*export_lines: tuple[str, str]) -> list[tuple]:
        rows = [
            (f"exports/{collection}/2020-11-21", text)
            for collection, text in export_lines
        ]
        exports = table(spark, "export_lines", rows)
        refreshed = profiles.daily_refresh_job(
            exports, tmp_path, tree, rules, AS_OF, store
        )
        return sorted(
            refreshed.select("ent_id", "is_new", "new_lines", "brand_count").collect()
        )

    return store, refresh


def test_refresh_handles_empty_duplicate_and_rejected_lines_like_full_build(
    spark, built
):
    store, refresh = built
    assert refresh() == []
    brand = ("ent_brand", '{"entId":"a"}')
    master = ("ent", '{"entId":"orphan"}')
    assert refresh(brand, brand, master, ("ent", '{"entId":null}'), ("ent", "")) == [
        ("a", False, 2, 2),
        ("orphan", True, 1, 1),
    ]
    assert store.read("profiles").count() == 3
    assert spark.read.parquet(f"{store.root}/quarantine").count() == 7


def test_stored_master_and_child_records_are_scanned_once_and_not_copied(
    built, monkeypatch
):
    (store, refresh), plans, original_write = built, [], Store.write
    (part_dir,) = (store.root / "lines").children()

    def spy_write(store, name, rows, *args, **kwargs):
        if name == "refreshed":
            with setting(store.spark, "spark.sql.maxMetadataStringLength", "1000"):
                plans.append(get_executed_plan(rows))
        return original_write(store, name, rows, *args, **kwargs)

    monkeypatch.setattr(Store, "write", spy_write)
    assert refresh(("ent_brand", '{"entId":"a"}')) == [("a", False, 1, 2)]
    scans = {
        scan for scan in re.findall("FileScan .*", plans[0]) if part_dir.name in scan
    }
    assert sorted("EqualTo(collection,ent)" in scan for scan in scans) == [False, True]


def test_profile_job_reuses_precomputed_industry_lookup(spark, tmp_path, monkeypatch):
    industry_lookup = industries.industry_names(
        table(spark, "industry_tree", [("01", 1, None, "农业")])
    )
    monkeypatch.delattr(industries, "with_paths")
    lines = make_feed(spark, make_feed_row("ent", "a", category="农业"))
    rules = table(spark, "match_rules", [])
    actual = profiles.profile_job(
        lines, industry_lookup, rules, AS_OF, Store(spark, tmp_path)
    )
    assert actual.select("industry_category").collect() == [("农业",)]
