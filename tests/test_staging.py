"""Tests for field pruning and extraction on the parsed lines staged by a profile build."""

from firmograph.operators.masters import typed_masters
from firmograph.plans.profiles import profile_job
from firmograph.sources.store import Store
from tests.building import AS_OF, make_clean_lines, make_feed, make_feed_row, table
from tests.test_scale import get_executed_plan


def test_staged_lines_keep_only_fields_used_for_their_collection(spark, tmp_path):
    children = (
        make_feed_row(name, "a", "1", appFraction="4")
        for name in ("ent_apps", "ent_news", "other")
    )
    lookup_tables = (
        table(spark, name, []) for name in ("industry_tree", "match_rules")
    )
    store = Store(spark, tmp_path)
    profiles = profile_job(
        make_feed(spark, make_feed_row("ent", "a"), *children),
        *lookup_tables,
        AS_OF,
        store
    )
    assert profiles.select("app_score_avg").collect() == [(4.0,)]
    staged_scores = dict(
        store.read("lines").select("collection", "fields.appFraction").collect()
    )
    assert staged_scores == {
        "ent": None,
        "ent_apps": "4",
        "ent_news": None,
        "other": None,
    }


def test_master_fields_are_looked_up_outside_lambdas(spark):
    masters = typed_masters(
        make_clean_lines(spark, make_feed_row("ent", "a", dom="here")),
        ["dom", "reg_no"],
    )
    assert masters.collect() == [("a", "here", None)]
    assert "[lambda " not in get_executed_plan(masters)
