"""Tests for merging and classifying master records, using synthetic rows and hand-computed results."""

from decimal import Decimal

import pytest

from firmograph.operators.documents import contact_documents
from firmograph.operators.industries import build_prefix_tree, with_industry
from firmograph.operators.masters import (
    build_master_fields,
    pivot_master_fields,
    typed_masters,
)
from firmograph.operators.org_types import with_org_type
from firmograph.operators.scope_terms import extract_scope_terms
from tests.building import make_clean_lines, make_feed_row, table


@pytest.fixture(scope="module")
def tree(spark):
    nodes = [
        ("A", 1, None, "农业"),
        ("01", 5, "A", "种植"),
        ("011", 2, "01", "种植"),
        ("02", 3, "gone", "养殖"),
        ("031", 4, "02", "捕捞"),
    ]
    return table(spark, "industry_tree", nodes)


def test_merge_uses_latest_non_blank_value_per_field(spark):
    lines = make_clean_lines(
        spark,
        make_feed_row(
            "ent",
            "a",
            "9",
            day=28,
            legalName="undated",
            regProv="only here",
            employeesMin=5,
        ),
        make_feed_row(
            "ent",
            "a",
            "1",
            createdAt=999,
            updatedAt=9,
            legalName="updated",
            dom="b",
            regNo="1",
        ),
        make_feed_row("ent", "a", "1", updatedAt=9, dom="a c", regCaption="0.125"),
        make_feed_row("ent", "a", "1 0", updatedAt=9, regNo="0 greater id"),
        make_feed_row(
            "ent", "a", None, createdAt=10, legalName=" ", employeesMin="3.0"
        ),
    )
    expected = {
        "legal_name": "updated",
        "reg_prov": "only here",
        "dom": "b",
        "reg_no": "0 greater id",
        "reg_caption": Decimal("0.13"),
        "employees_min": None,
    }
    pivoted_masters = pivot_master_fields(build_master_fields(lines), expected)
    for masters in (typed_masters(lines, expected), pivoted_masters):
        assert masters.drop("ent_id").first().asDict() == expected


def test_industry_match_prefers_category_over_scope_and_uses_first_node(spark, tree):
    masters = [
        ("declared", " 农业\t", "种植"),
        ("by scope", "不明", "水产养殖；捕捞、农业"),
        ("first node", None, "（种植）"),
        ("none", "", None),
    ]
    masters_df = spark.createDataFrame(
        masters, "ent_id string, category string, op_scope string"
    )
    actual = with_industry(masters_df, tree).select(
        "ent_id", "industry_category", "matched_by"
    )
    assert sorted(actual.collect()) == [
        ("by scope", "养殖,捕捞", "scope"),
        ("declared", "农业", "category"),
        ("first node", "农业,种植,种植", "scope"),
        ("none", None, None),
    ]


def test_prefix_tree_ignores_parent_links(tree):
    assert sorted(build_prefix_tree(tree).collect()) == [
        ("01", None, 1, "种植", 1),
        ("011", "01", 2, "种植,种植", 0),
        ("02", None, 1, "养殖", 0),
    ]


def test_org_type_precedence_is_rule_then_keyword_then_default(spark):
    rules = [
        (2, "org_type", "later", "合资"),
        (1, "org_type", "first", "a.b"),
        (0, "other", "", ""),
    ]
    expected = {
        "港合资a.b": ("first", "rule"),
        "港合资a-b": ("later", "rule"),
        "个体（台）": ("港澳台", "keyword"),
        "不明": ("其他类型", "default"),
        None: (None, None),
    }
    masters = spark.createDataFrame(
        enumerate(expected), "ent_id string, ent_type_cn string"
    )
    for max_inline_rules in (500, 1):
        actual = with_org_type(
            masters, table(spark, "match_rules", rules), max_inline_rules
        ).collect()
        assert {
            row.ent_type_cn: (row.agent_type, row.decided_by) for row in actual
        } == expected


def test_scope_notices_are_removed_only_when_brackets_are_balanced(spark):
    expected = {
        "一般项目：甲(注【内】)、乙 丙。。甲": ("甲,乙丙,甲", 3),
        "甲（未完；乙(注)": ("甲（未完,乙（注）", 2),
        "）甲（注）（": ("）甲（", 1),
        "（" * 500 + "）" * 500: (None, 0),
    }
    masters = spark.createDataFrame(
        zip(expected, expected), "ent_id string, op_scope string"
    )
    assert {
        row.ent_id: row[1:] for row in extract_scope_terms(masters).collect()
    } == expected


def test_contacts_are_labelled_by_type_and_exact_source_match(spark):
    sites = [{"name": name} for name in ("示例网", "示例", "年报", "示例网")]
    lines = make_clean_lines(
        spark,
        make_feed_row("ent", "a"),
        make_feed_row("ent_contacts", "a", "3", type=5, source="示例网"),
        make_feed_row("ent_contacts", "a", "2", type=7, source=sites),
        make_feed_row("ent_contacts", "a", "1", type="4", source=sites),
    )
    rules = [
        (n, "source_site", f"class {n}", name)
        for n, name in enumerate(["示例网", "年报"] * 2)
    ]
    actual = contact_documents(lines, table(spark, "match_rules", rules))
    assert sorted(
        actual.select("doc_id", "source_field", "sources", "display_name").collect()
    ) == [
        ("1", "qqSrc", "class 0-示例网#年报#class 0-示例网", "QQ0"),
        ("2", None, None, None),
        ("3", "wxSrc", None, "微信2"),
    ]
