"""Derive a company's organisation type from its legal form."""

import json

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import with_lookup_matches

# Fallback keywords for legal forms that match no rule, in priority order: Hong Kong, Macao or
# Taiwan, foreign, state-run, private, agricultural, sole trader, association.
KEYWORDS = {
    "港澳台": ("港", "澳", "台"),
    "外资": ("外国", "外资"),
    "国营": ("国有", "国营", "集体", "公有制", "全民所有制"),
    "民营": ("私人", "民营", "自然人"),
    "农资": ("农业", "农资", "农民"),
    "个体户": ("个人", "个体"),
    "社会团体": ("协会", "团", "组织", "机构"),
}
OTHER_TYPE = "其他类型"


def get_top_priority_rules(rules: DataFrame, rule_set: str) -> DataFrame:
    """Return the highest-priority ``rule`` for each ``needle`` in a rule set."""
    selected_rules = rules.filter(f"rule_set = {literal(rule_set)}")
    return aggregate(
        selected_rules, ["needle"], rule="min(struct(rule_ord, rule_label, needle))"
    )


def _with_rule_label(
    masters: DataFrame, rules: DataFrame, max_listed: int
) -> DataFrame:
    """Add ``by_rule``, the label of the first rule whose ``needle`` is a substring of ``ent_type_cn``.

    Up to ``max_listed`` rules are inlined in the query plan. Larger rule sets are joined on the
    needle's first character, so each legal form is tested only against candidate rules.
    """
    org_rules = rules.filter("rule_set = 'org_type'").select(
        "rule_ord", "rule_label", "needle"
    )
    if len(rule_rows := org_rules.dropna().take(max_listed + 1)) <= max_listed:
        rules_json = json.dumps(
            [[needle, label] for _, label, needle in sorted(rule_rows)]
        )
        sorted_rules = f"from_json({literal(rules_json)}, 'array<array<string>>')"
        matching_rules = (
            f"filter({sorted_rules}, pair -> contains(ent_type_cn, pair[0]))"
        )
        return with_pushdown_barrier(masters, by_rule=f"get({matching_rules}, 0)[1]")

    rule_lookup = get_top_priority_rules(rules, "org_type").selectExpr(
        "left(needle, 1) probe", "rule AS hit"
    )
    probe_chars = "array_distinct(regexp_extract_all(ent_type_cn, '(?s).?', 0))"
    keys = ["ent_id", "ent_type_cn"]
    match_condition = "contains(ent_type_cn, hit.needle)"
    matched = with_lookup_matches(
        masters, keys, probe_chars, rule_lookup, match_condition
    )
    return matched.selectExpr(
        "* EXCEPT (matches)", "array_min(matches.hit).rule_label AS by_rule"
    )


def with_org_type(
    masters: DataFrame, rules: DataFrame, max_listed: int = 500
) -> DataFrame:
    """Add ``agent_type`` and ``decided_by``, which records its source: rule, keyword or default.

    The first rule whose ``needle`` occurs in ``ent_type_cn`` applies, regardless of rule set size.
    """
    keyword_cases = " ".join(
        f"WHEN contains(ent_type_cn, {literal(keyword)}) THEN {literal(label)}"
        for label, keywords in KEYWORDS.items()
        for keyword in keywords
    )
    matched = _with_rule_label(masters, rules, max_listed)
    labelled = matched.selectExpr("*", f"CASE {keyword_cases} END AS by_keyword")
    return labelled.selectExpr(
        "* EXCEPT (by_rule, by_keyword)",
        f"IF(ent_type_cn IS NULL, NULL, coalesce(by_rule, by_keyword, {literal(OTHER_TYPE)})) "
        "AS agent_type",
        "CASE WHEN by_rule IS NOT NULL THEN 'rule' WHEN by_keyword IS NOT NULL THEN 'keyword' "
        "WHEN ent_type_cn IS NOT NULL THEN 'default' END AS decided_by",
    )
