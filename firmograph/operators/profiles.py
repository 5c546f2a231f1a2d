"""Build company profiles: master data, classifications, metrics and tags in a single row."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal, quoted
from firmograph.functions.text import trimmed
from firmograph.operators.industries import IndustryNameLookup, with_industry
from firmograph.operators.masters import (
    MASTER_COLUMNS,
    merge_master_texts,
    typed_column_exprs,
    typed_masters,
)
from firmograph.operators.metric_catalog import profile_metrics, website_products_metric
from firmograph.operators.metrics import get_fields_by_collection, with_metrics
from firmograph.operators.org_types import with_org_type

# Searchable flags that no crawled collection populates yet.
UNSOURCED_FLAGS = (
    "no_annual_invest",
    "no_linkedin",
    "no_fiscal_agent",
    "no_trade_credit",
    "no_mortgage",
    "no_ipr_pledge",
    "no_judicial_aid",
)

# Columns derived entirely, or almost entirely, from master records and lookup tables.
REGISTRY_COLUMNS = (*MASTER_COLUMNS, "domain", "industry_category", "agent_type")

PRODUCTS = "coalesce(products, website_products)"


def _label_if_flagged(flag: str, label: str) -> str:
    return f"IF({flag} = 1, {literal(label)}, NULL)"


# Tag expressions in output order. The labels translate to: irregular operation, top 500, gazelle,
# unicorn, high-tech, listed, grade A taxpayer, registered capital in ten thousands, and headcount.
_TAGS = (
    "corp_status",
    _label_if_flagged("is_abnormally", "经营异常"),
    _label_if_flagged("is_top500", "500强企业"),
    _label_if_flagged("is_gazelle", "瞪羚企业"),
    _label_if_flagged("is_unicorn", "独角兽企业"),
    _label_if_flagged("is_high_tech", "高新企业"),
    _label_if_flagged("is_stock", "上市企业"),
    trimmed("stag"),
    _label_if_flagged("is_tax_a_rate", "A级纳税人"),
    trimmed("agent_type"),
    "concat('注册资本', string(reg_caption), '万', "
    f"IF(reg_cap_cur_cn = '人民币', '元', {trimmed('reg_cap_cur_cn')}))",
    "concat('公司人数', string(employees_min), '-', string(nullif(employees_max, 0)), '人')",
    trimmed("cert_type"),
    trimmed("industry_category"),
    trimmed(PRODUCTS),
)

# The input columns of each derived column.
_COLUMN_DEPENDENCIES = {
    "industry_category": ("category", "op_scope"),
    "agent_type": ("ent_type_cn",),
    "system_tags": (
        "corp_status",
        "is_abnormally",
        "is_top500",
        "is_gazelle",
        "is_unicorn",
        "is_high_tech",
        "is_stock",
        "stag",
        "is_tax_a_rate",
        "agent_type",
        "reg_caption",
        "reg_cap_cur_cn",
        "employees_min",
        "employees_max",
        "cert_type",
        "industry_category",
        "products",
    ),
}
_DERIVED_COLUMNS = {
    "products": PRODUCTS,
    "system_tags": f"concat_ws(',', {', '.join(_TAGS)})",
    **dict.fromkeys(UNSOURCED_FLAGS, "1"),
}

PROFILE_COLUMNS = (
    *MASTER_COLUMNS,
    "industry_category",
    "agent_type",
    *profile_metrics(date.min),
    *UNSOURCED_FLAGS,
    "system_tags",
)

# The child record fields that profiles read, per collection and across all collections.
PROFILE_FIELDS = get_fields_by_collection(
    [*profile_metrics(date.min).values(), website_products_metric()]
)
PROFILE_CHILD_FIELDS = set().union(*PROFILE_FIELDS.values())


def _resolve_dependencies(columns: Iterable[str]) -> set[str]:
    return set().union(
        *(
            {name} | _resolve_dependencies(_COLUMN_DEPENDENCIES.get(name, ()))
            for name in columns
        )
    )


def build_company_profiles(
    lines: DataFrame,
    industry_tree: DataFrame | IndustryNameLookup | None,
    org_type_rules: DataFrame | None,
    as_of: date,
    columns: Iterable[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Return one row per company with ``ent_id`` and the requested ``PROFILE_COLUMNS``.

    Only the collections and fields these columns depend on are parsed. ``industry_tree`` and
    ``org_type_rules`` may be ``None`` if no requested column needs them.
    """
    columns = list(columns)
    if unknown_columns := set(columns) - set(PROFILE_COLUMNS):
        raise ValueError(
            f"no such profile columns: {', '.join(sorted(unknown_columns))}"
        )
    required_columns = _resolve_dependencies(columns)

    master_columns = [name for name in MASTER_COLUMNS if name in required_columns]
    typed_exprs = typed_column_exprs(master_columns)
    profiles = merge_master_texts(lines, master_columns)
    for name, classify, lookup_table in (
        ("industry_category", with_industry, industry_tree),
        ("agent_type", with_org_type, org_type_rules),
    ):
        if name in required_columns:
            input_df = profiles.selectExpr(
                "*", *(typed_exprs[column] for column in _COLUMN_DEPENDENCIES[name])
            )
            profiles = classify(input_df, lookup_table).drop(
                *_COLUMN_DEPENDENCIES[name]
            )

    metrics = [
        metric
        for name, metric in profile_metrics(as_of).items()
        if name in required_columns
    ]
    if "products" in required_columns:
        metrics.append(website_products_metric())
    profiles = with_metrics(profiles, lines, metrics).selectExpr(
        "*", *typed_exprs.values()
    )
    return profiles.selectExpr(
        "ent_id",
        *(
            f"{_DERIVED_COLUMNS.get(name, quoted(name))} AS {quoted(name)}"
            for name in columns
        ),
    )


def company_products(lines: DataFrame) -> DataFrame:
    """Return each company's main ``products`` and their ``origin`` (master or website)."""
    masters = with_metrics(
        typed_masters(lines, ["products"]), lines, [website_products_metric()]
    )
    return masters.selectExpr(
        "ent_id",
        f"{PRODUCTS} AS products",
        "CASE WHEN products IS NOT NULL THEN 'master' "
        "WHEN website_products IS NOT NULL THEN 'website' END AS origin",
    )
