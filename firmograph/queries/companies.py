"""Queries for company master records, classifications and full profiles."""

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators import industries, profiles
from firmograph.operators.masters import build_master_fields, typed_masters
from firmograph.operators.org_types import with_org_type
from firmograph.plans.profiles import profile_job
from firmograph.queries import inputs
from firmograph.similarity.neighbours import nearest_industries

CORE_MASTER_COLUMNS = (
    "ent_name",
    "unisc_id",
    "reg_no",
    "legal_name",
    "ent_type_cn",
    "corp_status",
    "est_date",
    "appr_date",
    "reg_caption",
    "reg_cap_cur_cn",
    "employees_min",
    "employees_max",
    "reg_prov",
    "reg_city",
    "dom",
    "op_scope",
    "location",
    "created_at",
    "updated_at",
)


def company_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store each company's profile: master record, classifications, metrics and tags."""
    return profile_job(
        inputs.load_feed(spark, sf_dir),
        inputs.load_industry_tree(spark, sf_dir),
        inputs.load_rules(spark, sf_dir),
        inputs.AS_OF,
        inputs.create_store(spark, "profiles"),
    )


def master_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest non-blank value of each master field for each company."""
    return build_master_fields(inputs.load_clean_lines(spark, sf_dir))


def master_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the core master columns with numbers, dates, status code and location parsed."""
    return typed_masters(inputs.load_clean_lines(spark, sf_dir), CORE_MASTER_COLUMNS)


def industry_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the path of each industry node by following its parent links."""
    return industries.with_paths(inputs.load_industry_tree(spark, sf_dir)).selectExpr(
        "node_id",
        "length(node_id) AS level",
        "root_id",
        "path",
        "length(root_id) = 1 AS complete",
    )


def industry_prefix_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the industry hierarchy from node ID prefixes."""
    return industries.build_prefix_tree(inputs.load_industry_tree(spark, sf_dir))


def company_industry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each company's industry by declared category, falling back to business scope."""
    masters = typed_masters(
        inputs.load_clean_lines(spark, sf_dir), ["category", "op_scope"]
    )
    classified_df = industries.with_industry(
        masters, inputs.load_industry_tree(spark, sf_dir)
    )
    return classified_df.drop("category", "op_scope")


def nearest_industry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the industry whose name is most similar to each company's business scope."""
    masters = typed_masters(inputs.load_clean_lines(spark, sf_dir), ["op_scope"])
    return nearest_industries(masters, inputs.load_industry_tree(spark, sf_dir))


def company_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's main products, falling back to its website keywords."""
    return profiles.company_products(inputs.load_clean_lines(spark, sf_dir))


def company_org_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each company's organization type from its legal form."""
    masters = typed_masters(inputs.load_clean_lines(spark, sf_dir), ["ent_type_cn"])
    return with_org_type(masters, inputs.load_rules(spark, sf_dir)).drop("ent_type_cn")


def company_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered summary tags for each company."""
    return profiles.build_company_profiles(
        inputs.load_clean_lines(spark, sf_dir),
        inputs.load_industry_tree(spark, sf_dir),
        inputs.load_rules(spark, sf_dir),
        inputs.AS_OF,
        ["system_tags"],
    )
