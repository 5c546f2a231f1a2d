"""Company reports: completeness, coverage, market summary, index drift and corporate groups."""

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators import company_reports
from firmograph.operators.holdings import find_corporate_groups
from firmograph.operators.masters import typed_masters
from firmograph.operators.profiles import build_company_profiles
from firmograph.plans import handovers
from firmograph.queries import inputs
from firmograph.sources.scratch import scratch_folder
from firmograph.sources.tables import INDEX_REGISTRY_COLUMNS


def count_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the completeness report: master record size and collections per company."""
    return handovers.count_report_job(
        inputs.load_feed(spark, sf_dir), scratch_folder(spark, "report")
    )


def collection_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the completeness report to one count column and one time column per collection."""
    return company_reports.count_matrix(
        company_reports.count_report(inputs.load_clean_lines(spark, sf_dir))
    )


def orphan_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find company IDs with records but no master, so the missing masters can be crawled."""
    return company_reports.find_orphan_ids(inputs.load_clean_lines(spark, sf_dir))


def collection_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report company coverage, record concentration and orphans per collection."""
    return company_reports.collection_coverage(inputs.load_clean_lines(spark, sf_dir))


def sector_province_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize capital and active, contactable, hiring and risky companies by sector and province."""
    lines = inputs.load_clean_lines(spark, sf_dir)
    tree = inputs.load_industry_tree(spark, sf_dir)
    profiles = build_company_profiles(
        lines, tree, None, inputs.AS_OF, company_reports.MARKET_COLUMNS
    )
    return company_reports.market_summary(profiles)


def index_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the index with the masters to find missing, orphaned, duplicate and stale rows."""
    masters = typed_masters(
        inputs.load_clean_lines(spark, sf_dir), INDEX_REGISTRY_COLUMNS
    )
    return company_reports.index_drift(inputs.index(spark, sf_dir), masters)


def investment_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each company's corporate group from branch and investment links resolved by name."""
    return find_corporate_groups(inputs.load_clean_lines(spark, sf_dir))
