"""Queries for profile metrics by topic, with one row per company."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators import metric_catalog as catalog
from firmograph.operators.metrics import compute_company_metrics
from firmograph.operators.profiles import PROFILE_COLUMNS, build_company_profiles
from firmograph.operators.upserts import get_counter_columns
from firmograph.queries import inputs
from firmograph.queries.inputs import AS_OF


def metrics_standing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics for tax rating, stock listing, rankings, growth titles and annual reports."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.standing_metrics()
    )


def metrics_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics for irregular operations, penalties, court records and pledged equity."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.risk_metrics()
    )


def metrics_apps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mobile app metrics, including average rating and total downloads."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.app_metrics()
    )


def metrics_certificates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics for certificates and licences, including recent ones."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.certificate_metrics(AS_OF)
    )


def metrics_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute contact channel metrics and contact counts."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.contacts()
    )


def metrics_commerce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics for tenders, brands, goods and online shops."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.commerce_metrics()
    )


def metrics_funding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latest funding stage and financing, branch and outbound investment metrics."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.funding_metrics()
    )


def metrics_media(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics for social media accounts and recent news."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.media_metrics(AS_OF)
    )


def metrics_intellectual_property(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics for patents, trademarks, software copyrights and other copyrights."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir),
        catalog.intellectual_property_metrics(AS_OF),
    )


def metrics_recruiting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics for salaries, job postings, openings and recent job titles."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.recruiting_metrics(AS_OF)
    )


def metrics_website(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute website metrics: domain, site features, filings and domain age."""
    return compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir), catalog.website_metrics(AS_OF)
    )


def profile_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all profile counters, flags and averages, excluding registry and text columns."""
    columns = get_counter_columns(PROFILE_COLUMNS)
    return build_company_profiles(
        inputs.load_clean_lines(spark, sf_dir), None, None, AS_OF, columns
    )


def recount_recruiting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recruiting metrics over distinct job titles for companies with job postings."""
    recruiting_df = compute_company_metrics(
        inputs.load_clean_lines(spark, sf_dir),
        catalog.recruiting_metrics_by_title(AS_OF),
    )
    return recruiting_df.filter("recruit_count IS NOT NULL")


def rolling_metrics_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rolling-window counts that change after a week with no new records."""
    return catalog.compute_rolling_changes(
        inputs.load_clean_lines(spark, sf_dir), AS_OF, AS_OF + timedelta(weeks=1)
    )
