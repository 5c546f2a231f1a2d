"""Queries for feed validation, cleaning, and data quality and size reports."""

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators import feed_reports
from firmograph.operators.messages import project_messages
from firmograph.operators.records import to_field_list
from firmograph.plans.ingest import quarantine_job, records_job
from firmograph.queries import inputs
from firmograph.sources.scratch import scratch_folder
from firmograph.sources.tables import read_table

SAMPLE_FRACTION = 0.8


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their origin and rejection reason."""
    return quarantine_job(
        inputs.load_feed(spark, sf_dir), scratch_folder(spark, "quarantine")
    )


def feed_clean_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store deduplicated clean records by collection and return them with their line counts."""
    records = records_job(
        inputs.load_clean_lines_unshuffled(spark, sf_dir),
        scratch_folder(spark, "records"),
    )
    return records.selectExpr(
        "collection", "ent_id", "doc_id", f"{to_field_list()} fields", "copies"
    )


def feed_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows remaining after each pipeline stage, from raw lines to companies."""
    return feed_reports.stage_counts(inputs.load_feed(spark, sf_dir))


def feed_dates_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare standard and strict cleaning for every crawled date value."""
    return feed_reports.date_readings(inputs.load_feed(spark, sf_dir))


def feed_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each collection's keys and JSON types by frequency and first occurrence."""
    return feed_reports.key_profile(inputs.load_feed(spark, sf_dir))


def feed_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report exact duplicate lines, rewritten copies and changed versions per collection."""
    return feed_reports.duplicate_report(inputs.load_feed(spark, sf_dir))


def key_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines per company key, including placeholder keys."""
    return feed_reports.key_histogram(inputs.load_feed(spark, sf_dir))


def hot_keys_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the ten most frequent company keys from a random sample."""
    return feed_reports.hot_keys(inputs.load_feed(spark, sf_dir), SAMPLE_FRACTION)


def collection_size_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate company counts, document counts and line lengths per collection."""
    return feed_reports.size_estimates(inputs.load_feed(spark, sf_dir))


def message_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the eight standard fields from each line of the message delivery log."""
    return project_messages(read_table(spark, sf_dir, "message_lines"))
