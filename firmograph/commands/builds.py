"""Commands that build records, profiles and search indexes from the feed."""

from datetime import date

from pyspark.sql import SparkSession

from firmograph.commands.shared import Dates, command, ingest_feed, read_optional_table
from firmograph.plans import ingest, profiles
from firmograph.sources.feed_files import read_exports, read_feed
from firmograph.sources.store import Store


@command
def validate(spark: SparkSession, feed: str, output: str, dates: Dates = None) -> None:
    """Quarantine invalid feed lines with their rejection reasons."""
    ingest.quarantine_job(read_feed(spark, feed, load_dates=dates), output)


@command
def clean_records(
    spark: SparkSession, feed: str, output: str, dates: Dates = None
) -> None:
    """Write cleaned, deduplicated records partitioned by collection."""
    ingest.records_job(ingest_feed(spark, feed, output, dates), output)


@command
def build_profiles(
    spark: SparkSession,
    feed: str,
    tree: str,
    rules: str,
    as_of: date,
    store: str,
    dates: Dates = None,
) -> None:
    """Build a profile for each company."""
    lines = read_feed(spark, feed, load_dates=dates)
    profiles.profile_job(
        lines,
        read_optional_table(spark, tree),
        read_optional_table(spark, rules),
        as_of,
        Store(spark, store),
    )


@command
def daily_refresh(
    spark: SparkSession,
    exports: str,
    feed: str,
    tree: str,
    rules: str,
    as_of: date,
    store: str,
    dates: Dates = None,
) -> None:
    """Tag new exports, add them to the feed and refresh the affected profiles."""
    lookup_tables = read_optional_table(spark, tree), read_optional_table(spark, rules)
    profiles.daily_refresh_job(
        read_exports(spark, exports),
        feed,
        *lookup_tables,
        as_of,
        Store(spark, store),
        dates
    )


@command
def roll_forward(spark: SparkSession, as_of: date, store: str) -> None:
    """Advance the time windows of all stored profiles to a new as-of date."""
    profiles.roll_forward_job(Store(spark, store), as_of)


@command
def build_indexes(
    spark: SparkSession,
    feed: str,
    tree: str,
    rules: str,
    as_of: date,
    output: str,
    dates: Dates = None,
) -> None:
    """Write search documents for all profiles and child records."""
    lines = read_feed(spark, feed, load_dates=dates)
    profiles.search_index_job(
        lines,
        read_optional_table(spark, tree),
        read_optional_table(spark, rules),
        as_of,
        output,
    )
