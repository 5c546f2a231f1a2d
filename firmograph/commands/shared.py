"""Command registry and shared helpers."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmograph.plans import index_updates, ingest
from firmograph.sources.feed_files import read_feed
from firmograph.sources.store import Store

Dates = Sequence[date] | None
Options = Sequence[tuple[str, str]]

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a subcommand; its parameters after the session become CLI options."""
    COMMANDS.append(function)
    return function


def read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the Parquet table at ``path``, or return None if no path is given."""
    return spark.read.parquet(path) if path else None


def read_company_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the company index from a store, falling back to a plain Parquet table."""
    store = Store(spark, path)
    if store.has(index_updates.INDEX_TABLE):
        return store.read(index_updates.INDEX_TABLE)
    return read_optional_table(spark, path)


def ingest_feed(
    spark: SparkSession,
    feed: str,
    output_dir: str,
    dates: Dates,
    collections: Sequence[str] | None = None,
) -> DataFrame:
    """Read and clean the selected feed partitions, writing rejects to ``output_dir/quarantine``."""
    return ingest.ingest(
        read_feed(spark, feed, collections, dates), f"{output_dir}/quarantine"
    )
