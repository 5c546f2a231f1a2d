"""Commands that import and export data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from firmograph.commands.shared import (
    Dates,
    Options,
    command,
    ingest_feed,
    read_optional_table,
)
from firmograph.operators.messages import project_messages
from firmograph.operators.records import MASTER_COLLECTION
from firmograph.plans import handovers, transfers
from firmograph.sources.delivery import FolderReceiver, deliver_in_batches
from firmograph.sources.feed_files import read_exports, read_feed
from firmograph.sources.folders import Location
from firmograph.sources.tables import append_to_sources, read_source
from firmograph.sources.writers import publish_table


@command
def export_snapshot(
    spark: SparkSession,
    collection: str,
    source_options: Options,
    output: str,
    source_format: str = "parquet",
    cut_off: float | None = None,
    fields: Sequence[str] | None = None,
) -> None:
    """Export a collection's documents created before the cut-off as JSON Lines."""
    documents = read_source(spark, collection, source_format, dict(source_options))
    transfers.export_snapshot_job(documents, collection, output, cut_off, fields)


@command
def export_delta(
    spark: SparkSession,
    collection: str,
    source_options: Options,
    start: float,
    end: float,
    output: str,
    source_format: str = "parquet",
    fields: Sequence[str] | None = None,
) -> None:
    """Export the documents created or updated within a time window as JSON Lines."""
    documents = read_source(spark, collection, source_format, dict(source_options))
    transfers.export_delta_job(documents, collection, output, start, end, fields)


@command
def load_collections(
    spark: SparkSession,
    collections: Sequence[str],
    source_options: Options,
    output: str,
    source_format: str = "parquet",
) -> None:
    """Copy collections or indexes into Parquet tables and verify each copy."""
    options = dict(source_options)
    transfers.load_collections_job(
        spark, collections, source_format, options, output
    ).show()


@command
def tag_exports(
    spark: SparkSession,
    exports: str,
    feed: str,
    collections: Sequence[str] | None = None,
    dates: Dates = None,
) -> None:
    """Convert raw export files into the tagged feed."""
    transfers.tag_exports_job(read_exports(spark, exports), feed, collections, dates)


@command
def export_bundles(
    spark: SparkSession, feed: str, dates: Sequence[date], output: str
) -> None:
    """Export each company with all its raw documents as nested JSON."""
    handovers.bundle_export_job(
        read_feed(spark, feed, load_dates=dates), output, max(dates)
    )


@command
def bundle_records(
    spark: SparkSession, feed: str, output: str, dates: Dates = None
) -> None:
    """Write each company's cleaned records as one nested row."""
    handovers.record_bundles_job(ingest_feed(spark, feed, output, dates), output)


@command
def export_csv(
    spark: SparkSession, feed: str, output: str, dates: Dates = None
) -> None:
    """Export the cleaned records as fully quoted CSV."""
    handovers.csv_export_job(ingest_feed(spark, feed, output, dates), output)


@command
def export_scope_terms(
    spark: SparkSession, feed: str, output: str, dates: Dates = None
) -> None:
    """Export each company's business scope as a list of terms."""
    handovers.scope_terms_job(
        ingest_feed(spark, feed, output, dates, [MASTER_COLLECTION]), output
    )


@command
def message_fields(spark: SparkSession, messages: str, output: str) -> None:
    """Extract the standard fields from the message delivery log."""
    lines = spark.read.text(messages).selectExpr("value AS raw_line")
    publish_table(project_messages(lines), output, "messages")


@command
def deliver(
    spark: SparkSession, source: str, output: str, batch_size: int = 2_000
) -> None:
    """Write a table with one row per company to a directory in size-limited batches."""
    receiver = FolderReceiver(Location(spark, output).uri())
    deliver_in_batches(
        read_optional_table(spark, source), "ent_id", receiver, batch_size
    )


@command
def send(
    spark: SparkSession,
    source: str,
    collection: str,
    source_format: str,
    source_options: Options,
) -> None:
    """Append a table to a collection or index in any Spark data source."""
    append_to_sources(
        {collection: read_optional_table(spark, source)},
        source_format,
        dict(source_options),
    )
