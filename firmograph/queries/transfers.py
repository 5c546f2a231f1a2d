"""Data transfer queries: exports, tagging, copies, bundles, CSV files and batched delivery."""

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators.bundles import summarize_bundles
from firmograph.plans import handovers, transfers
from firmograph.queries import inputs
from firmograph.sources.delivery import (
    FolderReceiver,
    deliver_in_batches,
    read_received,
)
from firmograph.sources.feed_files import read_feed
from firmograph.sources.scratch import scratch_folder
from firmograph.sources.tables import read_table

# End-of-day cutoffs for the export dates 2020-11-21 and 2020-11-22, in epoch seconds.
SNAPSHOT_END = 1605974400
DELTA_END = 1606060800

STORED_SOURCES = ("store_bids", "store_contacts", "store_websites", "company_index")
REPORT_BATCH_SIZE = 2_000


def export_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the tenders created before the cutoff to JSON and read them back."""
    tenders = read_table(spark, sf_dir, "store_bids")
    output_dir = scratch_folder(spark, "snapshot")
    return transfers.export_snapshot_job(tenders, "ent_bids", output_dir, SNAPSHOT_END)


def export_delta_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the tenders created or updated on the day after the cutoff and read them back."""
    tenders = read_table(spark, sf_dir, "store_bids")
    output_dir = scratch_folder(spark, "delta")
    return transfers.export_delta_job(
        tenders, "ent_bids", output_dir, SNAPSHOT_END, DELTA_END
    )


def tag_exports_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag the export lines, write them to the feed folders and read them back."""
    root = scratch_folder(spark, "feed")
    transfers.tag_exports_job(read_table(spark, sf_dir, "export_lines"), root)
    return read_feed(spark, root).selectExpr(
        "split(folder, '/')[1] AS collection", "load_date", "raw_line AS tagged_line"
    )


def load_collections_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy and verify each stored source, returning its row, company and list entry counts."""
    options = {"path": f"{sf_dir}/{{name}}.parquet"}
    output_dir = scratch_folder(spark, "copies")
    return transfers.load_collections_job(
        spark, STORED_SOURCES, "parquet", options, output_dir
    )


def bundle_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one JSON bundle per company and report its collections and raw documents."""
    output_dir = scratch_folder(spark, "bundles")
    return handovers.bundle_export_job(
        inputs.load_feed_unshuffled(spark, sf_dir), output_dir, inputs.AS_OF
    )


def company_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the stored bundles' records, fields and document IDs by company and collection."""
    lines = inputs.load_clean_lines_unshuffled(spark, sf_dir)
    output_dir = scratch_folder(spark, "bundles")
    return summarize_bundles(handovers.record_bundles_job(lines, output_dir))


def records_quoted_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each collection as fully quoted CSV and return one line per record."""
    lines = inputs.load_clean_lines_unshuffled(spark, sf_dir)
    output_dir = scratch_folder(spark, "csv")
    return handovers.csv_export_job(lines, output_dir)


def scope_terms_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the terms of each company's business scope, excluding notices and headings."""
    return handovers.scope_terms_job(
        inputs.load_clean_lines(spark, sf_dir), scratch_folder(spark, "terms")
    )


def batched_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliver the count report in batches and return each company with its batch ID and size."""
    output_dir = scratch_folder(spark, "delivery")
    report = handovers.count_report_job(inputs.load_feed(spark, sf_dir), output_dir)
    receiver = FolderReceiver((output_dir / "received").uri())
    deliver_in_batches(report, "ent_id", receiver, REPORT_BATCH_SIZE)
    return read_received(spark, receiver, report.schema).select(
        "ent_id", "collection_count", "batch_id", "batch_size"
    )
