"""Export jobs for the count report, bundles, scope terms and CSV files."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from firmograph.functions.text import folder_name
from firmograph.operators.bundles import (
    MAX_CHUNK_BYTES,
    raw_bundles,
    raw_documents,
    record_bundles,
)
from firmograph.operators.company_reports import count_report
from firmograph.operators.exports import get_csv_columns, to_csv_lines
from firmograph.operators.grouping import aggregate
from firmograph.operators.masters import typed_masters
from firmograph.operators.records import IS_MASTER, deduplicate_records
from firmograph.operators.scope_terms import extract_scope_terms
from firmograph.plans.ingest import ingest
from firmograph.session import get_shuffle_partitions
from firmograph.sources.folders import Folder, StagedOutput
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.writers import publish_table, write_files

log = logging.getLogger(__name__)


@scratch_scope()
def count_report_job(feed: DataFrame, output: Folder) -> DataFrame:
    """Write one completeness report per company to ``output/count_report``."""
    lines = ingest(feed, f"{output}/quarantine", child_fields={})
    return publish_table(count_report(lines), output, "count_report")


def scope_terms_job(lines: DataFrame, output: Folder) -> DataFrame:
    """Write the terms of each company's business scope to ``output/scope_terms``."""
    return publish_table(
        extract_scope_terms(typed_masters(lines, ["op_scope"])), output, "scope_terms"
    )


@scratch_scope()
def record_bundles_job(
    lines: DataFrame, output: Folder, piece_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Write each company's cleaned records as a nested table to ``output/record_bundles``."""
    return publish_table(record_bundles(lines, piece_bytes), output, "record_bundles")


@scratch_scope()
def bundle_export_job(
    feed: DataFrame, output: Folder, day: date, piece_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Write each company's raw documents as JSON lines to ``output/bundles/<day>``.

    Lines that are not tagged JSON objects go to ``output/unparsable/<day>``. Returns per-company
    counts, which are computed from the written files and saved to ``output/contents/<day>``.
    """
    spark = feed.sparkSession
    documents = materialize(raw_documents(feed), "documents")
    unparsable_df = documents.filter("problem = 'unparsable'").select("document")
    publish_table(unparsable_df, output, f"unparsable/{day}", "text")
    publish_table(raw_bundles(documents, piece_bytes), output, f"bundles/{day}", "text")

    reader = spark.read.schema(
        "entId string, bundle map<string,array<struct<tableName:string>>>"
    )
    exploded_df = reader.json(f"{output}/bundles/{day}").selectExpr(
        "entId AS ent_id", "explode(bundle) AS (collection, documents)"
    )
    summary_df = aggregate(
        exploded_df,
        ["ent_id"],
        collection_count="int(count(DISTINCT collection))",
        document_count="sum(size(documents))",
        master_count=f"sum(size(documents)) FILTER (WHERE {IS_MASTER})",
    )
    summary_df = publish_table(summary_df, output, f"contents/{day}")
    log.info("exported %d bundles to %s/bundles/%s", summary_df.count(), output, day)
    return summary_df


def csv_export_job(lines: DataFrame, output: Folder) -> DataFrame:
    """Write the records as fully quoted UTF-8 CSV to ``output/csv``, one folder per collection.

    Each collection's column names are written to ``output/csv/_columns``. Returns each record's
    ``collection`` and ``csv_line``.
    """
    records = deduplicate_records(lines, get_shuffle_partitions(lines.sparkSession))
    records = materialize(records.select("collection", "fields"), "records")
    columns = materialize(get_csv_columns(records), "columns")
    csv_lines = to_csv_lines(records, columns)
    folder_expr = f"{folder_name('collection')} AS folder"
    staged_output = StagedOutput(lines.sparkSession, output)
    write_files(
        csv_lines.selectExpr(folder_expr, "csv_line"),
        staged_output.draft,
        "text",
        ["folder"],
    )
    write_files(
        columns.selectExpr(folder_expr, "*"), staged_output.draft / "_columns", "json"
    )
    staged_output.publish("csv")
    return csv_lines
