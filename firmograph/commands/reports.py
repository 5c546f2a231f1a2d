"""Commands that generate reports and inspect data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmograph.commands.shared import Dates, Options, command, read_company_index
from firmograph.functions.sql import literal, quoted
from firmograph.operators import company_reports, feed_reports
from firmograph.operators.holdings import find_corporate_groups
from firmograph.operators.masters import typed_masters
from firmograph.operators.parsing import clean_lines
from firmograph.operators.records import MASTER_COLLECTION
from firmograph.operators.search import search as search_index
from firmograph.plans import handovers
from firmograph.queries.catalog import all_queries
from firmograph.sources.feed_files import read_feed
from firmograph.sources.store import Store
from firmograph.sources.tables import INDEX_REGISTRY_COLUMNS
from firmograph.sources.writers import publish_table

# Reports whose only input is the feed.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "stage_counts": feed_reports.stage_counts,
    "date_readings": feed_reports.date_readings,
    "key_profile": feed_reports.key_profile,
    "duplicates": feed_reports.duplicate_report,
    "key_histogram": feed_reports.key_histogram,
    "hot_keys": feed_reports.hot_keys,
    "size_estimates": feed_reports.size_estimates,
    "orphans": lambda feed: company_reports.find_orphan_ids(clean_lines(feed)),
    "coverage": lambda feed: company_reports.collection_coverage(clean_lines(feed)),
    "corporate_groups": lambda feed: find_corporate_groups(clean_lines(feed)),
}


@command
def count_report(
    spark: SparkSession, feed: str, output: str, dates: Dates = None
) -> None:
    """Write the per-company completeness report."""
    handovers.count_report_job(read_feed(spark, feed, load_dates=dates), output)


@command
def report(
    spark: SparkSession, name: str, feed: str, output: str, dates: Dates = None
) -> None:
    """Write the named feed report and show its first rows."""
    publish_table(
        REPORTS[name](read_feed(spark, feed, load_dates=dates)), output, name
    ).show()


@command
def market_summary(spark: SparkSession, store: str, output: str) -> None:
    """Summarise market size by sector and province from the stored profiles."""
    summary = company_reports.market_summary(Store(spark, store).read("profiles"))
    publish_table(summary, output, "market_summary")


@command
def index_drift(spark: SparkSession, feed: str, index: str, output: str) -> None:
    """Reconcile the company index with the current master records."""
    lines = clean_lines(read_feed(spark, feed, [MASTER_COLLECTION]))
    masters = typed_masters(lines, INDEX_REGISTRY_COLUMNS)
    publish_table(
        company_reports.index_drift(read_company_index(spark, index), masters),
        output,
        "index_drift",
    )


@command
def run_query(spark: SparkSession, query: str, tables: str, output: str) -> None:
    """Run a predefined query on a directory of Parquet tables, then write and preview the result."""
    publish_table(all_queries()[query](spark, tables), output, query).show()


@command
def search(spark: SparkSession, index: str, terms: Options, limit: int = 100) -> None:
    """Show the first rows of the company index that match all search terms."""
    company_index = read_company_index(spark, index)
    dtypes = dict(company_index.dtypes)
    term_exprs = (
        f"CAST({literal(value)} AS {dtypes[name]}) AS {quoted(name)}"
        for name, value in terms
    )
    hits = search_index(
        company_index, spark.range(1).selectExpr(*term_exprs), "index_id", limit
    )
    results = hits.select("hit_rank", "total_hits", "ent_id", "ent_name")
    results.orderBy("hit_rank").show(limit, truncate=False)


@command
def preview(spark: SparkSession, store: str, table: str, limit: int = 20) -> None:
    """Show the first rows of a stored table."""
    Store(spark, store).read(table).show(limit, vertical=True)
