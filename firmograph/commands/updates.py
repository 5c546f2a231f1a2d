"""Commands that apply incremental loads to stored indexes and collections."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmograph.commands.shared import (
    Dates,
    command,
    read_company_index,
    ingest_feed,
    read_optional_table,
)
from firmograph.operators.metric_catalog import recount_metrics
from firmograph.operators.parsing import clean_lines
from firmograph.operators.records import MASTER_COLLECTION, filter_loaded_until
from firmograph.plans import (
    deliveries,
    index_updates,
    ingest,
    live_indexes,
    load_updates,
)
from firmograph.sources.feed_files import (
    list_feed_dates,
    load_date_of,
    read_feed,
    read_feed_files,
)
from firmograph.sources.folders import unique_name
from firmograph.sources.index_files import IndexFiles
from firmograph.sources.store import Batch, Store


def _ingest(lines: DataFrame, store: Store) -> DataFrame:
    return ingest.ingest(lines, store.root / "quarantine", whole_folders=False)


def _read_pending_files(
    feed: str, store: Store, job: str, dates: Dates, collection: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the cleaned lines and paths of the files an incremental job has not yet applied."""
    files = deliveries.new_files(feed, store, job, collection and [collection], dates)
    return _ingest(read_feed_files(store.spark, feed, files), store), files


def _read_next_batch(
    feed: str,
    store: Store,
    job: str,
    dates: Sequence[date],
    collection: str | None = None,
    owed: Callable[..., list[str]] = deliveries.files_to_replay,
) -> tuple[DataFrame, Batch]:
    """Return the raw lines and batch a job must apply to catch up on the given load dates."""
    if missing_dates := set(dates) - list_feed_dates(store.spark, feed):
        raise SystemExit(
            f"the feed has no load of {', '.join(map(str, sorted(missing_dates)))}"
        )
    files = owed(feed, store, job, collection and [collection], dates)
    return read_feed_files(store.spark, feed, files), Batch.of_files(files, job)


def _ingest_next_batch(
    feed: str, store: Store, *args: object, **kwargs: object
) -> tuple[DataFrame, Batch]:
    """Call ``_read_next_batch``, then clean the lines and quarantine the rejected ones."""
    lines, batch = _read_next_batch(feed, store, *args, **kwargs)
    return _ingest(lines, store), batch


def _read_earlier_loads(
    spark: SparkSession, feed: str, dates: Sequence[date]
) -> DataFrame:
    earlier_dates = [
        load_date
        for load_date in list_feed_dates(spark, feed)
        if load_date < min(dates)
    ]
    return read_feed(spark, feed, load_dates=earlier_dates)


@command
def update_company_index(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    tree: str,
    rules: str,
    as_of: date,
    output: str,
) -> None:
    """Apply some loads to the company index that build-indexes wrote from the earlier ones."""
    indexes = IndexFiles(spark, output)
    base_lines = _read_earlier_loads(spark, feed, dates)
    lines, batch = _read_next_batch(feed, indexes.store, "company-index", dates)
    lookup_tables = read_optional_table(spark, tree), read_optional_table(spark, rules)
    live_indexes.live_company_index_job(
        lines, base_lines, *lookup_tables, as_of, indexes, batch
    )


@command
def update_child_indexes(
    spark: SparkSession, feed: str, dates: Sequence[date], rules: str, output: str
) -> None:
    """Apply some loads to the child indexes that build-indexes wrote from the earlier ones."""
    indexes = IndexFiles(spark, output)
    base_lines = _read_earlier_loads(spark, feed, dates)
    lines, batch = _read_next_batch(feed, indexes.store, "child-indexes", dates)
    live_indexes.live_child_indexes_job(
        lines, base_lines, read_optional_table(spark, rules), indexes, batch
    )


@command
def apply_deliveries(
    spark: SparkSession,
    feed: str,
    store: str,
    collections: Sequence[str] | None = None,
    dates: Dates = None,
) -> None:
    """Apply new feed files to the master and child stores and show the run report."""
    report = deliveries.apply_deliveries_job(
        feed, Store(spark, store), collections, dates
    )
    report.orderBy("run_number", "collection", ascending=[False, True]).show(50)


@command
def increment(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    tree: str,
    rules: str,
    as_of: date,
    store: str,
    initial: str | None = None,
) -> None:
    """Upsert companies from the given loads into the stored index."""
    table_store = Store(spark, store)
    initial_df = read_optional_table(spark, initial)
    lines, batch = _read_next_batch(feed, table_store, "increment", dates)
    lookup_tables = read_optional_table(spark, tree), read_optional_table(spark, rules)
    index_updates.increment_job(
        lines, *lookup_tables, as_of, table_store, batch, initial_df
    )


@command
def child_increment(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    base_load: date,
    store: str,
    initial: str | None = None,
) -> None:
    """Increment counters and set flags in the stored index for new documents in the given loads."""
    table_store = Store(spark, store)
    initial_df = read_optional_table(spark, initial)
    columns = table_store.read(index_updates.INDEX_TABLE, initial_df).columns
    base_lines = filter_loaded_until(clean_lines(read_feed(spark, feed)), base_load)
    index_updates.register_base_documents(base_lines, table_store, columns)
    lines, batch = _ingest_next_batch(
        feed, table_store, "child-increment", dates, owed=deliveries.new_files
    )
    index_updates.child_increment_job(lines, columns, table_store, batch, initial_df)


@command
def accumulate_counters(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    as_of: date,
    store: str,
    initial: str | None = None,
) -> None:
    """Add company counters from the given loads to the totals in the stored index."""
    table_store = Store(spark, store)
    lines, batch = _ingest_next_batch(
        feed, table_store, "accumulate", dates, owed=deliveries.new_files
    )
    # Reject late files: sums are not idempotent, so a load cannot be replayed, and its remaining
    # files cannot be counted without its master records.
    applied_dates = set(map(load_date_of, table_store.applied_files("accumulate")))
    if late_files := [
        file for file in batch.files if load_date_of(file) in applied_dates
    ]:
        raise SystemExit(
            f"{late_files[0]} came after its load was added; use child-increment for it"
        )
    index_updates.accumulate_counters_job(
        lines, as_of, table_store, batch, read_optional_table(spark, initial)
    )


@command
def refresh_tags(
    spark: SparkSession,
    feed: str,
    tree: str,
    rules: str,
    store: str,
    initial: str | None = None,
) -> None:
    """Recompute tags and write them to the stored index."""
    index_updates.refresh_tags_job(
        ingest_feed(spark, feed, store, None),
        read_optional_table(spark, tree),
        read_optional_table(spark, rules),
        Store(spark, store),
        Batch(f"tags {unique_name()}"),
        read_optional_table(spark, initial),
    )


@command
def propagate_names(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    index: str,
    store: str,
    initial: str | None = None,
) -> None:
    """Propagate company names from the given loads to all stored documents for those companies."""
    table_store = Store(spark, store)
    initial_df = read_optional_table(spark, initial)
    lines, batch = _ingest_next_batch(
        feed, table_store, "names", dates, MASTER_COLLECTION
    )
    index_updates.propagate_names_job(
        lines, read_company_index(spark, index), table_store, batch, initial_df
    )


@command
def upsert_contacts(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    store: str,
    initial: str | None = None,
) -> None:
    """Upsert contacts from the given loads into the store, merging their sources."""
    table_store = Store(spark, store)
    lines, batch = _ingest_next_batch(
        feed, table_store, "contacts", dates, "ent_contacts"
    )
    index_updates.upsert_contacts_job(
        lines, table_store, batch, read_optional_table(spark, initial)
    )


@command
def upsert_websites(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    store: str,
    initial: str | None = None,
) -> None:
    """Upsert websites from the given loads into the store, merging their list fields."""
    table_store = Store(spark, store)
    lines, batch = _ingest_next_batch(
        feed, table_store, "websites", dates, "ent_website"
    )
    index_updates.upsert_websites_job(
        lines, table_store, batch, read_optional_table(spark, initial)
    )


@command
def upsert_masters(
    spark: SparkSession, feed: str, store: str, dates: Dates = None
) -> None:
    """Upsert records from new feed files into the master store, replacing whole documents."""
    table_store = Store(spark, store)
    lines, files = _read_pending_files(
        feed, table_store, load_updates.MASTERS.name, dates, MASTER_COLLECTION
    )
    load_updates.upsert_masters_job(lines, table_store, files)


@command
def upsert_children(
    spark: SparkSession, feed: str, store: str, dates: Dates = None
) -> None:
    """Upsert records from new feed files into the child collections by natural key."""
    table_store = Store(spark, store)
    lines, files = _read_pending_files(
        feed, table_store, load_updates.CHILDREN.name, dates
    )
    load_updates.upsert_children_job(lines, table_store, files)


@command
def patch_documents(
    spark: SparkSession, feed: str, index: str, store: str, dates: Dates = None
) -> None:
    """Apply new feed files to the child search indexes."""
    table_store = Store(spark, store)
    lines, files = _read_pending_files(
        feed, table_store, load_updates.DOCUMENTS.name, dates
    )
    load_updates.patch_documents_job(
        lines, read_company_index(spark, index), table_store, files
    )


@command
def track_apps(
    spark: SparkSession, feed: str, index: str, store: str, dates: Dates = None
) -> None:
    """Update each company's app count, mean rating and downloads from new feed files."""
    table_store = Store(spark, store)
    lines, files = _read_pending_files(
        feed, table_store, load_updates.APP_FIGURES, dates, "ent_apps"
    )
    load_updates.app_figures_job(
        lines, read_company_index(spark, index), table_store, files
    )


@command
def track_funding(
    spark: SparkSession, feed: str, index: str, store: str, dates: Dates = None
) -> None:
    """Update each company's funding stage from new feed files."""
    table_store = Store(spark, store)
    lines, files = _read_pending_files(
        feed, table_store, load_updates.FUNDING_STAGES, dates, "ent_funding_event"
    )
    load_updates.funding_stages_job(
        lines, read_company_index(spark, index), table_store, files
    )


@command
def recount(
    spark: SparkSession,
    feed: str,
    dates: Sequence[date],
    base_load: date,
    as_of: date,
    store: str,
) -> None:
    """Merge the given loads into the stored records and recompute every company's metrics."""
    table_store = Store(spark, store)
    lines, batch = _ingest_next_batch(feed, table_store, "merge", dates)
    load_updates.merge_records_job(lines, table_store, batch)
    load_updates.recount_job(table_store, recount_metrics(as_of).values(), base_load)
