"""Jobs that build the company profiles and the search indexes, and refresh profiles daily."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmograph.functions.sql import quoted
from firmograph.operators.documents import (
    DOCUMENT_FIELDS,
    child_documents,
    build_profile_documents,
)
from firmograph.operators.grouping import aggregate
from firmograph.operators.industries import IndustryNameLookup, industry_names
from firmograph.operators.metric_catalog import date_dependent_metrics
from firmograph.operators.metrics import with_metrics
from firmograph.operators.profiles import PROFILE_FIELDS, build_company_profiles
from firmograph.operators.records import get_company_ids
from firmograph.plans.ingest import (
    prepare_staging_lines,
    quarantine_staged,
    get_staged_clean_lines,
    write_staged,
)
from firmograph.plans.transfers import tag_exports_job
from firmograph.session import alongside
from firmograph.sources.feed_files import (
    list_feed_files,
    build_file_listing,
    read_feed_files,
)
from firmograph.sources.folders import Folder, StagedOutput
from firmograph.sources.index_files import IndexFiles, write_indexes
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.store import Part, Store

_PROFILES_TABLE = "profiles"

# Ledger of the feed files ingested into the stored lines. It is a table, so a full build resets it.
_FILES_TABLE = "profiled_files"


def _store_lines(feed: DataFrame, store: Store) -> Part:
    """Store the parsed lines with the profiles so that refreshes do not have to reparse them."""
    staged = prepare_staging_lines(feed, PROFILE_FIELDS)
    return store.write("lines", staged, partition_by=["kind"], rebalance=False)


def _store_files(lines_part: Part, store: Store) -> Part:
    return store.write(
        _FILES_TABLE, lines_part.read().select("file").dropna().distinct()
    )


def _ensure_industry_lookup(tree: DataFrame | IndustryNameLookup) -> IndustryNameLookup:
    return tree if isinstance(tree, IndustryNameLookup) else industry_names(tree)


@scratch_scope()
def profile_job(
    feed: DataFrame,
    tree: DataFrame | IndustryNameLookup,
    rules: DataFrame,
    as_of: date,
    store: Store,
) -> DataFrame:
    """Build every company's profile from the full feed and write the store's ``profiles`` table."""
    with alongside(store.spark, _ensure_industry_lookup, tree) as lookup_future:
        lines_part = _store_lines(feed, store)
    staged = lines_part.read()
    with alongside(store.spark, quarantine_staged, staged, store.root / "quarantine"):
        profiles = build_company_profiles(
            get_staged_clean_lines(staged), lookup_future.result(), rules, as_of
        )
        parts = [lines_part, store.write(_PROFILES_TABLE, profiles)]
    if "file" in feed.columns or store.has(_FILES_TABLE):
        parts.append(_store_files(lines_part, store))
    store.commit(replace=parts)
    return store.read(_PROFILES_TABLE)


@scratch_scope()
def daily_refresh_job(
    exports: DataFrame,
    feed_root: Folder,
    tree: DataFrame | IndustryNameLookup,
    rules: DataFrame,
    as_of: date,
    store: Store,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Tag new exports, add them to the feed and rebuild the stored profiles of affected companies.

    The store must be initialized by ``profile_job``. Each feed file is ingested exactly once, even
    if it arrives late. Only the affected companies' stored lines are read, and only their profiles
    are written. Returns the profiles rebuilt by the latest refresh, each with a ``new_lines`` count
    and an ``is_new`` flag.
    """
    tag_exports_job(exports, feed_root, load_dates=load_dates, replace_folders=False)
    ingested_files = (
        {row.file for row in store.read(_FILES_TABLE).collect()}
        if store.has(_FILES_TABLE)
        else set()
    )
    new_files = sorted(
        set(list_feed_files(store.spark, feed_root, load_dates=load_dates))
        - ingested_files
    )
    if not new_files and store.has("refreshed"):
        return store.read("refreshed")

    lines_part = _store_lines(read_feed_files(store.spark, feed_root, new_files), store)
    file_listing = build_file_listing(store.spark, new_files)
    quarantine_staged(
        lines_part.read(),
        store.root / "quarantine",
        whole_folders=False,
        read=file_listing,
    )
    new_lines = get_staged_clean_lines(lines_part.read())
    affected_companies = materialize(
        aggregate(new_lines, ["ent_id"], new_lines="count(*)"), "touched"
    )
    # Masters and children are each scanned once, with predicate pushdown and column pruning.
    existing_lines = store.lookup("lines", affected_companies)
    profiles = build_company_profiles(
        get_staged_clean_lines(existing_lines).union(new_lines), tree, rules, as_of
    )
    known_companies = store.lookup(_PROFILES_TABLE, affected_companies).selectExpr(
        "ent_id", "true AS was_known"
    )
    report = profiles.join(affected_companies, "ent_id").join(
        known_companies, "ent_id", "left"
    )
    report_part = store.write(
        "refreshed",
        report.selectExpr("* EXCEPT (was_known)", "was_known IS NULL AS is_new"),
    )

    profiles_part = store.write(
        _PROFILES_TABLE, report_part.read().drop("new_lines", "is_new"), keys=["ent_id"]
    )
    appended_parts = [lines_part, _store_files(lines_part, store), profiles_part]
    store.commit(replace=[report_part], append=appended_parts)
    for part in appended_parts:
        store.fold(part.table)
    return store.read("refreshed")


def roll_forward_job(store: Store, as_of: date) -> DataFrame:
    """Advance the time windows of all stored profiles to ``as_of``, using the stored lines.

    Only date-dependent metrics are recomputed. The daily refresh rebuilds only companies with new
    lines, so this job keeps the other profiles from going stale.
    """
    profiles = store.read(_PROFILES_TABLE)
    metrics = date_dependent_metrics(as_of)
    base_profiles = profiles.drop(*(metric.name for metric in metrics))
    updated_profiles = with_metrics(
        base_profiles, get_staged_clean_lines(store.read("lines")), metrics
    )
    store.replace(
        _PROFILES_TABLE, updated_profiles.selectExpr(*map(quoted, profiles.columns))
    )
    return store.read(_PROFILES_TABLE)


@scratch_scope()
def search_index_job(
    feed: DataFrame, tree: DataFrame, rules: DataFrame, as_of: date, output: Folder
) -> DataFrame:
    """Write all search documents as JSON lines to ``output/indexes``, one folder per index.

    Returns the written documents via ``IndexFiles.read``. The parsed lines are stored with the
    indexes so that updates do not have to reparse them.
    """
    spark = feed.sparkSession
    required_fields = {
        name: {*PROFILE_FIELDS.get(name, ()), *DOCUMENT_FIELDS.get(name, ())}
        for name in PROFILE_FIELDS | DOCUMENT_FIELDS
    }
    staging_folder = StagedOutput(spark, output).draft
    with alongside(spark, industry_names, tree) as lookup_future:
        staged = write_staged(
            prepare_staging_lines(feed, required_fields),
            staging_folder,
            compression=Store.compression,
        )
    lines = get_staged_clean_lines(staged)
    with (
        alongside(spark, quarantine_staged, staged, f"{output}/quarantine"),
        alongside(
            spark, child_documents, lines, rules, get_company_ids(lines)
        ) as children_future,
    ):
        company_docs = build_profile_documents(
            build_company_profiles(lines, lookup_future.result(), rules, as_of)
        )
    write_indexes(
        children_future.result().select(company_docs.columns).union(company_docs),
        output,
        staging_folder,
    )
    return IndexFiles(spark, output).read()
