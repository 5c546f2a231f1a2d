"""Jobs that apply a single batch to a stored index or collection.

Each job updates a table in a ``Store``. Until that table is first written, ``initial`` is used in
its place: a read-only, externally loaded snapshot of the index or collection. The first batch
therefore writes the full table; later batches read and write only the rows of affected companies.
Batches that have already been applied are skipped.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from firmograph.operators import deltas, upserts
from firmograph.operators.masters import typed_masters
from firmograph.operators.metric_catalog import profile_metrics
from firmograph.operators.metrics import Metric, compute_company_metrics
from firmograph.operators.profiles import PROFILE_CHILD_FIELDS, build_company_profiles
from firmograph.operators.records import get_company_ids, filter_collections
from firmograph.plans.ingest import ingest
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.store import Batch, Store

INDEX_TABLE = "index"

# Metadata recording what the most recent job did to a row; not part of the data itself.
_AUDIT_COLUMNS = ("action", "changed")

# Returns all stored rows for the companies in a DataFrame, and possibly other rows too.
_RowLookup = Callable[[DataFrame], DataFrame]


def _make_row_lookup(store: Store, table: str, initial: DataFrame | None) -> _RowLookup:
    def lookup_rows(companies: DataFrame) -> DataFrame:
        rows = (
            store.lookup(table, companies)
            if store.has(table)
            else store.read(table, initial)
        )
        return rows.drop(*_AUDIT_COLUMNS)

    return lookup_rows


@scratch_scope()
def _apply_batch(
    store: Store,
    table: str,
    initial: DataFrame | None,
    batch: Batch,
    change: Callable[[_RowLookup], DataFrame],
) -> DataFrame:
    if not store.has_applied(batch):
        updated_rows = change(_make_row_lookup(store, table, initial))
        store.add(batch, store.write(table, updated_rows, keys=["ent_id"]))
    return store.read(table)


def increment_job(
    feed: DataFrame,
    tree: DataFrame,
    rules: DataFrame,
    as_of: date,
    store: Store,
    batch: Batch,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Insert the batch's new companies into the index and update registry data of existing ones."""

    def apply_changes(lookup_rows: _RowLookup) -> DataFrame:
        lines = ingest(
            feed, store.root / "quarantine", None, PROFILE_CHILD_FIELDS, not batch.files
        )
        columns = upserts.get_indexed_profile_columns(store.read(INDEX_TABLE, initial))
        profiles = materialize(
            build_company_profiles(lines, tree, rules, as_of, columns), "profiles"
        )
        return upserts.upsert_index(lookup_rows(profiles), profiles)

    return _apply_batch(store, INDEX_TABLE, initial, batch, apply_changes)


@scratch_scope()
def refresh_tags_job(
    lines: DataFrame,
    tree: DataFrame,
    rules: DataFrame,
    store: Store,
    batch: Batch,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Recompute the tags of the entire index; ``lines`` should cover all loads."""
    if not store.has_applied(batch):
        # Tags do not depend on time windows, so the as-of date is arbitrary.
        tags = build_company_profiles(lines, tree, rules, date.min, ["system_tags"])
        index = store.read(INDEX_TABLE, initial).drop(*_AUDIT_COLUMNS)
        store.replace(INDEX_TABLE, upserts.refresh_tags(index, tags), batch)
    return store.read(INDEX_TABLE)


def accumulate_counters_job(
    lines: DataFrame,
    as_of: date,
    store: Store,
    batch: Batch,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add the counters of the batch's companies to the index, and overwrite flags and averages."""

    def apply_changes(lookup_rows: _RowLookup) -> DataFrame:
        index = lookup_rows(get_company_ids(lines))
        counter_columns = upserts.get_counter_columns(index.columns)
        metrics = [
            metric
            for name, metric in profile_metrics(as_of).items()
            if name in counter_columns
        ]
        return upserts.accumulate_counters(
            index, compute_company_metrics(lines, metrics)
        )

    return _apply_batch(store, INDEX_TABLE, initial, batch, apply_changes)


def propagate_names_job(
    lines: DataFrame,
    index: DataFrame,
    store: Store,
    batch: Batch,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Propagate the batch's company names to the stored ``documents`` of indexed companies."""

    def apply_changes(lookup_rows: _RowLookup) -> DataFrame:
        masters = typed_masters(lines, ["ent_name"])
        return upserts.propagate_company_names(
            lookup_rows(get_company_ids(lines)), masters, index
        )

    return _apply_batch(store, "documents", initial, batch, apply_changes)


def upsert_contacts_job(
    lines: DataFrame, store: Store, batch: Batch, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert the batch into the stored ``contacts`` by company and value, merging their sources."""

    def apply_changes(lookup_rows: _RowLookup) -> DataFrame:
        changes = materialize(upserts.build_contact_changes(lines), "contacts")
        return upserts.upsert_merging_lists(
            lookup_rows(changes), changes, ["ent_id", "contact_value"]
        )

    return _apply_batch(store, "contacts", initial, batch, apply_changes)


def upsert_websites_job(
    lines: DataFrame, store: Store, batch: Batch, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert the batch into the stored ``websites`` by company, merging addresses and filings."""

    def apply_changes(lookup_rows: _RowLookup) -> DataFrame:
        changes = materialize(upserts.build_website_changes(lines), "websites")
        return upserts.upsert_merging_lists(lookup_rows(changes), changes, ["ent_id"])

    return _apply_batch(store, "websites", initial, batch, apply_changes)


def get_incremental_metrics(columns: Iterable[str]) -> list[Metric]:
    """Return the counter and flag metrics among ``columns`` that new documents can affect."""
    metrics_by_name = deltas.COUNTER_METRICS | deltas.FLAG_METRICS
    return [metrics_by_name[name] for name in columns if name in metrics_by_name]


def register_base_documents(
    base_lines: DataFrame, store: Store, columns: Iterable[str]
) -> None:
    """Register, once, the documents the index already reflects so they are not counted again."""
    if not store.has("base_documents"):
        store.replace(
            "base_documents",
            deltas.document_ids(base_lines, get_incremental_metrics(columns)),
        )


@scratch_scope()
def child_increment_job(
    lines: DataFrame,
    columns: Iterable[str],
    store: Store,
    batch: Batch,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Increment the given index counters and set the given flags once per new child document.

    A ledger tracks which document has affected which column and is committed with the index, so
    each document is counted exactly once, in the first batch and version in which it qualifies.
    If ``columns`` includes ``cert_type``, it is extended too. Call ``register_base_documents``
    before the first batch.
    """
    if store.has_applied(batch):
        return store.read(INDEX_TABLE)
    columns = list(columns)
    metrics = get_incremental_metrics(columns)
    effects = materialize(deltas.document_effects(lines, metrics), "effects")
    base_documents = store.lookup("base_documents", effects, deltas.DOCUMENT)
    new_effects = effects.join(base_documents, list(deltas.DOCUMENT), "left_anti")
    if store.has("effects"):
        new_effects = deltas.get_unapplied_effects(
            new_effects, store.lookup("effects", effects, deltas.DOCUMENT)
        )
    ledger_part = store.write("effects", new_effects)

    affected_ids = ledger_part.read().select("ent_id")
    if "cert_type" in columns:
        affected_ids = affected_ids.union(
            filter_collections(lines, ["ent_cert"]).select("ent_id")
        )
    rows = _make_row_lookup(store, INDEX_TABLE, initial)(affected_ids)
    rows = deltas.apply_effects(rows, ledger_part.read(), metrics)
    if "cert_type" in columns:
        rows = deltas.extend_cert_types(rows, lines)
    store.add(batch, ledger_part, store.write(INDEX_TABLE, rows, keys=["ent_id"]))
    return store.read(INDEX_TABLE)
