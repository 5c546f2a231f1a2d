"""Jobs that incrementally update stored tables, one load at a time.

Each job takes clean lines from any loads and merges them with the stored rows by key. The merge is
idempotent and order-independent, so lines may arrive late, one collection at a time or more than
once, and the result is the same as if they had all arrived together.

All loads are computed in a single pass and then committed one by one, oldest first, each with the
feed ``files`` its lines were read from. After an interruption, the files missing from the store's
ledger start at the first uncommitted load. Only the stored rows of affected companies are read,
and only the rows of affected keys are written.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmograph.functions.sql import is_in
from firmograph.operators import deltas, upserts
from firmograph.operators.grouping import aggregate
from firmograph.operators.masters import (
    MASTER_COLUMNS,
    OVERLAY_FIELDS,
    latest_masters,
    build_master_fields,
    build_masters_by_load,
    overlay_masters,
    pivot_master_fields,
)
from firmograph.operators.metrics import Metric, with_metrics
from firmograph.operators.records import IS_MASTER, deduplicate_records
from firmograph.session import get_shuffle_partitions
from firmograph.sources.feed_files import load_date_of
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.store import Batch, Part, Store


class MergedTable(NamedTuple):
    """A stored table and its ``merge`` function, which groups by ``keys`` and any extra columns."""

    name: str
    keys: Sequence[str]
    merge: Callable[..., DataFrame]
    partition_by: Sequence[str] = ()


MASTERS = MergedTable("masters", ["ent_id"], latest_masters)
CHILDREN = MergedTable(
    "children", upserts.CHILD_KEYS, upserts.latest_children, ["collection"]
)
DOCUMENTS = MergedTable(
    "search_documents", deltas.DOCUMENT, deltas.merge_patches, ["collection"]
)
APP_FIGURES = "app_figures"
FUNDING_STAGES = "funding_stages"


def _commit_in_order(
    store: Store, job: str, files: Sequence[str], **tables: dict[date, Part]
) -> None:
    """Commit loads in date order, each with its parts and source files."""
    for day in sorted(set(map(load_date_of, files)).union(*tables.values())):
        file_batch = Batch.of_files(
            (file for file in files if load_date_of(file) == day), job
        )
        parts = [
            parts_by_load[day]
            for parts_by_load in tables.values()
            if day in parts_by_load
        ]
        store.commit(Batch.of_loads(day), file_batch, append=parts)
    for table in tables:
        store.fold(table)


def _compute_states_by_load(
    table: MergedTable, changes: DataFrame, store: Store
) -> DataFrame:
    """Compute each key's state after every ``load`` that affects it, using a window per key."""
    if store.has(table.name):
        changes = materialize(changes, "changes")
    rows = changes.selectExpr("*", "load_date AS since")
    if store.has(table.name):
        rows = rows.unionByName(store.lookup(table.name, changes, table.keys), True)
    load_dates_expr = (
        f"collect_set(since) OVER (PARTITION BY {', '.join(table.keys)}) AS days"
    )
    load_expr = "explode(filter(days, day -> since IS NULL OR day >= since)) AS load"
    return table.merge(
        rows.selectExpr("*", load_dates_expr).selectExpr(*changes.columns, load_expr),
        "load",
    )


def _upsert_loads(
    table: MergedTable, states: DataFrame, store: Store, files: Sequence[str]
) -> DataFrame:
    parts = store.write_by_load(table.name, states, table.keys, table.partition_by)
    _commit_in_order(store, table.name, files, **{table.name: parts})
    return store.read(table.name, states.drop("load").limit(0))


@scratch_scope()
def upsert_masters_job(
    lines: DataFrame, store: Store, files: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``masters``: each load replaces the entire document of every company it contains."""
    states = _compute_states_by_load(MASTERS, build_masters_by_load(lines), store)
    return _upsert_loads(MASTERS, states, store, files)


@scratch_scope()
def upsert_children_job(
    lines: DataFrame, store: Store, files: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``children``, partitioned by collection: a recrawled record replaces its old version."""
    changes = upserts.latest_children(upserts.get_keyed_children(lines), "load_date")
    if store.has(CHILDREN.name):
        states = _compute_states_by_load(CHILDREN, changes, store)
    else:
        # There are no stored rows that could be newer, so each load's latest records are its state.
        states = changes.selectExpr("*", "load_date AS load")
    return _upsert_loads(CHILDREN, states, store, files)


@scratch_scope()
def patch_documents_job(
    lines: DataFrame, index: DataFrame, store: Store, files: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``search_documents``, partitioned by index: insert new ones and patch existing ones."""
    states = _compute_states_by_load(
        DOCUMENTS, deltas.document_patches(lines, index), store
    )
    return deltas.patched_documents(_upsert_loads(DOCUMENTS, states, store, files))


def _extend_history(
    table: str,
    facts: DataFrame,
    build_history: Callable[[DataFrame], DataFrame],
    store: Store,
    files: Sequence[str],
) -> DataFrame:
    """Store the given facts and recompute their companies' history from those loads onward.

    A late-arriving fact also changes its company's later rows, which are committed with its load.
    """
    facts_table = f"{table}_facts"
    facts = materialize(facts, "facts")
    all_facts = (
        store.lookup(facts_table, facts).union(facts)
        if store.has(facts_table)
        else facts
    )
    company_loads = aggregate(facts, ["ent_id"], loads="collect_set(load_date)")
    load_expr = "array_max(filter(loads, day -> day <= load_date)) AS load"
    history = (
        build_history(all_facts)
        .join(company_loads, "ent_id")
        .selectExpr("* EXCEPT (loads)", load_expr)
    )
    parts = {
        facts_table: store.write_by_load(
            facts_table, facts.selectExpr("*", "load_date AS load"), ()
        ),
        table: store.write_by_load(
            table, history.dropna(subset="load"), ["ent_id", "load_date"]
        ),
    }
    _commit_in_order(store, table, files, **parts)
    return store.read(table, history.drop("load").limit(0))


@scratch_scope()
def app_figures_job(
    lines: DataFrame, index: DataFrame, store: Store, files: Sequence[str] = ()
) -> DataFrame:
    """Update the history of each indexed company's app count, mean rating and downloads."""
    versions = deltas.app_versions(lines, index)
    return _extend_history(APP_FIGURES, versions, deltas.app_figures, store, files)


@scratch_scope()
def funding_stages_job(
    lines: DataFrame, index: DataFrame, store: Store, files: Sequence[str] = ()
) -> DataFrame:
    """Update the history of each indexed company's funding stage."""
    events = deltas.funding_events(lines, index)
    return _extend_history(FUNDING_STAGES, events, deltas.funding_stages, store, files)


def write_new_records(lines: DataFrame, store: Store) -> tuple[Part, DataFrame]:
    """Deduplicate the lines and write the records not yet in the store's ``records`` table.

    Returns the part to commit and all deduplicated input records, materialized for cheap reuse.
    """
    records = deduplicate_records(lines, get_shuffle_partitions(store.spark)).drop(
        "copies"
    )
    if not store.has("records"):
        part = store.write("records", records)
        return part, part.read()
    records = materialize(records, "records", compression=store.compression)
    join_keys = ["collection", "ent_id", "record_id"]
    # Materialize the existing keys so their size is known; if small, the anti join needs no shuffle.
    existing_keys = materialize(
        store.lookup("records", records, join_keys).select(join_keys), "seen"
    )
    new_records = records.join(existing_keys, join_keys, "left_anti")
    return store.write("records", new_records.selectExpr(*records.columns)), records


@scratch_scope()
def merge_records_job(
    lines: DataFrame,
    store: Store,
    batch: Batch,
    overlaid: Iterable[str] = OVERLAY_FIELDS,
) -> None:
    """Append a batch's new ``records`` to the store, and overlay its masters on the stored ones."""
    if store.has_applied(batch):
        return
    new_records_part, records = write_new_records(lines, store)
    masters = build_master_fields(records)
    if store.has("master_fields"):
        existing_masters = store.lookup("master_fields", records.filter(IS_MASTER))
        masters = overlay_masters(existing_masters, masters, overlaid).drop("origin")
    store.add(
        batch, new_records_part, store.write("master_fields", masters, keys=["ent_id"])
    )


def recount_job(
    store: Store,
    metrics: Iterable[Metric],
    since: date,
    columns: Iterable[str] = MASTER_COLUMNS,
) -> DataFrame:
    """Recompute all company metrics from the output of ``merge_records_job`` into ``recounted``.

    Each row has the given master columns and metrics, plus ``added_records``: the number of the
    company's child records first loaded after ``since``.
    """
    records = store.read("records")
    new_children = records.filter(records["load_date"] > since).filter(
        f"NOT {IS_MASTER}"
    )
    # Every master has an ID field, so including it ensures the field filter drops no company.
    columns = list(columns)
    field_filter = is_in(
        "field_name", ["entId", *(MASTER_COLUMNS[name] for name in columns)]
    )
    masters = pivot_master_fields(
        store.read("master_fields").filter(field_filter), columns
    )
    with_counts = masters.join(
        aggregate(new_children, ["ent_id"], added="count(*)"), "ent_id", "left"
    )
    companies = with_counts.selectExpr(
        "* EXCEPT (added)", "coalesce(added, 0) AS added_records"
    )
    store.replace("recounted", with_metrics(companies, records, metrics))
    return store.read("recounted")
