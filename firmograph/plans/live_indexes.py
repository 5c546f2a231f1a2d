"""Jobs that incrementally update the JSON indexes produced by the full build.

Each job takes the raw lines of any number of loads as one ``batch`` and skips batches it has
already applied. On its first run, a job bootstraps its state from the parsed lines saved by the
build or, if the indexes have none, from ``built_from``, the build's raw input. Later runs read
neither. Inserts and updates are tracked in a separate table next to the indexes, so the documents
keep the schema of the full build.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal
from firmograph.operators import deltas, live_documents
from firmograph.operators.documents import CHILD_DOCUMENT_FIELDS, DOCUMENT_FIELDS
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.operators.parsing import clean_lines
from firmograph.operators.profiles import PROFILE_CHILD_FIELDS
from firmograph.operators.records import (
    IS_MASTER,
    MASTER_COLLECTION,
    filter_collections,
    filter_by_companies,
)
from firmograph.plans.ingest import ingest, read_staged_ids
from firmograph.sources.index_files import DOCUMENT_KEY, IndexFiles
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.store import Batch

_ACTIONS_TABLE = "actions"


def _get_build_line_ids(indexes: IndexFiles, built_from: DataFrame) -> DataFrame:
    """Return at least the collection, load date and IDs of each clean line in the full build."""
    if indexes.built_lines.exists():
        return read_staged_ids(indexes.built_lines)
    return clean_lines(built_from)


@scratch_scope()
def live_company_index_job(
    feed: DataFrame,
    built_from: DataFrame,
    tree: DataFrame,
    rules: DataFrame,
    as_of: date,
    indexes: IndexFiles,
    batch: Batch,
) -> None:
    """Upsert each load's masters into the company index, and update metrics for new documents."""
    store = indexes.store
    state_table = "known_documents"
    if store.has_applied(batch):
        return
    metrics = live_documents.INCREMENTAL_METRICS
    if not store.has(state_table):
        store.replace(
            state_table,
            deltas.document_ids(_get_build_line_ids(indexes, built_from), metrics),
        )

    lines = ingest(
        feed, indexes.root / "quarantine", None, PROFILE_CHILD_FIELDS, not batch.files
    )
    children = filter_collections(lines, {metric.collection for metric in metrics})
    children = children.filter("doc_id IS NOT NULL")
    batch_docs = aggregate(children, deltas.DOCUMENT, load_date="min(load_date)")
    known_docs = store.lookup(state_table, children, deltas.DOCUMENT).selectExpr(
        "*", "true AS is_known"
    )
    flagged_docs = batch_docs.join(known_docs, list(deltas.DOCUMENT), "left")
    # A known certificate may still add a new certificate type to its company.
    relevant_docs = materialize(
        flagged_docs.filter("is_known IS NULL OR collection = 'ent_cert'"), "documents"
    )
    new_docs = relevant_docs.filter("is_known IS NULL").drop("is_known")
    profiles = materialize(
        live_documents.build_profiles_by_load(lines, tree, rules, as_of), "profiles"
    )

    affected_ids = profiles.select("ent_id").union(relevant_docs.select("ent_id"))
    stored_docs = materialize(
        filter_by_companies(indexes.read([MASTER_COLLECTION]), affected_ids), "stored"
    )
    upserted_companies = (
        profiles.select("ent_id").distinct().join(stored_docs, "ent_id", "left")
    )
    actions = upserted_companies.selectExpr(
        f"{literal(MASTER_COLLECTION)} AS index_name",
        "ent_id",
        "doc_id",
        "file IS NULL AS is_new",
    )
    indexes.swap(
        stored_docs,
        live_documents.update_company_documents(stored_docs, profiles, lines, new_docs),
        batch,
        store.write(state_table, new_docs.drop("load_date")),
        store.write(_ACTIONS_TABLE, actions),
    )


@scratch_scope()
def live_child_indexes_job(
    feed: DataFrame,
    built_from: DataFrame,
    rules: DataFrame,
    indexes: IndexFiles,
    batch: Batch,
) -> None:
    """Insert each load's new documents into the 21 child indexes, and patch existing ones."""
    store = indexes.store
    state_table = "known_companies"
    if store.has_applied(batch):
        return

    def get_first_load_dates(lines: DataFrame) -> DataFrame:
        return aggregate(lines.filter(IS_MASTER), ["ent_id"], since="min(load_date)")

    if not store.has(state_table):
        store.replace(
            state_table, get_first_load_dates(_get_build_line_ids(indexes, built_from))
        )

    lines = ingest(
        feed, indexes.root / "quarantine", None, DOCUMENT_FIELDS, not batch.files
    )
    companies_part = store.write(state_table, get_first_load_dates(lines))
    companies = store.lookup(state_table, lines).union(companies_part.read())
    companies = aggregate(companies, ["ent_id"], since="min(since)")
    merged_lines = materialize(
        live_documents.merge_child_lines(lines, companies), "merged"
    )
    patches = materialize(
        live_documents.build_child_patches(merged_lines, rules), "patches"
    )

    stored_docs = indexes.read(list(CHILD_DOCUMENT_FIELDS)).join(
        patches, list(DOCUMENT_KEY), "left_semi"
    )
    stored_docs = materialize(stored_docs, "stored")
    patched_docs = materialize(
        live_documents.apply_child_patches(stored_docs, patches), "patched"
    )
    actions_part = store.write(
        _ACTIONS_TABLE, patched_docs.select(*DOCUMENT_KEY, "is_new").distinct()
    )
    indexes.swap(stored_docs, patched_docs, batch, companies_part, actions_part)


def read_documents_with_actions(
    indexes: IndexFiles, index_names: Sequence[str]
) -> DataFrame:
    """Read the documents of the given indexes, each with its ``action`` since the full build.

    The action is ``inserted`` if the document was not in the build, ``updated`` if it was and a
    load overwrote or patched it, and ``kept`` otherwise. Metric increments alone do not mark a
    company as updated.
    """
    documents = indexes.read(index_names).drop("file")
    empty_actions = documents.selectExpr(*DOCUMENT_KEY, "false AS is_new").limit(0)
    actions = aggregate(
        indexes.store.read(_ACTIONS_TABLE, empty_actions),
        DOCUMENT_KEY,
        is_new="some(is_new)",
    )
    return join_skewed(documents, actions, DOCUMENT_KEY, "left").selectExpr(
        "* EXCEPT (is_new)",
        "CASE WHEN is_new THEN 'inserted' WHEN NOT is_new THEN 'updated' ELSE 'kept' END AS action",
    )
