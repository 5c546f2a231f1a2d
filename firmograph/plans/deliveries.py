"""Process feed files incrementally: find pending files, apply them and record run statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from firmograph.functions.sql import is_in
from firmograph.operators.grouping import aggregate
from firmograph.operators.masters import MASTER_SUMMARY, build_masters_by_load
from firmograph.operators.records import IS_MASTER, MASTER_COLLECTION
from firmograph.operators.upserts import CHILD_SUMMARY, NATURAL_KEYS, get_keyed_children
from firmograph.plans.ingest import (
    prepare_staging_lines,
    quarantine_staged,
    get_staged_clean_lines,
)
from firmograph.plans.load_updates import CHILDREN, MASTERS, MergedTable
from firmograph.sources.feed_files import (
    list_feed_files,
    build_file_listing,
    load_date_of,
    read_feed_files,
)
from firmograph.sources.folders import Folder
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.store import Batch, Part, Store

_RUNS_TABLE = "delivery_runs"
_COUNT_COLUMNS = ("new_lines", "rejected_lines", "inserted_count", "changed_count")


def new_files(
    feed_root: Folder,
    store: Store,
    job: str,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> list[str]:
    """List the feed files a job has not yet applied, optionally filtered by collection and date."""
    available_files = list_feed_files(store.spark, feed_root, collections, load_dates)
    return sorted(set(available_files) - store.applied_files(job))


def files_to_replay(
    feed_root: Folder,
    store: Store,
    job: str,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> list[str]:
    """List the ``new_files`` plus all applied files dated on or after the earliest new file.

    Intended for idempotent jobs in which later loads overwrite earlier ones. A late-arriving file
    is replayed with the rest of its load, and cannot revert subsequent loads.
    """
    if not (pending_files := new_files(feed_root, store, job, collections, load_dates)):
        return []
    applied_files = store.applied_files(job)
    start_date = min(map(load_date_of, pending_files))
    replay_dates = sorted(
        day for day in set(map(load_date_of, applied_files)) if day >= start_date
    )
    available_files = list_feed_files(store.spark, feed_root, collections, replay_dates)
    return sorted(applied_files.intersection(available_files).union(pending_files))


def _stage_feed(feed: DataFrame, store: Store) -> tuple[DataFrame, list[str]]:
    """Parse a feed into a scratch table and list the tracked collections with accepted lines."""
    is_tracked = is_in("collection", [MASTER_COLLECTION, *NATURAL_KEYS])
    tags = F.expr(
        f"collect_set(IF(reason IS NULL AND {is_tracked}, collection, NULL)) AS tags"
    )
    observation = Observation()
    lines = prepare_staging_lines(feed).observe(observation, tags)
    staged_df = materialize(lines, "lines", ["kind"], compression=store.compression)
    return staged_df, sorted(observation.get["tags"])


def _read_stored_rows(
    table: MergedTable,
    affected_keys: DataFrame,
    batch_collections: Sequence[str],
    store: Store,
) -> DataFrame | None:
    """Return the stored rows for the affected keys, or ``None`` if no batch collection is stored."""
    if not store.has(table.name):
        return None
    if "collection" not in table.keys:
        return store.lookup(table.name, affected_keys, table.keys)
    if not (
        candidate_collections := store.may_hold(
            table.name, "collection", batch_collections
        )
    ):
        return None
    is_candidate = is_in("collection", candidate_collections)
    return store.lookup(
        table.name, affected_keys.filter(is_candidate), table.keys
    ).filter(is_candidate)


def _upsert(
    table: MergedTable,
    changes: DataFrame,
    affected_keys: DataFrame,
    summary: Sequence[str],
    batch_collections: Sequence[str],
    store: Store,
) -> tuple[Part, DataFrame]:
    """Write the merged rows for the affected keys, and flag inserts and ``summary`` changes.

    ``affected_keys`` contains the keys of the changes and is cheap to read. This lets the changes
    be shuffled only once, together with the stored rows, and written by the tasks that merge them.
    """
    stored_df = _read_stored_rows(table, affected_keys, batch_collections, store)
    existing_df = (
        changes.limit(0) if stored_df is None else materialize(stored_df, "held")
    )
    merged_df = table.merge(changes.unionByName(existing_df))
    part = store.write(
        table.name, merged_df, table.partition_by, rebalance=False, keys=table.keys
    )

    before_df, after_df = (
        df.selectExpr(*table.keys, f"struct({', '.join(summary)}) AS {name}")
        for df, name in ((existing_df, "before"), (part.read(), "after"))
    )
    return part, after_df.join(before_df, list(table.keys), "left").selectExpr(
        (
            "collection"
            if "collection" in table.keys
            else f"'{MASTER_COLLECTION}' AS collection"
        ),
        "int(before IS NULL) AS inserted_count",
        "int(before != after) AS changed_count",
    )


@scratch_scope()
def apply_deliveries_job(
    feed_root: Folder,
    store: Store,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert pending files into the ``masters`` and ``children`` tables, in any arrival order.

    The tables, the file ledger and the run statistics are committed atomically, and a run without
    new files is a no-op. Stored documents are looked up only in the collections present in the
    batch. Returns the ``build_delivery_report`` result for all runs so far.
    """
    if files := new_files(feed_root, store, _RUNS_TABLE, collections, load_dates):
        staged_df, batch_collections = _stage_feed(
            read_feed_files(store.spark, feed_root, files), store
        )
        file_listing = build_file_listing(store.spark, files)
        quarantine_staged(
            staged_df, store.root / "quarantine", whole_folders=False, read=file_listing
        )

        # The first run creates both tables, even if one of them is empty.
        lines = get_staged_clean_lines(staged_df)
        upsert_results = []
        if MASTER_COLLECTION in batch_collections or not store.has(MASTERS.name):
            masters = build_masters_by_load(lines)
            affected_keys = lines.filter(IS_MASTER)
            upsert_results.append(
                _upsert(
                    MASTERS,
                    masters,
                    affected_keys,
                    MASTER_SUMMARY,
                    batch_collections,
                    store,
                )
            )
        if NATURAL_KEYS.keys() & batch_collections or not store.has(CHILDREN.name):
            children = get_keyed_children(lines)
            upsert_results.append(
                _upsert(
                    CHILDREN,
                    children,
                    children,
                    CHILD_SUMMARY,
                    batch_collections,
                    store,
                )
            )

        events = staged_df.filter("reason IS DISTINCT FROM 'malformed'").selectExpr(
            "collection",
            "int(reason IS NULL) AS new_lines",
            "int(reason IS NOT NULL) AS rejected_lines",
            "0 AS inserted_count",
            "0 AS changed_count",
        )
        for _, counts in upsert_results:
            events = events.unionByName(counts, allowMissingColumns=True)
        totals = aggregate(
            events,
            ["collection"],
            **{n: f"coalesce(sum({n}), 0)" for n in _COUNT_COLUMNS},
        )
        run_number = (
            1 + _read_runs(store).selectExpr("coalesce(max(run_number), 0)").first()[0]
        )
        run_part = store.write(
            _RUNS_TABLE, totals.selectExpr(f"{run_number} AS run_number", "*")
        )
        store.add(
            Batch.of_files(files, _RUNS_TABLE),
            *(part for part, _ in upsert_results),
            run_part,
        )
    return build_delivery_report(store)


def _read_runs(store: Store) -> DataFrame:
    columns = (
        "0 AS run_number",
        "'' AS collection",
        *(f"0L AS {name}" for name in _COUNT_COLUMNS),
    )
    return store.read(_RUNS_TABLE, store.spark.range(0).selectExpr(*columns))


def build_delivery_report(store: Store) -> DataFrame:
    """Return statistics for each run and each collection with stored documents after that run.

    ``quarantined_lines`` and ``stored_count`` are cumulative; the other counts are per run.
    """
    runs = _read_runs(store)
    last_run_number = runs.selectExpr("coalesce(max(run_number), 0)").first()[0]

    def sum_for_run(name: str) -> str:
        return f"sum(IF(run_number = reported, {name}, 0))"

    return aggregate(
        runs.selectExpr(
            "*", f"explode(sequence(run_number, {last_run_number})) AS reported"
        ),
        ["reported AS run_number", "collection"],
        new_lines=sum_for_run("new_lines"),
        quarantined_lines="sum(rejected_lines)",
        stored_count="sum(inserted_count)",
        inserted_count=sum_for_run("inserted_count"),
        changed_count=sum_for_run("changed_count"),
    ).filter("stored_count > 0")
