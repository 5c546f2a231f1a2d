"""The first step of a job: parse the feed once, quarantine rejected lines, stage the clean ones."""

import math
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal, map_lookup, is_in, codegen_barrier
from firmograph.functions.text import folder_name
from firmograph.operators.parsing import (
    CLEAN_COLUMNS,
    IS_TAGGED,
    TAG,
    filter_accepted_lines,
    rejected_lines,
    validate_lines,
)
from firmograph.operators.records import IS_MASTER, deduplicate_records
from firmograph.session import get_shuffle_partitions
from firmograph.sources.folders import Folder, Location, StagedOutput
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.writers import publish_table, write_files

# The child fields a job reads: either one list for all collections or a list per collection.
ChildFields = Iterable[str] | Mapping[str, Collection[str]]

_NULL_FILE_COLUMN = "string(NULL) AS file"

# Fraction of shuffle tasks that write each collection. Using all of them would create tiny files.
_TASKS_PER_COLLECTION = 1 / 4

# Readers can only skip whole Parquet pages, and a default-sized page spans many collections.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "4096"}


def _with_wanted_flag(feed: DataFrame, collections: Iterable[str] | None) -> DataFrame:
    """Add ``is_wanted``, which is false for lines tagged with a collection not in ``collections``."""
    if collections is None:
        return feed.selectExpr("*", "true AS is_wanted")
    predicate = f"{is_in('collection', sorted(collections))} OR NOT ({IS_TAGGED})"
    return feed.selectExpr(
        "*", f"exists(array({TAG}), collection -> {predicate}) AS is_wanted"
    )


def write_quarantine(
    rejected: DataFrame,
    read: DataFrame,
    folder: Folder,
    collections: Iterable[str] | None = None,
    whole_folders: bool = True,
) -> DataFrame:
    """Write rejected lines partitioned by load date, and return the entire quarantine.

    Existing rejects are overwritten only for the sources in ``read`` (folders if ``whole_folders``
    is set, otherwise files) and only for the given ``collections``. This lets jobs share a
    quarantine, and a rerun that rejects nothing clears its own previous rejects.
    """
    staged_output = StagedOutput(rejected.sparkSession, folder)
    source_keys = ["load_date", "folder" if whole_folders else "file"]
    output_rows = (
        rejected
        if "file" in rejected.columns
        else rejected.selectExpr("*", _NULL_FILE_COLUMN)
    )
    reader, stale_dates = rejected.sparkSession.read.schema(output_rows.schema), []
    if existing_partitions := {child.name for child in staged_output.root.children()}:
        sources = materialize(read.select(source_keys).distinct(), "read")
        load_dates = [
            day for (day,) in sources.select("load_date").distinct().collect()
        ]
        if stale_dates := [
            day for day in load_dates if f"load_date={day}" in existing_partitions
        ]:
            existing = _with_wanted_flag(reader.parquet(str(folder)), collections)
            existing = existing.filter(is_in("load_date", stale_dates))
            reprocessed = sources.selectExpr("*", "true AS is_wanted")
            retained = existing.join(
                reprocessed, reprocessed.columns, "left_anti"
            ).drop("is_wanted")
            output_rows = output_rows.unionByName(retained)
    write_files(output_rows, staged_output.draft, partition_by=["load_date"])
    empty_partitions = {f"load_date={day}" for day in stale_dates} - {
        f.name for f in staged_output.draft.children()
    }
    staged_output.publish_each()
    for partition in empty_partitions:
        staged_output.withdraw(partition)
    return reader.parquet(str(folder)).select(rejected.columns)


@scratch_scope()
def quarantine_job(feed: DataFrame, output: Folder) -> DataFrame:
    """Validate a feed and write its rejected lines to ``output/quarantine``."""
    return write_quarantine(
        rejected_lines(validate_lines(feed)), feed, f"{output}/quarantine"
    )


def _child_fields_expr(child_fields: ChildFields) -> str:
    """Build SQL that prunes a child line's ``fields``; missing per-collection fields become null."""
    if not isinstance(child_fields, Mapping):
        return f"map_filter(fields, (name, value) -> {is_in('name', sorted(child_fields))})"

    def build_map_expr(names: Collection[str]) -> str:
        return f"map({', '.join(f'{key}, fields[{key}]' for key in map(literal, sorted(names)))})"

    projections = {
        name: build_map_expr(names)
        for name, names in sorted(child_fields.items())
        if names
    }
    return map_lookup("collection", projections, "CAST(map() AS MAP<STRING, STRING>)")


def prepare_staging_lines(
    feed: DataFrame, child_fields: ChildFields | None = None
) -> DataFrame:
    """Validate lines and add the ``kind`` partition column; only rejects keep their raw text.

    Partitioning by ``kind`` separates masters, children and rejects for partition pruning. If
    ``child_fields`` is given, child lines keep only those fields, but ``record_id`` is still
    computed from all fields.
    """
    fields_expr = "fields"
    if child_fields is not None:
        fields_expr = (
            f"IF({IS_MASTER}, fields, {_child_fields_expr(child_fields)}) AS fields"
        )
    return validate_lines(feed).selectExpr(
        *(fields_expr if name == "fields" else name for name in CLEAN_COLUMNS),
        "reason",
        "folder",
        "file" if "file" in feed.columns else _NULL_FILE_COLUMN,
        f"IF(reason IS NULL, NULL, {codegen_barrier('raw_line')}) AS raw_line",
        f"CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN {IS_MASTER} THEN 'master' "
        "ELSE 'child' END AS kind",
    )


def write_staged(staged: DataFrame, folder: Location, **options: str) -> DataFrame:
    """Write staged lines, sorted by collection for data skipping, and read them back."""
    sorted_lines = staged.sortWithinPartitions("kind", "collection")
    write_files(
        sorted_lines,
        folder,
        partition_by=["kind"],
        rebalance=False,
        **_SMALL_PAGE_OPTIONS,
        **options,
    )
    return folder.spark.read.schema(staged.schema).parquet(folder.path)


def read_staged_ids(folder: Location) -> DataFrame:
    """Read the collection, load date and IDs of each clean line written by ``write_staged``."""
    schema = (
        "collection string, load_date date, ent_id string, doc_id string, kind string"
    )
    staged = folder.spark.read.schema(schema).parquet(folder.path)
    return staged.filter("kind != 'rejected'").drop("kind")


def get_staged_clean_lines(staged: DataFrame) -> DataFrame:
    """Return the clean lines from the stored output of ``prepare_staging_lines``."""
    return filter_accepted_lines(staged.filter("kind != 'rejected'"))


def quarantine_staged(
    staged: DataFrame,
    folder: Folder,
    collections: Iterable[str] | None = None,
    whole_folders: bool = True,
    read: DataFrame | None = None,
) -> None:
    """Quarantine the rejected lines from the stored output of ``prepare_staging_lines``.

    Pass the source listing as ``read``, if known, to avoid a full scan of the lines to derive it.
    """
    rejected = rejected_lines(staged.filter("kind = 'rejected'"))
    write_quarantine(
        rejected, staged if read is None else read, folder, collections, whole_folders
    )


def ingest(
    feed: DataFrame,
    quarantine_folder: Folder,
    collections: Collection[str] | None = None,
    child_fields: ChildFields | None = None,
    whole_folders: bool = True,
) -> DataFrame:
    """Quarantine the rejected lines and return the clean ones from a scratch table.

    If ``collections`` is given, lines tagged with any other collection are skipped before parsing.
    Jobs that read only a few child fields should pass ``child_fields`` to keep the table small. Set
    ``whole_folders`` to false for a feed of individual files, to preserve other files' rejects.
    """
    if collections is not None:
        feed = (
            _with_wanted_flag(feed, collections).filter("is_wanted").drop("is_wanted")
        )
    staged = materialize(
        prepare_staging_lines(feed, child_fields), "lines", partition_by=["kind"]
    )
    quarantine_staged(staged, quarantine_folder, collections, whole_folders)
    return get_staged_clean_lines(staged)


def records_job(lines: DataFrame, output: Folder) -> DataFrame:
    """Write deduplicated records to ``output/records``, partitioned by collection.

    The same tasks deduplicate and write the records, so their fields are shuffled only once.
    """
    tasks_per_collection = math.ceil(
        get_shuffle_partitions(lines.sparkSession) * _TASKS_PER_COLLECTION
    )
    records = deduplicate_records(lines, tasks_per_collection)
    records = records.selectExpr("*", f"{folder_name('collection')} AS folder")
    published = publish_table(
        records, output, "records", partition_by=["folder"], rebalance=False
    )
    return published.drop("folder")
