"""Ingestion jobs: exporting collections, tagging export files and copying tables."""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmograph.functions.dates import EXPORT_OFFSET_SECONDS
from firmograph.functions.sql import literal, is_in, quoted
from firmograph.operators import exports as operators
from firmograph.sources.feed_files import (
    stage_tagged_lines,
    load_date_of,
    list_tagged_origins,
    with_origin,
)
from firmograph.sources.folders import Folder, StagedOutput
from firmograph.sources.tables import read_source
from firmograph.sources.writers import publish_table, write_files

log = logging.getLogger(__name__)

# Copy tables concurrently, since a single external source rarely saturates the cluster.
_MAX_CONCURRENT_COPIES = 4


def _day_ending_at(epoch_seconds: float) -> date:
    return datetime.fromtimestamp(epoch_seconds - 1 + EXPORT_OFFSET_SECONDS, UTC).date()


def _export(
    documents: DataFrame,
    output: Folder,
    collection: str,
    day: date,
    fields: Sequence[str] | None,
) -> DataFrame:
    export_df = operators.to_export_format(documents, fields)
    published_df = publish_table(
        export_df, output, f"exports/{collection}/{day}", "json"
    )
    return operators.from_export_format(published_df, documents.schema)


def export_snapshot_job(
    documents: DataFrame,
    collection: str,
    output: Folder,
    cutoff: float | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Export all documents created before the cutoff as JSON lines.

    Writes to ``output/exports/<collection>/<date>``, where the date is the export day ending at
    the cutoff, or the current export day if no cutoff is given.
    """
    if cutoff is not None:
        documents = operators.filter_created_before(documents, cutoff)
    day = _day_ending_at(datetime.now(UTC).timestamp() if cutoff is None else cutoff)
    return _export(documents, output, collection, day, fields)


def export_delta_job(
    documents: DataFrame,
    collection: str,
    output: Folder,
    start: float,
    end: float,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Export documents created or updated in a time window to the folder for its end date."""
    changed_df = operators.filter_changed_between(documents, start, end)
    return _export(changed_df, output, collection, _day_ending_at(end), fields)


def tag_new_exports(
    exports: DataFrame,
    feed_root: Folder,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
    replace_folders: bool = False,
) -> list[date]:
    """Tag export files that are not yet in the feed and return the load dates written.

    A modified file replaces its previous version. With ``replace_folders``, any folder that
    receives a file is also cleared of data that does not come from the current exports.
    """
    spark = exports.sparkSession
    tagged_df = operators.tag_lines(with_origin(exports))
    selected_df = operators.filter_exports(tagged_df, collections, load_dates)
    existing_origins = list_tagged_origins(
        spark, feed_root, collections or None, load_dates or None
    )
    new_df = selected_df.filter(
        f"NOT {is_in('origin', sorted(set().union(*existing_origins.values())))}"
    )
    staging = StagedOutput(spark, feed_root)
    staged_origins = stage_tagged_lines(new_df, staging.draft)

    updated_folders = sorted(staged_origins.keys() & existing_origins.keys())
    source_origins = None
    if replace_folders and updated_folders:
        folder_filter = is_in(
            "concat_ws('/', 'transform', collection, string(load_date))",
            updated_folders,
        )
        source_origins = {
            row.origin
            for row in selected_df.filter(folder_filter)
            .select("origin")
            .distinct()
            .collect()
        }
    for folder in updated_folders:
        staged_file_ids = {
            origin.partition("-")[0] for origin in staged_origins[folder]
        }
        for origin in existing_origins[folder]:
            if origin.partition("-")[0] in staged_file_ids or (
                source_origins and origin not in source_origins
            ):
                staging.withdraw(f"{folder}/{origin}")
    # Publish new lines last: if the job is interrupted, a rerun finds them missing and recovers.
    for folder, origins in staged_origins.items():
        for origin, lines in origins.items():
            staging.publish(f"{folder}/{origin}", lines)
    return sorted(set(map(load_date_of, staged_origins)))


def tag_exports_job(
    exports: DataFrame,
    feed_root: Folder,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
    replace_folders: bool = True,
) -> list[date]:
    """Sync the export lines to ``feed_root/transform/<collection>/<date>``.

    Files without a collection and date in their path are listed in ``feed_root/skipped_files``.
    Returns the load dates written.
    """
    written_dates = tag_new_exports(
        exports, feed_root, collections, load_dates, replace_folders
    )
    skipped_df = operators.skipped_files(operators.tag_lines(exports))
    publish_table(skipped_df, feed_root, "skipped_files", "json")
    log.info(
        "tagged %d days; skipped files are listed in %s/skipped_files",
        len(written_dates),
        feed_root,
    )
    return written_dates


def _checksum_exprs(df: DataFrame) -> list[str]:
    """Return aggregate expressions for the row count and an order-independent checksum."""
    row_json = f"to_json(struct({', '.join(map(quoted, df.columns))}))"
    return [
        "count(*) AS row_count",
        f"sum(CAST(xxhash64({row_json}) AS DECIMAL(20, 0))) AS checksum",
    ]


def _copy_and_verify(source: DataFrame, target: Folder, name: str) -> DataFrame:
    """Copy a table in one source scan and publish it only if the row count and checksum match."""
    spark = source.sparkSession
    observation = Observation()
    staging = StagedOutput(spark, target)
    write_files(
        source.observe(observation, *map(F.expr, _checksum_exprs(source))),
        staging.draft,
    )
    reader = spark.read.schema(source.schema)
    copy_stats = (
        reader.parquet(staging.draft.path).selectExpr(*_checksum_exprs(source)).first()
    )
    if copy_stats.asDict() != observation.get:
        raise OSError(
            f"the copy of {name} differs from its source: {copy_stats}, {observation.get}"
        )
    return reader.parquet(staging.publish(f"{name}.parquet").path)


def load_collections_job(
    spark: SparkSession,
    names: Sequence[str],
    source_format: str,
    options: Mapping[str, str],
    target: Folder,
) -> DataFrame:
    """Copy each source to ``target/<name>.parquet`` and summarize the copies.

    The summary counts rows, distinct companies and elements across all top-level array columns.
    """

    def copy_and_summarize(name: str) -> DataFrame:
        copy_df = _copy_and_verify(
            read_source(spark, name, source_format, options), target, name
        )
        array_columns = (
            quoted(column)
            for column, dtype in copy_df.dtypes
            if dtype.startswith("array")
        )
        size_expr = " + ".join(
            ["0", *(f"coalesce(array_size({column}), 0)" for column in array_columns)]
        )
        return copy_df.selectExpr(
            f"{literal(name)} AS source_name",
            "count(*) AS row_count",
            f"count(DISTINCT {'ent_id' if 'ent_id' in copy_df.columns else 'NULL'}) AS entity_count",
            f"coalesce(sum({size_expr}), 0) AS list_entries",
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_COPIES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_and_summarize), name)
            for name in names
        ]
    return reduce(DataFrame.union, (future.result() for future in futures))
