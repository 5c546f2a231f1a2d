"""Streaming jobs over incoming feed and export files.

Crawled lines arrive days late and duplicates can be weeks apart, so these streams use no watermark:
long-lived state is kept in the job's store. Each micro-batch is committed with its batch ID, so a
replay after a restart is skipped. The checkpoint is located inside the store. A micro-batch looks
up only the companies it contains and writes only the rows it changes.

Each function returns the started query. Without an ``interval`` such as ``"5 minutes"``, the query
processes all available data and then stops.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmograph.operators.exports import filter_exports, tag_lines
from firmograph.operators.feed_reports import crawl_activity
from firmograph.operators.masters import (
    MASTER_COLUMNS,
    UNVERSIONED_TEXTS,
    merge_versioned_masters,
    build_versioned_masters,
    typed_column_exprs,
)
from firmograph.operators.parsing import clean_lines
from firmograph.plans.index_updates import child_increment_job
from firmograph.plans.ingest import ingest
from firmograph.plans.load_updates import write_new_records
from firmograph.plans.transfers import tag_new_exports
from firmograph.sources.feed_files import with_origin
from firmograph.sources.folders import Folder
from firmograph.sources.scratch import materialize, scratch_scope
from firmograph.sources.store import Batch, Store
from firmograph.sources.tables import repartition_evenly


def _start_stream(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def _start_store_stream(
    stream: DataFrame,
    store_path: Folder,
    name: str,
    apply_batch: Callable[[DataFrame, Store, Batch], object],
    interval: str | None,
) -> StreamingQuery:
    store = Store(stream.sparkSession, store_path)
    checkpoint = store.root / "checkpoints" / name

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so they are unique only within a stream ID.
        stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
        batch = Batch(f"stream {name} {stream_id}", batch_id)
        if store.has_applied(batch):
            # A stateful stream commits its state only after the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, store, batch)

    return _start_stream(stream, checkpoint.path, process_batch, interval)


def _ingest_batch(feed: DataFrame, store: Store, batch: Batch) -> DataFrame:
    stream_id = batch.name.rpartition(" ")[2]
    quarantine_dir = (
        store.root / "stream_quarantine" / f"batch={stream_id}-{batch.number}"
    )
    return ingest(repartition_evenly(feed), quarantine_dir)


def stream_tag_exports(
    exports: DataFrame, feed_root: Folder, interval: str | None = None
) -> StreamingQuery:
    """Tag export lines and append them to ``feed_root/transform/<collection>/<date>``.

    Files already in the feed are skipped, whether this stream or a batch job tagged them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_keys = filter_exports(tag_lines(batch_df)).select(
            "collection", "load_date"
        )
        if partitions := partition_keys.distinct().collect():
            tag_new_exports(
                batch_df, feed_root, *(sorted(set(vals)) for vals in zip(*partitions))
            )

    return _start_stream(
        with_origin(exports),
        f"{feed_root}/checkpoints/tag_exports",
        process_batch,
        interval,
    )


def stream_clean_records(
    feed: DataFrame, store_path: Folder, interval: str | None = None
) -> StreamingQuery:
    """Append every record to the store's ``records`` exactly once; quarantine rejected lines."""

    def apply_batch(batch_df: DataFrame, store: Store, batch: Batch) -> None:
        new_records_part, _ = write_new_records(
            _ingest_batch(batch_df, store, batch), store
        )
        store.add(batch, new_records_part)

    return _start_store_stream(feed, store_path, "clean_records", apply_batch, interval)


def stream_master_upsert(
    feed: DataFrame,
    store_path: Folder,
    columns: Iterable[str] = MASTER_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into the store's ``typed_masters``, merging field by field.

    Alongside its typed columns, each row stores every field's raw text and version in ``stamped``.
    Late lines therefore only fill gaps, and the result is independent of arrival order.
    """
    columns = list(columns)

    def apply_batch(batch_df: DataFrame, store: Store, batch: Batch) -> None:
        lines = clean_lines(repartition_evenly(batch_df))
        versioned = build_versioned_masters(lines, columns)
        if store.has("typed_masters"):
            versioned = materialize(versioned, "masters")
            existing = store.lookup("typed_masters", versioned).select(
                "ent_id", "stamped"
            )
            versioned = merge_versioned_masters(versioned.union(existing), columns)
        masters = versioned.selectExpr("*", UNVERSIONED_TEXTS).selectExpr(
            "ent_id", *typed_column_exprs(columns).values(), "stamped"
        )
        store.add(batch, store.write("typed_masters", masters, keys=["ent_id"]))

    return _start_store_stream(feed, store_path, "master_upsert", apply_batch, interval)


def stream_child_increment(
    feed: DataFrame,
    store_path: Folder,
    columns: Iterable[str],
    initial: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``child_increment_job`` on every micro-batch; quarantine rejected lines."""
    columns = list(columns)

    def apply_batch(batch_df: DataFrame, store: Store, batch: Batch) -> None:
        child_increment_job(
            _ingest_batch(batch_df, store, batch), columns, store, batch, initial
        )

    return _start_store_stream(
        feed, store_path, "child_increment", apply_batch, interval
    )


def stream_crawl_activity(
    feed: DataFrame, store_path: Folder, interval: str | None = None
) -> StreamingQuery:
    """Maintain the store's ``crawl_activity``: total and late line counts per collection and hour.

    The running counts are streaming state, one small entry per collection and hour.
    """

    def apply_batch(batch_df: DataFrame, store: Store, batch: Batch) -> None:
        store.add(
            batch,
            store.write("crawl_activity", batch_df, keys=["collection", "hour_start"]),
        )

    hourly_counts = crawl_activity(clean_lines(feed))
    return _start_store_stream(
        hourly_counts, store_path, "crawl_activity", apply_batch, interval
    )
