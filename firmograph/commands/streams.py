"""Commands that run Structured Streaming jobs."""

from datetime import date

from pyspark.sql import SparkSession

from firmograph.commands.shared import command, read_optional_table
from firmograph.operators.parsing import clean_lines
from firmograph.operators.records import filter_loaded_after, filter_loaded_until
from firmograph.plans import index_updates
from firmograph.sources.feed_files import read_feed, stream_exports, stream_feed
from firmograph.sources.store import Store
from firmograph.streaming import jobs as streams

# Maximum input bytes per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = 16 << 30


def _trigger_limit_options(batch_bytes: int) -> dict[str, str]:
    return {"maxBytesPerTrigger": str(batch_bytes)}


@command
def stream_tag_exports(
    spark: SparkSession,
    exports: str,
    feed: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Tag export files as they land and add them to the feed."""
    export_stream = stream_exports(
        spark, exports, **_trigger_limit_options(batch_bytes)
    )
    streams.stream_tag_exports(export_stream, feed, interval).awaitTermination()


@command
def stream_records(
    spark: SparkSession,
    feed: str,
    store: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Clean and deduplicate the feed stream into a record table."""
    feed_stream = stream_feed(spark, feed, **_trigger_limit_options(batch_bytes))
    streams.stream_clean_records(feed_stream, store, interval).awaitTermination()


@command
def stream_masters(
    spark: SparkSession,
    feed: str,
    store: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Upsert typed master records from the feed stream."""
    feed_stream = stream_feed(spark, feed, **_trigger_limit_options(batch_bytes))
    streams.stream_master_upsert(
        feed_stream, store, interval=interval
    ).awaitTermination()


@command
def stream_child_increment(
    spark: SparkSession,
    feed: str,
    base_load: date,
    store: str,
    initial: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Increment counters and set flags in the stored index as new documents arrive."""
    table_store = Store(spark, store)
    initial_df = read_optional_table(spark, initial)
    columns = table_store.read(index_updates.INDEX_TABLE, initial_df).columns
    base_lines = filter_loaded_until(clean_lines(read_feed(spark, feed)), base_load)
    index_updates.register_base_documents(base_lines, table_store, columns)
    feed_stream = filter_loaded_after(
        stream_feed(spark, feed, **_trigger_limit_options(batch_bytes)), base_load
    )
    streams.stream_child_increment(
        feed_stream, store, columns, initial_df, interval
    ).awaitTermination()


@command
def stream_activity(
    spark: SparkSession,
    feed: str,
    store: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Count incoming lines per collection in hourly windows of their change timestamp."""
    feed_stream = stream_feed(spark, feed, **_trigger_limit_options(batch_bytes))
    streams.stream_crawl_activity(feed_stream, store, interval).awaitTermination()
