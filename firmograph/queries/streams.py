"""Queries that run a streaming job over all files of its input table and read back the output."""

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators.grouping import aggregate
from firmograph.operators.records import filter_loaded_after, filter_loaded_until
from firmograph.plans.index_updates import INDEX_TABLE, register_base_documents
from firmograph.queries import inputs
from firmograph.queries.inputs import BASE_LOAD
from firmograph.sources.feed_files import read_feed
from firmograph.sources.scratch import scratch_folder
from firmograph.sources.store import Store
from firmograph.sources.tables import INDEX_COUNTERS, stream_table
from firmograph.streaming import jobs

STREAMED_MASTER_COLUMNS = (
    "ent_name",
    "legal_name",
    "corp_status",
    "reg_caption",
    "employees_min",
    "employees_max",
    "reg_prov",
    "op_scope",
    "updated_at",
)


def stream_tag_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream exports into the feed and count lines and characters per collection and load date."""
    feed_root = scratch_folder(spark, "feed")
    jobs.stream_tag_exports(
        stream_table(spark, sf_dir, "export_lines"), feed_root
    ).awaitTermination()
    return aggregate(
        read_feed(spark, feed_root),
        ["split(folder, '/')[1] AS collection", "load_date"],
        line_count="count(*)",
        char_count="sum(length(raw_line))",
    )


def stream_clean_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream clean records to a table and count records and documents per collection and company."""
    path = scratch_folder(spark, "records")
    jobs.stream_clean_records(
        stream_table(spark, sf_dir, "feed_lines"), path
    ).awaitTermination()
    return aggregate(
        Store(spark, path).read("records"),
        ["collection", "ent_id"],
        record_count="count(*)",
        document_count="count(DISTINCT doc_id)",
        newest_time="max(record_time)",
    )


def stream_master_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming master upsert and return the typed master records."""
    path = scratch_folder(spark, "masters")
    feed = stream_table(spark, sf_dir, "feed_lines")
    jobs.stream_master_upsert(feed, path, STREAMED_MASTER_COLUMNS).awaitTermination()
    return Store(spark, path).read("typed_masters").drop("stamped")


def stream_child_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream incremental loads into the index and return every row's updated counters."""
    store = inputs.create_store(spark, "index")
    index = inputs.index(spark, sf_dir)
    base_df = filter_loaded_until(inputs.load_clean_lines(spark, sf_dir), BASE_LOAD)
    register_base_documents(base_df, store, INDEX_COUNTERS)
    feed = filter_loaded_after(stream_table(spark, sf_dir, "feed_lines"), BASE_LOAD)
    jobs.stream_child_increment(
        feed, store.root, INDEX_COUNTERS, index
    ).awaitTermination()
    updated_index = Store(spark, store.root).read(INDEX_TABLE, index)
    return updated_index.selectExpr("index_id", "ent_id", *INDEX_COUNTERS)


def stream_crawl_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the increment's lines and late arrivals per collection and event-time hour."""
    path = scratch_folder(spark, "activity")
    feed = filter_loaded_after(stream_table(spark, sf_dir, "feed_lines"), BASE_LOAD)
    jobs.stream_crawl_activity(feed, path).awaitTermination()
    return Store(spark, path).read("crawl_activity")
