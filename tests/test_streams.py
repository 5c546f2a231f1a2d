"""Tests that streaming matches batch results with out-of-order input, a restart and a replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmograph.operators.records import (
    to_field_list,
    filter_loaded_after,
    filter_loaded_until,
)
from firmograph.plans.index_updates import register_base_documents
from firmograph.queries import inputs
from firmograph.queries.streams import STREAMED_MASTER_COLUMNS
from firmograph.sources.feed_files import read_feed
from firmograph.sources.store import Store
from firmograph.sources.tables import INDEX_COUNTERS, stream_table
from firmograph.streaming import jobs
from tests.building import november
from tests.comparing import assert_same_rows


@pytest.fixture
def run_with_a_stop(spark, tables, tmp_path):
    """Stream a table as three shuffled files, simulating a crash that replays the second batch."""

    def run(name: str, start_query) -> Path:
        source_table = pq.read_table(f"{tables}/{name}.parquet")
        input_dir = tmp_path / f"{name}.parquet"
        row_order = random.Random(5).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        input_dir.mkdir()

        def ingest_parts(*parts: int) -> None:
            for part in parts:
                pq.write_table(
                    source_table.take(row_order[part::3]), input_dir / f"{part}.parquet"
                )
            stream = stream_table(spark, str(tmp_path), name, maxFilesPerTrigger="1")
            start_query(stream, tmp_path / "output").awaitTermination()

        ingest_parts(0, 1)
        (commits_dir,) = tmp_path.glob("output/checkpoints/*/commits")
        for marker in ("1", ".1.crc"):
            (commits_dir / marker).unlink()
        ingest_parts(2)
        return tmp_path / "output"

    return run


def test_each_export_line_is_tagged_once(spark, sql, run_with_a_stop):
    def start_query(stream, root):
        return jobs.stream_tag_exports(
            stream.filter("NOT contains(file_path, 'ent_')"), root
        )

    feed_df = read_feed(spark, run_with_a_stop("export_lines", start_query))
    expected = [
        row for row in sql.rows("tag_exports_job") if "ent_" not in row["collection"]
    ]
    tagged_df = feed_df.selectExpr(
        "split(folder, '/')[1] collection", "load_date", "raw_line tagged_line"
    )
    assert_same_rows(tagged_df, expected)


def test_each_record_and_rejected_line_is_stored_once(spark, sql, run_with_a_stop):
    output_dir = run_with_a_stop("feed_lines", jobs.stream_clean_records)
    records = (
        Store(spark, output_dir)
        .read("records")
        .selectExpr("collection", f"{to_field_list()} fields")
    )
    assert_same_rows(
        records, sql.table("feed_clean_records").select(["collection", "fields"])
    )
    rejected_df = spark.read.parquet(str(output_dir / "stream_quarantine")).drop(
        "batch", "file"
    )
    assert_same_rows(rejected_df, sql.table("feed_quarantine"))


def test_late_master_lines_only_fill_missing_fields(spark, sql, run_with_a_stop):
    def start_query(stream, path):
        return jobs.stream_master_upsert(stream, path, STREAMED_MASTER_COLUMNS)

    masters = Store(spark, run_with_a_stop("feed_lines", start_query)).read(
        "typed_masters"
    )
    assert_same_rows(masters.drop("stamped"), sql.table("stream_master_upsert"))


def test_each_new_document_is_counted_once(spark, tables, sql, run_with_a_stop):
    def start_query(stream, path):
        base_df = filter_loaded_until(
            inputs.load_clean_lines(spark, tables), november(21)
        )
        register_base_documents(base_df, Store(spark, path), INDEX_COUNTERS)
        incremental_df = filter_loaded_after(stream, november(21))
        return jobs.stream_child_increment(
            incremental_df, path, INDEX_COUNTERS, inputs.index(spark, tables)
        )

    index = Store(spark, run_with_a_stop("feed_lines", start_query)).read("index")
    assert_same_rows(
        index.select("index_id", "ent_id", *INDEX_COUNTERS), sql.table("delta_counters")
    )


def test_hourly_counts_are_correct_after_replay(spark, sql, run_with_a_stop):
    def start_query(stream, path):
        return jobs.stream_crawl_activity(
            filter_loaded_after(stream, november(21)), path
        )

    hourly_counts = Store(spark, run_with_a_stop("feed_lines", start_query)).read(
        "crawl_activity"
    )
    assert_same_rows(hourly_counts, sql.table("stream_crawl_activity"))
