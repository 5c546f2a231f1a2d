"""Tests that small incremental updates to a large store read few files and write few rows."""

from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmograph.plans import load_updates, profiles
from firmograph.plans.index_updates import register_base_documents, upsert_contacts_job
from firmograph.sources.store import Batch, Store
from firmograph.sources.tables import stream_table
from firmograph.streaming import jobs
from tests.building import AS_OF, make_clean_lines, make_feed, make_feed_row, table
from tests.test_scale import get_executed_plan

COMPANY_IDS = [md5(b"%d" % i).hexdigest() for i in range(3000)]
LARGE_BATCH = [
    make_feed_row(collection, ent_id, "1", name=ent_id)
    for ent_id in COMPANY_IDS
    for collection in ("ent", "ent_brand")
]


def build_small_batch(doc_id: str) -> list[dict]:
    return [
        make_feed_row("ent", COMPANY_IDS[7], doc_id, dom=doc_id),
        make_feed_row("ent_brand", COMPANY_IDS[7], doc_id, name=doc_id),
    ]


def count_rows_per_file(store_dir) -> dict[str, int]:
    files = store_dir.glob("*/part=*/**/*.parquet")
    return {
        file.as_uri().replace("%3D", "="): pq.read_metadata(file).num_rows
        for file in files
    }


@pytest.fixture
def cost(monkeypatch, tmp_path):
    """Return a function that measures an update as (rows in existing files looked up, rows written)."""
    scanned_files = set()
    original_lookup = Store.lookup

    def lookup_spy(store, *args):
        if store.root.path.startswith(str(tmp_path)):
            vars(store).setdefault("bucket_bytes", 4096)
        matched_df = original_lookup(store, *args)
        scanned_files.update(matched_df.inputFiles())
        return matched_df

    monkeypatch.setattr(Store, "lookup", lookup_spy)

    def measure_io(run_update) -> tuple[int, int]:
        counts_before = count_rows_per_file(tmp_path / "store")
        scanned_files.clear()
        run_update()
        counts_after = count_rows_per_file(tmp_path / "store")
        rows_written = sum(
            count for file, count in counts_after.items() if file not in counts_before
        )
        return sum(counts_before.get(file, 0) for file in scanned_files), rows_written

    return measure_io


@pytest.mark.parametrize("name", ["records", "masters", "counters"])
def test_micro_batch_io_is_proportional_to_batch_size(spark, tmp_path, cost, name):
    store_dir = tmp_path / "store"
    input_dir = tmp_path / "feed_lines.parquet"
    index = spark.createDataFrame(
        [(ent_id, 0) for ent_id in COMPANY_IDS], ["ent_id", "brand_count"]
    )
    start_query = {
        "records": jobs.stream_clean_records,
        "masters": lambda *args: jobs.stream_master_upsert(*args, ["dom"]),
        "counters": lambda *args: jobs.stream_child_increment(
            *args, ["brand_count"], index
        ),
    }[name]

    def ingest_batch(file_name: str, rows: list[dict]) -> None:
        pq.write_table(pa.Table.from_pylist(rows), input_dir / file_name)
        start_query(
            stream_table(spark, str(tmp_path), "feed_lines"), store_dir
        ).awaitTermination()

    input_dir.mkdir()
    register_base_documents(
        make_clean_lines(spark), Store(spark, store_dir), ["brand_count"]
    )
    ingest_batch("large", LARGE_BATCH)
    ingest_batch("the first lookup divides the tables", build_small_batch("2"))
    rows_read, rows_written = cost(
        lambda: ingest_batch("small", build_small_batch("3"))
    )
    assert 0 < rows_read < len(LARGE_BATCH) / 5 and rows_written == (
        1 if name == "masters" else 2
    )
    assert (
        cost(
            lambda: ingest_batch("of no concern", [make_feed_row("ent_news", "empty")])
        )[1]
        == 0
    )


def test_refresh_reads_and_writes_only_for_changed_company(spark, tmp_path, cost):
    store = Store(spark, tmp_path / "store")
    lookup_tables = table(spark, "industry_tree", []), table(spark, "match_rules", [])
    store.bucket_bytes = 24_576

    def refresh(day: int) -> None:
        export_row = (
            f"exports/ent_brand/2020-11-{day}",
            build_small_batch(str(day))[1]["raw_line"][10:],
        )
        exports = table(spark, "export_lines", [export_row])
        profiles.daily_refresh_job(exports, tmp_path, *lookup_tables, AS_OF, store)

    profiles.profile_job(make_feed(spark, *LARGE_BATCH), *lookup_tables, AS_OF, store)
    refresh(22)
    rows_read, rows_written = cost(lambda: refresh(23))
    assert 0 < rows_read < len(LARGE_BATCH) / 5 and rows_written == 4
    assert store.read("profiles").groupBy("brand_count").count().sort(
        "count"
    ).collect() == [(3, 1), (1, len(COMPANY_IDS) - 1)]


def test_incremental_contact_upsert_avoids_full_scan(spark, tmp_path, cost):
    rows = [
        {"doc_id": ent_id, "ent_id": ent_id, "contact_value": "old"}
        for ent_id in COMPANY_IDS
    ]
    store = Store(spark, tmp_path / "store")
    initial_df = table(spark, "store_contacts", rows)

    def upsert(content: str) -> None:
        lines = make_clean_lines(
            spark,
            make_feed_row("ent_contacts", COMPANY_IDS[7], content, content=content),
        )
        upsert_contacts_job(lines, store, Batch(content), initial_df)

    upsert("first")
    upsert("second")
    rows_read, rows_written = cost(lambda: upsert("third"))
    assert 0 < rows_read < len(COMPANY_IDS) / 10 and rows_written == 4
    assert store.read("contacts").count() == len(COMPANY_IDS) + 3


def test_reading_updated_table_does_not_shuffle_base_data(spark, tmp_path):
    store = Store(spark, tmp_path)
    load_updates.upsert_children_job(make_clean_lines(spark, *LARGE_BATCH), store)
    current_df = load_updates.upsert_children_job(
        make_clean_lines(spark, *build_small_batch("2")), store
    )
    base_plan, broadcast_plan = get_executed_plan(current_df).split(
        "BroadcastExchange", 1
    )
    assert (
        "Exchange" not in base_plan
        and broadcast_plan.count("Exchange hashpartitioning") == 1
    )
    assert current_df.count() == len(COMPANY_IDS) + 1


def test_lookup_splits_part_only_when_buckets_can_be_pruned(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.bucket_bytes = 4096
    base_df = spark.createDataFrame(
        [(ent_id, 0) for ent_id in COMPANY_IDS], "ent_id string, version int"
    )
    updates_df = spark.createDataFrame(
        [(ent_id, 1) for ent_id in COMPANY_IDS[:2]], base_df.schema
    )
    store.commit(
        append=[
            store.write("things", df, keys=["ent_id"]) for df in (base_df, updates_df)
        ]
    )

    assert store.lookup("things", base_df).count() == len(COMPANY_IDS)
    assert store.lookup("things", base_df.limit(0)).isEmpty()
    assert store.superseded_folders() == []
    keys_df = spark.createDataFrame(
        [(COMPANY_IDS[i],) for i in (1, 1, 2)], "ent_id string"
    )
    assert set(store.lookup("things", keys_df).collect()) == {
        (COMPANY_IDS[1], 1),
        (COMPANY_IDS[2], 0),
    }
    assert (
        store.lookup("things", keys_df).count() == 2
        and len(store.superseded_folders()) == 1
    )


def test_large_increment_does_not_rewrite_existing_records(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.bucket_bytes = 8192
    new_rows = [
        make_feed_row("ent_brand", ent_id, "2", day=22) for ent_id in COMPANY_IDS
    ]
    load_updates.merge_records_job(
        make_clean_lines(spark, *LARGE_BATCH), store, Batch("base")
    )
    load_updates.merge_records_job(
        make_clean_lines(spark, *LARGE_BATCH, *new_rows), store, Batch("increment")
    )
    assert store.superseded_folders() == []
    assert store.read("records").count() == len(LARGE_BATCH) + len(new_rows)
    recounted_df = load_updates.recount_job(
        store, [], LARGE_BATCH[0]["load_date"], ["op_scope"]
    )
    assert recounted_df.drop("ent_id").collect() == [(None, 1)] * len(COMPANY_IDS)
