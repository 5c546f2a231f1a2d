"""Tests for the files written by export, tagging, bundle, CSV and delivery jobs."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from firmograph.plans import handovers, transfers
from firmograph.queries import transfers as queries
from firmograph.sources.delivery import (
    FolderReceiver,
    deliver_in_batches,
    read_received,
)
from firmograph.sources.feed_files import read_exports, read_feed
from tests.building import (
    make_clean_lines,
    make_feed,
    make_feed_row,
    november,
    raw,
    table,
)
from tests.comparing import assert_same_rows, parametrize_queries, collect_rows


def read_sorted_lines(folder: Path) -> list[str]:
    file_contents = (path.read_bytes().decode() for path in folder.rglob("part-*"))
    return sorted(
        text for content in file_contents for text in content.split("\n")[:-1]
    )


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_export_uses_document_store_format(spark, tmp_path):
    tender = {"doc_id": "d1", "p_name": "", "bid_text": "secret", "created_at": 5.5}
    tenders = table(spark, "store_bids", [tender, {"doc_id": "undated"}])
    fields = ["p_name", "ent_id", "created_at"]
    snapshot = transfers.export_snapshot_job(
        tenders, "ent_bids", tmp_path, 1605974400, fields
    )

    assert snapshot.collect() == [("d1", None, "", 5.5)]
    assert read_sorted_lines(tmp_path / "exports/ent_bids/2020-11-21") == [
        '{"_id":{"$oid":"d1"},"pName":"","createdAt":5.5}'
    ]
    delta = transfers.export_delta_job(
        tenders, "ent_bids", tmp_path, 1605974400, 1606060800
    )
    assert delta.isEmpty()
    assert len(read_sorted_lines(tmp_path / "exports/ent_bids/2020-11-21")) == 1


def test_tagging_reads_both_layouts_and_overwrites_only_selected_partitions(
    spark, tmp_path
):
    root = tmp_path / "exports" / "with space"
    write(root / "exports/ent/2020-11-29", '{"a":1}\n\nbroken\r\n')
    write(root / "exports/2020-11-30/ent_news.json", '{"b":2}')
    write(root / "exports/ent/2020-11-31", "{}\n")
    write(root / "exports/logs/run.log", "x\ny\n")

    days = transfers.tag_exports_job(read_exports(spark, root), root)
    assert days == [november(29), november(30)]
    assert read_sorted_lines(root / "transform/ent/2020-11-29") == [
        "ent|",
        "ent|broken\r",
        'ent|{"a":1}',
    ]
    assert list(map(json.loads, read_sorted_lines(root / "skipped_files"))) == [
        {"file_path": "exports/ent/2020-11-31", "line_count": 1},
        {"file_path": "exports/logs/run.log", "line_count": 2},
    ]

    write(root / "exports/ent/2020-11-29", "{}\n")
    write(root / "exports/2020-11-30/ent_news.json", "not asked for\n")
    transfers.tag_exports_job(read_exports(spark, root), root, ["ent"])
    assert sorted(read_feed(spark, root).drop("file").collect()) == [
        ("transform/ent/2020-11-29", november(29), "ent|{}"),
        ("transform/ent_news/2020-11-30", november(30), 'ent_news|{"b":2}'),
    ]
    assert read_feed(spark, root, ["ent", "ent_apps"]).count() == 1
    assert read_feed(spark, root, ["ent"], [november(30)]).isEmpty()


def test_snapshot_exports_can_be_tagged(spark, tmp_path):
    tenders = table(spark, "store_bids", [{"doc_id": "d1", "created_at": 1.0}])
    transfers.export_snapshot_job(tenders, "ent_bids", tmp_path, 1605974400)
    transfers.tag_exports_job(read_exports(spark, tmp_path), tmp_path)
    assert read_sorted_lines(tmp_path / "transform/ent_bids/2020-11-21") == [
        'ent_bids|{"_id":{"$oid":"d1"},"createdAt":1.0}'
    ]


def test_loading_collections_preserves_session_config(spark, tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert queries.load_collections_job(session, tables).count() == 4
    assert session.conf.getAll == original_conf


def test_large_raw_bundle_is_split_across_lines_without_data_loss(spark, tmp_path):
    lines = make_feed(
        spark,
        *(make_feed_row("ent", ent_id) for ent_id in ("big", "small", "only masters")),
        *[make_feed_row("ent_news", "big", "same", title="重复")] * 60,
        *[make_feed_row("ent_news", "big orphan", "same")] * 60,
        raw(' [b] | {"entId":"small", "createdAt":"soon"} '),
        raw('ent|noise {"entId":"small"}'),
    )
    summary = handovers.bundle_export_job(
        lines, tmp_path, november(21), piece_bytes=1000
    )
    assert sorted(summary.collect()) == [("big", 2, 61, 1), ("small", 2, 2, 1)]

    *big_chunks, small_chunk = map(
        json.loads, read_sorted_lines(tmp_path / "bundles/2020-11-21")
    )
    assert (
        len(big_chunks) > 3
        and max(len(chunk["bundle"]["ent_news"]) for chunk in big_chunks) < 30
    )
    assert small_chunk["bundle"] == {
        "ent": [{"entId": "small", "tableName": "ent"}],
        "[b]": [{"entId": "small", "createdAt": "soon", "tableName": "[b]"}],
    }
    assert read_sorted_lines(tmp_path / "unparsable/2020-11-21") == [
        'ent|noise {"entId":"small"}'
    ]


def test_large_record_bundle_is_chunked_without_data_loss(spark, tmp_path):
    news = [make_feed_row("ent_news", "big", f"n{i}") for i in range(80)]
    bundles = handovers.record_bundles_job(
        make_clean_lines(spark, make_feed_row("ent", "big"), *news * 2), tmp_path, 300
    )
    chunks = [row.bundle.get("ent_news", []) for row in bundles.collect()]
    assert len(chunks) > 3
    stored_ids = [record["_id"] for chunk in chunks for record in chunk]
    assert sorted(stored_ids) == sorted(f"n{i}" for i in range(80))


def test_csv_export_round_trips_records(spark, tmp_path):
    special_chars = ' say "a,b"\n\\ '
    handovers.csv_export_job(
        make_clean_lines(
            spark,
            make_feed_row("ent", "a", x=special_chars),
            make_feed_row("ent", "b", 名="值"),
        ),
        tmp_path,
    )
    (metadata,) = map(json.loads, read_sorted_lines(tmp_path / "csv/_columns"))
    (path,) = (tmp_path / "csv/folder=ent").glob("part-*")
    with path.open(encoding="utf-8", newline="") as file:
        parsed = list(csv.DictReader(file, metadata["columns"]))
    assert_same_rows(
        parsed,
        [
            {"entId": "a", "x": special_chars, "名": ""},
            {"entId": "b", "x": "", "名": "值"},
        ],
    )


@parametrize_queries(queries.batched_delivery)
def test_each_company_in_report_is_delivered_once(result, sql):
    columns = ["ent_id", "collection_count"]
    assert_same_rows(
        result.select(columns), sql.table("count_report_job").select(columns)
    )


def test_delivery_respects_batch_size_and_is_idempotent(spark, tmp_path):
    df = spark.range(200).selectExpr("string(id) AS key", "timestamp_seconds(id) AS at")
    receiver = FolderReceiver(tmp_path.as_uri())
    deliver_in_batches(df, "key", receiver, batch_size=3)
    first_delivery = collect_rows(read_received(spark, receiver, df.schema))
    batch_sizes = Counter(row["batch_id"] for row in first_delivery)
    assert all(
        1 <= row["batch_size"] == batch_sizes[row["batch_id"]] <= 3
        for row in first_delivery
    )
    assert_same_rows(
        [{"key": row["key"], "at": row["at"]} for row in first_delivery], df
    )

    second_receiver = FolderReceiver((tmp_path / "_second").as_uri())
    for target in (receiver, second_receiver):
        deliver_in_batches(df.repartition(3), "key", target, batch_size=3)
        assert_same_rows(read_received(spark, target, df.schema), first_delivery)


def test_task_retry_does_not_deliver_duplicates(spark, tmp_path):
    receiver = FolderReceiver(tmp_path.as_uri())

    def flaky_receiver(batch_id: str, rows: list[dict]) -> None:
        receiver(batch_id, rows)
        if batch_id.endswith("2") and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    deliver_in_batches(spark.range(200), "id", flaky_receiver, batch_size=3)
    received_df = read_received(spark, receiver, spark.range(0).schema)
    assert_same_rows(received_df.select("id"), spark.range(200))


def test_empty_input_sends_no_batches(spark, tmp_path):
    receiver = FolderReceiver((tmp_path / "received").as_uri())
    deliver_in_batches(spark.range(0), "id", receiver, batch_size=3)
    assert read_received(spark, receiver, spark.range(0).schema).isEmpty()
    with pytest.raises(ValueError):
        deliver_in_batches(spark.range(1), "id", receiver, batch_size=0)
