"""Tests for late-arriving feed files, partial deliveries and multiple ingestion paths."""

from pathlib import Path

import pytest

from firmograph.plans import deliveries, ingest
from firmograph.plans.deliveries import apply_deliveries_job
from firmograph.sources.feed_files import read_feed
from firmograph.sources.store import Store
from tests.building import make_feed_row, raw, table
from tests.comparing import assert_same_rows
from tests.test_command_line import run
from tests.test_scale import get_executed_plan


class FailBeforeCommitStore(Store):
    """Store that simulates a job failure just before the commit."""

    def commit(self, *batches, **parts):
        raise InterruptedError


def write_delivery_file(root: Path, name: str, *rows: dict) -> None:
    """Write rows to a feed or export file, stripping collection tags for exports."""
    lines = (
        row["raw_line"].split("|", name.startswith("exports"))[-1] + "\n"
        for row in rows
    )
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_text("".join(lines), "utf-8")


def read_rejected_file_paths(spark, folder: Path) -> list[str]:
    rows = (
        spark.read.schema("file string").parquet(str(folder / "quarantine")).collect()
    )
    return sorted(row.file.removeprefix("transform/") for row in rows)


def test_each_run_applies_and_reports_only_new_files(spark, tmp_path):
    def run_job() -> list[tuple]:
        return sorted(
            apply_deliveries_job(tmp_path, Store(spark, tmp_path / "store")).collect()
        )

    brands = [
        make_feed_row("ent_brand", "a", "2", name="甲"),
        make_feed_row("ent_brand", "empty"),
    ]
    write_delivery_file(
        tmp_path,
        "transform/ent/2020-11-23/one",
        make_feed_row("ent", "a", entName="名", updatedAt=9),
    )
    write_delivery_file(tmp_path, "transform/ent_brand/2020-11-23/one", *brands * 2)
    assert run_job() == [(1, "ent", 1, 0, 1, 1, 0), (1, "ent_brand", 2, 2, 1, 1, 0)]

    older_version = make_feed_row("ent", "a", entName="旧", dom="址", updatedAt=1)
    write_delivery_file(
        tmp_path,
        "transform/ent/2020-11-23/late [1]+ %41",
        older_version,
        make_feed_row("ent", None),
    )
    write_delivery_file(
        tmp_path,
        "transform/ent_brand/2020-11-22",
        make_feed_row("ent_brand", "a", "9", name="甲"),
    )
    write_delivery_file(
        tmp_path,
        "transform/ent_news/2020-11-23/one",
        make_feed_row("ent_news", "a", title="题"),
    )
    with pytest.raises(InterruptedError):
        apply_deliveries_job(tmp_path, FailBeforeCommitStore(spark, tmp_path / "store"))
    report = run_job()
    assert report[2:] == [
        (2, "ent", 1, 1, 1, 0, 1),
        (2, "ent_brand", 1, 2, 1, 0, 0),
        (2, "ent_news", 1, 0, 1, 1, 0),
    ]
    assert read_rejected_file_paths(spark, tmp_path / "store") == [
        "ent/2020-11-23/late [1]+ %41",
        *["ent_brand/2020-11-23/one"] * 2,
    ]
    files = sorted(tmp_path.rglob("*"))
    assert run_job() == report and sorted(tmp_path.rglob("*")) == files


def test_run_scans_only_delivered_collections(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path / "store")
    materialize = deliveries.materialize
    plans = {"held": [], "read": []}

    def materialize_spy(df, label, *args, **kwargs):
        if label in plans:
            plans[label].append(get_executed_plan(df))
        return materialize(df, label, *args, **kwargs)

    def write_and_apply(name: str, *rows: dict) -> list[tuple]:
        write_delivery_file(tmp_path, f"transform/any/2020-11-23/{name}", *rows)
        return sorted(apply_deliveries_job(tmp_path, store).collect())

    for module in (deliveries, ingest):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    write_and_apply(
        "one",
        make_feed_row("ent", "a"),
        make_feed_row("ent", None),
        make_feed_row("ent_brand", "a", "1", name="甲"),
    )
    write_and_apply("two", make_feed_row("ent_news", "a", "1", title="题"))
    assert plans["held"] == []
    assert write_and_apply("three", make_feed_row("ent_brand", "a", "2", name="甲"))[
        -3:
    ] == [
        (3, "ent", 0, 1, 1, 0, 0),
        (3, "ent_brand", 1, 0, 1, 0, 1),
        (3, "ent_news", 0, 0, 1, 0, 0),
    ]
    (lookup_plan,) = plans["held"]
    assert "PartitionFilters: [isnotnull(collection" in lookup_plan
    assert len(plans["read"]) == 2 and not any(
        "FileScan" in plan for plan in plans["read"]
    )


def test_records_run_for_invalid_lines_but_not_for_empty_file(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    brand = make_feed_row("ent_brand", "a", name="甲")
    # The malformed lines and the invalid date are synthetic test data.
    rows_by_file = {
        "ent/2020-11-22/empty": [],
        "ent/2020-11-22/misfiled": [
            brand,
            brand,
            make_feed_row("ent_brand", "a"),
            make_feed_row("ent_brand", None),
        ],
        "ent/2020-13-45/odd": [
            raw(""),
            raw("ent|{"),
            make_feed_row("other", "a"),
            make_feed_row("ent_brand", " "),
        ],
    }
    for name, rows in rows_by_file.items():
        write_delivery_file(tmp_path, f"transform/{name}", *rows)
        report = apply_deliveries_job(tmp_path, store)
    assert sorted(report.collect()) == [
        (1, "ent_brand", 3, 1, 1, 1, 0),
        (2, "ent_brand", 0, 2, 1, 0, 0),
    ]
    assert (
        store.read("masters").isEmpty()
        and len(read_rejected_file_paths(spark, tmp_path / "store")) == 4
    )


def test_prunes_collections_only_when_partitioned_by_collection(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = spark.sql("SELECT 'a' AS ent_id, 'held' AS collection")
    store.commit(append=[store.write("things", df, ["collection"])])
    assert store.may_hold("things", "collection", ["held", "other"]) == ["held"]
    store.commit(append=[store.write("things", df)])
    assert store.may_hold("things", "collection", ["held", "other"]) == [
        "held",
        "other",
    ]


def test_ingests_new_collections_and_files_for_processed_date(spark, tmp_path):
    row_by_file = {
        "ent_brand/2020-11-22/one": make_feed_row("ent_brand", "a", "1", name="甲"),
        "ent_news/2020-11-22/one": make_feed_row("ent_news", "a", "2", title="题"),
        "ent_brand/2020-11-22/two": make_feed_row("ent_brand", "a", "3", name="甲"),
    }
    for name, row in row_by_file.items():
        write_delivery_file(tmp_path, f"transform/{name}", row)
        run(spark, "upsert-children", feed=tmp_path, store=tmp_path / "store")
    stored = (
        Store(spark, tmp_path / "store").read("children").select("collection", "doc_id")
    )
    assert sorted(stored.collect()) == [("ent_brand", "3"), ("ent_news", "2")]


def test_late_file_does_not_overwrite_newer_load_and_jobs_share_quarantine(
    spark, tmp_path
):
    def upsert(name: str, *load_dates: str) -> None:
        options = {
            "feed": tmp_path,
            "store": tmp_path,
            "initial": tmp_path / f"no {name}",
        }
        run(spark, f"upsert-{name}", dates=list(load_dates), **options)

    for name in ("contacts", "websites"):
        table(spark, f"store_{name}", []).write.parquet(str(tmp_path / f"no {name}"))
    contacts_dir = "transform/ent_contacts"
    write_delivery_file(
        tmp_path,
        f"{contacts_dir}/2020-11-22/one",
        make_feed_row("ent_contacts", "empty"),
    )
    write_delivery_file(
        tmp_path,
        f"{contacts_dir}/2020-11-23/one",
        make_feed_row("ent_contacts", "a", content="x", type=2),
    )
    write_delivery_file(
        tmp_path,
        "transform/ent_website/2020-11-22/one",
        make_feed_row("ent_website", "empty"),
    )
    upsert("contacts", "2020-11-22", "2020-11-23")
    upsert("websites", "2020-11-22")
    late_rows = (
        make_feed_row("ent_contacts", "a", content=content, type=1) for content in "xy"
    )
    write_delivery_file(tmp_path, f"{contacts_dir}/2020-11-22/two", *late_rows)
    upsert("contacts", "2020-11-22")

    stored = (
        Store(spark, tmp_path).read("contacts").select("contact_value", "contact_type")
    )
    assert sorted(stored.collect()) == [("x", 2), ("y", 1)]
    assert read_rejected_file_paths(spark, tmp_path) == [
        "ent_contacts/2020-11-22/one",
        "ent_website/2020-11-22/one",
    ]


def test_clean_rerun_clears_quarantine_only_for_reprocessed_dates(spark, tmp_path):
    for day in (22, 23):
        write_delivery_file(
            tmp_path, f"transform/ent/2020-11-{day}/one", make_feed_row("ent", "empty")
        )
    run(spark, "validate", feed=tmp_path, output=tmp_path)
    write_delivery_file(
        tmp_path, "transform/ent/2020-11-22/one", make_feed_row("ent", "mended")
    )
    run(spark, "validate", feed=tmp_path, output=tmp_path, dates="2020-11-22")
    assert read_rejected_file_paths(spark, tmp_path) == ["ent/2020-11-23/one"]


def test_accumulate_counters_rejects_late_arriving_file(spark, tmp_path, tables):
    options = {
        "feed": tmp_path,
        "store": tmp_path,
        "initial": f"{tables}/company_index.parquet",
    }
    write_delivery_file(
        tmp_path, "transform/ent/2020-11-22/one", make_feed_row("ent", "a")
    )
    run(spark, "accumulate-counters", dates="2020-11-22", as_of="2020-12-01", **options)
    write_delivery_file(
        tmp_path,
        "transform/ent_brand/2020-11-22/one",
        make_feed_row("ent_brand", "a", "1"),
    )
    with pytest.raises(SystemExit, match="came after its load"):
        run(
            spark,
            "accumulate-counters",
            dates="2020-11-22",
            as_of="2020-12-01",
            **options,
        )


def test_exports_are_tagged_exactly_once_across_batch_and_streaming(spark, tmp_path):
    write_delivery_file(tmp_path, "exports/ent/2020-11-22", make_feed_row("ent", "a"))
    run(spark, "tag-exports", exports=tmp_path, feed=tmp_path)
    write_delivery_file(
        tmp_path, "exports/2020-11-22/ent.json", make_feed_row("ent", "b")
    )
    run(spark, "stream-tag-exports", exports=tmp_path, feed=tmp_path)
    tagged = sorted(read_feed(spark, tmp_path).collect())
    assert [row.raw_line for row in tagged] == [
        'ent|{"entId":"a"}',
        'ent|{"entId":"b"}',
    ]
    run(spark, "tag-exports", exports=tmp_path, feed=tmp_path)
    assert sorted(read_feed(spark, tmp_path).collect()) == tagged


def test_daily_refresh_ingests_late_exports_without_reingesting_lines(
    spark, tmp_path, tables
):
    lookup_tables = {"tree": "industry_tree", "rules": "match_rules"}
    options = {
        option: f"{tables}/{name}.parquet" for option, name in lookup_tables.items()
    }
    options |= {"feed": tmp_path, "as_of": "2020-12-01"}
    write_delivery_file(
        tmp_path,
        "exports/ent/2020-11-21",
        make_feed_row("ent", "a"),
        make_feed_row("ent", "b"),
    )
    run(spark, "tag-exports", exports=tmp_path, feed=tmp_path)
    run(spark, "build-profiles", store=tmp_path / "daily", **options)
    for name in ("ent_goods", "ent_brand"):
        write_delivery_file(
            tmp_path, f"exports/{name}/2020-11-29", make_feed_row(name, "a", "1")
        )
        run(
            spark,
            "daily-refresh",
            exports=tmp_path,
            store=tmp_path / "daily",
            **options,
        )
    run(spark, "build-profiles", store=tmp_path / "fresh", **options)

    daily_store = Store(spark, tmp_path / "daily")
    assert daily_store.read("lines").count() == 4
    assert daily_store.read("refreshed")[
        "ent_id", "new_lines", "brand_count"
    ].collect() == [("a", 1, 1)]
    assert_same_rows(
        daily_store.read("profiles"), Store(spark, tmp_path / "fresh").read("profiles")
    )
