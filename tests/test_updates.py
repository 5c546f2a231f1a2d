"""Tests that split, replayed or interrupted loads produce the same stored state."""

import pytest

from firmograph.operators.deltas import COUNTER_METRICS
from firmograph.operators.metric_catalog import recount_metrics
from firmograph.operators.records import filter_loaded_after, filter_loaded_until
from firmograph.operators.upserts import accumulate_counters, get_counter_columns
from firmograph.plans import index_updates, load_updates
from firmograph.queries import inputs
from firmograph.sources.scratch import materialize
from firmograph.sources.store import Batch, Store
from firmograph.sources.tables import INDEX_COUNTERS, INDEX_FLAGS, read_table
from tests.building import (
    AS_OF,
    make_clean_lines,
    make_feed,
    make_feed_row,
    november,
    table,
)
from tests.comparing import assert_same_rows

LOAD_JOBS = {
    "masters": lambda lines, index, store: load_updates.upsert_masters_job(
        lines, store
    ),
    "children": lambda lines, index, store: load_updates.upsert_children_job(
        lines, store
    ),
    "documents": load_updates.patch_documents_job,
    "apps": load_updates.app_figures_job,
    "funding": load_updates.funding_stages_job,
}


class FailBeforeCommitStore(Store):
    """Store that raises just before committing the November 23 load."""

    def commit(self, *batches, **parts):
        if Batch.of_loads(november(23)) in batches:
            raise InterruptedError
        super().commit(*batches, **parts)


class AlwaysCompactStore(Store):
    """Store that forces compaction by lowering the threshold to one part."""

    def fold(self, *args):
        super().fold(*args, max_parts=1)


@pytest.fixture(scope="module")
def lines(spark, tables):
    return materialize(inputs.load_clean_lines(spark, tables), "test-lines")


@pytest.fixture(scope="module")
def index(spark, tables):
    return inputs.index(spark, tables)


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_job_resumes_from_first_uncommitted_load(spark, tmp_path, lines, index, name):
    job = LOAD_JOBS[name]
    lines = lines.filter(
        "collection IN ('ent', 'ent_apps', 'ent_funding_event', 'ent_court_notice')"
    )
    with pytest.raises(InterruptedError):
        job(lines, index, FailBeforeCommitStore(spark, tmp_path / "stepwise"))
    assert Store(spark, tmp_path / "stepwise").applied_loads() == [
        november(21),
        november(22),
    ]

    job(
        filter_loaded_until(lines, november(25)),
        index,
        AlwaysCompactStore(spark, tmp_path / "stepwise"),
    )
    job(lines, index, Store(spark, tmp_path / "stepwise"))
    replayed_df = job(
        filter_loaded_after(lines, november(27)),
        index,
        Store(spark, tmp_path / "stepwise"),
    )
    assert_same_rows(replayed_df, job(lines, index, Store(spark, tmp_path / "at once")))


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_late_arriving_data_matches_full_rebuild(spark, tmp_path, lines, index, name):
    job = LOAD_JOBS[name]
    store = Store(spark, tmp_path / "late")
    lines = lines.filter("collection IN ('ent', 'ent_apps', 'ent_funding_event')")
    is_late = "xxhash64(record_id) % 3 = 0 OR load_date = DATE '2020-11-22'"
    job(lines.filter(f"NOT ({is_late})"), index, store)
    result = job(lines.filter(is_late), index, store)
    assert_same_rows(result, job(lines, index, Store(spark, tmp_path / "at once")))


def test_new_documents_increment_every_profile_counter(spark, tmp_path):
    simple_collections = "brand cert copyrights ecommerce funding_event goods licence patent punishment software"
    first_rows = [
        make_feed_row(f"ent_{name}", "a", doc_id)
        for name in simple_collections.split()
        for doc_id in ("1", "1", None)
    ]
    first_rows += [
        make_feed_row("ent_patent", "a", "known"),
        make_feed_row("ent_abnormal_opt", "a", "1", abntime="2020-01-01"),
        make_feed_row(
            "ent_abnormal_opt", "a", "2", abntime="2020-01-01", remDate="2020-02-01"
        ),
        make_feed_row("ent_invest_company", "a", "1", brunch="分", isBrunch=1),
        *(
            make_feed_row("ent_contacts", "a", str(type_code), type=type_code)
            for type_code in (1, 2, 6)
        ),
        *(
            make_feed_row("ent_new_media", "a", str(n), type=type_code)
            for n, type_code in enumerate((1, 2, 2, 2))
        ),
        make_feed_row("ent_apps", "a", "1", appDownloadCount=70),
        make_feed_row("ent_apps", "a", "2", appDownloadCount="many"),
        make_feed_row("ent_recruit", "a", "1", num=5),
        make_feed_row("ent_recruit", "a", "2"),
        make_feed_row("ent_website", "a", "1", icpList=[{"icp": "x"}, {"icp": "y"}]),
    ]
    second_rows = [
        make_feed_row("ent_apps", "a", "1", appDownloadCount=90),
        make_feed_row("ent_recruit", "a", "1", num=2),
    ]
    incremented_by_one = "abnormal branch brand cert cr ec_shop financing goods lic patent punishment sr wechat"
    increments = dict.fromkeys(incremented_by_one.split(), 1) | dict.fromkeys(
        ["app", "contact", "icp", "post"], 2
    )
    increments |= {"weibo_org": 3, "recruit": 6, "app_download": 90}

    store = Store(spark, tmp_path)
    index = spark.range(1).selectExpr(
        "'a' AS ent_id", *(f"100L AS {name}" for name in COUNTER_METRICS)
    )
    base_df = make_clean_lines(spark, make_feed_row("ent_patent", "a", "known"))
    index_updates.register_base_documents(base_df, store, COUNTER_METRICS)
    for name, rows in (("first", first_rows), ("second", second_rows)):
        batch = make_clean_lines(spark, *rows)
        updated_df = index_updates.child_increment_job(
            batch, COUNTER_METRICS, store, Batch(name), index
        )
    expected = {f"{name}_count": 100 + amount for name, amount in increments.items()}
    assert_same_rows(updated_df.drop("ent_id"), [expected])


def test_documents_are_counted_once_across_overlapping_batches(
    spark, tmp_path, sql, lines, index
):
    store = Store(spark, tmp_path)
    columns = ["cert_type", *INDEX_COUNTERS, *INDEX_FLAGS]
    index_updates.register_base_documents(
        filter_loaded_until(lines, november(21)), store, columns
    )
    for name, cutoff_day in (("late", 24), ("all", 21), ("all", 21)):
        batch = filter_loaded_after(lines, november(cutoff_day))
        updated_df = index_updates.child_increment_job(
            batch, columns, store, Batch(name), index
        )
    for expected in map(sql.table, ("delta_counters", "delta_flags")):
        assert_same_rows(updated_df.select(expected.column_names), expected)
    assert_same_rows(updated_df.drop(*columns), index.drop(*columns))


@pytest.mark.parametrize("name", ["contacts", "websites"])
def test_upsert_is_idempotent(spark, tmp_path, tables, lines, name):
    job = getattr(index_updates, f"upsert_{name}_job")
    store = Store(spark, tmp_path)
    batch = filter_loaded_after(lines, november(21))
    first_result = job(
        batch, store, Batch("first"), read_table(spark, tables, f"store_{name}")
    )
    assert_same_rows(
        job(batch, store, Batch("under another name")).drop("action"),
        first_result.drop("action"),
    )


def test_second_increment_updates_previously_inserted_company(spark, tmp_path):
    store = Store(spark, tmp_path)
    empty_index = table(spark, "company_index", [])
    lookup_tables = table(spark, "industry_tree", []), table(spark, "match_rules", [])
    first_batch = make_feed(
        spark,
        make_feed_row("ent", "a", entName="旧名", legalName="甲"),
        make_feed_row("ent_brand", "a", "b1"),
    )
    second_batch = make_feed(spark, make_feed_row("ent", "a", entName="新名"))
    for name, batch in (
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
    ):
        index = index_updates.increment_job(
            batch, *lookup_tables, AS_OF, store, Batch(name), empty_index
        )
    updated_df = index.select(
        "index_id", "action", "ent_name", "legal_name", "brand_count"
    )
    assert updated_df.collect() == [("a", "updated", "新名", None, 1)]


def test_retried_batch_is_not_double_counted(spark, tmp_path):
    store = Store(spark, tmp_path)
    index = spark.createDataFrame(
        [("i", "a", 2)], "index_id string, ent_id string, brand_count bigint"
    )
    batch = make_clean_lines(
        spark, make_feed_row("ent", "a"), make_feed_row("ent_brand", "a", "b1")
    )
    for _ in range(2):
        result = index_updates.accumulate_counters_job(
            batch, AS_OF, store, Batch("day"), index
        )
    assert result.first().brand_count == 3


def test_domain_age_is_overwritten_not_accumulated(spark):
    schema = "ent_id string, ill_count int, icp_count int, domain_age_count int, salary_avg double"
    existing_df = spark.createDataFrame([("a", 1, 1, 5, 9.0)], schema)
    updates_df = spark.createDataFrame([("a", 7, 2, 6, None)], schema)
    assert get_counter_columns(existing_df.columns) == [
        "icp_count",
        "domain_age_count",
        "salary_avg",
    ]
    assert accumulate_counters(existing_df, updates_df).collect() == [
        ("a", 1, 3, 6, 9.0, True)
    ]


def test_merging_existing_records_adds_no_duplicates(spark, tmp_path):
    store = Store(spark, tmp_path)
    shop = {"collection": "ent_ecommerce", "company": "a", "shopName": "店"}
    base_df = make_clean_lines(
        spark,
        make_feed_row("ent", "a", entName="旧名", dom="旧址"),
        make_feed_row(doc="s1", **shop),
    )
    incremental_df = make_clean_lines(
        spark,
        make_feed_row("ent", "a", day=22, entName="新名", dom="新址"),
        *(make_feed_row(doc=doc_id, day=22, **shop) for doc_id in ("s1", "s2")),
    )
    for name, batch in (
        ("base", base_df),
        ("later", incremental_df),
        ("later, under another name", incremental_df),
    ):
        load_updates.merge_records_job(batch, store, Batch(name))
    metrics = recount_metrics(AS_OF).values()
    recounted = load_updates.recount_job(store, metrics, november(21)).first()

    assert store.read("records").count() == 4
    assert (recounted.ent_name, recounted.dom) == ("旧名", "新址")
    assert (recounted.added_records, recounted.ec_shop_count, recounted.no_prmt) == (
        1,
        1,
        1,
    )
