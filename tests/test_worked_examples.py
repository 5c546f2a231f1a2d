"""Test documents, upserts and reports against manually calculated expected results."""

from datetime import date

from firmograph.operators import company_reports, deltas, documents, upserts
from firmograph.operators.search import search
from tests.building import make_clean_lines, make_feed_row, november, table

COMPANY = make_feed_row("ent", "a")


def test_text_documents_rename_strip_and_omit_fields(spark):
    lines_df = make_clean_lines(
        spark,
        COMPANY,
        make_feed_row("ent_a_taxpayer", "a", "1", year=2019, Grade="A"),
        make_feed_row(
            "ent_cert", "a", "2", certType="甲", certNo=" ", pubDate="2019-02-30 08:00"
        ),
        make_feed_row("ent_court_notice", "a", "3", caseDesc="一 二\\r\\n三\r\n四"),
        *[make_feed_row("ent_trademark", "a", "4", name="标", propertyEndDate="soon")]
        * 2,
        make_feed_row("ent_news", "a", "5", title="题", content="not indexed"),
        make_feed_row("ent_news", "no master", "6", title="题"),
    )
    document_rows = documents.text_documents(
        lines_df, documents.TEXT_DOCUMENTS
    ).collect()
    assert sorted((row.doc_id, row.fields) for row in document_rows) == [
        ("1", [("taxAYear", "2019")]),
        ("2", [("certType", "甲"), ("pubDate", "2019-03-02")]),
        ("3", [("caseDesc", "一二三四")]),
        ("4", [("tmName", "标")]),
        ("5", [("newsTitles", "题")]),
    ]


def test_typed_documents_convert_and_derive_fields(spark):
    lines_df = make_clean_lines(
        spark,
        COMPANY,
        make_feed_row(
            "ent_apps",
            "a",
            "1",
            appName="用",
            appFraction="4.50",
            appDownloadCount="3.0",
        ),
        make_feed_row(
            "ent_software", "a", "2", name="件", pubDate="2020-01-02", summary="述"
        ),
        make_feed_row("ent_bids", "a", "3", category="土地"),
        make_feed_row("ent_bids", "a", "4", category="别的", pubTime="2020/01/02"),
        make_feed_row(
            "ent_website", "a", "5", mSolution=1, mUser="1", mCase=0, ip="192.0.2.1"
        ),
    )
    documents_df = documents.typed_documents(
        lines_df, "ent_apps", "ent_software", "ent_bids", "ent_website"
    )
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in documents_df.orderBy("doc_id")
        .drop("index_name", "doc_id", "ent_id")
        .collect()
    ]
    assert non_null_fields == [
        {"app_names": "用", "app_fraction": 4.5},
        {"app_names": "件", "summary": "述", "app_upgrade_time": date(2020, 1, 2)},
        {"category": "土地", "bids_category": "土地"},
        {"category": "别的", "bids_category": "其他"},
        {"ip_address": "192.0.2.1", "index_layout": "注册登录,解决方案"},
    ]


def test_deduplicates_natural_keys_by_load_date_then_timestamp_then_id(spark):
    lines_df = make_clean_lines(
        spark,
        make_feed_row(
            "ent_brand", "a", "newer but loaded earlier", 21, name="甲", updatedAt=99
        ),
        make_feed_row("ent_brand", "a", "untimed", 22, name="甲"),
        *(
            make_feed_row("ent_brand", "a", doc_id, 22, name="甲", createdAt=5)
            for doc_id in "12"
        ),
        make_feed_row("ent_apps", "a", "3", appName="用"),
        make_feed_row("ent_apps", "a", "no first key field", appStores="店"),
        make_feed_row("ent_punishment", "a", "4", caseId="c", publicDate="2020-01-02"),
        make_feed_row("ent_patent", "a", "no required name", pubNo="p"),
        make_feed_row("ent_bids", "a", "no natural key", pName="项"),
    )
    latest_df = upserts.latest_children(upserts.get_keyed_children(lines_df)).select(
        "doc_id", "natural_key"
    )
    assert sorted(latest_df.collect()) == [
        ("2", "甲"),
        ("3", "用|"),
        ("4", "|2020-01-02"),
    ]


def test_website_upsert_updates_first_stored_row_and_merges_icp_filings(spark):
    rows = [
        {"doc_id": doc_id, "ent_id": "a", "icp_list": [("y", None)]}
        for doc_id in ("2", "1")
    ]
    lines_df = make_clean_lines(
        spark,
        make_feed_row(
            "ent_website",
            "a",
            "3",
            22,
            domainTitle="旧",
            icpList=[{"icp": "x"}, {"icp": "y"}],
        ),
        make_feed_row("ent_website", "a", "4", 23, domainTitle="新"),
        make_feed_row("ent_website", "a", "untitled", 24, icpList=[{"icp": "z"}]),
        make_feed_row("ent_website", "b", "5", 22, domainTitle="站"),
    )
    stored_df = table(spark, "store_websites", rows)
    changes_df = upserts.build_website_changes(lines_df)
    merged_df = upserts.upsert_merging_lists(stored_df, changes_df, ["ent_id"])
    assert sorted(
        merged_df.select("doc_id", "domain_title", "icp_list.icp", "action").collect()
    ) == [
        ("1", "新", ["x", "y"], "updated"),
        ("2", None, ["y"], "kept"),
        ("5", "站", [], "inserted"),
    ]


def test_new_app_version_replaces_previous_contribution_to_metrics(spark):
    lines_df = make_clean_lines(
        spark,
        make_feed_row("ent_apps", "a", "1", 21, appFraction=4, appDownloadCount=10),
        make_feed_row("ent_apps", "a", "2", 22, appFraction="none", appDownloadCount=5),
        make_feed_row("ent_apps", "a", "1", 24, appFraction=3),
        make_feed_row("ent_apps", "not indexed", "3", 24, appFraction=1),
    )
    index_df = table(spark, "company_index", [{"ent_id": "a"}] * 2)
    assert sorted(
        deltas.app_figures(deltas.app_versions(lines_df, index_df)).collect()
    ) == [
        ("a", november(21), 1, 4, 10),
        ("a", november(22), 2, 2, 15),
        ("a", november(24), 2, 1.5, 15),
    ]


def test_only_a_strictly_later_event_replaces_the_funding_stage(spark):
    events = [
        (21, "A", 5),
        (21, "B", 5),
        (22, "C", 5),
        (23, "seed", 1),
        (24, "D", 6),
        (25, "", 9),
    ]
    rows = (
        make_feed_row(
            "ent_funding_event",
            "a",
            None,
            load_day,
            stag=stage,
            pubDate=f"2020-01-0{event_day}",
        )
        for load_day, stage, event_day in events
    )
    index_df = table(spark, "company_index", [{"ent_id": "a"}])
    stages_df = deltas.funding_stages(
        deltas.funding_events(make_clean_lines(spark, *rows), index_df)
    )
    assert stages_df.orderBy("load_date").select("stag", "replaced").collect() == [
        ("B", True),
        ("B", False),
        ("B", False),
        ("D", True),
    ]


def test_search_matches_all_terms_and_counts_total_hits_before_limit(spark):
    rows = [
        ("4", "皖", 0),
        ("2", "皖", 0),
        ("3", "皖", 0),
        ("1", "皖", 1),
        ("0", None, 0),
    ]
    index_df = spark.createDataFrame(
        rows, "index_id string, reg_prov string, no_mobile int"
    )
    hits_df = search(
        index_df, index_df.selectExpr("reg_prov", "0 AS no_mobile"), "index_id", 2
    )
    assert sorted(hits_df.select("index_id", "hit_rank", "total_hits").collect()) == [
        ("2", 1, 3),
        ("3", 2, 3),
    ]


def test_index_drift_reports_missing_orphaned_and_stale_companies(spark):
    schema = "ent_id string, ent_name string, reg_prov string"
    rows = [
        ("same", "名", None),
        ("twice", "名", "皖"),
        ("twice", "名", None),
        ("gone", None, None),
    ]
    masters_df = spark.createDataFrame([*rows[:2], ("new", None, None)], schema)
    drift_df = company_reports.index_drift(
        spark.createDataFrame(rows, schema), masters_df
    )
    assert sorted(drift_df.collect()) == [
        ("gone", "no_master", 1, []),
        ("new", "not_indexed", 0, []),
        ("same", "current", 1, []),
        ("twice", "stale", 2, ["reg_prov"]),
    ]


def test_market_summary_rolls_up_cells_to_sector_and_grand_totals(spark):
    rows = [
        ("农业,种植", "皖", "存续", 0, 1, 1, 2, 0, 10, "人民币"),
        ("农业", None, "注销", 1, 1, 1, 0, 1, 5, "人民币"),
        (None, "皖", None, 1, 1, 0, None, 0, 7, "美元"),
    ]
    profiles_df = spark.createDataFrame(rows, company_reports.MARKET_COLUMNS)
    assert sorted(company_reports.market_summary(profiles_df).collect()) == [
        ("cell", "unknown", "皖", 1, 1, 1, 0, 0, None),
        ("cell", "农业", "unknown", 1, 0, 0, 0, 1, 5),
        ("cell", "农业", "皖", 1, 1, 1, 1, 0, 10),
        ("sector", "unknown", "all", 1, 1, 1, 0, 0, None),
        ("sector", "农业", "all", 2, 1, 1, 1, 1, 15),
        ("total", "all", "all", 3, 2, 2, 1, 1, 15),
    ]
