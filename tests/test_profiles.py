"""Tests for the full profile and its downstream jobs, compared with each component's reference SQL."""

import json
from decimal import Decimal

import pytest

from firmograph.operators.company_reports import count_matrix, count_report
from firmograph.operators.deltas import COUNTER_METRICS
from firmograph.operators.profiles import (
    PROFILE_COLUMNS,
    UNSOURCED_FLAGS,
    build_company_profiles,
)
from firmograph.plans import profiles
from firmograph.queries import companies, increments, metrics, reports, statements
from firmograph.sources.feed_files import read_feed
from firmograph.sources.store import Store
from firmograph.sources.tables import (
    INDEX_COUNTERS,
    INDEX_FLAGS,
    INDEX_REGISTRY_COLUMNS,
)
from tests.building import AS_OF, make_clean_lines, make_feed, make_feed_row, table
from tests.comparing import (
    SqlTables,
    assert_same_rows,
    collect_by_key,
    parametrize_queries,
    collect_rows,
)

PROFILE_COMPONENTS = (
    "master_typed",
    "company_industry",
    "company_products",
    "company_org_type",
    "company_tags",
    *(
        "metrics_standing",
        "metrics_risk",
        "metrics_apps",
        "metrics_certificates",
        "metrics_contacts",
    ),
    "metrics_commerce",
    "metrics_funding",
    "metrics_media",
    "metrics_intellectual_property",
    "metrics_recruiting",
    "metrics_website",
)


def get_expected_profiles(sql: SqlTables) -> dict[str, dict]:
    merged = {}
    for component in PROFILE_COMPONENTS:
        for row in sql.rows(component):
            profile_fields = {
                name: row[name] for name in row if name in ("ent_id", *PROFILE_COLUMNS)
            }
            merged.setdefault(row["ent_id"], {}).update(profile_fields)
    advertiser_ids = {
        row["ent_id"]
        for row in sql.rows("count_report_job")
        if any(child["collection"] == "ent_promotion" for child in row["children"])
    }
    for ent_id, row in merged.items():
        row["no_prmt"] = int(ent_id not in advertiser_ids)
        row["no_weibo_org"] = int(not row["weibo_org_count"])
    return merged


@pytest.fixture(scope="module")
def increment_profiles(tables) -> dict[str, dict]:
    increment_query = "SELECT * FROM original WHERE load_date > DATE '2020-11-21'"
    return get_expected_profiles(SqlTables(tables, feed_lines=increment_query))


@pytest.fixture(scope="module")
def index(sql) -> list[dict]:
    return collect_rows(
        sql.connection.sql("SELECT * FROM company_index").to_arrow_table()
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    tree = table(
        spark, "industry_tree", [("A", 1, None, "农业"), ("01", 2, "A", "种植")]
    )
    return tree, table(spark, "match_rules", [(1, "source_site", "B2B", "示例网")])


@parametrize_queries(companies.company_profile_job)
def test_profile_matches_merged_components(result, sql):
    expected = list(get_expected_profiles(sql).values())
    assert result.column_names == ["ent_id", *PROFILE_COLUMNS]
    assert_same_rows(result.select(list(expected[0])), expected)


@parametrize_queries(increments.increment_job)
def test_increment_upserts_registry_values_and_preserves_counters(
    result, index, increment_profiles
):
    updated_columns = (
        *INDEX_REGISTRY_COLUMNS,
        "products",
        "updated_at",
        "industry_category",
        "agent_type",
    )
    expected = []
    for row in index:
        if profile := increment_profiles.get(row["ent_id"]):
            expected.append(
                row
                | {name: profile[name] for name in updated_columns}
                | {"action": "updated"}
            )
        else:
            expected.append(
                row | {"industry_category": None, "agent_type": None, "action": "kept"}
            )
    for ent_id in increment_profiles.keys() - {row["ent_id"] for row in index}:
        profile = increment_profiles[ent_id] | {
            "index_id": ent_id,
            "action": "inserted",
        }
        expected.append({name: profile[name] for name in expected[0]})
    assert_same_rows(result, expected)


@parametrize_queries(increments.accumulate_counters)
def test_accumulates_counters_and_overwrites_flags(result, index, increment_profiles):
    expected = []
    for row in index:
        delta = increment_profiles.get(row["ent_id"], {})
        expected_row = {"index_id": row["index_id"], "ent_id": row["ent_id"]}
        for name in ("app_download_count", *INDEX_COUNTERS):
            expected_row[name] = (
                row[name] if delta.get(name) is None else (row[name] or 0) + delta[name]
            )
        for name in ("app_score_avg", *INDEX_FLAGS):
            expected_row[name] = row[name] if delta.get(name) is None else delta[name]
        expected.append(expected_row)
    assert_same_rows(result, expected)


@parametrize_queries(increments.daily_refresh_job)
def test_daily_refresh_matches_profiles_of_combined_feed(result, tables, sql):
    combined = SqlTables(tables)
    combined.add_rows("feed_lines", sql.table("tag_exports_job"))
    current_profiles = get_expected_profiles(combined)
    existing_masters = collect_by_key(sql.rows("master_typed"))
    new_lines = [
        row for row in combined.rows("screened_lines") if "/" not in row["folder"]
    ]
    affected_ids = [row["ent_id"] for row in new_lines if row["reason"] is None]

    expected = (
        current_profiles[ent_id]
        | {
            "is_new": ent_id not in existing_masters,
            "new_lines": affected_ids.count(ent_id),
        }
        for ent_id in current_profiles.keys() & affected_ids
    )
    assert_same_rows(
        result, [{name: row[name] for name in result.column_names} for row in expected]
    )


@parametrize_queries(metrics.profile_counters)
def test_counters_match_profile(result, sql):
    assert {"app_count", "is_stock", "salary_avg", "no_linkedin"} < set(
        result.column_names
    )
    expected = (
        row | dict.fromkeys(UNSOURCED_FLAGS, 1)
        for row in get_expected_profiles(sql).values()
    )
    assert_same_rows(
        result, [{name: row[name] for name in result.column_names} for row in expected]
    )


@parametrize_queries(reports.collection_counts)
def test_count_matrix_matches_pivoted_count_report(result, sql):
    expected = sql.rows("count_report_job")
    for row in expected:
        for name, count, time in map(dict.values, row.pop("children")):
            row |= {name: count, f"{name}_time": time}
    assert_same_rows(
        result, [dict.fromkeys(result.column_names) | row for row in expected]
    )


def test_count_matrix_supports_arbitrary_collection_names(spark):
    names = ["ent", "never_listed", "never_listed", "Never_Listed", "ent_id", "a.`b"]
    lines = make_clean_lines(
        spark, *(make_feed_row(name, "a", str(i)) for i, name in enumerate(names))
    )
    (row,) = collect_rows(count_matrix(count_report(lines)))
    assert {name: count for name, count in row.items() if count is not None} == {
        "ent_id": "a",
        "ent_field_count": 2,
        "collection_count": 5,
        "Never_Listed": 1,
        "never_listed_": 2,
        "ent_id_": 1,
        "a.`b": 1,
    }
    assert {
        "Never_Listed_time",
        "never_listed_time_",
        "ent_id_time",
        "a.`b_time",
    } < row.keys()


@parametrize_queries(increments.roll_forward_job)
def test_roll_forward_matches_profiles_as_of_later_date(result, tables, monkeypatch):
    original_own_sql = statements.own_sql
    monkeypatch.setattr(
        statements, "own_sql", lambda n: original_own_sql(n).replace("-12-01", "-12-08")
    )
    expected = get_expected_profiles(SqlTables(tables))
    assert {"days_since_post", "domain_age_count", "recruit_title_lm"} < set(
        result.column_names
    )
    assert_same_rows(
        result, [{n: row[n] for n in result.column_names} for row in expected.values()]
    )


@parametrize_queries(increments.delta_profile_figures)
def test_incremental_flags_match_recount_with_new_documents(result, tables, sql):
    base_query = "SELECT * FROM original WHERE load_date <= DATE '2020-11-21'"
    existing_masters = collect_by_key(
        SqlTables(tables, feed_lines=base_query).rows("masters")
    )
    combined = SqlTables(tables, feed_lines=base_query)
    new_lines = sql.table("new_document_lines").select(
        ["collection", "load_date", "raw_line"]
    )
    combined.add_rows("feed_lines", new_lines)

    # Incremental counters count documents while a recount counts versions, so counters are
    # tested separately against hand-computed values.
    result = result.drop_columns(list(COUNTER_METRICS))
    expected = (
        row
        for row in get_expected_profiles(combined).values()
        if row["ent_id"] in existing_masters
    )
    assert_same_rows(
        result, [{name: row[name] for name in result.column_names} for row in expected]
    )


def test_daily_refresh_is_idempotent(spark, tmp_path, dictionaries):
    store = Store(spark, tmp_path / "store")
    base = make_feed(
        spark,
        make_feed_row("ent", "old", entName="旧"),
        make_feed_row("ent_brand", "orphan", "b1"),
    )
    profiles.profile_job(base, *dictionaries, AS_OF, store)
    export_rows = [
        ("exports/ent/2020-11-29", text) for text in ('{"entId":"orphan"}', "broken")
    ]
    exports = table(spark, "export_lines", export_rows)

    for _ in range(2):
        refreshed = profiles.daily_refresh_job(
            exports, tmp_path, *dictionaries, AS_OF, store
        )
        assert refreshed.select("ent_id", "is_new", "new_lines").collect() == [
            ("orphan", True, 1)
        ]
    stored_profiles = store.read("profiles").select("ent_id", "ent_name", "brand_count")
    assert sorted(stored_profiles.collect()) == [
        ("old", "旧", None),
        ("orphan", None, 1),
    ]
    assert read_feed(spark, tmp_path).count() == 2
    assert (
        spark.read.parquet(f"{store.root}/quarantine").first().raw_line == "ent|broken"
    )


def test_search_documents_omit_empty_fields(spark, tmp_path, dictionaries):
    master = {
        "regCaption": "50",
        "regCapCurCN": "美元",
        "opScope": "其他；种植",
        "spider": "unknown field",
    }
    lines = make_feed(
        spark,
        make_feed_row(
            "ent",
            "a",
            location={"coordinates": [117.5, "31.5"]},
            updatedAt=60,
            **master,
        ),
        make_feed_row("ent_recruit", "a", "r1", salaryFrom="1.005"),
        make_feed_row(
            "ent_contacts",
            "a",
            "c1",
            type=4,
            content="10001",
            source=[{"name": "示例网"}],
        ),
        make_feed_row("ent_court_operator", "a", "o1", caseDesc="never indexed"),
        make_feed_row("ent_brand", "no master", "b1", name="never indexed"),
    )
    indexed_docs = profiles.search_index_job(lines, *dictionaries, AS_OF, tmp_path)
    documents = {
        row.index_name: json.loads(row.document, parse_float=Decimal)
        for row in indexed_docs.collect()
    }

    assert documents.keys() == {"ent", "ent_recruit", "ent_contacts"}
    assert documents["ent_recruit"] == {
        "docId": "r1",
        "entId": "a",
        "salaryFrom": "1.005",
    }
    assert documents["ent_contacts"]["displayName"] == "QQ0"
    assert documents["ent_contacts"]["sources"] == "B2B-示例网"
    company = documents["ent"]
    assert company["systemTags"] == "注册资本50.00万美元,农业,种植"
    assert company["salaryAvg"] == Decimal("1.01")
    assert company["location"] == [117.5, 31.5]
    assert company["updatedAt"] == "1970-01-01T00:01:00.000Z"
    assert (company["noMortgage"], company["isStock"]) == (1, 0)
    assert not company.keys() & {"entName", "appCount", "spider"}


def test_rejects_unknown_profile_column():
    with pytest.raises(ValueError, match="turnover"):
        build_company_profiles(None, None, None, AS_OF, ["turnover"])
