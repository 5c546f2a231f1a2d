"""Tests for company metrics, using synthetic records and hand-computed results."""

from datetime import timedelta

import pytest

from firmograph.operators.metric_catalog import (
    profile_metrics,
    recount_metrics,
    compute_rolling_changes,
)
from firmograph.operators.metrics import MetricFactory, compute_company_metrics
from tests.building import AS_OF, make_clean_lines, make_feed_row
from tests.comparing import collect_by_key


def get_date_days_ago(days: int) -> str:
    return str(AS_OF - timedelta(days))


RECORDS = {
    "ent_cert": [
        {
            "pubDate": get_date_days_ago(age),
            "certCategory": f"{age} days",
            "certType": "same",
        }
        for age in (-5, 89, 90, 179, 180, 364, 365)
    ],
    "ent_news": [
        {"pubDate": get_date_days_ago(29)},
        {"pubDate": get_date_days_ago(30)},
        {"pubDate": "yesterday"},
    ],
    "ent_trademark": [
        {"propertyEndDate": day}
        for day in (
            get_date_days_ago(0),
            get_date_days_ago(1),
            get_date_days_ago(2),
            None,
        )
    ],
    "ent_patent": [
        {
            "appDate": get_date_days_ago(365),
            "pubDate": get_date_days_ago(364),
            "type": "外观",
        }
    ],
    "ent_growingup": [{"category": None}, {"category": 1}, {"category": "3"}],
    "ent_abnormal_opt": [
        {"abntime": get_date_days_ago(9), "remDate": get_date_days_ago(1)},
        {"abntime": "unknown"},
    ],
    "ent_apps": [
        {"appFraction": 4.5, "appScore": 2, "appDownloadCount": 2**31 - 1},
        {"appFraction": {"$numberDouble": "NaN"}, "appDownloadCount": "1"},
        {"appScore": "5", "appDownloadCount": "3.0"},
    ],
    "ent_contacts": [{"type": 1}, {"type": "6"}, {"type": 9}, {}],
    "ent_ecommerce": [{"shopName": "店"}, {"shopName": "店"}, {}],
    "ent_licence": [{"valTo": get_date_days_ago(0)}],
    "ent_funding_event": [
        {"pubDate": get_date_days_ago(9), "stag": "Z"},
        {"pubDate": get_date_days_ago(3), "stag": "A"},
        {"stag": "undated"},
    ],
    "ent_invest_company": [{"isBrunch": 1, "brunch": "分号"}, {"isBrunch": 0}],
    "ent_recruit": [
        {
            "title": "乙",
            "rdate": get_date_days_ago(29),
            "salaryFrom": 1000,
            "salaryTo": 2001,
            "num": 3,
        },
        {
            "title": "甲",
            "rdate": get_date_days_ago(2),
            "salaryTo": "4500.5",
            "num": "若干",
        },
        {"title": "甲", "rdate": get_date_days_ago(2)},
        {"title": "丙", "rdate": get_date_days_ago(90), "num": 10},
    ],
    "ent_website": [
        {
            "domain": "new.example",
            "updatedAt": 20,
            "icpList": [{"regDate": get_date_days_ago(4000)}] * 2,
        },
        {
            "domain": "old.example",
            "createdAt": 10,
            "mHttps": 1,
            "ipList": [{"regDate": get_date_days_ago(366)}],
        },
        {"updatedAt": 30, "mCc": 0, "icpList": "none yet"},
    ],
}

EXPECTED_PROFILE_METRICS = {
    "cert_type": "same",
    "cert_type_ltm": "-5 days,89 days",
    "cert_type_lsm": "-5 days,179 days,89 days,90 days",
    "cert_this_year_count": 6,
    "lm_news_count": 1,
    "tm_valid_count": 1,
    "tm_invalid_count": 2,
    "ly_patent_count": 0,
    "ly_patent_public_count": 1,
    "is_gazelle": 1,
    "is_unicorn": 0,
    "is_high_tech": 1,
    "is_abnormally": 0,
    "abnormal_count": 2,
    "app_score_avg": 1.5,
    "app_download_count": 2**31,
    "no_mobile": 0,
    "no_tel": 1,
    "contact_count": 3,
    "ec_shop_count": 3,
    "no_licence": 0,
    "stag": "A",
    "financing_count": 3,
    "branch_count": 1,
    "no_invest": 1,
    "salary_avg": 3000.5,
    "post_count": 4,
    "recruit_count": 15,
    "ltm_job_count": 5,
    "days_since_post": 2,
    "recruit_title_lm": "乙,甲,甲",
    "domain": "new.example",
    "no_https": 0,
    "no_online_service": 1,
    "icp_count": 2,
    "domain_age_count": 2,
}

EXPECTED_RECOUNT_METRICS = {
    "app_score_avg": 3.5,
    "contact_count": 4,
    "ec_shop_count": 1,
    "no_licence": 1,
    "salary_avg": 1500.5,
    "post_count": 3,
    "recruit_count": 4,
    "ltm_post_count": 2,
}


@pytest.fixture(scope="module")
def lines(spark):
    child_rows = [
        make_feed_row(collection, ent_id, f"d{i}", **fields)
        for collection, records in RECORDS.items()
        for i, fields in enumerate(records)
        for ent_id in ("busy", "busy", "no master")
    ]
    return make_clean_lines(
        spark, make_feed_row("ent", "busy"), make_feed_row("ent", "idle"), *child_rows
    )


@pytest.fixture(scope="module")
def companies(lines):
    return collect_by_key(
        compute_company_metrics(lines, profile_metrics(AS_OF).values())
    )


@pytest.mark.parametrize("name", EXPECTED_PROFILE_METRICS)
def test_profile_metric(companies, name):
    assert companies["busy"][name] == EXPECTED_PROFILE_METRICS[name]


def test_company_without_child_records_has_only_default_flags(companies):
    assert companies.keys() == {"busy", "idle"}
    for name in profile_metrics(AS_OF):
        assert companies["idle"][name] == {"is_": 0, "no_": 1}.get(name[:3]), name


def test_recount_uses_separate_metric_definitions(lines):
    recounted = collect_by_key(
        compute_company_metrics(
            lines, map(recount_metrics(AS_OF).get, EXPECTED_RECOUNT_METRICS)
        )
    )
    assert recounted["busy"] == {"ent_id": "busy"} | EXPECTED_RECOUNT_METRICS


def test_advancing_one_day_expires_records_from_rolling_windows(lines):
    changes = compute_rolling_changes(lines, AS_OF, AS_OF + timedelta(1)).drop("ent_id")
    assert sorted(changes.collect()) == [
        ("cert_this_year_count", 6, 5),
        ("lm_news_count", 1, 0),
        ("ly_patent_public_count", 1, 0),
        ("tm_invalid_count", 2, 3),
        ("tm_valid_count", 1, 0),
    ]


def test_computes_custom_metrics(lines):
    design_count = MetricFactory("ent_patent").count(
        "design_patent_count", "fields.type = '外观'"
    )
    type_flag = MetricFactory("ent_patent").flag(
        "is_typed", "fields.type = '2' OR fields.type = '1'"
    )
    actual = compute_company_metrics(
        lines, [design_count, type_flag, profile_metrics(AS_OF)["no_mobile"]]
    )
    assert sorted(actual.collect()) == [("busy", 1, 0, 0), ("idle", None, 0, 1)]
