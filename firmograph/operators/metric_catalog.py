"""Company profile metric definitions, grouped by topic.

Time windows are relative to ``as_of`` rather than the current date, so runs are reproducible.
Future dates fall within every window; records without a date fall within none.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from firmograph.functions.dates import age_in_days, lenient_date
from firmograph.functions.json_text import json_array, parse_json_records
from firmograph.functions.numbers import integer, number
from firmograph.functions.sql import literal
from firmograph.functions.text import join_non_null, remove_substrings
from firmograph.operators.grouping import last_non_null
from firmograph.operators.masters import RECENCY_ORDER
from firmograph.operators.metrics import Metric, MetricFactory, compute_company_metrics

MONTH, QUARTER, HALF_YEAR, YEAR = 30, 90, 180, 365

# Placeholder text left by site builders: "please fill in the site's keywords".
KEYWORD_PLACEHOLDER = "请填写站点关键词"

IS_OPEN_IRREGULARITY = "fields.abntime IS NOT NULL AND fields.remDate IS NULL"

# Counts that change with the as-of date even when the data does not.
ROLLING_COUNTS = (
    "lm_news_count",
    "cert_this_year_count",
    "ly_patent_count",
    "ly_patent_public_count",
    "tm_valid_count",
    "tm_invalid_count",
    "ltm_post_count",
    "ltm_job_count",
)


def _within_days(field: str, days: int, as_of: date) -> str:
    return f"{age_in_days(f'fields.{field}', as_of)} < {days}"


def standing_metrics() -> list[Metric]:
    """Return flags for tax rating, stock listing, rankings, growth status and annual reports."""
    growth = MetricFactory("ent_growingup")
    return [
        MetricFactory("ent_a_taxpayer").flag("is_tax_a_rate"),
        MetricFactory("ent_listed").flag("is_stock"),
        MetricFactory("ent_top500").flag("is_top500"),
        growth.flag("is_gazelle", "fields.category = '1'"),
        growth.flag("is_unicorn", "fields.category = '2'"),
        growth.flag("is_high_tech", "fields.category = '3'"),
        MetricFactory("ent_annual_report").flag("no_annual_report"),
    ]


def risk_metrics() -> list[Metric]:
    """Return metrics for operating irregularities, penalties, court records and equity pledges."""
    irregularity = MetricFactory("ent_abnormal_opt")
    penalty = MetricFactory("ent_punishment")
    return [
        irregularity.flag("is_abnormally", IS_OPEN_IRREGULARITY),
        irregularity.flag("no_abnomaly_opt", IS_OPEN_IRREGULARITY),
        irregularity.count("abnormal_count"),
        penalty.count("punishment_count"),
        penalty.flag("no_punishment"),
        MetricFactory("ent_court_notice").flag("no_court_notice"),
        MetricFactory("ent_court_paper").flag("no_judicial_paper"),
        MetricFactory("ent_equity_pledged").flag("no_equity_pledge"),
        penalty.flag("no_illegal", "fields.illegaContent IS NOT NULL"),
    ]


def app_rating(text: str) -> str:
    """Parse an app's rating for the mean, treating missing or invalid values as 0."""
    return f"coalesce({number(text)}, 0)"


def app_downloads(text: str) -> str:
    """Parse an app's download count, treating missing or invalid values as 0."""
    return f"coalesce({integer(text)}, 0)"


def app_metrics() -> list[Metric]:
    """Return metrics for mobile apps, including mean rating and total downloads."""
    app = MetricFactory("ent_apps")
    return [
        app.flag("no_app"),
        app.count("app_count"),
        app.mean("app_score_avg", app_rating("fields.appFraction")),
        app.total("app_download_count", app_downloads("fields.appDownloadCount")),
    ]


def certificate_metrics(as_of: date) -> list[Metric]:
    """Return metrics for certificates (overall and in the last 3, 6 and 12 months) and licences."""
    cert = MetricFactory("ent_cert")
    licence = MetricFactory("ent_licence")
    category = "fields.certCategory"
    return [
        cert.flag("no_cert"),
        cert.count("cert_count"),
        cert.value_set("cert_type", "fields.certType"),
        cert.value_set(
            "cert_type_ltm", category, _within_days("pubDate", QUARTER, as_of)
        ),
        cert.value_set(
            "cert_type_lsm", category, _within_days("pubDate", HALF_YEAR, as_of)
        ),
        cert.count("cert_this_year_count", _within_days("pubDate", YEAR, as_of)),
        licence.flag("no_licence"),
        licence.count("lic_count"),
    ]


def contacts() -> list[Metric]:
    """Return contact channel metrics; the contact count excludes fax numbers."""
    contact = MetricFactory("ent_contacts")
    return [
        contact.flag("no_mobile", "fields.type = '1'"),
        contact.flag("no_tel", "fields.type = '2'"),
        contact.flag("no_email", "fields.type = '3'"),
        contact.count("contact_count", "fields.type IS DISTINCT FROM '6'"),
    ]


def commerce_metrics() -> list[Metric]:
    """Return metrics for tenders, brands, goods and online shops."""
    brand = MetricFactory("ent_brand")
    goods = MetricFactory("ent_goods")
    return [
        MetricFactory("ent_bids").flag("no_bidding"),
        brand.flag("no_brand"),
        goods.flag("no_goods"),
        brand.count("brand_count"),
        goods.count("goods_count"),
        MetricFactory("ent_ecommerce").count("ec_shop_count"),
    ]


def funding_metrics() -> list[Metric]:
    """Return metrics for the latest dated funding stage, funding rounds, branches and investments."""
    event = MetricFactory("ent_funding_event")
    investment = MetricFactory("ent_invest_company")
    dated_stage = event.own(
        "struct(fields.pubDate, fields.stag AS stag)", "fields.pubDate IS NOT NULL"
    )
    return [
        event.text_metric("stag", f"max({dated_stage}).stag"),
        event.count("financing_count"),
        investment.count(
            "branch_count", "fields.brunch IS NOT NULL AND fields.isBrunch = '1'"
        ),
        investment.flag(
            "no_invest", "fields.brunch IS NOT NULL AND fields.isBrunch = '0'"
        ),
    ]


def media_metrics(as_of: date) -> list[Metric]:
    """Return metrics for social media accounts and news, including the 30-day news count."""
    account = MetricFactory("ent_new_media")
    news = MetricFactory("ent_news")
    return [
        account.flag("no_we_media"),
        account.flag("no_wechat", "fields.type = '1'"),
        account.flag("no_weibo", "fields.type = '2'"),
        account.count("wechat_count", "fields.type = '1'"),
        account.count("weibo_org_count", "fields.type = '2'"),
        news.flag("no_news"),
        news.count("lm_news_count", _within_days("pubDate", MONTH, as_of)),
    ]


def intellectual_property_metrics(as_of: date) -> list[Metric]:
    """Return metrics for patents, software and other copyrights, and valid and expired trademarks."""
    patent = MetricFactory("ent_patent")
    trademark = MetricFactory("ent_trademark")
    software = MetricFactory("ent_software")
    copyrights = MetricFactory("ent_copyrights")
    days_expired = age_in_days("fields.propertyEndDate", as_of)
    return [
        patent.flag("no_patent"),
        software.flag("no_sr"),
        copyrights.flag("no_cr"),
        trademark.flag("no_trademark"),
        patent.count("patent_count"),
        software.count("sr_count"),
        copyrights.count("cr_count"),
        patent.count("ly_patent_count", _within_days("appDate", YEAR, as_of)),
        patent.count("ly_patent_public_count", _within_days("pubDate", YEAR, as_of)),
        trademark.count("tm_valid_count", f"{days_expired} <= 0"),
        trademark.count("tm_invalid_count", f"{days_expired} > 0"),
    ]


def recruiting_metrics(as_of: date) -> list[Metric]:
    """Return metrics for salary, posts and openings (overall and 90-day), and 30-day job titles."""
    post = MetricFactory("ent_recruit")
    min_salary = number("fields.salaryFrom")
    max_salary = number("fields.salaryTo")
    openings = f"coalesce({integer('fields.num')}, 1)"
    in_trailing_quarter = _within_days("rdate", QUARTER, as_of)
    recent_title = (
        f"IF({_within_days('rdate', MONTH, as_of)} AND fields.title IS NOT NULL, "
        "struct(fields.rdate AS day, fields.title AS title), NULL)"
    )
    titles = (
        "transform(sort_array(collect_list(IF(item IS NULL, NULL, struct(item, repeats)))), "
        "run -> run.item.title || repeat(',' || run.item.title, run.repeats - 1))"
    )
    return [
        post.mean(
            "salary_avg",
            f"coalesce({min_salary} / 2 + {max_salary} / 2, {min_salary}, {max_salary})",
        ),
        post.count("post_count"),
        post.total("recruit_count", openings),
        post.metric(
            "days_since_post", f"min({post.own(age_in_days('fields.rdate', as_of))})"
        ),
        post.count("ltm_post_count", in_trailing_quarter),
        post.total("ltm_job_count", f"IF({in_trailing_quarter}, {openings}, 0)"),
        post.over_items("recruit_title_lm", recent_title, join_non_null(titles)),
    ]


def website_metrics(as_of: date) -> list[Metric]:
    """Return metrics for the domain, site features, ICP filings and domain age (years, rounded up)."""
    site = MetricFactory("ent_website")
    filing_count = f"size({json_array('fields.icpList')})"

    def min_registration_date_expr(json_records: str) -> str:
        date_strings = f"{parse_json_records(json_records, 'regDate string')}.regDate"
        min_date = (
            f"array_min(transform({date_strings}, text -> {lenient_date('text')}))"
        )
        return f"min({site.own(min_date)})"

    registration_date = f"coalesce({min_registration_date_expr('fields.ipList')}, {min_registration_date_expr('fields.icpList')})"
    age_years = f"int(ceil({age_in_days(registration_date, as_of)} / {YEAR}))"
    return [
        site.text_metric(
            "domain", last_non_null(site.own("fields.domain"), RECENCY_ORDER)
        ),
        site.flag("no_domain", "fields.domain IS NOT NULL"),
        site.flag("no_online_service", "fields.mCc = '1'"),
        site.flag("no_https", "fields.mHttps = '1'"),
        site.flag("no_icp", f"{filing_count} > 0"),
        site.total("icp_count", filing_count),
        site.metric("domain_age_count", f"nullif(greatest({age_years}, 0), 0)"),
    ]


def marketing_metrics() -> list[Metric]:
    """Return flags for an official Weibo account and for advertising."""
    return [
        MetricFactory("ent_new_media").flag("no_weibo_org", "fields.type = '2'"),
        MetricFactory("ent_promotion").flag("no_prmt"),
    ]


def website_products_metric() -> Metric:
    """Return a metric with the first two keywords of the latest website that has valid keywords."""
    site = MetricFactory("ent_website")
    keywords = (
        f"trim(TRAILING ',' FROM {remove_substrings('fields.domainKeyword', '-', '★')})"
    )
    first_two_keywords = site.own(
        f"nullif(substring_index({keywords}, ',', 2), '')",
        f"NOT contains(fields.domainKeyword, {literal(KEYWORD_PLACEHOLDER)})",
    )
    order_by = (*RECENCY_ORDER, "fields.domainKeyword")
    return site.text_metric(
        "website_products", last_non_null(first_two_keywords, order_by)
    )


def profile_metrics(as_of: date) -> dict[str, Metric]:
    """Return all profile metrics, keyed by name."""
    metrics = (
        *standing_metrics(),
        *risk_metrics(),
        *app_metrics(),
        *certificate_metrics(as_of),
        *contacts(),
        *commerce_metrics(),
        *funding_metrics(),
        *media_metrics(as_of),
        *intellectual_property_metrics(as_of),
        *recruiting_metrics(as_of),
        *website_metrics(as_of),
        *marketing_metrics(),
    )
    return {metric.name: metric for metric in metrics}


def date_dependent_metrics(as_of: date) -> list[Metric]:
    """Return the profile metrics whose definitions depend on ``as_of``."""
    baseline_metrics = profile_metrics(date.min if as_of != date.min else date.max)
    return [
        metric
        for name, metric in profile_metrics(as_of).items()
        if metric != baseline_metrics[name]
    ]


def recruiting_metrics_by_title(as_of: date) -> list[Metric]:
    """Return recruiting metrics for a recount: one post per distinct title, one opening per record."""
    post = MetricFactory("ent_recruit")
    in_trailing_quarter = _within_days("rdate", QUARTER, as_of)
    salary_midpoint = (
        f"(bigint({integer('fields.salaryFrom')}) + {integer('fields.salaryTo')}) / 2"
    )
    return [
        post.count("recruit_count"),
        post.distinct_count("post_count", "fields.title"),
        post.count("ltm_job_count", in_trailing_quarter),
        post.distinct_count(
            "ltm_post_count", f"IF({in_trailing_quarter}, fields.title, NULL)"
        ),
        post.mean("salary_avg", salary_midpoint),
        post.metric(
            "newest_post", f"max({post.own('try_cast(fields.rdate AS DATE)')})"
        ),
    ]


def recount_metrics(as_of: date) -> dict[str, Metric]:
    """Return the profile metrics under the stricter recount rules, keyed by name.

    Only unexpired licences count, faxes count as contacts, shops are counted by distinct name,
    unrated apps are excluded from the mean, posts are counted by job title, and promotion counts
    are added.
    """
    promotion = MetricFactory("ent_promotion")
    overrides = (
        MetricFactory("ent_licence").flag(
            "no_licence", f"{age_in_days('fields.valTo', as_of)} < 0"
        ),
        MetricFactory("ent_contacts").count("contact_count"),
        MetricFactory("ent_ecommerce").distinct_count(
            "ec_shop_count", "fields.shopName"
        ),
        MetricFactory("ent_apps").mean("app_score_avg", number("fields.appScore")),
        promotion.count("prmt_key_count"),
        promotion.count("prmt_links_count"),
        *recruiting_metrics_by_title(as_of),
    )
    return profile_metrics(as_of) | {metric.name: metric for metric in overrides}


def compute_rolling_changes(
    lines: DataFrame, old_date: date, new_date: date
) -> DataFrame:
    """Return one row per company and rolling count that differs between two dates, in one pass."""
    snapshot_metrics = [
        replace(profile_metrics(as_of)[name], name=f"{prefix}_{name}")
        for name in ROLLING_COUNTS
        for prefix, as_of in (("old", old_date), ("new", new_date))
    ]
    stack_args = ", ".join(
        f"{literal(name)}, old_{name}, new_{name}" for name in ROLLING_COUNTS
    )
    unpivot_expr = (
        f"stack({len(ROLLING_COUNTS)}, {stack_args}) AS (metric, old_value, new_value)"
    )
    unpivoted = compute_company_metrics(lines, snapshot_metrics).selectExpr(
        "ent_id", unpivot_expr
    )
    return unpivoted.filter("old_value != new_value")
