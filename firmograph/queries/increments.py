"""Queries that apply daily loads to stored tables: upserts, recounts and running counters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from firmograph.functions.sql import literal
from firmograph.operators.industries import industry_names
from firmograph.operators.masters import (
    MASTER_SUMMARY,
    build_master_fields,
    overlay_masters,
)
from firmograph.operators.metric_catalog import recount_metrics, date_dependent_metrics
from firmograph.operators.metrics import compute_company_metrics
from firmograph.operators.profiles import PROFILE_COLUMNS
from firmograph.operators.records import filter_loaded_after, filter_loaded_until
from firmograph.plans import index_updates, load_updates, profiles
from firmograph.queries import inputs
from firmograph.queries.inputs import AS_OF, BASE_LOAD, INCREMENT_BATCH
from firmograph.sources.scratch import scratch_scope
from firmograph.sources.store import Batch
from firmograph.sources.tables import (
    INDEX_COUNTERS,
    INDEX_FLAGS,
    INDEX_REGISTRY_COLUMNS,
    read_table,
)

# Fields overwritten by a newly crawled master record, limited to those present in this feed.
OVERLAID_FIELDS = (
    "uniscId",
    "regNo",
    "legalName",
    "entTypeCN",
    "corpStatusString",
    "estDate",
    "apprDate",
    "opFrom",
    "opScope",
    "category",
    "products",
    "regCaption",
    "regCapCurCN",
    "employeesMin",
    "employeesMax",
    "regProv",
    "regCity",
    "dom",
    "location",
    "sourceUrl",
    "spider",
)

RECOUNT_METRICS = (
    "no_licence",
    "contact_count",
    "ec_shop_count",
    "app_score_avg",
    "prmt_key_count",
    "prmt_links_count",
    "no_prmt",
    "lic_count",
    "cert_count",
    "patent_count",
    "lm_news_count",
)

_INDEX_METRICS = ("app_score_avg", "app_download_count", *INDEX_COUNTERS, *INDEX_FLAGS)


def increment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the increment's companies and return the full index."""
    index = index_updates.increment_job(
        filter_loaded_after(inputs.load_feed(spark, sf_dir), BASE_LOAD),
        inputs.load_industry_tree(spark, sf_dir),
        inputs.load_rules(spark, sf_dir),
        AS_OF,
        inputs.create_store(spark, "index"),
        INCREMENT_BATCH,
        inputs.index(spark, sf_dir),
    )
    return index.selectExpr(
        "index_id",
        "ent_id",
        "action",
        *INDEX_REGISTRY_COLUMNS,
        "products",
        "updated_at",
        "industry_category",
        "agent_type",
        "system_tags",
        "cert_type",
        *_INDEX_METRICS,
    )


@scratch_scope()
def daily_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all profiles, then refresh and return those affected by the new exports."""
    tree = inputs.load_industry_tree(spark, sf_dir)
    rules = inputs.load_rules(spark, sf_dir)
    store = inputs.create_store(spark, "profiles")
    exports = read_table(spark, sf_dir, "export_lines")
    industries = industry_names(tree)
    profiles.profile_job(
        inputs.load_feed(spark, sf_dir), industries, rules, AS_OF, store
    )
    refreshed_df = profiles.daily_refresh_job(
        exports, store.root / "feed", industries, rules, AS_OF, store
    )
    return refreshed_df.selectExpr(
        "ent_id",
        "is_new",
        "new_lines",
        "ent_name",
        "corp_status",
        "industry_category",
        "contact_count",
        "post_count",
        "patent_count",
        "salary_avg",
        "system_tags",
    )


def roll_forward_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Advance the as-of date by one week and return each profile's date-dependent metrics."""
    store = inputs.create_store(spark, "profiles")
    next_week = AS_OF + timedelta(weeks=1)
    tree = inputs.load_industry_tree(spark, sf_dir)
    rules = inputs.load_rules(spark, sf_dir)
    profiles.profile_job(inputs.load_feed(spark, sf_dir), tree, rules, AS_OF, store)
    metric_names = (metric.name for metric in date_dependent_metrics(next_week))
    return profiles.roll_forward_job(store, next_week).selectExpr(
        "ent_id", *metric_names
    )


def refresh_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh tags and return every index row with a flag indicating whether it changed."""
    index = index_updates.refresh_tags_job(
        inputs.load_clean_lines(spark, sf_dir),
        inputs.load_industry_tree(spark, sf_dir),
        inputs.load_rules(spark, sf_dir),
        inputs.create_store(spark, "index"),
        INCREMENT_BATCH,
        inputs.index(spark, sf_dir),
    )
    return index.selectExpr("index_id", "ent_id", "ent_name", "system_tags", "changed")


def accumulate_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the increment's profile metrics to the index and return every row's metrics."""
    lines = inputs.load_increment_lines(spark, sf_dir)
    store = inputs.create_store(spark, "index")
    index = index_updates.accumulate_counters_job(
        lines, AS_OF, store, INCREMENT_BATCH, inputs.index(spark, sf_dir)
    )
    return index.selectExpr("index_id", "ent_id", *_INDEX_METRICS)


def propagate_company_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate newly crawled company names to stored tenders and return all tenders."""
    tenders = index_updates.propagate_names_job(
        inputs.load_increment_lines(spark, sf_dir),
        inputs.index(spark, sf_dir),
        inputs.create_store(spark, "tenders"),
        INCREMENT_BATCH,
        read_table(spark, sf_dir, "store_bids"),
    )
    return tenders.selectExpr("doc_id", "ent_id", "ent_name", "changed")


def upsert_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the increment into the contact store and return all contacts."""
    lines = inputs.load_increment_lines(spark, sf_dir)
    store = inputs.create_store(spark, "contacts")
    existing_df = read_table(spark, sf_dir, "store_contacts")
    return index_updates.upsert_contacts_job(
        lines, store, INCREMENT_BATCH, existing_df
    ).selectExpr(
        "doc_id", "ent_id", "contact_value", "contact_type", "sources", "action"
    )


def upsert_websites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the increment and return all stored websites with their array columns summarized."""
    lines = inputs.load_increment_lines(spark, sf_dir)
    store = inputs.create_store(spark, "websites")
    existing_df = read_table(spark, sf_dir, "store_websites")
    return index_updates.upsert_websites_job(
        lines, store, INCREMENT_BATCH, existing_df
    ).selectExpr(
        "doc_id",
        "ent_id",
        "site_domain",
        "domain_title",
        "coalesce(array_size(ip_list), 0) AS ip_count",
        "coalesce(array_size(icp_list), 0) AS icp_count",
        "sort_array(array_distinct(array_compact(coalesce(icp_list.icp, array())))) AS icps",
        "action",
    )


def upsert_masters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each load into the master store, replacing whole documents, and return all masters."""
    store = inputs.create_store(spark, "masters")
    masters = load_updates.upsert_masters_job(
        inputs.load_clean_lines(spark, sf_dir), store
    )
    return masters.selectExpr("ent_id", *MASTER_SUMMARY)


def upsert_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all loads and return the child document retained for each natural key."""
    store = inputs.create_store(spark, "children")
    return load_updates.upsert_children_job(
        inputs.load_clean_lines(spark, sf_dir), store
    ).selectExpr(
        "collection", "ent_id", "natural_key", "load_date", "record_time", "doc_id"
    )


def master_overlay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlay the increment on the base load and return all fields of each master record."""
    lines = inputs.load_clean_lines(spark, sf_dir)
    base_df = filter_loaded_until(lines, BASE_LOAD)
    increment_df = filter_loaded_after(lines, BASE_LOAD)
    return overlay_masters(
        build_master_fields(base_df), build_master_fields(increment_df), OVERLAID_FIELDS
    )


def recount_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the increment into the stored base records and recompute company metrics."""
    lines = inputs.load_clean_lines_unshuffled(spark, sf_dir)
    store = inputs.create_store(spark, "records")
    load_updates.merge_records_job(
        filter_loaded_until(lines, BASE_LOAD), store, Batch.of_loads(BASE_LOAD)
    )
    load_updates.merge_records_job(
        filter_loaded_after(lines, BASE_LOAD), store, INCREMENT_BATCH, OVERLAID_FIELDS
    )
    metrics = map(recount_metrics(AS_OF).get, RECOUNT_METRICS)
    return load_updates.recount_job(store, metrics, BASE_LOAD, ["op_scope"])


def _run_child_increment(
    lines: DataFrame, index: DataFrame, *columns: str
) -> DataFrame:
    store = inputs.create_store(lines.sparkSession, "index")
    increment_df = filter_loaded_after(lines, BASE_LOAD)
    index_updates.register_base_documents(
        filter_loaded_until(lines, BASE_LOAD), store, columns
    )
    return index_updates.child_increment_job(
        increment_df, columns, store, INCREMENT_BATCH, index
    )


def delta_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each index row's counters, incremented once per new child document."""
    lines = inputs.load_clean_lines(spark, sf_dir)
    index = inputs.index(spark, sf_dir)
    updated_index = _run_child_increment(lines, index, *INDEX_COUNTERS)
    return updated_index.selectExpr("index_id", "ent_id", *INDEX_COUNTERS)


def delta_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each index row's flags and certificate types after applying new child documents."""
    lines = inputs.load_clean_lines(spark, sf_dir)
    index = inputs.index(spark, sf_dir)
    updated_index = _run_child_increment(lines, index, "cert_type", *INDEX_FLAGS)
    return updated_index.selectExpr("index_id", "ent_id", "cert_type", *INDEX_FLAGS)


def delta_profile_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counters and flags for the base load, then update them from new documents."""
    lines = inputs.load_clean_lines(spark, sf_dir)
    metrics = index_updates.get_incremental_metrics(PROFILE_COLUMNS)
    base_metrics_df = compute_company_metrics(
        filter_loaded_until(lines, BASE_LOAD), metrics
    )
    return _run_child_increment(lines, base_metrics_df, *base_metrics_df.columns)


def delta_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all loads and label each child search document as inserted, updated or kept."""
    lines = inputs.load_clean_lines_unshuffled(spark, sf_dir)
    store = inputs.create_store(spark, "documents")
    documents = load_updates.patch_documents_job(
        lines, inputs.index(spark, sf_dir), store
    )
    action_expr = (
        f"CASE WHEN first_load > {literal(BASE_LOAD)} THEN 'inserted' "
        f"WHEN last_load > {literal(BASE_LOAD)} THEN 'updated' ELSE 'kept' END"
    )
    return documents.selectExpr(
        "index_name", "ent_id", "doc_id", f"{action_expr} AS action", "fields"
    )


def delta_app_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each indexed company's app metrics after every load that affects them."""
    lines = inputs.load_clean_lines(spark, sf_dir)
    store = inputs.create_store(spark, "apps")
    return load_updates.app_figures_job(lines, inputs.index(spark, sf_dir), store)


def delta_funding_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each indexed company's funding stage after every load with a funding event for it."""
    lines = inputs.load_clean_lines(spark, sf_dir)
    store = inputs.create_store(spark, "funding")
    return load_updates.funding_stages_job(lines, inputs.index(spark, sf_dir), store)
