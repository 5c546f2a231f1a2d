"""Queries that build search documents and indexes, and search the company index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmograph.functions.dates import lenient_date
from firmograph.operators import documents
from firmograph.operators.grouping import aggregate
from firmograph.operators.live_documents import (
    extract_child_fields,
    parse_indexed_profiles,
)
from firmograph.operators.records import (
    MASTER_COLLECTION,
    filter_loaded_after,
    filter_loaded_until,
)
from firmograph.operators.search import search
from firmograph.plans import live_indexes, profiles
from firmograph.queries import inputs
from firmograph.queries.inputs import AS_OF, BASE_LOAD, INCREMENT_BATCH
from firmograph.sources.index_files import IndexFiles
from firmograph.sources.scratch import scratch_folder
from firmograph.sources.tables import INDEX_COUNTERS, INDEX_FLAGS

_COMPANY_RESULT_SCHEMA = ", ".join(
    [
        "ent_name string, unisc_id string, reg_no string, legal_name string, ent_type_cn string",
        "corp_status string, est_date date, appr_date date, reg_caption decimal(18,2)",
        "reg_cap_cur_cn string, employees_min int, employees_max int, reg_prov string",
        "reg_city string, dom string, op_scope string, location array<double>",
        "created_at timestamp, updated_at timestamp, op_from string, category string",
        "checked_at timestamp, industry_category string, agent_type string, products string",
        "system_tags string",
        *(f"{name} bigint" for name in INDEX_COUNTERS),
        "cert_type string",
        *(f"{name} int" for name in INDEX_FLAGS),
    ]
)


def search_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the search indexes and count indexed and source documents per index and company."""
    indexed_df = profiles.search_index_job(
        inputs.load_feed(spark, sf_dir),
        inputs.load_industry_tree(spark, sf_dir),
        inputs.load_rules(spark, sf_dir),
        AS_OF,
        scratch_folder(spark, "indexes"),
    )
    return aggregate(
        indexed_df,
        ["index_name", "ent_id"],
        document_count="count(*)",
        source_count="count(DISTINCT IF(index_name = 'ent', ent_id, doc_id))",
    )


def _build_base_indexes(
    spark: SparkSession, folder: str
) -> tuple[IndexFiles, DataFrame, DataFrame]:
    """Index the base load and return the indexes, raw increment lines and raw base lines."""
    feed = inputs.load_feed(spark, folder)
    output = scratch_folder(spark, "indexes")
    base_df = filter_loaded_until(feed, BASE_LOAD)
    tree = inputs.load_industry_tree(spark, folder)
    profiles.search_index_job(
        base_df, tree, inputs.load_rules(spark, folder), AS_OF, output
    )
    return IndexFiles(spark, output), filter_loaded_after(feed, BASE_LOAD), base_df


def live_company_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the increment to the base company index and return each row with the action taken."""
    indexes, *feeds = _build_base_indexes(spark, sf_dir)
    lookup_tables = inputs.load_industry_tree(spark, sf_dir), inputs.load_rules(
        spark, sf_dir
    )
    live_indexes.live_company_index_job(
        *feeds, *lookup_tables, AS_OF, indexes, INCREMENT_BATCH
    )
    indexed_df = live_indexes.read_documents_with_actions(indexes, [MASTER_COLLECTION])
    schema = StructType.fromDDL(_COMPANY_RESULT_SCHEMA)
    columns = (
        f"{lenient_date(name)} AS {name}" if name == "op_from" else name
        for name in schema.names
    )
    return parse_indexed_profiles(indexed_df, schema, "ent_id", "action").selectExpr(
        "ent_id", "action", *columns
    )


def live_child_indexes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the increment to the base child indexes and return each row with the action taken."""
    indexes, *feeds = _build_base_indexes(spark, sf_dir)
    live_indexes.live_child_indexes_job(
        *feeds, inputs.load_rules(spark, sf_dir), indexes, INCREMENT_BATCH
    )
    return extract_child_fields(
        live_indexes.read_documents_with_actions(
            indexes, list(documents.CHILD_DOCUMENT_FIELDS)
        )
    )


def docs_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build documents for tax, irregularity, certificate, funding, licence and court records."""
    return documents.text_documents(
        inputs.load_clean_lines(spark, sf_dir), documents.REGISTRY_DOCUMENTS
    )


def docs_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build documents for brands, copyrights, shops, goods, media, news, patents and trademarks."""
    return documents.text_documents(
        inputs.load_clean_lines(spark, sf_dir), documents.CATALOG_DOCUMENTS
    )


def docs_apps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build documents for apps and registered software with a shared schema."""
    return documents.typed_documents(
        inputs.load_clean_lines(spark, sf_dir), "ent_apps", "ent_software"
    )


def docs_bids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build tender documents, mapping each category to one of six classes or "other"."""
    return documents.typed_documents(
        inputs.load_clean_lines(spark, sf_dir), "ent_bids"
    ).drop("index_name")


def docs_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build contact documents with a numbered label and classified source sites."""
    return documents.contact_documents(
        inputs.load_clean_lines(spark, sf_dir), inputs.load_rules(spark, sf_dir)
    )


def docs_recruit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build job posting documents with compacted descriptions."""
    return documents.typed_documents(
        inputs.load_clean_lines(spark, sf_dir), "ent_recruit"
    ).drop("index_name")


def docs_website(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build website documents with a list of home page features."""
    return documents.typed_documents(
        inputs.load_clean_lines(spark, sf_dir), "ent_website"
    ).drop("index_name")


def index_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 indexed companies with a mobile number per province and status."""
    index = inputs.index(spark, sf_dir)
    criteria_df = index.selectExpr("reg_prov", "corp_status", "0 AS no_mobile")
    return search(index, criteria_df, order="index_id").select(
        "index_id",
        "reg_prov",
        "corp_status",
        "hit_rank",
        "total_hits",
        "ent_id",
        "ent_name",
    )
