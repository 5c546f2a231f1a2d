"""The source tables and their schemas."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Target maximum number of lines parsed per task.
TASK_LINES = 100_000

# Registry, counter and flag columns of the stored company index.
INDEX_REGISTRY_COLUMNS = {
    "ent_name": "string",
    "unisc_id": "string",
    "legal_name": "string",
    "corp_status": "string",
    "ent_type_cn": "string",
    "reg_caption": "decimal(18,2)",
    "employees_min": "int",
    "employees_max": "int",
    "reg_prov": "string",
    "op_scope": "string",
}
INDEX_COUNTERS = (
    "abnormal_count",
    "app_count",
    "branch_count",
    "brand_count",
    "cert_count",
    "contact_count",
    "ec_shop_count",
    "goods_count",
    "lic_count",
    "punishment_count",
    "sr_count",
    "wechat_count",
    "weibo_org_count",
)
INDEX_FLAGS = (
    "is_abnormally",
    "is_high_tech",
    "is_stock",
    "is_tax_a_rate",
    "is_top500",
    "no_app",
    "no_cert",
    "no_domain",
    "no_email",
    "no_equity_pledge",
    "no_mobile",
    "no_news",
    "no_patent",
    "no_tel",
)

SOURCES_TYPE = "array<struct<site_name:string,url:string>>"
IP_LIST_TYPE = "array<struct<site_domain:string,reg_date:string,ips:array<struct<ip:string,loc:string>>>>"
ICP_LIST_TYPE = "array<struct<icp:string,reg_date:string>>"

SCHEMAS = {
    "feed_lines": "folder string, load_date date, raw_line string",
    "export_lines": "file_path string, raw_line string",
    "message_lines": "raw_line string",
    "industry_tree": "node_id string, node_ord bigint, parent_id string, node_name string",
    "match_rules": "rule_ord bigint, rule_set string, rule_label string, needle string",
    "peer_reviews": (
        "review_id bigint, ent_id string, other_id string, verdict string, reviewed_at timestamp"
    ),
    "store_bids": (
        "doc_id string, ent_id string, ent_name string, p_name string, bid_category string, "
        "p_budget string, pub_time string, bid_text string, created_at double, updated_at double"
    ),
    "store_contacts": (
        "doc_id string, ent_id string, contact_type int, contact_value string, "
        f"sources {SOURCES_TYPE}, created_at double"
    ),
    "store_websites": (
        "doc_id string, ent_id string, site_domain string, domain_title string, "
        f"ip_list {IP_LIST_TYPE}, icp_list {ICP_LIST_TYPE}, created_at double"
    ),
    "company_index": ", ".join(
        [
            "index_id string, ent_id string",
            *(f"{name} {dtype}" for name, dtype in INDEX_REGISTRY_COLUMNS.items()),
            "products string, updated_at timestamp, system_tags string, cert_type string",
            "app_score_avg double, app_download_count bigint",
            *(f"{name} bigint" for name in INDEX_COUNTERS),
            *(f"{name} int" for name in INDEX_FLAGS),
        ]
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet`` as a file stream."""
    # File streams require a directory or a glob; this glob matches a single file or a directory.
    pattern = f"{folder}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)


def _resolve_options(name: str, options: Mapping[str, str]) -> dict[str, str]:
    return {key: value.replace("{name}", name) for key, value in options.items()}


def read_source(
    spark: SparkSession, name: str, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a collection or index from any Spark data source, using its declared schema if any.

    ``{name}`` in an option is replaced with the source name, as in ``{"collection": "{name}"}`` for
    a document-store connector or ``{"path": "/dumps/{name}.parquet"}`` for files.
    """
    reader = spark.read.format(source_format).options(**_resolve_options(name, options))
    return (reader.schema(SCHEMAS[name]) if name in SCHEMAS else reader).load()


def append_to_sources(
    tables: Mapping[str, DataFrame], source_format: str, options: Mapping[str, str]
) -> None:
    """Append each table to the same-named collection or index; see ``read_source`` for options."""
    for name, df in tables.items():
        df.write.save(
            format=source_format, mode="append", **_resolve_options(name, options)
        )


def repartition_small_input(lines: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores.

    Parsing costs far more than the shuffle. An input with more splits than cores, as is usual at
    production scale, is returned unchanged.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    is_small = lines.rdd.getNumPartitions() <= cores and len(lines.inputFiles()) < cores
    return lines.repartition(cores) if is_small else lines


def repartition_evenly(lines: DataFrame, *keys: str) -> DataFrame:
    """Repartition round-robin or by ``keys``, targeting at most ``TASK_LINES`` lines per task.

    A split of a compressed table can hold millions of lines, all from the most expensive
    collection, and row groups are not splittable. Shuffling the raw lines once costs far less than
    having one task parse, sort and group them. The partition count is a multiple of the core count.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(1, math.ceil(lines.count() / (cores * TASK_LINES)))
    return lines.repartition(cores * tasks_per_core, *keys)


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and repartition it evenly in short runs of consecutive rows.

    Partitioning by run needs no sort and compresses well.
    """
    run_expr = "hash(_metadata.file_path, _metadata.row_index DIV 16) AS run"
    return repartition_evenly(
        read_table(spark, folder, name).selectExpr("*", run_expr), "run"
    ).drop("run")
