"""Merge a batch into stored rows. Every merge returns all stored rows, changed or not.

The batch is always reduced to one row per key and then applied with a left join, never a full
outer join, so that a small batch can be broadcast and a skewed stored key can be split. Functions
that also insert read their batch twice, so pass them a materialized table.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmograph.functions.json_text import parse_json_records
from firmograph.functions.numbers import integer
from firmograph.functions.sql import map_lookup, quoted
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.grouping import aggregate, deduplicate_keep_last
from firmograph.operators.joins import join_skewed
from firmograph.operators.profiles import PROFILE_COLUMNS, REGISTRY_COLUMNS
from firmograph.operators.records import filter_collections, filter_by_companies
from firmograph.sources.tables import ICP_LIST_TYPE, IP_LIST_TYPE, SOURCES_TYPE


class NaturalKey(NamedTuple):
    """A child record's key fields and required field, which defaults to the first key field."""

    fields: tuple[str, ...]
    required: str | None = None


NATURAL_KEYS = {
    "ent_abnormal_opt": NaturalKey(("abntime", "speCauseCN")),
    "ent_alterinfo": NaturalKey(("altItemCN", "altDate", "altBe", "altAf")),
    "ent_annual_report": NaturalKey(("anCheYear",), required="pripId"),
    "ent_apps": NaturalKey(("appName", "appStores")),
    "ent_brand": NaturalKey(("name",)),
    "ent_cert": NaturalKey(("certNo",)),
    "ent_ecommerce": NaturalKey(("shopName",)),
    "ent_equity_pledged": NaturalKey(("equityNo",)),
    "ent_funding_event": NaturalKey(("pubDate",)),
    "ent_goods": NaturalKey(("goodsName",)),
    "ent_invest_company": NaturalKey(("brunch",)),
    "ent_keyperson": NaturalKey(("name", "positionCN")),
    "ent_licence": NaturalKey(("licNo",)),
    "ent_new_media": NaturalKey(("name",)),
    "ent_news": NaturalKey(("title",)),
    "ent_patent": NaturalKey(("pubNo",), required="name"),
    "ent_promotion": NaturalKey(("content",)),
    "ent_punishment": NaturalKey(("decNo", "publicDate"), required="caseId"),
    "ent_recruit": NaturalKey(("title",)),
    "ent_shareholder": NaturalKey(("inv",)),
    "ent_software": NaturalKey(("name",)),
    "ent_trademark": NaturalKey(("tmId",)),
}

# The key columns of a stored child document, and the summary columns shown in reports.
CHILD_KEYS = ("collection", "ent_id", "natural_key")
CHILD_SUMMARY = ("load_date", "record_time", "doc_id")


def update(
    target_df: DataFrame, batch_df: DataFrame, assignments: Mapping[str, str]
) -> DataFrame:
    """Update the target rows whose ``ent_id`` is in the batch, without inserting new rows.

    Assignments reference target columns by name and batch columns as ``new.name``. The result
    includes a ``changed`` flag for each row.
    """
    joined_df = join_skewed(
        target_df, batch_df.selectExpr("ent_id", "struct(*) AS new"), ["ent_id"], "left"
    )
    update_exprs = {
        name: f"IF(new IS NULL, {quoted(name)}, {expr})"
        for name, expr in assignments.items()
    }
    is_unchanged = " AND ".join(
        f"{expr} <=> {quoted(name)}" for name, expr in update_exprs.items()
    )
    return joined_df.selectExpr(
        *(
            f"{update_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in target_df.columns
            if name != "changed"
        ),
        f"NOT ({is_unchanged}) AS changed",
    )


def refresh_tags(index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Update ``system_tags`` in the index, ignoring null or empty new values."""
    return update(
        index,
        profiles,
        {"system_tags": "coalesce(nullif(new.system_tags, ''), system_tags)"},
    )


def propagate_company_names(
    documents: DataFrame, masters: DataFrame, index: DataFrame
) -> DataFrame:
    """Copy each indexed company's master ``ent_name``, if not null, to all of its documents."""
    names = filter_by_companies(masters.filter("ent_name IS NOT NULL"), index)
    return update(documents, names, {"ent_name": "new.ent_name"})


def is_additive(column: str) -> bool:
    """Return whether a profile column can be summed across batches: any count except domain age."""
    return column.endswith("_count") and column != "domain_age_count"


def get_counter_columns(columns: Iterable[str]) -> list[str]:
    """Return the counter, flag and average columns of a profile or index."""
    return [
        name
        for name in columns
        if name not in REGISTRY_COLUMNS
        and (
            name.startswith(("is_", "no_", "days_since_"))
            or name.endswith(("_count", "_avg"))
        )
    ]


def accumulate_counters(index: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add a batch's counts to the index and overwrite flags and averages with non-null values."""

    def build_update_expr(name: str) -> str:
        sum_arg = f"{name} + new.{name}, " if is_additive(name) else ""
        return f"coalesce({sum_arg}new.{name}, {name})"

    return update(
        index,
        metrics,
        {n: build_update_expr(n) for n in get_counter_columns(metrics.columns)},
    )


def get_indexed_profile_columns(index: DataFrame) -> list[str]:
    """Return an index's profile columns after an upsert, which adds both classification columns."""
    indexed_columns = {*index.columns, "industry_category", "agent_type"}
    return [name for name in PROFILE_COLUMNS if name in indexed_columns]


def upsert_index(index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Insert new companies and overwrite the registry columns of existing ones, even with nulls.

    Existing counters, flags and tags are preserved, since a batch contains only a few of a
    company's documents. The ``action`` column records the outcome for each row.
    """
    index = index.drop("action").unionByName(
        profiles.limit(0), allowMissingColumns=True
    )
    assignments = {
        name: f"new.{name}" for name in profiles.columns if name in REGISTRY_COLUMNS
    }
    existing_df = index.selectExpr("*", "'kept' AS action")
    updated_df = update(
        existing_df, profiles, assignments | {"action": "'updated'"}
    ).drop("changed")
    inserted_df = profiles.join(
        index.select("ent_id").distinct(), "ent_id", "left_anti"
    ).selectExpr("*", "ent_id AS index_id", "'inserted' AS action")
    return updated_df.unionByName(inserted_df, allowMissingColumns=True)


def get_keyed_children(lines: DataFrame) -> DataFrame:
    """Add ``natural_key``, the pipe-delimited ``NATURAL_KEYS`` values; drop lines without one."""

    def build_key_expr(key: NaturalKey) -> str:
        values = ", ".join(f"coalesce(fields.{name}, '')" for name in key.fields)
        return f"IF(fields.{key.required or key.fields[0]} IS NULL, NULL, concat_ws('|', {values}))"

    natural_key = map_lookup(
        "collection", {name: build_key_expr(key) for name, key in NATURAL_KEYS.items()}
    )
    keyed_df = with_pushdown_barrier(
        filter_collections(lines, NATURAL_KEYS), natural_key=natural_key
    )
    return keyed_df.filter("natural_key IS NOT NULL").drop("created_at", "updated_at")


def latest_children(children: DataFrame, *also_by: str) -> DataFrame:
    """Keep the latest ``get_keyed_children`` row per key, by load date and then record time."""
    return deduplicate_keep_last(
        children, [*CHILD_KEYS, *also_by], [*CHILD_SUMMARY, "record_id"]
    )


def _aggregate_changes(
    lines: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    array_columns: Sequence[str],
) -> DataFrame:
    """Return the latest ``value_columns`` and the distinct elements of ``array_columns`` per key.

    Arrays are exploded first, so that tasks only buffer distinct elements.
    """
    rank_expr = (
        f"struct(load_date, record_time, doc_id, {', '.join(value_columns)}) AS rank"
    )
    exploded_df = lines.selectExpr(
        *keys, rank_expr, f"inline_outer(arrays_zip({', '.join(array_columns)}))"
    )
    array_aggs = {name: f"collect_set({name})" for name in array_columns}
    return aggregate(exploded_df, keys, rank="max(rank)", **array_aggs).selectExpr(
        *keys, *(f"rank.{name}" for name in ("doc_id", *value_columns)), *array_columns
    )


def build_contact_changes(lines: DataFrame) -> DataFrame:
    """Aggregate a batch into one change per company and contact value, using the store's schema."""
    sources = parse_json_records("fields.source", "name string, url string")
    keyed_df = with_pushdown_barrier(
        filter_collections(lines, ["ent_contacts"]), contact_value="fields.content"
    )
    contacts = keyed_df.filter("contact_value IS NOT NULL").selectExpr(
        "*",
        "fields.type AS contact_type",
        f"CAST({sources} AS {SOURCES_TYPE}) AS sources",
    )
    changes = _aggregate_changes(
        contacts, ["ent_id", "contact_value"], ["contact_type"], ["sources"]
    )
    return changes.selectExpr(
        "* EXCEPT (contact_type)", f"{integer('contact_type')} contact_type"
    )


def build_website_changes(lines: DataFrame) -> DataFrame:
    """Aggregate a batch into one website change per company, using the store's schema."""
    ip_schema = "domain string, regDate string, ips array<struct<ip:string,loc:string>>"
    icp_schema = "icp string, regDate string"
    website_lines = with_pushdown_barrier(
        filter_collections(lines, ["ent_website"]), domain_title="fields.domainTitle"
    )
    sites = website_lines.filter("domain_title IS NOT NULL").selectExpr(
        "*",
        "fields.domain AS site_domain",
        f"CAST({parse_json_records('fields.ipList', ip_schema)} AS {IP_LIST_TYPE}) AS ip_list",
        f"CAST({parse_json_records('fields.icpList', icp_schema)} AS {ICP_LIST_TYPE}) AS icp_list",
    )
    return _aggregate_changes(
        sites, ["ent_id"], ["domain_title", "site_domain"], ["ip_list", "icp_list"]
    )


def upsert_merging_lists(
    target_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert changes into a table that may contain duplicate keys.

    For each key, the target row with the lowest ``doc_id`` is updated. Array columns become the
    sorted union of old and new values. The ``action`` column records the outcome for each row.
    """
    keys, target_df = list(keys), target_df.drop("action")
    min_doc_ids = aggregate(target_df, keys, first_id="min(struct(doc_id))")
    joined_df = changes.join(min_doc_ids, keys, "left")
    array_columns = [
        name for name, dtype in changes.dtypes if dtype.startswith("array")
    ]

    def build_merge_expr(name: str) -> str:
        if name in array_columns:
            return f"sort_array(array_union(coalesce({name}, array()), new.{name}))"
        return f"new.{name}" if name in changes.columns and name != "doc_id" else name

    updates = joined_df.filter("first_id IS NOT NULL").selectExpr(
        *keys, "first_id.doc_id", "struct(*) AS new"
    )
    updated_df = join_skewed(target_df, updates, [*keys, "doc_id"], "left").selectExpr(
        *(
            f"IF(new IS NULL, {name}, {build_merge_expr(name)}) AS {name}"
            for name in target_df.columns
        ),
        "IF(new IS NULL, 'kept', 'updated') AS action",
    )
    inserted_df = joined_df.filter("first_id IS NULL").selectExpr(
        *(
            f"sort_array({name}) AS {name}" if name in array_columns else name
            for name in changes.columns
        ),
        "'inserted' AS action",
    )
    return updated_df.unionByName(inserted_df, allowMissingColumns=True)
