"""Apply a batch of loads to the JSON documents of the search indexes in a single pass.

Loads are applied in order, but each is first evaluated independently. To evaluate them all at
once, company ids are prefixed with the load date so that the per-company operators can be reused.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmograph.functions.sql import (
    camel_case,
    literal,
    map_lookup,
    is_in,
    quoted,
    snake_case,
)
from firmograph.operators import deltas
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.documents import (
    CHILD_DOCUMENT_FIELDS,
    CONTACTS_COLLECTION,
    DOCUMENT_FIELDS,
    NUMERIC_FIELD_TYPES,
    TEXT_DOCUMENTS,
    child_documents,
    json_object_expr,
    build_profile_documents,
)
from firmograph.operators.grouping import (
    aggregate,
    deduplicate_keep_last,
    last_non_null,
)
from firmograph.operators.joins import join_skewed
from firmograph.operators.masters import MASTER_COLUMNS
from firmograph.operators.profiles import build_company_profiles
from firmograph.operators.records import to_field_list, filter_collections
from firmograph.operators.upserts import update

# Columns of an indexed company that a later master overwrites, and metrics that new children update.
OVERWRITTEN_COLUMNS = (*MASTER_COLUMNS, "industry_category", "agent_type")
INCREMENTAL_METRICS = tuple((deltas.COUNTER_METRICS | deltas.FLAG_METRICS).values())

_DOCUMENT_FIELDS = "from_json(document, 'map<string,string>')"


def _compute_per_load(
    lines: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a per-company computation on each load independently and add its ``load_date``."""
    keyed_lines = lines.selectExpr(
        "* EXCEPT (ent_id)", "concat(load_date, ' ', ent_id) AS ent_id"
    )
    return compute(keyed_lines).selectExpr(
        "substr(ent_id, instr(ent_id, ' ') + 1) AS ent_id",
        "* EXCEPT (ent_id)",
        "date(substring_index(ent_id, ' ', 1)) AS load_date",
    )


def build_profiles_by_load(
    lines: DataFrame, tree: DataFrame, rules: DataFrame, as_of: date
) -> DataFrame:
    """Build one profile per company and load that contains its master, using only that load."""
    return _compute_per_load(
        lines, lambda df: build_company_profiles(df, tree, rules, as_of)
    )


def parse_indexed_profiles(
    documents: DataFrame, schema: StructType, *keep_columns: str
) -> DataFrame:
    """Parse company index documents into the profile ``schema``, retaining ``keep_columns``."""
    json_schema = ", ".join(
        f"{quoted(camel_case(field.name))} {field.dataType.simpleString()}"
        for field in schema
    )
    parse_expr = f"inline_outer(array(from_json(document, {literal(json_schema)})))"
    return documents.selectExpr(*keep_columns, parse_expr).toDF(
        *keep_columns, *schema.names
    )


def update_company_documents(
    existing: DataFrame, profiles: DataFrame, lines: DataFrame, new_documents: DataFrame
) -> DataFrame:
    """Return the affected companies' documents after applying every load in the clean ``lines``.

    ``existing`` holds their current documents, ``profiles`` comes from ``build_profiles_by_load``,
    and ``new_documents`` lists each previously unseen child document with its first ``load_date``.
    A new company is inserted with its first profile, whose counts already include that load. Later
    profiles overwrite ``OVERWRITTEN_COLUMNS``, and new documents in later loads update its metrics.
    """
    undated_profiles = profiles.drop("load_date")
    indexed = parse_indexed_profiles(existing, undated_profiles.schema).selectExpr(
        "*", f"{literal(date.min)} AS since"
    )
    first_profile = (
        f"min_by(struct({', '.join(map(quoted, profiles.columns))}), load_date)"
    )
    unindexed = profiles.join(existing.select("ent_id"), "ent_id", "left_anti")
    companies = indexed.union(
        aggregate(unindexed, ["ent_id"], first=first_profile).select("first.*")
    )
    first_seen = companies.select("ent_id", "since")

    assignments = {name: f"new.{quoted(name)}" for name in OVERWRITTEN_COLUMNS}
    latest = deduplicate_keep_last(
        profiles.select("ent_id", "load_date", *assignments), ["ent_id"], ["load_date"]
    )
    companies = update(companies.drop("since"), latest, assignments).drop("changed")

    children = join_skewed(
        lines.filter("doc_id IS NOT NULL"), first_seen, ["ent_id"], "inner"
    )
    children = children.filter("load_date > since")
    new_children = join_skewed(
        children, new_documents, new_documents.columns, "left_semi"
    )
    effects = deltas.document_effects(new_children, INCREMENTAL_METRICS)
    updated = deltas.apply_effects(companies, effects, INCREMENTAL_METRICS)
    return build_profile_documents(deltas.extend_cert_types(updated, children))


def merge_child_lines(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Merge lines into one per load and indexed child document, keeping each field's latest value.

    Lines need a document id and a load date on or after their company's ``since`` date. Only the
    document's indexed fields are merged, as separate columns, so each version stays a single row.
    """
    versions = filter_collections(lines, CHILD_DOCUMENT_FIELDS).filter(
        "doc_id IS NOT NULL"
    )
    versions = join_skewed(versions, companies, ["ent_id"], "inner").filter(
        "load_date >= since"
    )
    max_fields = max(map(len, DOCUMENT_FIELDS.values()))
    name_arrays = {
        collection: f"array({', '.join(map(literal, sorted(names)))})"
        for collection, names in DOCUMENT_FIELDS.items()
    }
    names_expr = map_lookup("collection", name_arrays)
    keys = [*deltas.DOCUMENT, "load_date"]
    field_exprs = {f"text_{i}": f"fields[get(names, {i})]" for i in range(max_fields)}
    values = with_pushdown_barrier(versions, names=names_expr).selectExpr(
        *keys,
        "record_time",
        *(f"{expr} AS {column}" for column, expr in field_exprs.items()),
    )
    latest_values = ", ".join(
        last_non_null(column, ["record_time"]) for column in field_exprs
    )
    merged = with_pushdown_barrier(
        aggregate(values, keys, texts=f"array({latest_values})"), names=names_expr
    )
    fields_expr = "map_from_arrays(names, slice(texts, 1, size(names))) AS fields"
    null_timestamps = (
        f"timestamp(NULL) AS {name}" for name in ("updated_at", "record_time")
    )
    return merged.selectExpr(
        *keys, fields_expr, "doc_id AS record_id", *null_timestamps
    )


def build_child_patches(merged_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the non-empty fields of each ``merge_child_lines`` document per load, oldest first."""
    documents = _compute_per_load(merged_lines, lambda df: child_documents(df, rules))
    non_empty_fields = f"map_filter({_DOCUMENT_FIELDS}, (name, value) -> value != '')"
    by_load = f"sort_array(collect_list(struct(load_date, map_entries({non_empty_fields}) AS members)))"
    return aggregate(
        documents,
        ["index_name", "ent_id", "doc_id"],
        patches=f"transform({by_load}.members, entries -> map_from_entries(entries))",
    )


def apply_child_patches(existing: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply ``build_child_patches`` output and return the upserted documents with ``is_new``.

    A patch overwrites its fields in every existing document with the same key. For contacts, only
    the content is updated, as the label is assigned once. If no document matches, the first patch
    is inserted.
    """
    is_updatable = f"(name, value) -> index_name != {literal(CONTACTS_COLLECTION)} OR name = 'content'"
    unpatched_fields = (
        "map_filter(held, (name, value) -> NOT map_contains_key(patch, name))"
    )
    merged_fields = (
        f"aggregate(transform(patches, patch -> map_filter(patch, {is_updatable})), "
        f"coalesce({_DOCUMENT_FIELDS}, patches[0]), (held, patch) -> map_concat({unpatched_fields}, patch))"
    )

    def cast_field(name: str) -> str:
        return f"CAST(members[{literal(name)}] AS {NUMERIC_FIELD_TYPES.get(name, 'STRING')})"

    json_exprs = {
        index: json_object_expr(
            {name: cast_field(name) for name in names} | {"entId": "ent_id"}
        )
        for index, names in CHILD_DOCUMENT_FIELDS.items()
    }
    joined = patches.join(existing, ["index_name", "ent_id", "doc_id"], "left")
    return with_pushdown_barrier(joined, members=merged_fields).selectExpr(
        "index_name",
        "ent_id",
        "doc_id",
        "document IS NULL AS is_new",
        f"{map_lookup('index_name', json_exprs)} AS document",
    )


def extract_child_fields(documents: DataFrame) -> DataFrame:
    """Extract ``app_fraction`` and the remaining non-empty ``fields`` from child documents.

    Fields of typed documents and contacts are renamed to their source column names.
    """
    is_included = (
        f"value != '' AND NOT {is_in('name', ['docId', 'entId', 'appFraction'])}"
    )
    included_fields = f"map_filter(members, (name, value) -> {is_included})"

    def rename_fields(names: Iterable[str]) -> str:
        renames = {
            name: literal(snake_case(name))
            for name in names
            if name != snake_case(name)
        }
        return f"transform_keys({included_fields}, (name, value) -> {map_lookup('name', renames, 'name')})"

    typed_indexes = (
        index for index in CHILD_DOCUMENT_FIELDS if index not in TEXT_DOCUMENTS
    )
    fields_expr = map_lookup(
        "index_name",
        {index: rename_fields(CHILD_DOCUMENT_FIELDS[index]) for index in typed_indexes},
        included_fields,
    )
    return with_pushdown_barrier(documents, members=_DOCUMENT_FIELDS).selectExpr(
        "* EXCEPT (document, members)",
        "double(members.appFraction) AS app_fraction",
        f"{to_field_list(fields_expr)} AS fields",
    )
