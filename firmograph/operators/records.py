"""Filter and deduplicate records, and identify companies.

A *record* is a distinct combination of collection and cleaned fields: duplicate lines are one
record, while different versions of a document are separate records. A *company* is an id with a
record in the master collection.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal, is_in
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed

MASTER_COLLECTION = "ent"
IS_MASTER = f"collection = {literal(MASTER_COLLECTION)}"

FIELD_LIST_TYPE = "array<struct<name:string,value:string>>"


def filter_collections(lines: DataFrame, collections: Iterable[str]) -> DataFrame:
    """Return the lines that belong to the given collections."""
    return lines.filter(is_in("collection", sorted(collections)))


def filter_loaded_until(lines: DataFrame, load_date: date) -> DataFrame:
    """Return the lines loaded on or before ``load_date``."""
    return lines.filter(f"load_date <= {literal(load_date)}")


def filter_loaded_after(lines: DataFrame, load_date: date) -> DataFrame:
    """Return the lines loaded after ``load_date``."""
    return lines.filter(f"load_date > {literal(load_date)}")


def to_field_list(fields: str = "fields") -> str:
    """Convert a field map to an array of name/value structs, sorted by name."""
    return f"CAST(sort_array(map_entries({fields})) AS {FIELD_LIST_TYPE})"


def get_referenced_fields(*expressions: str) -> set[str]:
    """Return the field names that the expressions reference as ``fields.name``."""
    return set(re.findall(r"\bfields\.(\w+)", " ".join(expressions)))


def deduplicate_records(lines: DataFrame, lanes: int | None = None) -> DataFrame:
    """Return one row per record with its fields, earliest ``load_date`` and number of ``copies``.

    Lines are grouped by content, so even the largest company is distributed across all tasks.
    ``lanes`` sets the number of hash buckets per collection, which lets callers limit the output
    file count. When it is set, duplicates are only aggregated after the shuffle.
    """
    timestamp_columns = ("created_at", "updated_at", "record_time")
    envelope_columns = (
        "collection",
        "ent_id",
        "doc_id",
        "record_id",
        *timestamp_columns,
    )
    key_exprs = [*envelope_columns, "sort_array(map_entries(fields)) AS entries"]
    # Two flat arrays are smaller than an array of structs, and the names repeat across rows.
    keyed_df = lines.selectExpr(*key_exprs, "load_date").selectExpr(
        "* EXCEPT (entries)", "entries.key AS names", "entries.value AS texts"
    )
    if lanes:
        keyed_df = keyed_df.selectExpr("*", f"pmod(record_id.high, {lanes}) AS lane")
        keyed_df = keyed_df.repartition("collection", "lane")
    group_keys = [name for name in keyed_df.columns if name != "load_date"]
    records = aggregate(
        keyed_df, group_keys, load_date="min(load_date)", copies="count(*)"
    )
    return records.selectExpr(
        *envelope_columns,
        "load_date",
        "map_from_arrays(names, texts) AS fields",
        "copies",
    )


def get_record_envelopes(lines: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per record with its ids, timestamps and ``extra_exprs`` instead of its fields.

    Duplicates are identified by ``record_id``, so the full payload is never shuffled.
    """
    envelope_columns = (
        "collection",
        "ent_id",
        "doc_id",
        "record_id",
        "updated_at",
        "record_time",
    )
    return lines.selectExpr(*envelope_columns, *extra_exprs).distinct()


def select_record_fields(
    lines: DataFrame, fields_by_collection: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return the records of the given collections with only the fields requested for each.

    ``fields`` becomes a struct, so ``fields.name`` works just as it does on the full map.
    """
    struct_args = []
    for name in sorted(set().union(*fields_by_collection.values())):
        is_requested = is_in(
            "collection",
            (key for key, names in fields_by_collection.items() if name in names),
        )
        struct_args.append(
            f"{literal(name)}, IF({is_requested}, fields[{literal(name)}], NULL)"
        )
    field_exprs = (
        [f"named_struct({', '.join(struct_args)}) AS fields"] if struct_args else []
    )
    return get_record_envelopes(
        filter_collections(lines, fields_by_collection), *field_exprs
    )


def get_company_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct ``ent_id`` values in the master collection."""
    return lines.filter(IS_MASTER).select("ent_id").distinct()


def filter_by_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep the rows whose ``ent_id`` appears in ``companies``, which may contain duplicates."""
    return join_skewed(
        df, companies.select("ent_id").distinct(), ["ent_id"], "left_semi"
    )
