"""Convert document-store collections to export lines, and export lines to the tagged feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmograph.functions.sql import camel_case, literal, is_in, quoted
from firmograph.functions.text import quoted_csv
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed

_COLLECTION_PATTERN = "[a-z][a-z0-9_]*"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EXPORT_PATH_PATTERN = rf"\Aexports/(?:({_COLLECTION_PATTERN})/({_DATE_PATTERN})|({_DATE_PATTERN})/({_COLLECTION_PATTERN})\.json)\z"


def filter_created_before(documents: DataFrame, cutoff: float) -> DataFrame:
    """Return the documents created strictly before ``cutoff``, in epoch seconds."""
    return documents.filter(documents["created_at"] < cutoff)


def filter_changed_between(documents: DataFrame, start: float, end: float) -> DataFrame:
    """Return the documents created or updated strictly between two timestamps in epoch seconds."""
    timestamp_cols = [
        name for name in ("created_at", "updated_at") if name in documents.columns
    ]
    return documents.filter(
        " OR ".join(f"{name} > {start} AND {name} < {end}" for name in timestamp_cols)
    )


def to_export_format(
    documents: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Convert rows to the document-store export format: the id as ``_id.$oid``, camelCase names."""
    columns = [name for name in fields or documents.columns if name != "doc_id"]
    return documents.selectExpr(
        "named_struct('$oid', doc_id) AS _id",
        *(f"{quoted(name)} AS {quoted(camel_case(name))}" for name in columns),
    )


def from_export_format(exported: DataFrame, schema: StructType) -> DataFrame:
    """Invert ``to_export_format`` for the schema columns present in the export."""
    columns = [name for name in schema.names if camel_case(name) in exported.columns]
    return exported.selectExpr(
        "_id.`$oid` AS doc_id",
        *(f"{quoted(camel_case(name))} AS {quoted(name)}" for name in columns),
    )


def tag_lines(exports: DataFrame) -> DataFrame:
    """Add ``collection`` and ``load_date``, parsed from ``file_path``, and ``tagged_line``.

    Valid paths are ``exports/<collection>/<date>`` and ``exports/<date>/<collection>.json``. For
    any other path, or an invalid date, ``load_date`` is null. The line itself is not parsed.
    """

    def extract_groups(first_group: int, second_group: int) -> str:
        groups = (
            f"regexp_extract(file_path, {literal(_EXPORT_PATH_PATTERN)}, {n})"
            for n in (first_group, second_group)
        )
        return " || ".join(groups)

    with_metadata = exports.selectExpr(
        "*",
        f"{extract_groups(1, 4)} AS collection",
        f"try_cast(nullif({extract_groups(2, 3)}, '') AS DATE) AS load_date",
    )
    return with_metadata.selectExpr(
        "*", "concat(collection, '|', raw_line) AS tagged_line"
    )


def filter_exports(
    tagged_lines: DataFrame,
    collections: Sequence[str] | None = None,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Return the tagged lines with a valid path, optionally filtered by collection and date."""
    filtered = tagged_lines.filter(
        is_in("load_date", load_dates) if load_dates else "load_date IS NOT NULL"
    )
    return (
        filtered.filter(is_in("collection", collections)) if collections else filtered
    )


def skipped_files(tagged_lines: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``line_count`` of every file whose lines could not be tagged."""
    return aggregate(
        tagged_lines.filter("load_date IS NULL"), ["file_path"], line_count="count(*)"
    )


def get_csv_columns(records: DataFrame) -> DataFrame:
    """Return the sorted, distinct field names of each ``collection`` as ``columns``."""
    field_names = records.selectExpr(
        "collection", "explode(map_keys(fields)) AS name"
    ).distinct()
    return aggregate(
        field_names, ["collection"], columns="sort_array(collect_list(name))"
    )


def to_csv_lines(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Format each record as a fully quoted ``csv_line``, with columns from ``get_csv_columns``."""
    line_expr = quoted_csv("transform(columns, name -> fields[name])")
    joined = join_skewed(records, columns, ["collection"], "inner")
    return joined.selectExpr("collection", f"{line_expr} AS csv_line")
