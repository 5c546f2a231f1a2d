"""Bundles: all documents for a company in one nested row, with one array per collection.

Bundles are only an exchange format; no metric depends on them. Oversized companies are split into
chunks (the ``piece`` column), so a task collects at most about ``piece_bytes`` into one row.
"""

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal
from firmograph.functions.text import has_text
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.operators.parsing import (
    PLACEHOLDER_ID,
    TAG,
    document_field,
    with_document,
)
from firmograph.operators.records import IS_MASTER, deduplicate_records
from firmograph.session import get_shuffle_partitions
from firmograph.sources.scratch import materialize

MAX_CHUNK_BYTES = 2 * 1024 * 1024

_HAS_MASTER = f"some({IS_MASTER})"


def _bundle_documents(
    documents: DataFrame, eligible: str, piece_bytes: int
) -> DataFrame:
    """Bundle the materialized documents of each id that meets the aggregate condition ``eligible``.

    Eligibility is precomputed only for the few oversized ids. Every other id fits in one chunk
    and can be filtered after aggregation, so the documents themselves are shuffled only once.
    """
    sizes = aggregate(
        documents,
        ["ent_id"],
        pieces=f"int(ceil(sum(bytes) / {piece_bytes}))",
        eligible=eligible,
    )
    oversized = materialize(sizes.filter("pieces > 1"), "oversized")
    chunked = (
        join_skewed(documents, oversized, ["ent_id"], "left")
        .filter("coalesce(eligible, true)")
        .selectExpr(
            "ent_id",
            "int(coalesce(pmod(scatter, pieces), 0)) AS piece",
            "coalesce(pieces, 1) AS pieces",
            "collection",
            "document",
        )
        .repartition("ent_id", "piece")
    )
    chunk_keys = ["ent_id", "piece", "pieces"]
    by_collection = aggregate(
        chunked, [*chunk_keys, "collection"], documents="collect_list(document)"
    )
    bundle_expr = "map_from_entries(collect_list(struct(collection, documents)))"
    bundles = aggregate(
        by_collection, chunk_keys, bundle=bundle_expr, eligible=eligible
    )
    return bundles.filter("eligible OR pieces > 1").drop("eligible")


def record_bundles(lines: DataFrame, piece_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """Bundle each company's cleaned, deduplicated records.

    Returns ``ent_id``, ``piece`` (chunk index), ``pieces`` (chunk count) and ``bundle``.
    """
    documents = deduplicate_records(
        lines, get_shuffle_partitions(lines.sparkSession)
    ).selectExpr(
        "ent_id",
        "collection",
        "fields AS document",
        "octet_length(concat_ws(' ', map_keys(fields), map_values(fields))) AS bytes",
        "record_id.high AS scatter",
    )
    return _bundle_documents(
        materialize(documents, "records"), _HAS_MASTER, piece_bytes
    )


def summarize_bundles(bundles: DataFrame) -> DataFrame:
    """Summarize ``record_bundles`` by company and collection: record and field counts, id range."""
    by_collection = bundles.selectExpr(
        "ent_id", "explode(bundle) AS (collection, records)"
    )
    record_stats = "transform(records, fields -> struct(fields._id AS doc_id, size(fields) AS size))"
    return aggregate(
        by_collection.selectExpr("ent_id", "collection", f"inline({record_stats})"),
        ["ent_id", "collection"],
        record_count="count(*)",
        field_count="sum(size)",
        first_doc_id="min(doc_id)",
        last_doc_id="max(doc_id)",
    )


def raw_documents(feed: DataFrame) -> DataFrame:
    """Convert each line to a raw JSON ``document`` with a ``tableName``, or flag its ``problem``.

    The body is everything after the first pipe delimiter, and only the company id is validated.
    Invalid lines keep their original text in ``document``.
    """
    body = (
        "IF(contains(raw_line, '|'), substr(raw_line, instr(raw_line, '|') + 1), NULL)"
    )
    tagged = feed.selectExpr("raw_line", f"{TAG} AS collection", f"{body} AS body")
    parsed = with_document(tagged, "IF(collection = '', NULL, body)")
    keyed = with_pushdown_barrier(parsed, ent_id=document_field("entId"))
    reject_reason = (
        "CASE WHEN document IS NULL THEN 'unparsable' "
        f"WHEN NOT {has_text('ent_id')} OR ent_id = {literal(PLACEHOLDER_ID)} THEN 'no_key' END"
    )
    single_line_body = r"btrim(replace(replace(body, '\r', ' '), '\n', ' '), ' \t')"
    table_name = "substr(to_json(named_struct('tableName', collection)), 2)"
    validated = keyed.selectExpr(
        "*", f"{reject_reason} AS problem", f"{single_line_body} AS text"
    )
    return validated.selectExpr(
        "problem",
        "ent_id",
        "collection",
        f"IF(problem IS NULL, concat(left(text, length(text) - 1), ',', {table_name}), raw_line) "
        "AS document",
        "xxhash64(monotonically_increasing_id()) AS scatter",
    )


def raw_bundles(documents: DataFrame, piece_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """Return one JSON line per bundle chunk, for ids with both master and non-master documents.

    ``documents`` must be materialized ``raw_documents`` output, so its ``scatter`` salt is stable.
    """
    valid = documents.filter("problem IS NULL").selectExpr(
        "*", "octet_length(document) AS bytes"
    )
    bundles = _bundle_documents(
        valid, f"{_HAS_MASTER} AND some(NOT {IS_MASTER})", piece_bytes
    )
    entry_json = "concat(btrim(to_json(array(entry.key)), '[]'), ':[', array_join(entry.value, ','), ']')"
    entries_json = (
        f"array_join(transform(map_entries(bundle), entry -> {entry_json}), ',')"
    )
    prefix = "trim(TRAILING '}' FROM to_json(struct(ent_id AS entId, piece, pieces)))"
    return bundles.selectExpr(
        f"""concat({prefix}, ',"bundle":{{', {entries_json}, '}}}}') AS value"""
    )
