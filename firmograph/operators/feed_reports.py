"""Data quality reports for the feed: dropped rows, schema, duplicates and skew."""

from pyspark.sql import DataFrame

from firmograph.functions.dates import (
    export_day,
    is_date_field,
    lenient_date,
    strict_date_text,
)
from firmograph.functions.json_text import unwrapped, pad_json_strings, deduplicate_keys
from firmograph.functions.sql import literal
from firmograph.functions.text import has_text, null_if_blank
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.operators.parsing import document_field, parse_lines, validate_lines
from firmograph.operators.records import IS_MASTER
from firmograph.sources.scratch import materialize

_DOCUMENT = deduplicate_keys("document")


def _get_accepted_raw_lines(feed: DataFrame) -> DataFrame:
    """Return the accepted lines with their raw text and uncleaned document."""
    return validate_lines(feed).filter("reason IS NULL")


def stage_counts(feed: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage, from raw lines to companies, in a single pass."""
    lines = validate_lines(feed)
    record_key = f"struct(ent_id, {IS_MASTER} AS is_master, collection, record_id)"
    records = aggregate(
        lines,
        [f"IF(reason IS NULL, {record_key}, NULL) AS record"],
        lines="count(*)",
        parsed="count_if(reason IS DISTINCT FROM 'malformed')",
    )
    entities = aggregate(
        records,
        ["record.ent_id AS ent_id"],
        lines="sum(lines)",
        parsed="sum(parsed)",
        records="count(record)",
        is_company="some(record.is_master)",
    )
    stages = {
        "lines": "sum(lines)",
        "parsed": "sum(parsed)",
        "accepted": "sum(lines) FILTER (WHERE ent_id IS NOT NULL)",
        "records": "sum(records)",
        "company_records": "sum(records) FILTER (WHERE is_company)",
        "entities": "count(ent_id)",
        "companies": "count_if(is_company)",
    }
    stack_args = ", ".join(f"{literal(name)}, coalesce({name}, 0)" for name in stages)
    return aggregate(entities, [], **stages).selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (stage, row_count)"
    )


def date_readings(feed: DataFrame) -> DataFrame:
    """Report each raw date value with its lenient and strict parse results and ``line_count``."""
    date_fields = f"map_filter({_DOCUMENT}, (name, raw) -> {is_date_field('name')})"
    date_strings = f"transform_values({date_fields}, (name, raw) -> {unwrapped('raw')})"
    raw_values = _get_accepted_raw_lines(feed).selectExpr(
        "collection", f"explode({date_strings}) AS (field_name, raw_value)"
    )
    keys = ["collection", "field_name", "raw_value"]
    value_counts = aggregate(raw_values, keys, line_count="count(*)").filter(
        has_text("raw_value")
    )
    return value_counts.selectExpr(
        "collection",
        "field_name",
        "raw_value",
        f"{lenient_date('raw_value')} AS standard_value",
        f"{strict_date_text('raw_value')} AS strict_value",
        "line_count",
    )


def key_profile(feed: DataFrame) -> DataFrame:
    """Profile each collection's JSON keys: type, line and blank counts, and first and last load."""
    documents = parse_lines(feed, pad_json_strings("body"))
    json_type = (
        "CASE WHEN value IS NULL THEN 'null' WHEN endswith(value, ' ') THEN 'string' "
        "WHEN endswith(value, '}') THEN 'object' WHEN endswith(value, ']') THEN 'array' "
        "WHEN value IN ('true', 'false') THEN 'boolean' ELSE 'number' END"
    )
    key_stats = aggregate(
        documents.selectExpr("*", f"explode({_DOCUMENT}) AS (padded_name, value)"),
        ["collection", "padded_name", f"{json_type} AS json_type"],
        line_count="count(*)",
        blank_count=f"count_if(NOT {has_text('value')})",
        first_load="min(load_date)",
        last_load="max(load_date)",
    )
    return key_stats.selectExpr(
        "collection",
        "left(padded_name, length(padded_name) - 1) AS field_name",
        "* EXCEPT (collection, padded_name)",
    )


def duplicate_report(feed: DataFrame) -> DataFrame:
    """Count lines, distinct lines, records, documents and changed documents per collection.

    Lines roll up into records and records into documents, so each aggregation builds on the last.
    Hashes are shuffled instead of raw text, and each rollup starts from deduplicated rows.
    """
    lines = _get_accepted_raw_lines(feed)
    document_key = ["collection", "doc_id"]
    distinct_lines = aggregate(
        lines,
        [*document_key, "record_id", "unhex(md5(raw_line)) AS line_id"],
        lines="count(*)",
    )
    documents = aggregate(
        distinct_lines,
        document_key,
        lines="sum(lines)",
        texts="count(*)",
        versions="count(DISTINCT record_id)",
    )
    return aggregate(
        documents,
        ["collection"],
        accepted_lines="sum(lines)",
        distinct_lines="sum(texts)",
        record_count="sum(versions)",
        document_count="count(doc_id)",
        changed_documents="count_if(doc_id IS NOT NULL AND versions > 1)",
        max_versions="max(IF(doc_id IS NULL, 0, versions))",
    )


def _extract_company_ids(feed: DataFrame) -> DataFrame:
    """Extract each well-formed line's raw company id, including placeholders; empty if blank."""
    parsed = parse_lines(feed).filter("document IS NOT NULL")
    company_ids = parsed.selectExpr(
        "collection", f"{document_field('entId')} AS ent_id"
    )
    return company_ids.selectExpr(
        "collection", f"coalesce({null_if_blank('ent_id')}, '') AS ent_key"
    )


def key_histogram(feed: DataFrame) -> DataFrame:
    """Compute the line count, collection count, share of lines and rank of every company key.

    Ranks are computed over the distinct line counts (fewer than sqrt(2n) for n lines) and joined
    back, which avoids sorting all keys in a single task.
    """
    key_counts = aggregate(
        _extract_company_ids(feed),
        ["ent_key"],
        line_count="count(*)",
        collection_count="int(count(DISTINCT collection))",
    )
    key_counts = materialize(key_counts, "keys")
    ranks = aggregate(key_counts, ["line_count"], key_count="count(*)").selectExpr(
        "line_count",
        "line_count / sum(line_count * key_count) OVER () AS share",
        "1 + sum(key_count) OVER (ORDER BY line_count DESC) - key_count AS count_rank",
    )
    return join_skewed(key_counts, ranks, ["line_count"], "inner")


def hot_keys(
    feed: DataFrame, fraction: float = 0.1, top: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the most frequent company keys from a random sample; only the sample is parsed."""
    sample_counts = aggregate(
        _extract_company_ids(feed.sample(fraction, seed)), ["ent_key"], lines="count(*)"
    )
    top_keys = sample_counts.orderBy(sample_counts["lines"].desc(), "ent_key").limit(
        top
    )
    return top_keys.selectExpr(
        "ent_key",
        "row_number() OVER (ORDER BY lines DESC, ent_key) AS key_rank",
        f"lines / double({fraction}) AS estimated_lines",
    )


def size_estimates(feed: DataFrame) -> DataFrame:
    """Count lines and estimate companies, documents and line length percentiles per collection.

    The sketches have a fixed size; distinct counts are typically off by less than 1%.
    """
    lines = _get_accepted_raw_lines(feed).selectExpr(
        "collection", "ent_id", "doc_id", "length(raw_line) length"
    )
    estimates = aggregate(
        lines,
        ["collection"],
        line_count="count(*)",
        max_length="max(length)",
        entity_estimate="hll_sketch_estimate(hll_sketch_agg(ent_id, 15))",
        document_estimate="hll_sketch_estimate(hll_sketch_agg(doc_id, 15))",
        lengths="percentile_approx(length, array(0.5, 0.99), 10000)",
    )
    return estimates.selectExpr(
        "* EXCEPT (lengths)", "lengths[0] AS median_length", "lengths[1] AS p99_length"
    )


def crawl_activity(lines: DataFrame) -> DataFrame:
    """Count clean lines and late arrivals per collection and UTC hour of ``record_time``."""
    with_delay = lines.filter("record_time IS NOT NULL").selectExpr(
        "collection",
        "timestamp_seconds(unix_seconds(record_time) DIV 3600 * 3600) AS hour_start",
        f"datediff(load_date, {export_day('record_time')}) AS delay",
    )
    return aggregate(
        with_delay,
        ["collection", "hour_start"],
        line_count="count(*)",
        late_count="count_if(delay > 0)",
        max_delay_days="max(delay)",
    )
