"""Incremental updates of counters, flags, documents and running aggregates.

A *document* is keyed by collection, company id and document id; lines without a document id cannot
be matched across loads and are ignored. Time-windowed metrics are not maintained incrementally,
because they change even when no new document arrives.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal, map_lookup
from firmograph.functions.text import comma_set_union
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.documents import TEXT_DOCUMENTS, document_fields
from firmograph.operators.grouping import aggregate
from firmograph.operators.metric_catalog import (
    IS_OPEN_IRREGULARITY,
    app_downloads,
    app_rating,
    profile_metrics,
    date_dependent_metrics,
)
from firmograph.operators.metrics import Metric, flag_value_when_present
from firmograph.operators.records import (
    get_referenced_fields,
    filter_collections,
    filter_by_companies,
)
from firmograph.operators.upserts import is_additive, update

DOCUMENT = ("collection", "ent_id", "doc_id")
EFFECT_KEY = (*DOCUMENT, "metric")

_METRICS = profile_metrics(date.min)
_TIME_BOUND_METRIC_NAMES = {metric.name for metric in date_dependent_metrics(date.min)}

# Counters a new document increments. Unlike in a full recount, only open irregularities count.
COUNTER_METRICS = {
    name: _METRICS[name]
    for name in _METRICS
    if is_additive(name) and name not in _TIME_BOUND_METRIC_NAMES
} | {"abnormal_count": replace(_METRICS["abnormal_count"], when=IS_OPEN_IRREGULARITY)}

# Flags a new document can set.
FLAG_METRICS = {name: metric for name, metric in _METRICS.items() if metric.is_flag}


def document_ids(lines: DataFrame, metrics: Iterable[Metric]) -> DataFrame:
    """Return the distinct document keys in the collections that the metrics depend on."""
    metric_lines = filter_collections(lines, {metric.collection for metric in metrics})
    return metric_lines.filter("doc_id IS NOT NULL").select(*DOCUMENT).distinct()


def document_effects(lines: DataFrame, metrics: Iterable[Metric]) -> DataFrame:
    """Return one row per document and ``metric`` where any version meets the metric's condition.

    ``amount`` is 1, or the maximum across versions for a summed metric such as downloads.
    """
    effect_exprs: dict[str, list[str]] = {}
    for metric in metrics:
        effect = f"struct({literal(metric.name)} AS metric, bigint({metric.amount}) AS amount)"
        effect_exprs.setdefault(metric.collection, []).append(
            f"IF({metric.when}, {effect}, NULL)"
        )
    effect_array = map_lookup(
        "collection",
        {name: f"array({', '.join(exprs)})" for name, exprs in effect_exprs.items()},
    )
    documents = filter_collections(lines, effect_exprs).filter("doc_id IS NOT NULL")
    effects = documents.selectExpr(*DOCUMENT, f"inline_outer({effect_array})").filter(
        "metric IS NOT NULL"
    )
    return aggregate(effects, EFFECT_KEY, amount="max(amount)")


def get_unapplied_effects(effects: DataFrame, applied_effects: DataFrame) -> DataFrame:
    """Return the new or increased ``document_effects``, with the unapplied delta as ``amount``."""
    applied_totals = aggregate(applied_effects, EFFECT_KEY, so_far="sum(amount)")
    pending = effects.join(applied_totals, list(EFFECT_KEY), "left").filter(
        "so_far IS NULL OR amount > so_far"
    )
    return pending.selectExpr(*EFFECT_KEY, "amount - coalesce(so_far, 0) AS amount")


def apply_effects(
    index: DataFrame, effects: DataFrame, metrics: Iterable[Metric]
) -> DataFrame:
    """Apply ``document_effects`` to the index by incrementing counters and setting flags."""

    def build_update_expr(name: str) -> str:
        amount = f"new.amounts[{literal(name)}]"
        value = (
            f"coalesce({name}, 0) + {amount}"
            if name in COUNTER_METRICS
            else flag_value_when_present(name)
        )
        return f"IF({amount} IS NULL, {name}, {value})"

    totals = aggregate(effects, ["ent_id", "metric"], amount="sum(amount)")
    amounts_expr = "map_from_entries(collect_list(struct(metric, amount)))"
    assignments = {metric.name: build_update_expr(metric.name) for metric in metrics}
    company_totals = aggregate(totals, ["ent_id"], amounts=amounts_expr)
    return update(index, company_totals, assignments).drop("changed")


def extend_cert_types(index: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the certificate types of the lines to the comma-separated set in ``cert_type``."""
    certificates = filter_collections(lines, ["ent_cert"])
    cert_types = aggregate(
        certificates, ["ent_id"], types="collect_set(fields.certType)"
    )
    union_expr = comma_set_union("cert_type", "new.types")
    return update(
        index, cert_types.filter("size(types) > 0"), {"cert_type": union_expr}
    ).drop("changed")


# Source fields of the text documents, by collection.
_DOCUMENT_SOURCES = {
    collection: sorted(get_referenced_fields(*field_exprs.values()))
    for collection, field_exprs in TEXT_DOCUMENTS.items()
}
_SLOTS = range(max(map(len, _DOCUMENT_SOURCES.values())))
_SOURCE_NAMES = map_lookup(
    "collection",
    {
        name: f"array({', '.join(map(literal, fields))})"
        for name, fields in _DOCUMENT_SOURCES.items()
    },
)


def document_patches(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Build one patch per load for each text document of an indexed company.

    The n-th source field of every collection maps to the n-th element of ``slots``, so merging a
    document takes one shuffle rather than one per field. Each slot stores its value with the load
    date and record time.
    """
    value_exprs = (f"fields[get({_SOURCE_NAMES}, {n})]" for n in _SLOTS)
    slot_lambda = (
        "text -> IF(text IS NULL, NULL, struct(load_date, record_time, text AS text))"
    )
    versions = with_pushdown_barrier(
        filter_collections(lines, TEXT_DOCUMENTS).filter("doc_id IS NOT NULL"),
        first_load="load_date",
        load="load_date",
        slots=f"transform(array({', '.join(value_exprs)}), {slot_lambda})",
    )
    return filter_by_companies(merge_patches(versions, "load").drop("load"), index)


def merge_patches(patches: DataFrame, *also_by: str) -> DataFrame:
    """Merge patches by document and ``also_by``, keeping the latest non-null value of each slot."""
    return aggregate(
        patches,
        [*DOCUMENT, *also_by],
        first_load="min(first_load)",
        load_date="max(load_date)",
        slots=f"array({', '.join(f'max(slots[{n}])' for n in _SLOTS)})",
    )


def patched_documents(merged_patches: DataFrame) -> DataFrame:
    """Build search documents from ``merge_patches``, with ``first_load`` and ``last_load``."""
    fields_expr = (
        f"map_from_arrays({_SOURCE_NAMES}, slice(slots.text, 1, size({_SOURCE_NAMES})))"
    )
    return with_pushdown_barrier(merged_patches, fields=fields_expr).selectExpr(
        "collection AS index_name",
        "ent_id",
        "doc_id",
        "first_load",
        "load_date AS last_load",
        f"{document_fields(TEXT_DOCUMENTS)} AS fields",
    )


def _latest_app_values(versions: DataFrame) -> DataFrame:
    keys = ["ent_id", "doc_id", "load_date"]
    return aggregate(versions, keys, rating="max(rating)", downloads="max(downloads)")


def app_versions(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Return the latest ``rating`` and ``downloads`` per load for each app of an indexed company.

    Both store the record time with their ``text``, so that partial loads can be merged later.
    """
    timestamped_exprs = (
        f"IF(fields.{field} IS NULL, NULL, struct(record_time, fields.{field} AS text)) AS {name}"
        for name, field in (
            ("rating", "appFraction"),
            ("downloads", "appDownloadCount"),
        )
    )
    apps = filter_collections(lines, ["ent_apps"]).filter("doc_id IS NOT NULL")
    return filter_by_companies(
        _latest_app_values(apps.selectExpr("*", *timestamped_exprs)), index
    )


def app_figures(versions: DataFrame) -> DataFrame:
    """Compute each company's app count, mean rating and downloads as of every load affecting it.

    A version is valid from its load until the app's next one. Summing over validity intervals,
    rather than applying deltas, keeps every snapshot equal to a full recomputation. Window and
    array sizes depend on the number of loads per app or company, never on the number of documents.
    """
    app_window = "OVER (PARTITION BY ent_id, doc_id ORDER BY load_date)"
    intervals = _latest_app_values(versions).selectExpr(
        "ent_id",
        "load_date AS since",
        f"lead(load_date) {app_window} AS until",
        f"last(rating.text, true) {app_window} AS rating",
        f"last(downloads.text, true) {app_window} AS downloads",
    )
    interval_totals = aggregate(
        intervals,
        ["ent_id", "since", "until"],
        apps="count(*)",
        ratings=f"sum({app_rating('rating')})",
        downloads=f"sum({app_downloads('downloads')})",
    )
    with_loads = interval_totals.selectExpr(
        "*", "collect_set(since) OVER (PARTITION BY ent_id) AS loads"
    )
    loads_in_interval = (
        "filter(loads, day -> day >= since AND (until IS NULL OR day < until))"
    )
    return aggregate(
        with_loads.selectExpr("*", f"explode({loads_in_interval}) AS load_date"),
        ["ent_id", "load_date"],
        app_count="sum(apps)",
        app_score_avg="sum(ratings) / sum(apps)",
        app_download_count="sum(downloads)",
    )


def funding_events(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Return the latest funding ``event`` with a date and stage, per indexed company and load."""
    event_expr = (
        "struct(try_cast(fields.pubDate AS DATE) AS stag_date, fields.stag AS stag)"
    )
    events = with_pushdown_barrier(
        filter_collections(lines, ["ent_funding_event"]), event=event_expr
    )
    valid_events = events.filter(
        "event.stag_date IS NOT NULL AND event.stag IS NOT NULL"
    )
    return filter_by_companies(
        aggregate(valid_events, ["ent_id", "load_date"], event="max(event)"), index
    )


def funding_stages(events: DataFrame) -> DataFrame:
    """Compute each company's funding stage as of every load in its ``funding_events``.

    A load's latest event replaces the current stage only if its date is strictly later.
    """
    latest_events = aggregate(events, ["ent_id", "load_date"], event="max(event)")
    window_prefix = (
        "PARTITION BY ent_id ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    prev_max_date = f"max(event.stag_date) OVER ({window_prefix} 1 PRECEDING)"
    flagged = latest_events.selectExpr(
        "*", f"coalesce(event.stag_date > {prev_max_date}, true) AS replaced"
    )
    stage_expr = (
        f"last(IF(replaced, event, NULL), true) OVER ({window_prefix} CURRENT ROW)"
    )
    return flagged.selectExpr("*", f"{stage_expr} AS stage").selectExpr(
        "ent_id", "load_date", "stage.stag", "stage.stag_date", "replaced"
    )
