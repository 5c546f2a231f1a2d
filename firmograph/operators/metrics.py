"""Per-company metrics over the records of the child collections.

All metrics across all collections are computed in one pass: records are projected to the required
fields, deduplicated and partially aggregated. Rows are shuffled by company only after partial
aggregation, so very large companies do not cause skew.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal, is_in
from firmograph.functions.text import join_non_null
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.grouping import aggregate
from firmograph.operators.records import (
    get_company_ids,
    get_referenced_fields,
    select_record_fields,
)


@dataclass(frozen=True)
class Metric:
    """Definition of one profile column.

    ``aggregate`` runs over all of a company's records, reading ``fields.name``. If ``item`` is
    set, it runs instead over that expression's distinct values (``item``) and their counts
    (``repeats``). ``default`` is a flag's value when no record matches. Flags and counts store
    their condition in ``when``, and totals store the per-record increment in ``amount``, so they
    can also be updated incrementally. ``keeps_text`` marks a non-numeric aggregation buffer.
    """

    name: str
    collection: str
    aggregate: str
    default: int | None = None
    when: str = "true"
    item: str | None = None
    keeps_text: bool = False
    amount: str = "1"

    @property
    def is_flag(self) -> bool:
        return self.default is not None


@dataclass(frozen=True)
class MetricFactory:
    """Factory for the metrics of one collection."""

    collection: str

    def own(self, value: str, when: str = "true") -> str:
        """Build SQL that yields ``value`` for this collection's records matching ``when``, else null."""
        return (
            f"IF(collection = {literal(self.collection)} AND ({when}), {value}, NULL)"
        )

    def metric(self, name: str, agg_expr: str) -> Metric:
        return Metric(name, self.collection, agg_expr)

    def text_metric(self, name: str, agg_expr: str) -> Metric:
        return Metric(name, self.collection, agg_expr, keeps_text=True)

    def flag(self, name: str, when: str = "true") -> Metric:
        """Define a flag: if any record matches, an ``is_`` flag is 1 and a ``no_`` flag is 0."""
        match_value = flag_value_when_present(name)
        return Metric(
            name,
            self.collection,
            f"max({self.own(str(match_value), when)})",
            1 - match_value,
            when,
        )

    def count(self, name: str, when: str = "true") -> Metric:
        """Count matching records; null for a company with no records in this collection."""
        return Metric(
            name, self.collection, f"sum({self.own(f'IF({when}, 1, 0)')})", when=when
        )

    def total(self, name: str, value: str) -> Metric:
        return Metric(name, self.collection, f"sum({self.own(value)})", amount=value)

    def mean(self, name: str, value: str) -> Metric:
        return self.metric(name, f"avg({self.own(value)})")

    def value_set(self, name: str, value: str, when: str = "true") -> Metric:
        """Collect distinct values into a sorted, comma-separated string; null if there are none."""
        return self.text_metric(
            name, join_non_null(f"sort_array(collect_set({self.own(value, when)}))")
        )

    def over_items(self, name: str, item: str, agg_expr: str) -> Metric:
        return Metric(name, self.collection, agg_expr, item=item)

    def distinct_count(self, name: str, value: str) -> Metric:
        return self.over_items(name, value, "count(item)")


def flag_value_when_present(flag_name: str) -> int:
    """Return a flag's value when a matching record exists: 1 for ``is_``, 0 for ``no_``."""
    return int(flag_name.startswith("is_"))


def get_required_fields(*metrics: Metric) -> set[str]:
    """Return the names of the fields that the metrics reference."""
    return get_referenced_fields(
        *(f"{metric.aggregate} {metric.when} {metric.item}" for metric in metrics)
    )


def get_fields_by_collection(metrics: Iterable[Metric]) -> dict[str, set[str]]:
    """Map each source collection to the field names that the metrics require from it."""
    required_fields = defaultdict(set)
    for metric in metrics:
        required_fields[metric.collection] |= get_required_fields(metric)
    return dict(required_fields)


def with_metrics(
    companies: DataFrame, lines: DataFrame, metrics: Iterable[Metric]
) -> DataFrame:
    """Add the metrics, computed from clean lines, to a DataFrame with one row per ``ent_id``."""
    metrics = list(metrics)
    if not metrics:
        return companies
    for result in _aggregate_metrics(lines, metrics):
        companies = companies.join(result, "ent_id", "left")
    return companies.selectExpr(
        f"* EXCEPT ({', '.join(metric.name for metric in metrics)})",
        *map(_with_default, metrics),
    )


def _aggregate_metrics(lines: DataFrame, metrics: list[Metric]) -> list[DataFrame]:
    """Aggregate metrics by ``ent_id`` into one or more DataFrames that share one pass over the lines.

    Aggregated separately, numeric metrics use codegen and fixed-size buffers, which is far faster
    than combining them with text metrics. The split is not worthwhile if they are all flags.
    """
    records = select_record_fields(lines, get_fields_by_collection(metrics))

    numeric_metrics = [
        metric for metric in metrics if not (metric.item or metric.keeps_text)
    ]
    text_metrics = [metric for metric in metrics if metric.keeps_text]
    if numeric_metrics == metrics or all(
        metric.is_flag or metric.keeps_text for metric in metrics
    ):
        return [_aggregate_by_company(records, metrics)]
    record_aggs = (
        _aggregate_by_company(_filter_metric_records(records, group), group)
        for group in (numeric_metrics, text_metrics)
        if group
    )
    return [
        *record_aggs,
        *(_aggregate_items(records, metric) for metric in metrics if metric.item),
    ]


def _with_default(metric: Metric) -> str:
    if metric.is_flag:
        return f"coalesce({metric.name}, {metric.default}) AS {metric.name}"
    return metric.name


def _aggregate_by_company(df: DataFrame, metrics: list[Metric]) -> DataFrame:
    return aggregate(
        df, ["ent_id"], **{metric.name: metric.aggregate for metric in metrics}
    )


def _filter_metric_records(records: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Filter to the metrics' collections, blocking pushdown so all aggregates reuse one shuffle."""
    collections = sorted({metric.collection for metric in metrics})
    return with_pushdown_barrier(records, own=is_in("collection", collections)).filter(
        "own"
    )


def _aggregate_items(records: DataFrame, metric: Metric) -> DataFrame:
    keys = ["ent_id", f"{metric.item} AS item"]
    item_counts = aggregate(
        _filter_metric_records(records, [metric]), keys, repeats="count(*)"
    )
    return _aggregate_by_company(item_counts, [metric])


def compute_company_metrics(lines: DataFrame, metrics: Iterable[Metric]) -> DataFrame:
    """Return one row per company with ``ent_id`` and the metric columns."""
    return with_metrics(get_company_ids(lines), lines, metrics)
