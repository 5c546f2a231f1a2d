"""Skew-tolerant aggregation, deduplication and row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.functions.sql import quoted
from firmograph.operators.joins import join_skewed
from firmograph.sources.scratch import materialize


def aggregate(rows: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregate expressions."""
    if not agg_exprs:
        return rows.selectExpr(*keys).distinct()
    grouped = rows.groupBy(*map(F.expr, keys))
    return grouped.agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items())
    )


def last_non_null(value: str, order_by: Sequence[str]) -> str:
    """Return a SQL aggregate for the last non-null value by ``order_by``.

    Null sort keys come first, and ties are broken by the value itself.
    """
    sort_key = f"struct({', '.join(order_by)}, {value} AS value)"
    return f"(max({sort_key}) FILTER (WHERE {value} IS NOT NULL)).value"


def deduplicate_keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``; nulls sort first."""
    last_row = f"max_by(struct({', '.join(map(quoted, rows.columns))}), struct({', '.join(order_by)}))"
    return aggregate(rows, keys, winner=last_row).selectExpr("winner.*")


def with_position(
    rows: DataFrame, group_col: str, order_by: Sequence[str], task_rows: int = 200_000
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, sorted by ``order_by``.

    Groups of up to ``task_rows`` rows use a window function; larger ones are range-partitioned.
    ``order_by`` should end in a unique column, as tied rows cannot be split across partitions.
    """
    rows = materialize(rows, "unnumbered")
    hot_keys = (
        aggregate(rows, [group_col], size="count(*)")
        .filter(f"size > {task_rows}")
        .drop("size")
    )
    position_expr = f"row_number() OVER (PARTITION BY {group_col} ORDER BY {', '.join(order_by)}) - 1L position"
    if hot_keys.isEmpty():
        return rows.selectExpr("*", position_expr)
    small_groups = join_skewed(rows, hot_keys, [group_col], "left_anti").selectExpr(
        "*", position_expr
    )
    return small_groups.union(
        _with_position_by_range(
            join_skewed(rows, hot_keys, [group_col], "left_semi"), group_col, order_by
        )
    )


def _with_position_by_range(
    rows: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows, number them within each partition and add partition offsets.

    Only the last group of a partition can continue into later ones, so one count per partition is
    enough to compute the offsets.
    """
    partitioned = rows.repartitionByRange(group_col, *order_by)
    partitioned = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS range_id"), "ranges"
    )
    row_counts = aggregate(partitioned, ["range_id", group_col], row_count="count(*)")
    offset_expr = (
        f"sum(row_count) OVER (PARTITION BY {group_col} ORDER BY range_id "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offsets = row_counts.selectExpr(
        "range_id", group_col, f"{offset_expr} AS shift"
    ).filter("shift > 0")
    row_number = f"row_number() OVER (PARTITION BY range_id, {group_col} ORDER BY {', '.join(order_by)})"
    numbered = partitioned.selectExpr("*", f"{row_number} AS number")
    return join_skewed(numbered, offsets, ["range_id", group_col], "left").selectExpr(
        *rows.columns, "coalesce(shift, 0) + number - 1 AS position"
    )
