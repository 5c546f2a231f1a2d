"""Join helpers for data with skewed join keys.

No broadcast hints are used. Spark broadcasts a side whose measured size is below its threshold,
and otherwise shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.functions.sql import quoted


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on their partitioning. A lookup just aggregated by the
    key, or a later grouping by it, would silently prevent that. Joining on a struct of the keys
    gives the join dedicated shuffles. The join is null-safe: null keys match each other.
    """
    join_key_expr = f"struct({', '.join(keys)}) AS join_key"
    keyed_lookup = lookup.selectExpr("*", join_key_expr).drop(*keys)
    return (
        df.selectExpr("*", join_key_expr)
        .join(keyed_lookup, "join_key", how)
        .drop("join_key")
    )


def with_lookup_matches(
    df: DataFrame,
    keys: Sequence[str],
    array_expr: str,
    lookup: DataFrame,
    condition: str = "true",
) -> DataFrame:
    """Look up each element of a row's string array and add the results as ``matches``.

    Rows are deduplicated on ``keys``, and ``array_expr`` is the SQL expression for the array.
    ``lookup`` has a key column ``probe`` and a value column ``hit``. ``condition`` filters matches
    and may reference the keys and ``hit``. ``matches`` is a sorted array of ``(position, hit)``.

    Rows that are already partitioned by their keys are not shuffled when the lookup is broadcast.
    Only the first exploded element keeps the full row, to avoid duplicating wide rows.
    """
    exploded = df.selectExpr(
        *keys,
        "struct(*) AS row",
        f"posexplode_outer({array_expr}) AS (position, probe)",
    ).selectExpr(*keys, "IF(position > 0, NULL, row) AS row", "position", "probe")
    joined = join_skewed(exploded, lookup, ["probe"], "left").selectExpr(
        *keys,
        "row",
        f"IF(hit IS NOT NULL AND {condition}, struct(position, hit), NULL) AS match",
    )
    grouped = joined.filter("row IS NOT NULL OR match IS NOT NULL").groupBy(
        *map(F.expr, keys)
    )
    aggregated = grouped.agg(
        F.expr("first(row, true) AS row"),
        F.expr("sort_array(collect_set(match)) AS matches"),
    )
    # Select the grouping keys, not their struct copies, so later steps can reuse the partitioning.
    columns = (name if name in keys else f"row.{quoted(name)}" for name in df.columns)
    return aggregated.selectExpr(*columns, "matches")
