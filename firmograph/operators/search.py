"""Run a batch of exact-match queries against an index."""

from pyspark.sql import DataFrame

from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed


def search(
    index: DataFrame, queries: DataFrame, order: str, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` hits for each query, with ``hit_rank`` and ``total_hits``.

    Each row of ``queries`` is an equality match on all of its columns; nulls never match.
    A limit of 1 returns the first match. Spark applies the limit in each task before the shuffle,
    so even a query that matches a third of the index shuffles few rows.
    """
    join_keys = queries.columns
    hits = join_skewed(index, queries.dropna().distinct(), join_keys, "left_semi")
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(join_keys)} ORDER BY {order})"
    )
    top_hits = hits.selectExpr("*", f"{rank_expr} AS hit_rank").filter(
        f"hit_rank <= {limit}"
    )
    return top_hits.join(aggregate(hits, join_keys, total_hits="count(*)"), join_keys)
