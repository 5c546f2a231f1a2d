"""Add computed columns behind a predicate pushdown barrier."""

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal


def with_pushdown_barrier(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Filters on a generator's output cannot be pushed down, so a single-row generator is used.
    """
    struct_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in columns.items()
    )
    return df.selectExpr("*", f"inline_outer(array(named_struct({struct_args})))")
