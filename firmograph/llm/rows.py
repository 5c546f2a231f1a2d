"""Helpers for passing input columns through an operator and for bounded stratified sampling."""

from pyspark.sql import DataFrame

from firmograph.functions.sql import map_lookup, quoted


def pack_rows(rows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name clashes with ``extra_exprs``."""
    return rows.selectExpr("struct(*) AS row", *extra_exprs)


def unpack_rows(rows: DataFrame, **results: str) -> DataFrame:
    """Expand the ``row`` struct and add the result expressions, replacing same-named columns."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): f"row.{quoted(name)} AS {quoted(name)}" for name in names}
    columns |= {name: f"{expr} AS {name}" for name, expr in results.items()}
    return rows.selectExpr(*columns.values())


def sample_per_label(examples: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct examples per non-null ``label``, numbered from 1 in ``draw``.

    Sampling depends only on row values, so it is deterministic. Frequent labels are downsampled
    before the shuffle, so only about ``3 * limit`` rows are shuffled per label.
    """
    labelled = examples.filter("label IS NOT NULL")
    counts = (
        labelled.selectExpr("string(label) AS label").groupBy("label").count().collect()
    )
    rate = map_lookup(
        "string(label)", {label: f"{3 * limit / count}D" for label, count in counts}
    )
    row_hash = f"xxhash64({', '.join(map(quoted, examples.columns))})"
    sampled = labelled.filter(
        f"pmod({row_hash}, {1 << 52}) < {1 << 52} * {rate}"
    ).distinct()
    row_number = f"row_number() OVER (PARTITION BY label ORDER BY {row_hash})"
    return sampled.selectExpr("*", f"{row_number} AS draw").filter(f"draw <= {limit}")
