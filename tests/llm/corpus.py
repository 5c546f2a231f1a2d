"""Helpers for small test corpora. All texts are synthetic."""

import os
import random
import re

import duckdb
from pyspark.sql import DataFrame

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "join_key",
    "label",
    "site",
    "lines",
    "size",
    "component",
    "odd.`name",
)


def generate_unique_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(num_words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from tuples or texts (numbered from 0), adding ``CONFLICTING_COLUMNS``."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    extra_columns = (
        f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return spark.createDataFrame(records, schema).selectExpr("*", *extra_columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting ``CONFLICTING_COLUMNS`` are preserved."""
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def run_reference_sql(statement: str) -> list[tuple]:
    """Run a DuckDB statement on the sample tables and sort the result with ``sort_rows``."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{SAMPLE}/{name}.parquet'")
    return sort_rows(connection.sql(statement).fetchall())


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD|UDF", plan))
