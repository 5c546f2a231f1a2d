"""Builders for small test inputs. All companies, people and contacts are fictional."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators.parsing import clean_lines
from firmograph.sources.scratch import materialize
from firmograph.sources.tables import SCHEMAS

AS_OF = date(2020, 12, 1)


def november(day: int) -> date:
    return date(2020, 11, day)


def raw(text: str, day: int = 21) -> dict:
    """Build a feed row from a raw line, with a load date on the given day of November."""
    return {
        "folder": f"transform/any/{november(day)}",
        "load_date": november(day),
        "raw_line": text,
    }


def make_feed_row(
    collection: str,
    company: str | None,
    doc: str | None = None,
    day: int = 21,
    **fields,
) -> dict:
    """Build a feed row with a well-formed line."""
    envelope = {"entId": company} | ({"_id": {"$oid": doc}} if doc else {})
    body = json.dumps(envelope | fields, ensure_ascii=False, separators=(",", ":"))
    return raw(f"{collection}|{body}", day)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame with a source table's schema from tuples or (possibly partial) dicts."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def make_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "feed_lines", list(rows))


def make_clean_lines(spark: SparkSession, *rows: dict) -> DataFrame:
    """Parse feed rows into clean lines, materialized to avoid reparsing."""
    return materialize(clean_lines(make_feed(spark, *rows)), "test-lines")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the actions run inside the block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
