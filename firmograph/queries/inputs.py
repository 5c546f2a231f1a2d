"""Input tables and parameters shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmograph.operators.parsing import clean_lines
from firmograph.operators.records import filter_loaded_after
from firmograph.sources.scratch import scratch_folder
from firmograph.sources.store import Batch, Store
from firmograph.sources.tables import (
    read_repartitioned,
    read_table,
    repartition_small_input,
)

# End date for time windows.
AS_OF = date(2020, 12, 1)

# Last load date of the full export. All later loads make up the increment.
BASE_LOAD = date(2020, 11, 21)
INCREMENT_BATCH = Batch(f"after {BASE_LOAD}")


def load_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw feed lines into evenly sized partitions of bounded size."""
    return read_repartitioned(spark, folder, "feed_lines")


def load_feed_unshuffled(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw feed lines for jobs that shuffle them all anyway, avoiding a second shuffle."""
    return repartition_small_input(read_table(spark, folder, "feed_lines"))


def load_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load and clean the feed lines."""
    return clean_lines(load_feed(spark, folder))


def load_clean_lines_unshuffled(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed lines with ``load_feed_unshuffled`` and clean them."""
    return clean_lines(load_feed_unshuffled(spark, folder))


def load_increment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned lines loaded after the base load."""
    return filter_loaded_after(load_clean_lines(spark, folder), BASE_LOAD)


def load_industry_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Load the industry lookup table."""
    return read_table(spark, folder, "industry_tree")


def load_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ordered lists of matching rules."""
    return read_table(spark, folder, "match_rules")


def index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the existing company index built from earlier crawls."""
    return read_table(spark, folder, "company_index")


def create_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in a scratch folder."""
    return Store(spark, scratch_folder(spark, label))
