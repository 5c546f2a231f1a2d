"""Tests that work is balanced across tasks regardless of the feed's file layout."""

from collections import Counter
from pkgutil import resolve_name

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmograph.operators import bundles, parsing
from firmograph.operators.company_reports import count_report
from firmograph.operators.masters import (
    MASTER_SUMMARY,
    build_masters_by_load,
    typed_masters,
)
from firmograph.plans import handovers
from tests.building import make_clean_lines, make_feed_row
from tests.test_scale import get_executed_plan

QUERIES = [
    "companies.master_merge",
    "increments.master_overlay",
    "increments.upsert_masters",
    "increments.daily_refresh_job",
    "transfers.batched_delivery",
    "reports.collection_counts",
    "reports.count_report_job",
    "search.live_company_index_job",
    "companies.master_typed",
    "streams.stream_clean_records",
    "search.live_child_indexes_job",
    "increments.roll_forward_job",
    "search.search_index_job",
]


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """Create skewed synthetic tables with all masters in one row group, plus many tiny files."""
    tables_dir = tmp_path_factory.mktemp("lopsided")
    for name in ("feed_lines", "export_lines", "industry_tree", "match_rules"):
        (tables_dir / f"{name}.parquet").mkdir()
    masters = [make_feed_row("ent", f"c{n}") for n in range(7990)]
    for i, rows in enumerate(
        [masters, *([make_feed_row("ent_news", f"c{n}")] for n in range(10))]
    ):
        pq.write_table(
            pa.Table.from_pylist(rows),
            tables_dir / "feed_lines.parquet" / f"{i}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_parser_input_partition_sizes_are_bounded(spark, lopsided, monkeypatch, query):
    partition_sizes = Counter()

    def count_and_abort(lines, *_):
        partition_sizes.update(
            partition_id
            for (partition_id,) in lines.selectExpr("spark_partition_id()").collect()
        )
        raise RuntimeError("the lines are counted")

    monkeypatch.setattr(parsing, "_read_bodies", count_and_abort)
    monkeypatch.setattr("firmograph.sources.tables.TASK_LINES", 500, raising=False)
    with pytest.raises(Exception, match="the lines are counted"):
        resolve_name(f"firmograph.queries.{query}")(spark, lopsided)
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 1200


def get_plan_before_first_shuffle(df) -> str:
    return get_executed_plan(df).rpartition("Exchange")[2]


def test_masters_are_shuffled_unexploded_and_merged_across_salt_buckets(spark):
    rows = [
        make_feed_row("ent", "hot", f"{n:03}", entName=f"n{n}", **{f"f{n % 9}": n})
        for n in range(200)
    ]
    masters = build_masters_by_load(make_clean_lines(spark, *rows))
    assert "Generate" not in get_plan_before_first_shuffle(masters)
    summary = masters.selectExpr(*MASTER_SUMMARY).select("ent_name", "field_count")
    assert summary.collect() == [("n199", 12)]


def test_master_columns_are_extracted_by_single_expression(spark):
    masters = typed_masters(
        make_clean_lines(spark, make_feed_row("ent", "a", entName="first", dom="here"))
    )
    assert get_executed_plan(masters).count("concat(stamp") == 1
    assert masters.select("ent_name", "dom", "reg_no").collect() == [
        ("first", "here", None)
    ]


def test_field_names_are_exploded_only_after_shuffle(spark):
    rows = [make_feed_row("ent", "hot", **{f"f{n % 9}": n}) for n in range(200)]
    report = count_report(make_clean_lines(spark, *rows)).select(
        "ent_id", "ent_field_count"
    )
    assert "Generate" not in get_plan_before_first_shuffle(report)
    assert report.collect() == [("hot", 10)]


def capture_materialized_dfs(module, monkeypatch) -> dict:
    """Patch the module's `materialize` and return a dict that records its DataFrames by label."""
    captured_dfs = {}
    original_materialize = module.materialize

    def materialize_spy(df, label):
        captured_dfs[label] = df
        return original_materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return captured_dfs


def test_record_bundles_avoid_map_side_aggregation(spark, monkeypatch):
    captured_dfs = capture_materialized_dfs(bundles, monkeypatch)
    bundles_df = bundles.record_bundles(
        make_clean_lines(spark, make_feed_row("ent", "a"), make_feed_row("ent", "a"))
    )
    assert "Aggregate" not in get_plan_before_first_shuffle(captured_dfs["records"])
    assert [row.bundle for row in bundles_df.collect()] == [{"ent": [{"entId": "a"}]}]


def test_csv_export_avoids_map_side_aggregation(spark, monkeypatch, tmp_path):
    captured_dfs = capture_materialized_dfs(handovers, monkeypatch)
    exported_df = handovers.csv_export_job(
        make_clean_lines(spark, make_feed_row("ent", "a"), make_feed_row("ent", "a")),
        tmp_path,
    )
    assert "Aggregate" not in get_plan_before_first_shuffle(captured_dfs["records"])
    assert exported_df.collect() == [("ent", '"a"')]
