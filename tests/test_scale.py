"""Query plan properties that affect scalability, tested on small and skewed inputs."""

import random
import subprocess
import sys
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame

from firmograph.operators.exports import filter_changed_between
from firmograph.operators.grouping import with_position
from firmograph.operators.industries import with_industry
from firmograph.operators.masters import typed_masters
from firmograph.operators.org_types import with_org_type
from firmograph.operators.parsing import clean_lines
from firmograph.operators.records import (
    deduplicate_records,
    filter_loaded_after,
    filter_by_companies,
)
from firmograph.queries import companies, inputs, metrics, search
from firmograph.sources.feed_files import read_feed
from firmograph.sources.tables import read_table
from tests.building import make_clean_lines, make_feed_row, november, setting
from tests.comparing import assert_same_rows


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling auto-broadcast joins and using kilobyte-sized partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(setting(spark, name, value))
        yield


def test_skewed_company_join_is_split_across_tasks(spark, as_if_large):
    records = spark.range(60_000).selectExpr(
        "string(IF(id % 2 = 0, 0, id % 999)) ent_id", "md5(string(id)) x"
    )
    matched_df = filter_by_companies(
        records, spark.range(900).selectExpr("string(id) AS ent_id")
    )
    assert "skew=true" in get_executed_plan(
        matched_df.groupBy("ent_id").agg({"x": "max"})
    )


def test_skewed_group_is_numbered_across_range_partitions(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot", f"g{n % 40}"]), rng.choice([None, *range(30)]), n)
        for n in range(6000)
    ]
    df = spark.createDataFrame(rows, "g string, v int, n int")
    numbered_df = with_position(df, "g", ["v", "n"], task_rows=80)

    assert len(numbered_df.inputFiles()) > 4
    positions, expected = {}, []
    for group, value, row_id in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2])
    ):
        positions[group] = positions.get(group, -1) + 1
        expected.append(
            {"g": group, "v": value, "n": row_id, "position": positions[group]}
        )
    assert_same_rows(numbered_df, expected)


def test_profile_plan_has_no_broadcast_cross_join_or_python_udf(
    spark, tables, sql, as_if_large
):
    tags = companies.company_tags(spark, tables)
    plan = get_executed_plan(tags)
    assert not any(
        term in plan for term in ("Broadcast", "Cartesian", "Python", "SinglePartition")
    )
    assert_same_rows(tags, sql.table("company_tags"))


@pytest.mark.parametrize(
    "query, parses, cleanings",
    [
        (metrics.recount_recruiting, 2, 1),
        (companies.company_tags, 2, 2),
        (companies.master_merge, 1, 1),
    ],
)
def test_masters_and_children_are_each_parsed_and_cleaned_at_most_once(
    spark, tables, query, parses, cleanings
):
    plan = get_executed_plan(query(spark, tables))
    assert plan.count("from_json(ArrayType(MapType") == parses
    assert plan.count("map_filter(transform_values") == cleanings


def test_classifying_masters_adds_no_shuffle(spark, tables):
    masters = typed_masters(
        inputs.load_clean_lines(spark, tables), ["category", "op_scope", "ent_type_cn"]
    )
    classified_df = with_industry(masters, inputs.load_industry_tree(spark, tables))
    plan = get_executed_plan(
        with_org_type(classified_df, inputs.load_rules(spark, tables))
    )
    assert plan.count("Exchange hashpartitioning(ent_id") == 1


def test_deduplication_shuffles_once_by_salted_collection(spark, as_if_large):
    rows = [
        make_feed_row(name, "hot", n=n % 150)
        for name in ("ent_news", "ent_brand")
        for n in range(300)
    ]
    records = deduplicate_records(make_clean_lines(spark, *rows), lanes=4)
    partitioned_df = records.selectExpr(
        "collection", "copies", "spark_partition_id() AS task"
    )
    assert get_executed_plan(partitioned_df).count("Exchange") == 1
    actual = partitioned_df.collect()
    assert [row.copies for row in actual] == [2] * 300
    assert 1 < len({row.task for row in actual if row.collection == "ent_news"}) <= 4


def test_search_limit_is_applied_before_shuffle(spark, tables, as_if_large):
    plan = get_executed_plan(search.index_search(spark, tables))
    assert "row_number(), 100, Partial" in plan


def test_export_time_filter_is_pushed_down_to_scan(spark, tables):
    changed_df = filter_changed_between(read_table(spark, tables, "store_bids"), 1.5, 2)
    assert "PushedFilters: [Or(And(GreaterThan(created_at,1.5)" in get_executed_plan(
        changed_df
    )


def test_load_date_filter_prunes_files(spark, tmp_path):
    for day, name in (
        ("2020-11-21", "not really compressed.gz"),
        ("2020-11-22", "lines"),
    ):
        (tmp_path / "transform/ent" / day).mkdir(parents=True)
        (tmp_path / "transform/ent" / day / name).write_text('ent|{"entId":"a"}')
    assert (
        filter_loaded_after(
            clean_lines(read_feed(spark, tmp_path)), november(21)
        ).count()
        == 1
    )
