"""Tests for JSON index updates, compared with a reference that applies each load in sequence."""

import json

import pyarrow as pa
import pytest

from firmograph.functions.dates import EPOCH_FIELDS
from firmograph.operators import parsing
from firmograph.operators.documents import CHILD_DOCUMENT_FIELDS
from firmograph.plans import live_indexes, profiles
from firmograph.queries import search
from firmograph.sources.folders import Location
from firmograph.sources.index_files import IndexFiles, write_indexes
from firmograph.sources.store import Batch
from firmograph.sources.tables import INDEX_COUNTERS, INDEX_FLAGS
from tests.building import AS_OF, make_feed, make_feed_row, november, raw, table
from tests.comparing import SqlTables, assert_same_rows, parametrize_queries
from tests.test_profiles import get_expected_profiles

LATER_LOADS = [november(day) for day in range(22, 29)]


def filter_feed_lines(tables, condition: str, **overrides: str) -> SqlTables:
    feed_query = f"SELECT * FROM original WHERE load_date {condition}"
    return SqlTables(tables, feed_lines=feed_query, **overrides)


def clean_lines(sql: SqlTables) -> list[dict]:
    lines = sorted(sql.rows("clean_lines"), key=lambda row: row["load_date"])
    return [row | {"fields": dict(map(dict.values, row["fields"]))} for row in lines]


def append_feed_lines(sql: SqlTables, lines: list[dict]) -> SqlTables:
    """Append an incremental load built from each clean line's ``collection`` and ``fields``."""
    raw_lines = [
        f"{row['collection']}|"
        + json.dumps({k: v for k, v in row["fields"].items() if k not in EPOCH_FIELDS})
        for row in lines
    ]
    load_dates = [november(22)] * len(raw_lines)
    sql.add_rows(
        "feed_lines",
        pa.table([raw_lines, load_dates, raw_lines], ["folder", "day", "line"]),
    )
    return sql


@parametrize_queries(search.live_company_index_job)
def test_company_index_matches_sequentially_applied_loads(result, tables, sql):
    metric_columns = ["cert_type", *INDEX_COUNTERS, *INDEX_FLAGS]
    base_profiles = get_expected_profiles(filter_feed_lines(tables, "<= '2020-11-21'"))
    index = {
        ent_id: profile | {"action": "kept"}
        for ent_id, profile in base_profiles.items()
    }
    lines, first_load_dates = clean_lines(sql), {}
    for row in lines:
        doc_key = row["collection"], row["ent_id"], row["doc_id"]
        row["is_new"] = (
            first_load_dates.setdefault(doc_key, row["load_date"]) == row["load_date"]
        )

    for day in LATER_LOADS:
        daily_lines = [
            row for row in lines if row["load_date"] == day and row["doc_id"]
        ]
        daily_sql = filter_feed_lines(
            tables, "IS NULL", company_index="SELECT * FROM original LIMIT 0"
        )
        current_metrics = [
            {name: row[name] for name in ["ent_id", *metric_columns]}
            for row in index.values()
        ]
        daily_sql.connection.register("held", pa.Table.from_pylist(current_metrics))
        daily_sql.connection.sql(
            "INSERT INTO company_index BY NAME FROM held SELECT *, ent_id index_id"
        )
        append_feed_lines(daily_sql, [row for row in daily_lines if row["is_new"]])
        for updated_metrics in daily_sql.rows("delta_counters") + daily_sql.rows(
            "delta_flags"
        ):
            index[updated_metrics["ent_id"]] |= updated_metrics
        for row in daily_lines:
            company = index.get(row["ent_id"])
            cert_type = row["fields"].get("certType")
            if row["collection"] == "ent_cert" and company and cert_type:
                cert_types = f"{company['cert_type'] or ''},{cert_type}".split(",")
                company["cert_type"] = ",".join(sorted(set(cert_types) - {""}))

        for ent_id, profile in get_expected_profiles(
            filter_feed_lines(tables, f"= '{day}'")
        ).items():
            existing = index.get(ent_id, profile | {"action": "inserted"})
            preserved = {
                name: existing[name] for name in ("system_tags", *metric_columns)
            }
            index[ent_id] = (
                profile
                | preserved
                | {"action": existing["action"].replace("kept", "updated")}
            )

    common_columns = [
        name
        for name in result.column_names
        if all(name in row for row in index.values())
    ]
    assert len(common_columns) == len(result.column_names) - 3
    expected = [
        {n: None if row[n] == "" else row[n] for n in common_columns}
        for row in index.values()
    ]
    assert_same_rows(result.select(common_columns), expected)


def get_expected_documents(sql: SqlTables) -> list[tuple[tuple, dict]]:
    documents = []
    for name in (
        "registry",
        "catalog",
        "apps",
        "bids",
        "contacts",
        "recruit",
        "website",
    ):
        for row in sql.rows(f"docs_{name}"):
            key = (
                row.pop("index_name", f"ent_{name}"),
                row.pop("ent_id"),
                row.pop("doc_id"),
            )
            values = dict(map(dict.values, row["fields"])) if "fields" in row else row
            documents.append(
                (key, {k: v for k, v in values.items() if v not in (None, "")})
            )
    return documents


# Per index: a source field to update and its document field, followed by a second such pair
# that a blank value must not overwrite.
PATCHED_FIELDS = {
    "ent_apps": ("appName", "appNames", "appFraction", "appFraction"),
    "ent_software": ("name", "appNames", "summary", "summary"),
    "ent_bids": ("pName", "pName", "regCity", "regCity"),
    "ent_recruit": ("title", "recruitTitle", "prov", "province"),
    "ent_website": ("ip", "ipAddress", "soIndex", "soIndex"),
    "ent_contacts": ("content", "content", "type", "contactType"),
}


def test_updates_preserve_format_and_are_resumable_and_idempotent(
    spark, tmp_path, monkeypatch
):
    tree = table(spark, "industry_tree", [])
    rules = table(spark, "match_rules", [])
    base = [
        make_feed_row("ent", "a", entName="旧", regCaption="1.5", updatedAt=60),
        make_feed_row("ent", "still"),
    ]
    increment = [
        make_feed_row("ent", "a", day=23, regCaption="1.5", updatedAt=60),
        make_feed_row("ent", "b", day=22),
    ]
    for name, (source_field, _, preserved_field, _) in PATCHED_FIELDS.items():
        base += [
            make_feed_row(
                name, "a", "known", **{source_field: "old", preserved_field: 2}
            )
        ]
        increment += [
            make_feed_row(
                name, "a", "known", 22, **{source_field: "new", preserved_field: " "}
            )
        ]
        increment += [
            make_feed_row(name, "a", "added", day, **{source_field: f"of {day}"})
            for day in (22, 23)
        ]
    base, increment = make_feed(spark, *base), make_feed(spark, *increment)

    def read_documents() -> dict:
        rows = IndexFiles(spark, tmp_path).read().collect()
        assert len({row[:3] for row in rows}) == len(rows)
        return {row[:3]: json.loads(row.document) for row in rows}

    def update_indexes(batch_name: str) -> None:
        indexes = IndexFiles(spark, tmp_path)
        company_batch = Batch(batch_name)
        child_batch = Batch(f"{batch_name}, too")
        live_indexes.live_company_index_job(
            increment, base, tree, rules, AS_OF, indexes, company_batch
        )
        live_indexes.live_child_indexes_job(
            increment, base, rules, indexes, child_batch
        )

    profiles.search_index_job(base, tree, rules, AS_OF, tmp_path)
    initial = read_documents()
    original_move_to = Location.move_to

    def move_or_interrupt(source: Location, target: Location) -> None:
        if f"{tmp_path}/_replaced/" in target.path:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_interrupt)
        update_indexes("first")
    update_indexes("first")
    updated = read_documents()

    assert len(updated) == len(initial) + len(PATCHED_FIELDS) + 1
    assert updated["ent", "still", None] == initial["ent", "still", None]
    company = initial["ent", "a", None] | {
        "appCount": 2,
        "srCount": 2,
        "contactCount": 2,
    }
    del company["entName"]
    assert updated["ent", "a", None] == company | {"postCount": 2, "recruitCount": 2}
    for name, (_, document_field, _, preserved_field) in PATCHED_FIELDS.items():
        patched_doc = updated[name, "a", "known"]
        assert list(patched_doc.items()) == list(
            (initial[name, "a", "known"] | {document_field: "new"}).items()
        )
        assert (
            preserved_field in patched_doc
            and updated[name, "a", "added"][document_field] == "of 23"
        )
    update_indexes("the same loads again")
    assert read_documents() == updated


def test_inserts_documents_into_empty_indexes(spark, tmp_path):
    rules = table(spark, "match_rules", [])
    empty_feed = make_feed(spark)
    write_indexes(
        spark.createDataFrame([], "index_name string, document string"), tmp_path
    )
    indexes = IndexFiles(spark, tmp_path)
    new_rows = [make_feed_row("ent", "a"), make_feed_row("ent_brand", "a", "1")]
    assert indexes.read().isEmpty()
    live_indexes.live_child_indexes_job(
        make_feed(spark, *new_rows), empty_feed, rules, indexes, Batch("day")
    )
    (row,) = live_indexes.read_documents_with_actions(indexes, ["ent_brand"]).collect()
    assert (row.document, row.action) == ('{"docId":"1","entId":"a"}', "inserted")


@pytest.mark.parametrize("lines_kept", [True, False])
def test_update_parses_base_feed_only_if_lines_were_not_persisted(
    spark, tmp_path, monkeypatch, lines_kept
):
    tree = table(spark, "industry_tree", [])
    rules = table(spark, "match_rules", [])
    # The malformed lines are synthetic test data.
    edge_cases = [
        raw(""),
        raw(None),
        raw("ent|{"),
        make_feed_row("ent_brand", None, "1"),
        make_feed_row("ent_brand", "a"),
    ]
    base = make_feed(
        spark,
        *edge_cases,
        make_feed_row("ent", "a"),
        make_feed_row("ent", "certified"),
        *[make_feed_row("ent_brand", "a", "1")] * 2,
        make_feed_row("ent_brand", "a", "rejected", updatedAt="never"),
        make_feed_row("ent_brand", "b", "orphan"),
        make_feed_row("ent_cert", "certified", "1", certType="x"),
    )
    increment = make_feed(
        spark,
        *edge_cases,
        *[
            make_feed_row("ent_brand", "a", doc_id, 22)
            for doc_id in ("1", "rejected", "2", "2")
        ],
        make_feed_row("ent_cert", "certified", "1", 22, certType="y"),
        make_feed_row("ent", "b", day=23),
        make_feed_row("ent_brand", "b", "early", 22),
        make_feed_row("ent_cert", "b", "early", 22, certType="z"),
        *[
            make_feed_row("ent_brand", "b", doc_id, 24)
            for doc_id in ("orphan", "early", "new")
        ],
    )
    initial_docs = profiles.search_index_job(base, tree, rules, AS_OF, tmp_path)
    if not lines_kept:
        write_indexes(initial_docs.select("index_name", "document"), tmp_path)

    parsed_feeds = []
    original_read_bodies = parsing._read_bodies

    def spy_read_bodies(lines):
        parsed_feeds.append(lines)
        return original_read_bodies(lines)

    monkeypatch.setattr(parsing, "_read_bodies", spy_read_bodies)
    indexes = IndexFiles(spark, tmp_path)
    live_indexes.live_company_index_job(
        increment, base, tree, rules, AS_OF, indexes, Batch("day")
    )

    checked_fields = ("entId", "brandCount", "certCount", "certType")
    documents = [json.loads(row.document) for row in indexes.read(["ent"]).collect()]
    assert sorted(
        tuple(map(document.get, checked_fields)) for document in documents
    ) == [("a", 4, None, None), ("b", 1, None, None), ("certified", None, 1, "x,y")]
    assert parsed_feeds == ([increment] if lines_kept else [base, increment])
