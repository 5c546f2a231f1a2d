"""End-to-end tests that run the CLI commands on text files."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from firmograph import commands
from firmograph.cli import build_parser
from firmograph.sources.store import Store
from tests.building import make_feed_row, table

EXPORTS = {
    "ent/2020-11-21": [
        make_feed_row(
            "ent",
            name,
            f"m-{name}",
            entName=name,
            opScope="种植水稻",
            category="农业",
            entTypeCN="个体",
        )
        for name in ("a", "b")
    ],
    "ent_brand/2020-11-21": [make_feed_row("ent_brand", "a", "known")],
    "2020-11-22/ent_brand.json": [
        make_feed_row("ent_brand", "a", doc_id) for doc_id in ("known", "new")
    ],
    "2020-11-22/ent.json": [make_feed_row("ent", "c"), make_feed_row("ent", "empty")],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("command line")
    for name, rows in EXPORTS.items():
        path = root / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(row["raw_line"].partition("|")[2] + "\n" for row in rows), "utf-8"
        )
    for name, rows in {
        "industry_tree": [("A", 1, None, "农业")],
        "match_rules": [],
        "company_index": [
            {"index_id": "i", "ent_id": "a", "brand_count": 5, "no_mobile": 0}
        ],
    }.items():
        table(spark, name, rows).write.parquet(str(root / name))
    run(spark, "tag-exports", exports=root, feed=root)
    return root


def run(spark, job: str, **options: object) -> None:
    arguments = [job]
    for name, value in options.items():
        values = value if isinstance(value, list) else [value]
        arguments += [f"--{name.replace('_', '-')}", *map(str, values)]
    parsed = vars(build_parser().parse_args(arguments))
    parsed.pop("command")(spark, **parsed)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("", "required: JOB"),
        ("recommend --feed f --tree t --output o", "required: --threshold"),
        ("tag-exports --exports e --feed f --dates 2020-11-31", "expected a date"),
        ("deliver --source s --output o --batch-size 0", "expected a positive"),
        ("search --index i --terms province", "expected KEY=VALUE"),
    ],
)
def test_invalid_arguments_print_usage(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())
    message = capsys.readouterr().err
    assert message.startswith("usage: firmograph") and complaint in message


def test_report_includes_only_selected_dates(spark, root, tmp_path):
    run(spark, "count-report", feed=root, dates="2020-11-22", output=tmp_path)
    assert spark.read.parquet(str(tmp_path / "count_report")).select(
        "ent_id"
    ).collect() == [("c",)]
    (rejected,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert (rejected.folder, rejected.reason) == (
        "transform/ent/2020-11-22",
        "sentinel",
    )


def test_recommendations_are_delivered(spark, root, tmp_path):
    run(
        spark,
        "recommend",
        feed=root,
        tree=root / "industry_tree",
        threshold=80,
        output=tmp_path,
    )
    run(
        spark,
        "deliver",
        source=tmp_path / "similar_companies",
        output=tmp_path / "the store",
    )
    (batch,) = (tmp_path / "the store").glob("*.json")
    assert json.loads(batch.read_text())["rows"] == [
        {"ent_id": "a", "neighbours": [{"other_id": "b", "score": 86.0}]},
        {"ent_id": "b", "neighbours": [{"other_id": "a", "score": 86.0}]},
    ]


def test_streaming_and_batch_jobs_share_ledger(spark, root, tmp_path, capsys):
    options = {"feed": root, "base_load": "2020-11-21", "store": tmp_path}
    run(spark, "stream-child-increment", initial=root / "company_index", **options)
    run(spark, "child-increment", dates="2020-11-22", **options)
    assert Store(spark, tmp_path).read("index").first().brand_count == 6
    run(spark, "search", index=tmp_path, terms="no_mobile=0")
    assert "|1       |1         |a     |" in capsys.readouterr().out


def test_refresh_updates_recommendations_only_for_changed_companies(
    spark, root, tmp_path
):
    stale_rows = [(name, [("outdated", 99.0)]) for name in "abc"]
    schema = "ent_id string, neighbours array<struct<other_id:string,score:double>>"
    spark.createDataFrame(stale_rows, schema).write.parquet(
        str(tmp_path / "similar_companies")
    )
    inputs = {"feed": root, "tree": root / "industry_tree", "dates": "2020-11-22"}
    run(spark, "refresh-recommendations", threshold=80, output=tmp_path, **inputs)
    stored = spark.read.parquet(str(tmp_path / "similar_companies"))
    assert sorted(stored.collect()) == [
        ("a", [("b", 86.0)]),
        ("b", [("outdated", 99.0)]),
    ]


def test_accumulate_counters_is_idempotent_and_rejects_missing_loads(
    spark, root, tmp_path
):
    inputs = {"feed": root, "as_of": "2020-12-01", "initial": root / "company_index"}
    with pytest.raises(SystemExit, match="no load of 2020-11-23"):
        run(spark, "accumulate-counters", dates="2020-11-23", store=tmp_path, **inputs)
    for dates in (["2020-11-21"], ["2020-11-21", "2020-11-22"]):
        run(spark, "accumulate-counters", dates=dates, store=tmp_path, **inputs)
    assert Store(spark, tmp_path).read("index").first().brand_count == 6


# These commands must run in order because they read the output of earlier ones.
COMMAND_SEQUENCES = [
    ["build-profiles", "daily-refresh", "roll-forward", "market-summary", "preview"],
    ["build-indexes", "update-company-index", "update-child-indexes"],
    ["learn-sectors", "predict-sectors"],
    ["recommend", "refresh-recommendations"],
]
INITIAL_TABLES = {
    "propagate-names": "store_bids",
    "upsert-contacts": "store_contacts",
    "upsert-websites": "store_websites",
}

# Command -> (table or output name, expected row count after the 2020-11-22 load).
EXPECTED_ROW_COUNTS = {
    "validate": ("quarantine", 1),
    "clean-records": ("records", 3),
    "build-profiles": ("profiles", 1),
    "daily-refresh": ("lines", 4),
    "roll-forward": ("profiles", 1),
    "count-report": ("count_report", 1),
    "report": ("duplicates", 2),
    "index-drift": ("index_drift", 3),
    "recommend": ("similar_companies", 2),
    "refresh-recommendations": ("similar_companies", 2),
    "recommend-across-sector": ("similar_in_sector", 2),
    "cluster-peers": ("peer_clusters", 2),
    "learn-weights": ("similarity_weights", 13),
    "learn-sectors": ("predicted_sectors", 2),
    "message-fields": ("messages", 2),
    "apply-deliveries": ("masters", 1),
    "upsert-masters": ("masters", 1),
    "patch-documents": ("search_documents", 2),
    "child-increment": ("effects", 1),
    "recount": ("recounted", 1),
    "stream-records": ("records", 5),
    "stream-masters": ("typed_masters", 3),
    "stream-child-increment": ("effects", 1),
}


def count_output_rows(spark, folder, name: str) -> int:
    store = Store(spark, folder)
    return (
        store.read(name) if store.has(name) else spark.read.parquet(str(folder / name))
    ).count()


def test_every_command_runs(spark, root, tables, tmp_path):
    handlers = {
        command.__name__.replace("_", "-"): command for command in commands.COMMANDS
    }

    def run_in_order(jobs: list[str]) -> None:
        folder = tmp_path / jobs[0]
        for job in jobs:
            parameters = inspect.signature(handlers[job]).parameters
            options = {
                **dict.fromkeys(["output", "store"], folder),
                **dict.fromkeys(["index", "source"], root / "company_index"),
                **dict.fromkeys(["dates", "as_of"], "2020-11-22"),
                **dict.fromkeys(["start", "end", "threshold"], 1),
                "collection": "store_contacts",
                "collections": "store_contacts" if job == "load-collections" else "ent",
                "exports": root,
                "feed": folder if "tag-exports" in job else root,
                "tree": root / "industry_tree",
                "rules": root / "match_rules",
                "initial": f"{tables}/{INITIAL_TABLES.get(job, 'company_index')}.parquet",
                "base_load": "2020-11-21",
                "source_format": "parquet",
                "source_options": f"path={folder if job == 'send' else tables}/{{name}}.parquet",
                "messages": root / "exports/ent",
                "model": folder / "sector_model/model",
                "name": "duplicates",
                "query": "industry_paths",
                "tables": tables,
                "table": "profiles",
                "terms": "no_mobile=0",
            }
            run(
                spark,
                job,
                **{name: options[name] for name in parameters if name in options},
            )
            if job in EXPECTED_ROW_COUNTS:
                name, expected_count = EXPECTED_ROW_COUNTS[job]
                assert count_output_rows(spark, folder, name) == expected_count, job
        assert job == "search" or any(folder.iterdir())

    standalone_jobs = [
        [job]
        for job in handlers
        if not any(job in sequence for sequence in COMMAND_SEQUENCES)
    ]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_in_order, COMMAND_SEQUENCES + standalone_jobs))
