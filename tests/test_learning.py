"""Tests for the trained models, evaluated by accuracy on held-out rows."""

import json
import random

import pytest
from pyspark.ml import PipelineModel

from firmograph.plans.recommendations import learn_sectors_job, learn_weights_job
from firmograph.similarity.sector_model import with_predicted_sector
from firmograph.similarity.weights import fit_weights
from tests.building import make_clean_lines, make_feed_row, table
from tests.comparing import collect_by_key


@pytest.fixture(scope="module")
def tree(spark):
    return table(
        spark, "industry_tree", [("A", 1, None, "农业"), ("B", 2, None, "矿业")]
    )


def test_saved_model_predicts_sectors_for_new_data(spark, tmp_path, tree):
    samples = [("农业", "种植水稻"), ("矿业", "开采煤炭")] * 10
    masters = [
        make_feed_row("ent", f"e{n}", category=sector, opScope=scope)
        for n, (sector, scope) in enumerate(samples)
    ]
    learn_sectors_job(make_clean_lines(spark, *masters), tree, tmp_path)

    assert json.loads((tmp_path / "sector_model/accuracy.json").read_text()) == {
        "test_accuracy": 1
    }
    model = PipelineModel.load(str(tmp_path / "sector_model/model"))
    scopes = spark.createDataFrame(
        [("煤炭销售",), ("水稻",), ("…",)], "op_scope string"
    )
    coal, rice, unknown = with_predicted_sector(scopes, model).collect()
    assert (coal.predicted_sector, rice.predicted_sector) == ("矿业", "农业")
    assert unknown.confidence < 0.7 < coal.confidence


def test_predicts_no_sector_without_labels(spark, tmp_path, tree):
    lines = make_clean_lines(spark, make_feed_row("ent", "a", opScope="农业"))
    (row,) = learn_sectors_job(lines, tree, tmp_path).collect()
    assert (row.role, row.predicted_sector, row.confidence) == (
        "unlabelled",
        None,
        None,
    )


@pytest.mark.parametrize("by_reviews", [False, True])
def test_learns_synthetic_signal_end_to_end(spark, tmp_path, by_reviews):
    """Within a sector, only legal form predicts peers; products only identify the sector."""
    rng = random.Random(3)
    sectors = {"农业": ("种植", "畜牧"), "矿业": ("煤炭", "石油")}
    nodes, masters, reviews = [], [], []
    for root, (sector, divisions) in zip("AB", sectors.items()):
        nodes += [
            (root, None, sector),
            *((f"{root}{name}", root, name) for name in divisions),
        ]
        for n in range(200):
            scope = "".join(rng.choices("销售生产加工服务技术开发咨询", k=8))
            fields = {
                "category": divisions[n % 2],
                "entTypeCN": f"形式{n % 2}",
                "products": sector,
            }
            masters.append(make_feed_row("ent", f"{root}{n}", opScope=scope, **fields))
            for other in rng.sample(range(200), 3):
                verdicts = ["not_peer", "peer"][:: 1 if (n - other) % 2 else -1]
                votes = [*verdicts, verdicts[0], "unsure", None]
                reviews += [
                    (0, f"{root}{other}", f"{root}{n}", vote, None) for vote in votes
                ]
    tree = table(
        spark,
        "industry_tree",
        [(node[0], n, *node[1:]) for n, node in enumerate(nodes)],
    )
    reviews_df = table(spark, "peer_reviews", reviews) if by_reviews else None
    report = collect_by_key(
        learn_weights_job(
            make_clean_lines(spark, *masters), tree, tmp_path, reviews_df
        ),
        "term",
    )

    legal_form = report["ent_type_cn"]
    assert (
        legal_form["learned_weight"] > 60 and report["products"]["learned_weight"] < 1
    )
    assert (
        legal_form["learned_accuracy"] > 0.98 and legal_form["hand_set_accuracy"] < 0.75
    )
