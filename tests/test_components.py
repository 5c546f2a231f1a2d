import random

import numpy as np
import pytest

from firmograph.operators.components import connected_components, min_component_labels
from tests.comparing import assert_same_rows


def compute_reference_components(edges) -> dict[object, set]:
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, {src}):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("seed", range(5))
def test_min_component_labels_match_reference(seed):
    sources, targets = np.random.default_rng(seed).integers(0, 200, (2, 50 * seed))
    expected = compute_reference_components(zip(sources.tolist(), targets.tolist()))
    actual = min_component_labels(sources, targets, 200)
    assert actual.tolist() == [min(expected.get(node, {node})) for node in range(200)]


def test_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(3)
    chain = [(f"chain {n:03d}", f"chain {n + 1:03d}") for n in range(300)]
    star = [(f"spoke {n}", "the hub") for n in range(250)]
    cycle = [(f"ring {n}", f"ring {(n + 1) % 7}") for n in range(7)]
    random_edges = [
        (f"节点{rng.randrange(300)}", f"节点{rng.randrange(300)}") for _ in range(170)
    ]
    edges = chain + star + cycle * 2 + random_edges + [("alone", "alone")]

    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task=100
    )
    components = compute_reference_components(edges).items()
    assert_same_rows(
        actual,
        [{"node": n, "component": min(c), "size": len(c)} for n, c in components],
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()
