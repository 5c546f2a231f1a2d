"""Connected components by iterative graph contraction.

Each iteration hash-partitions the edges into slices of bounded size and finds the components
within each slice. Every node is then mapped to its lowest-ranked root across all slices. Ranks are
re-randomised on each iteration, so a constant fraction of the nodes is eliminated regardless of
topology, and long chains need only logarithmically many iterations (randomised contraction;
Bögeholz, Brand and Todor, 2020). The edges of a high-degree node are spread across all slices.
"""

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def min_component_labels(
    sources: np.ndarray, targets: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node (indexed from 0) with the smallest node index in its connected component."""
    roots = np.arange(node_count)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        sources, targets = roots[sources], roots[targets]
        is_unmerged = sources != targets
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
    return roots


def _find_local_roots(edges: DataFrame, num_slices: int, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``root`` reachable within each slice of edges."""

    def find_slice_roots(edge_slice: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            pd.concat([edge_slice["source"], edge_slice["target"]])
        )
        hashes = pd.util.hash_array(nodes.to_numpy()) + np.uint64(seed)
        ranks = pd.util.hash_array(hashes).view(np.int64)
        by_rank = np.argsort(ranks)
        nodes = nodes[by_rank]
        ranks = ranks[by_rank]
        endpoints = np.argsort(by_rank)[endpoints]
        roots = min_component_labels(*np.split(endpoints, 2), len(nodes))
        return pd.DataFrame({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})

    sliced = edges.selectExpr(
        "*", f"pmod(xxhash64(source, target), {num_slices}) AS slice"
    )
    node_type = edges.schema["source"].dataType.simpleString()
    return sliced.groupBy("slice").applyInPandas(
        find_slice_roots, f"node {node_type}, root {node_type}, rank bigint"
    )


def _remap_to_roots(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "root AS moved")
    return join_skewed(df, lookup, [column], "left").selectExpr(
        f"* EXCEPT ({column}, moved)", f"coalesce(moved, {column}) AS {column}"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    ordered = edges.selectExpr(
        f"least({src}, {dst}) source", f"greatest({src}, {dst}) target"
    )
    return materialize(ordered.where("source != target").distinct(), "edges")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` id and the component's ``size``.

    The component id is its smallest node. ``edges`` has two string or integer columns holding the
    endpoints of each edge, in either order.
    """
    mappings = []
    for iteration in itertools.count():
        edges = _to_undirected(edges)
        num_slices = max(1, math.ceil(edges.count() / edges_per_task))
        local_roots = materialize(
            _find_local_roots(edges, num_slices, iteration), "stars"
        )
        if num_slices == 1:
            break
        mapping = aggregate(local_roots, ["node"], root="min(struct(rank, root)).root")
        mapping = materialize(mapping, "moves")
        mappings.append(mapping)
        edges = _remap_to_roots(
            _remap_to_roots(local_roots.drop("rank"), "node", mapping), "root", mapping
        )

    roots = local_roots.drop("rank")
    for mapping in reversed(mappings):
        roots = materialize(_remap_to_roots(mapping, "root", roots), "roots")
    components = aggregate(roots, ["root"], component="min(node)", size="count(*)")
    return join_skewed(roots, components, ["root"], "inner").drop("root")


def with_components(
    companies: DataFrame,
    edges: DataFrame,
    prefix: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``<prefix>_id`` and ``<prefix>_size``; an isolated company is a singleton component."""
    components = connected_components(edges, edges_per_task).withColumnRenamed(
        "node", "ent_id"
    )
    return companies.join(components, "ent_id", "left").selectExpr(
        "* EXCEPT (component, size)",
        f"coalesce(component, ent_id) AS {prefix}_id",
        f"coalesce(size, 1) AS {prefix}_size",
    )
