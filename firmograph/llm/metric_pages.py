"""Task-local M-tree operations: root-level routing, bulk loading and tree search.

The inner product is not a metric, so each vector is augmented with one extra component that brings
its norm up to ``L``, the maximum norm in its tree. A query ``q``, augmented with 0, then has the
Euclidean distance ``sqrt(|q|^2 + L^2 - 2 dot(q, x))`` from ``x``, so the nearest vectors have the
highest scores. Distances are used only for pruning, with a margin for rounding error; ranking
depends solely on the integer scores.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NO_SCORE = -np.iinfo(np.int64).max
_NO_CHILD = -1
_ROUNDING_MARGIN = 1e-6


class RootPage(NamedTuple):
    """Root page of the index: each region's routing object, covering radius and maximum norm."""

    routers: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray


class TreePages(NamedTuple):
    """An in-memory tree, as arrays indexed by page and slot. The last page is the tree's root."""

    used: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_dim: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to a common dimension of at least ``min_dim``."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(min_dim, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - others))


def _clustered_order(points: np.ndarray, page_size: int) -> np.ndarray:
    """Return indices that cluster nearby points by repeatedly bisecting between distant pivots."""
    order = np.arange(len(points))
    stack = [order]
    while stack:
        indices = stack.pop()
        num_pages = math.ceil(len(indices) / page_size)
        if num_pages > 1:
            cluster = points[indices]
            pivot_a = cluster[_distances(cluster, cluster.mean(axis=0)).argmax()]
            pivot_b = cluster[_distances(cluster, pivot_a).argmax()]
            indices[:] = indices[
                np.argsort(cluster @ (pivot_a - pivot_b), kind="stable")
            ]
            stack += np.split(
                indices, [page_size << ((num_pages - 1).bit_length() - 1)]
            )
    return order


def bulk_load(shard: pa.Table, page_size: int) -> pa.Table:
    """Build a balanced tree bottom-up from a shard's vectors and return its entries."""
    vectors = as_matrix(shard["vector"])
    sq_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    order = _clustered_order(points, page_size)

    indices = order
    radii = np.zeros(len(order))
    children = np.full(len(order), _NO_CHILD)
    levels, first_page = [], 0
    while True:
        page, slot = np.divmod(np.arange(len(indices)), page_size)
        num_pages = page[-1] + 1
        subtree_size = page_size ** (len(levels) + 1)
        routers = np.zeros(num_pages, int)
        covering_radii = np.zeros(num_pages)
        for i in range(num_pages):
            subtree = points[order[i * subtree_size : (i + 1) * subtree_size]]
            entries = indices[i * page_size : (i + 1) * page_size]
            routers[i] = entries[
                _distances(points[entries], subtree.mean(axis=0)).argmin()
            ]
            covering_radii[i] = _distances(subtree, points[routers[i]]).max()
        parents = routers[page] if num_pages > 1 else indices
        level = {
            "shard": shard["shard"].take(indices),
            "page": first_page + page,
            "slot": slot,
            "vec_id": shard["vec_id"].take(indices),
            "vector": shard["vector"].take(indices),
            "parent_distance": _distances(points[indices], points[parents]),
            "radius": radii,
            "child": children,
        }
        levels.append(pa.table(level))
        if num_pages == 1:
            return pa.concat_tables(levels)
        indices = routers
        radii = covering_radii
        children = first_page + np.arange(num_pages)
        first_page += num_pages


def load_pages(entries: pa.Table) -> TreePages:
    """Rebuild a tree's pages from its stored entries, which may be in any order."""
    page = entries["page"].to_numpy()
    slot = entries["slot"].to_numpy()

    def to_pages(values: np.ndarray) -> np.ndarray:
        pages = np.zeros(
            (page.max() + 1, slot.max() + 1, *values.shape[1:]), values.dtype
        )
        pages[page, slot] = values
        return pages

    return TreePages(
        to_pages(np.ones(len(page), bool)),
        to_pages(entries["vec_id"].to_numpy()),
        to_pages(as_matrix(entries["vector"])),
        *(
            to_pages(entries[name].to_numpy())
            for name in ("parent_distance", "radius", "child")
        ),
    )


def best_first_search(
    tree: TreePages,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    skip_own: bool,
    thresholds: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` ids and scores, and the number of inner products computed.

    The search is vectorized across queries. In each iteration, every query visits the page with
    the smallest lower bound in its priority queue, and stops once that bound exceeds the distance
    to its ``k``-th best vector. ``thresholds`` holds an id and a score per query from an earlier
    search; these remain in any result positions that no better match fills.
    """
    sq_norm_sums = _squared_norms(queries) + float(_squared_norms(tree.vectors).max())
    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), NO_SCORE)
    if thresholds:
        best_ids.T[:], best_scores.T[:] = thresholds
    queue = np.full((len(queries), len(tree.used)), np.inf)
    router_dists = np.zeros(queue.shape)
    queue[:, -1] = 0
    active, num_products = np.arange(len(queries)), 0

    def to_distance(query_idx: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(sq_norm_sums[query_idx] - 2.0 * score, 0))

    while len(active):
        page = queue[active].argmin(axis=1)
        cutoff = to_distance(
            active, best_scores[active, -1]
        ) + _ROUNDING_MARGIN * np.sqrt(sq_norm_sums[active])
        in_range = queue[active, page] <= cutoff
        active = active[in_range]
        page = page[in_range]
        cutoff = cutoff[in_range]
        queue[active, page] = np.inf

        # Prune entries with the triangle inequality, using only their stored distances.
        min_dists = np.abs(
            router_dists[active, page][:, None] - tree.parent_distances[page]
        )
        row, slot = np.nonzero(
            tree.used[page] & (min_dists - tree.radii[page] <= cutoff[:, None])
        )
        query_idx, entry_idx = active[row], (page[row], slot)
        score = np.einsum("ij,ij->i", queries[query_idx], tree.vectors[entry_idx])
        num_products += len(score)

        is_router = tree.children[entry_idx] != _NO_CHILD
        child_idx = query_idx[is_router], tree.children[entry_idx][is_router]
        router_dists[child_idx] = to_distance(query_idx[is_router], score[is_router])
        queue[child_idx] = router_dists[child_idx] - tree.radii[entry_idx][is_router]

        is_candidate = ~is_router & ~(
            skip_own & (tree.ids[entry_idx] == query_ids[query_idx])
        )
        page_scores = np.full((len(active), tree.used.shape[1]), NO_SCORE)
        page_scores[row[is_candidate], slot[is_candidate]] = score[is_candidate]
        may_improve = page_scores.max(axis=1) >= best_scores[active, -1]
        scores = np.hstack([best_scores[active[may_improve]], page_scores[may_improve]])
        ids = np.hstack([best_ids[active[may_improve]], tree.ids[page[may_improve]]])
        top_k_idx = np.lexsort((ids, -scores))[:, :k]
        best_scores[active[may_improve]] = np.take_along_axis(scores, top_k_idx, axis=1)
        best_ids[active[may_improve]] = np.take_along_axis(ids, top_k_idx, axis=1)
    return best_ids, best_scores, num_products


def farthest_first_traversal(sample: np.ndarray, max_centers: int) -> np.ndarray:
    """Select up to ``max_centers`` distinct rows by farthest-first traversal (Gonzalez, 1985)."""
    points = sample.astype(float)
    selected = [0]
    min_dists = _distances(points, points[0])
    while len(selected) < max_centers and min_dists.any():
        selected.append(min_dists.argmax())
        min_dists = np.minimum(min_dists, _distances(points, points[selected[-1]]))
    return points[selected]


def _align_dimensions(
    vectors: pa.Array, routers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    points = as_matrix(vectors, routers.shape[1]).astype(float)
    return points, np.pad(routers, [(0, 0), (0, points.shape[1] - routers.shape[1])])


def nearest_regions(vectors: pa.Array, routers: np.ndarray) -> pa.StructArray:
    """Return each vector's nearest ``region``, ``distance`` to its router and norm (``length``)."""
    points, routers = _align_dimensions(vectors, routers)
    region = (_squared_norms(routers) - 2 * points @ routers.T).argmin(axis=1)
    columns = [
        region,
        _distances(points, routers[region]),
        np.sqrt(_squared_norms(points)),
    ]
    return pa.StructArray.from_arrays(columns, ["region", "distance", "length"])


def regions_in_reach(
    queries: pa.Array, scores: pa.Array, root: RootPage
) -> pa.ListArray:
    """Return, per query, the regions whose score upper bound meets its threshold in ``scores``."""
    points, routers = _align_dimensions(queries, root.routers)
    sq_norms = _squared_norms(points)[:, None]
    products = points @ routers.T
    router_dists = np.sqrt(
        np.maximum(sq_norms + _squared_norms(routers) - 2 * products, 0)
    )
    dist_bound = (
        sq_norms + root.lengths**2 - np.maximum(router_dists - root.radii, 0) ** 2
    ) / 2
    product_bound = products + np.sqrt(sq_norms) * root.radii
    margin = _ROUNDING_MARGIN * (sq_norms + (root.lengths + root.radii) ** 2)
    is_candidate = (
        np.minimum(dist_bound, product_bound) + margin >= scores.to_numpy()[:, None]
    )
    offsets = np.insert(is_candidate.sum(axis=1).cumsum(), 0, 0).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(is_candidate)[1])
