"""Exact top-k inner product search by best-first M-tree traversal (Ciaccia et al., 1997).

The root page partitions the vectors into regions around routing objects. Each region is hashed into
shards of bounded size, and each shard is stored in a table as a tree of pages. Every entry stores
its distance to the page's routing object; routing entries also store the covering radius of their
subtree.

A query first searches one tree in its nearest region. Its k-th best result there becomes the
threshold used to prune regions by covering radius and to bound the search of the remaining trees.
Queries run against each tree in blocks, and Spark merges the per-tree results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmograph.llm.metric_pages import (
    NO_SCORE,
    RootPage,
    as_matrix,
    best_first_search,
    bulk_load,
    farthest_first_traversal,
    load_pages,
    nearest_regions,
    regions_in_reach,
)
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.session import get_shuffle_partitions
from firmograph.sources.scratch import materialize

_ENTRY_SCHEMA = (
    "shard bigint, page bigint, slot bigint, vec_id bigint, vector array<bigint>, "
    "parent_distance double, radius double, child bigint"
)
_COMPONENTS_PER_STEP = 1 << 18
_ROUTING_BATCH_SIZE = 512

# Shard by id hash within a region so that duplicate vectors are distributed evenly.
_ASSIGNED_SHARD = "first_shard + pmod(xxhash64(vec_id), shards)"


@dataclass(frozen=True)
class MetricForest:
    """M-tree index: root page, each region's ``first_shard`` and ``shards``, and tree entries."""

    root: RootPage
    regions: DataFrame
    entries: DataFrame


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``embedding`` elementwise as ``floor(scale * x)``; return ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, a component is null or non-finite, or the norm
    is large enough for scores to overflow 64 bits. Duplicate ids keep their maximum vector.
    Other columns are ignored.
    """
    sq_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale} * double(x), 2))"
    )
    valid_df = embeddings.filter(f"vec_id IS NOT NULL AND {sq_norm} < 9e18").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) vector",
    )
    return materialize(aggregate(valid_df, ["vec_id"], vector="max(vector)"), "vectors")


def _apply_routing_udf(
    route_fn: Callable[..., pa.Array], return_type: str, *columns: str
) -> Column:
    """Apply ``route_fn`` to the columns as an Arrow UDF, in small batches."""

    def route_batches(*arrays: pa.Array) -> pa.Array:
        starts = range(0, len(arrays[0]), _ROUTING_BATCH_SIZE)
        batches = (
            [array.slice(start, _ROUTING_BATCH_SIZE) for array in arrays]
            for start in starts
        )
        return pa.concat_arrays([route_fn(*batch) for batch in batches])

    # Mark as nondeterministic so Spark does not inline the UDF into a filter and run it twice.
    return F.arrow_udf(route_batches, return_type).asNondeterministic()(*columns)


def _assign_regions(vectors: DataFrame, routers: np.ndarray) -> DataFrame:
    """Add each vector's nearest ``region``, ``distance`` to its router and norm (``length``)."""
    return_type = "region bigint, distance double, length double"
    assignment = _apply_routing_udf(
        partial(nearest_regions, routers=routers), return_type, "vector"
    )
    assigned = vectors.select("vec_id", "vector", assignment.alias("place"))
    return materialize(assigned.select("vec_id", "vector", "place.*"), "placed-vectors")


def _with_shards(rows: DataFrame, regions: DataFrame) -> DataFrame:
    # Safe to broadcast: at most ``max_regions`` rows with three numeric columns.
    return rows.join(F.broadcast(regions), "region")


def _select_routers(
    vectors: DataFrame, shard_rows: int, max_regions: int, sample_rows: int
) -> np.ndarray:
    num_vectors = vectors.count()
    sample_hash = "xxhash64(vec_id, 'sample')"
    downsampled = vectors.filter(
        f"pmod({sample_hash}, {max(1, num_vectors // sample_rows)}) = 0"
    )
    sample = (
        downsampled.orderBy(F.expr(sample_hash)).limit(sample_rows).toArrow()["vector"]
    )
    if not len(sample):
        return np.zeros((1, 0))
    return farthest_first_traversal(
        as_matrix(sample), min(math.ceil(num_vectors / shard_rows), max_regions)
    )


def build_forest(
    vectors: DataFrame,
    shard_rows: int = 8192,
    page_size: int = 32,
    max_regions: int = 1024,
    sample_rows: int = 8192,
) -> MetricForest:
    """Index the output of ``quantize_embeddings`` in trees of up to about ``shard_rows`` vectors.

    At most ``max_regions`` root routing objects are selected from a sample of ``sample_rows``
    vectors. Their radii cover all vectors, so the selection affects search cost but not results.
    """
    if page_size < 2:
        raise ValueError("a page holds at least two entries")
    routers = _select_routers(vectors, shard_rows, max_regions, sample_rows)
    assigned = _assign_regions(vectors, routers)
    region_stats = aggregate(
        assigned,
        ["region"],
        shards=f"ceil(count(*) / {shard_rows})",
        radius="max(distance)",
        length="max(length)",
    )
    root = RootPage(routers, *np.zeros((2, len(routers))))
    regions = []
    first_shard = 0
    for region, num_shards, radius, max_norm in sorted(region_stats.collect()):
        root.radii[region], root.lengths[region] = radius, max_norm
        regions.append(
            {"region": region, "first_shard": first_shard, "shards": num_shards}
        )
        first_shard += num_shards
    schema = pa.schema(dict.fromkeys(["region", "first_shard", "shards"], pa.int64()))
    regions = vectors.sparkSession.createDataFrame(
        pa.Table.from_pylist(regions, schema)
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        return bulk_load(shard.sort_by("vec_id"), page_size)

    sharded = _with_shards(assigned, regions).selectExpr(
        f"{_ASSIGNED_SHARD} AS shard", "vec_id", "vector"
    )
    entries = sharded.groupBy("shard").applyInArrow(build_tree, _ENTRY_SCHEMA)
    return MetricForest(root, regions, materialize(entries, "metric-trees"))


def _search_trees(
    entries: DataFrame, probes: DataFrame, k: int, skip_own: bool, block_rows: int
) -> DataFrame:
    """Return the top ``k`` per query and ``shard`` that outrank (``last_score``, ``last_id``)."""

    def search_tree(pages: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(pages) and len(block):
            tree = load_pages(pages)
            dim = tree.vectors.shape[2]
            batch_size = max(1, _COMPONENTS_PER_STEP // max(1, tree.vectors[0].size))
            for batch in (
                block.slice(i, batch_size) for i in range(0, len(block), batch_size)
            ):
                query_ids = batch["vec_id"].to_numpy()
                last_ids = batch["last_id"].to_numpy()
                last_scores = batch["last_score"].to_numpy()
                queries = as_matrix(batch["vector"], dim)[:, :dim]
                thresholds = (last_ids, last_scores)
                ids, scores, _ = best_first_search(
                    tree, query_ids, queries, k, skip_own, thresholds
                )
                is_new = (ids != last_ids[:, None]) | (scores != last_scores[:, None])
                matches = np.nonzero(is_new & (scores != NO_SCORE))
                results.append(
                    np.stack([query_ids[matches[0]], ids[matches], scores[matches]])
                )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    block_counts = aggregate(probes, ["shard"], blocks=f"ceil(count(*) / {block_rows})")
    block_counts = materialize(block_counts, "visited-trees")
    trees = entries.join(block_counts, "shard").selectExpr(
        *entries.columns, "explode(sequence(0L, blocks - 1)) AS block"
    )
    query_blocks = join_skewed(probes, block_counts, ["shard"], "inner").selectExpr(
        *probes.columns, "pmod(xxhash64(vec_id, 'block'), blocks) AS block"
    )
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    trees, query_blocks = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (trees, query_blocks)
    )
    return trees.cogroup(query_blocks).applyInArrow(
        search_tree, "query_id long, vec_id long, score long"
    )


def further_visits(forest: MetricForest, queries: DataFrame) -> DataFrame:
    """Return one row per query and ``shard`` that could score at least its ``last_score``.

    The query's initial shard is excluded. ``queries`` must have ``vec_id``, ``vector``, its nearest
    ``region``, ``last_score`` and ``last_id``.
    """
    route_fn = partial(regions_in_reach, root=forest.root)
    regions = _apply_routing_udf(route_fn, "array<bigint>", "vector", "last_score")
    query_cols = ["vec_id", "vector", "last_score", "last_id"]
    query_regions = queries.withColumn("regions", regions).selectExpr(
        *query_cols, "region AS home", "explode(regions) AS region"
    )
    all_shards = "sequence(first_shard, first_shard + shards - 1)"
    other_shards = (
        f"array_remove({all_shards}, IF(region = home, {_ASSIGNED_SHARD}, -1))"
    )
    return _with_shards(query_regions, forest.regions).selectExpr(
        *query_cols, f"explode({other_shards}) AS shard"
    )


def search(
    forest: MetricForest,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` is the output of ``quantize_embeddings``. Matches are ranked by descending inner
    product, with ties broken by the smaller id; if fewer than ``k`` exist, all are returned.
    ``skip_own`` excludes the vector with the query's own id. Vectors with fewer dimensions are
    zero-padded. The result is empty if there are no vectors or no queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    assigned = _assign_regions(queries, forest.root.routers)
    initial_probes = _with_shards(assigned, forest.regions).selectExpr(
        "vec_id",
        "vector",
        f"{NO_SCORE}L AS last_score",
        "0L AS last_id",
        f"{_ASSIGNED_SHARD} AS shard",
    )
    initial_matches = _search_trees(
        forest.entries, initial_probes, k, skip_own, block_rows
    )
    initial_matches = materialize(initial_matches, "first-results")

    thresholds = aggregate(
        initial_matches,
        ["query_id"],
        last_score=f"IF(count(*) = {k}, min(score), NULL)",
        last_id="min_by(vec_id, struct(score, ~vec_id))",
    ).withColumnRenamed("query_id", "vec_id")
    bounded_queries = assigned.join(thresholds, "vec_id", "left").selectExpr(
        *assigned.columns,
        f"coalesce(last_score, {NO_SCORE}L) AS last_score",
        "coalesce(last_id, 0L) AS last_id",
    )
    extra_matches = _search_trees(
        forest.entries, further_visits(forest, bounded_queries), k, skip_own, block_rows
    )

    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    ranked = initial_matches.union(extra_matches).selectExpr(
        "query_id", f"{rank} AS rank", "vec_id", "score"
    )
    return ranked.filter(f"rank <= {k}")
