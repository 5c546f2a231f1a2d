import math

import numpy as np
import pyarrow as pa
import pytest

from firmograph.llm import metric_tree, queries, statements
from firmograph.llm.metric_pages import best_first_search, bulk_load, load_pages
from firmograph.llm.metric_tree import (
    build_forest,
    further_visits,
    quantize_embeddings,
    search,
)
from tests.llm.corpus import SAMPLE, create_documents_df, sort_rows, run_reference_sql


def create_embeddings_df(spark, rows):
    return quantize_embeddings(
        create_documents_df(spark, rows, "vec_id long, embedding array<double>")
    )


def find_neighbours_brute_force(
    vectors: dict[int, list[float]], query_ids, k=10
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in sorted(query_ids):
        scores = (
            (-sum(x * y for x, y in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


@pytest.mark.parametrize("page_size", [2, 7, 32])
def test_search_across_shards_and_blocks_is_exact_with_ties_and_duplicates(
    spark, page_size
):
    rng = np.random.default_rng(page_size)
    points = rng.integers(-3, 4, (600, 3)) * rng.choice([0.001, 0.5, 40.0], (600, 1))
    points[::3] = points[1]
    vectors = dict(enumerate(points.tolist(), -300))
    embeddings_df = create_embeddings_df(spark, list(vectors.items()))
    forest = build_forest(embeddings_df, shard_rows=200, page_size=page_size)
    neighbours_df = search(
        forest, embeddings_df.filter("vec_id % 7 = 0"), block_rows=30
    )
    assert sort_rows(neighbours_df.collect()) == find_neighbours_brute_force(
        vectors, [n for n in vectors if n % 7 == 0]
    )


def test_stored_distances_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    points = centres[rng.integers(40, size=8000)] + 0.05 * rng.normal(size=(8000, 16))
    quantized = np.floor(
        1024 * points / np.linalg.norm(points, axis=1)[:, None]
    ).astype(np.int64)
    ids = np.arange(len(quantized))
    shard = pa.table({"shard": 0 * ids, "vec_id": ids, "vector": quantized.tolist()})
    tree = load_pages(bulk_load(shard, 16))
    _, scores, dot_product_count = best_first_search(
        tree, ids[:100], quantized[:100], 10, skip_own=False
    )
    assert np.array_equal(scores, -np.sort(-quantized[:100] @ quantized.T)[:, :10])
    assert dot_product_count < 0.15 * 100 * len(quantized)


def test_queries_on_clustered_vectors_probe_few_shards(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = np.eye(16)[rng.integers(16, size=2000)] + 0.02 * rng.normal(
        size=(2000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    visit_dfs = []

    def further_visits_spy(*args):
        visit_dfs.append(further_visits(*args))
        return visit_dfs[-1]

    monkeypatch.setattr(metric_tree, "further_visits", further_visits_spy)
    embeddings_df = create_embeddings_df(spark, list(vectors.items()))
    forest = build_forest(embeddings_df, shard_rows=100, sample_rows=400)
    neighbours_df = search(forest, embeddings_df.filter("vec_id % 50 = 0"))
    assert sort_rows(neighbours_df.collect()) == find_neighbours_brute_force(
        vectors, range(0, 2000, 50)
    )
    assert (
        visit_dfs[0].count()
        < 0.1 * 40 * forest.entries.select("shard").distinct().count()
    )


def test_splits_identical_vectors_into_small_shards_and_breaks_ties_by_id(spark):
    vectors = dict.fromkeys(range(-200, 200), [0.5, -1.0])
    embeddings_df = create_embeddings_df(spark, list(vectors.items()))
    forest = build_forest(embeddings_df, shard_rows=50, max_regions=2)
    shard_sizes = forest.entries.filter("child < 0").groupBy("shard").count().collect()
    assert len(shard_sizes) == 8 and max(size for _, size in shard_sizes) < 100
    neighbours_df = search(forest, embeddings_df.filter("vec_id IN (-200, 7)"))
    assert sort_rows(neighbours_df.collect()) == find_neighbours_brute_force(
        vectors, [-200, 7]
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        0: [1.0, -0.5],
        1: [0.0, 0.0],
        2: [],
        3: [2.0],
        4: [1.0, 1.0, 9.0],
        5: [1e6, 1e6],
    }
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e30, 1.0]]
    rows = [
        *valid_vectors.items(),
        (3, [2.0]),
        (3, [1.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    neighbours_df = search(build_forest(embeddings_df, shard_rows=1), embeddings_df)
    assert sort_rows(neighbours_df.collect()) == find_neighbours_brute_force(
        valid_vectors, valid_vectors
    )


def test_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(0, [1.0])])
    for embeddings_df, query_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(build_forest(embeddings_df), query_df).count() == 0


def test_sample_query_matches_brute_force_search(spark):
    vectors = dict(queries.read_corpus(spark, SAMPLE, "embeddings").collect())
    neighbours_df = queries.nearest_vectors(spark, SAMPLE)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = find_neighbours_brute_force(
        vectors, [n for n in vectors if n % 100 == 0]
    )
    assert (
        sort_rows(neighbours_df.collect())
        == expected
        == run_reference_sql(statements.NEAREST_VECTORS)
    )
