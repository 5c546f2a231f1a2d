import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from firmograph.llm import near_duplicates, queries
from firmograph.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from firmograph.llm.superminhash import ShingleSets, compute_signatures
from firmograph.llm.texts import sizes_to_bounds, mix64, hash_multipliers
from tests.llm.corpus import (
    SAMPLE,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    generate_unique_words,
    split_words,
)


def find_near_duplicates_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    """Group texts by exact Jaccard similarity, comparing all pairs that share an unhashed shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    )
    components = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in texts
    )


def generate_overlapping_texts() -> list[str]:
    """Generate duplicates, near-threshold edits, sliding windows and texts with a shared passage."""
    rng = random.Random(0)
    base = generate_unique_words(1, 120)
    passage = generate_unique_words(2, 90)
    chain_words = generate_unique_words(3, 400)
    texts = [generate_unique_words(4, 50)] * 40 + [
        generate_unique_words(seed, 30) for seed in range(100, 130)
    ]
    for _ in range(90):
        edit_positions = rng.sample(range(len(base)), rng.randrange(1, 6))
        texts.append(
            [
                f"edit{rng.randrange(2)}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    for seed in range(200, 260):
        suffix = generate_unique_words(seed, rng.randrange(10, 50))
        texts += [passage + suffix, passage + suffix + ["more"]][: 1 + (seed % 4 == 0)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(tile_weight=8000)]
)
def test_components_match_brute_force_regardless_of_tile_size(spark, likeness):
    texts = generate_overlapping_texts()
    groups_df = near_duplicate_groups(create_documents_df(spark, texts), likeness)
    assert sort_rows(groups_df.collect()) == find_near_duplicates_brute_force(
        dict(enumerate(texts))
    )


def test_verification_cost_is_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    base = generate_unique_words(0, 200)
    passage = generate_unique_words(1, 120)
    tile_sizes_by_pass = []
    texts = [[*base, f"end{i}"] for i in range(500)]
    texts += [passage + generate_unique_words(seed, 60) for seed in range(2, 502)]
    original_verified_links = near_duplicates._verified_links

    def verified_links_spy(tiled_df, *args):
        tile_sizes_by_pass.append(
            [row[-1] for row in tiled_df.groupBy("leader", "tile").count().collect()]
        )
        return original_verified_links(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    docs_df = create_documents_df(spark, map(" ".join, texts))
    assert (
        near_duplicate_groups(docs_df, SimilarityConfig(tile_weight=30_000))
        .filter("kept")
        .count()
        == 501
    )
    first_pass_sizes, second_pass_sizes = tile_sizes_by_pass
    assert (
        max(first_pass_sizes) < 60
        and sum(first_pass_sizes) < 8 * len(texts)
        and not second_pass_sizes
    )


def test_handles_edge_case_texts(spark):
    words = generate_unique_words(0, 11)
    long_text = " ".join(generate_unique_words(1, 150_000))
    texts = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "b a",
        "É",
        "é",
        "a\u00a0b",
    ]
    texts += [" ".join(words[:size]) for size in (7, 8, 11)] + [
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts += ["\0", "\0", long_text, long_text + " end"]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, list(enumerate(texts, -5)))
    )
    assert sort_rows(groups_df.collect()) == find_near_duplicates_brute_force(
        dict(enumerate(texts, -5))
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (4, None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_early_stopping_matches_full_permutation_signatures():
    signature_size = 16
    set_sizes = [0, 1, 2, 5, 40, 300]
    elements = mix64(np.arange(1, sum(set_sizes) + 1, dtype=np.uint64))
    expected = np.full((len(set_sizes), signature_size), np.iinfo(np.uint64).max)
    for row, element in zip(np.repeat(range(len(set_sizes)), set_sizes), elements):
        permutation = list(range(signature_size))
        for rank, random_bits in enumerate(
            mix64(element + hash_multipliers(signature_size, stream=2)).tolist()
        ):
            swap_index = rank + ((random_bits >> 40) * (signature_size - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            candidate = (rank << 40) + random_bits % (1 << 40)
            expected[row, permutation[rank]] = min(
                expected[row, permutation[rank]], candidate
            )
    assert np.array_equal(
        compute_signatures(
            ShingleSets(elements, sizes_to_bounds(set_sizes)), signature_size
        ),
        expected,
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(1, 2000 * 40 + 1, dtype=np.uint64)).reshape(2000, 40)
    left_signatures, right_signatures = (
        compute_signatures(
            ShingleSets(subsets.ravel(), sizes_to_bounds([30] * 2000)), 128
        )
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_sample_query_matches_brute_force(spark):
    texts = dict(
        queries.read_corpus(spark, SAMPLE, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(
        queries.near_duplicates(spark, SAMPLE).collect()
    ) == find_near_duplicates_brute_force(texts)
