import random
import statistics
from collections import Counter

import pytest

from firmograph.llm import queries
from firmograph.llm.mixing import (
    assign_cyclic_weights,
    permute_index,
    plan_mix,
    shard_counts,
)
from tests.llm.corpus import (
    SAMPLE,
    create_documents_df,
    sort_rows,
    uses_python_execution,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(source_sizes: dict) -> dict:
    """Compute weighted targets capped at three times each source's size, redistributing any excess."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(allocations, docs):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    targets = compute_capped_targets(source_sizes)
    assert sort_rows((row.doc_id, row.size) for row in allocations) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    )
    for row in allocations:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 3 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_contain_exactly_the_planned_words(spark):
    rng = random.Random(0)
    sources = ["big"] * 120 + ["Mid"] * 25 + ["é"] * 12 + ["small"] * 2 + [None] * 8
    rows = [
        (
            doc_id,
            "\t \n".join(f"{doc_id}:{n}" for n in range(rng.randrange(60))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)
    mix = plan_mix(
        docs_df, assign_cyclic_weights(docs_df), block_words=16, shard_blocks=40
    )
    allocations = mix.taken().collect()
    blocks = mix.blocks().collect()
    assert_meets_targets(allocations, rows)

    words = [(block.epoch, word) for block in blocks for word in block.text.split()]
    assert len(set(words)) == len(words) and {epoch for epoch, _ in words} == {0, 1, 2}
    words_per_doc = Counter(int(word.partition(":")[0]) for _, word in words)
    assert words_per_doc == {row.doc_id: row.taken for row in allocations if row.taken}
    for block in blocks:
        assert block.n_words == len(block.text.split()) <= 16
        assert block.doc_ids == [
            int(line.partition(":")[0]) for line in block.text.split("\n")
        ]
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if block.n_words < 16
    )
    assert set(partial_block_counts.values()) == {1}
    shard_sizes = Counter(block.shard for block in blocks)
    assert len(shard_sizes) > 5 and all(
        25 <= size <= 55 for size in shard_sizes.values()
    )
    assert sorted(block[:2] for block in blocks) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]

    physical_plan = mix.blocks()._jdf.queryExecution().executedPlan().toString()
    assert physical_plan.partition("regexp_extract_all")[0].count("Exchange") == 1

    shuffled_df = create_documents_df(spark, rows[::-1], SCHEMA).repartition(3)
    shuffled_mix = plan_mix(
        shuffled_df, assign_cyclic_weights(docs_df), block_words=16, shard_blocks=40
    )
    assert sort_rows(shuffled_mix.blocks().collect()) == sort_rows(blocks)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "one two", "a"),
        (None, "three\u00a0four", "a"),
        (1, None, "empty"),
        (2, " \n", "empty"),
        (3, "word " * 300_000, None),
        (4, "same id", "b"),
        (4, "other text here", "b"),
    ]
    docs_df = create_documents_df(spark, rows + rows[-1:], SCHEMA)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    assert_meets_targets(mix.taken().collect(), rows)
    assert mix.blocks().selectExpr("sum(n_words)").first()[0] == 300_008

    weights_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 0), ("c", 5)], ["source", "weight"]
    )
    targets_df = plan_mix(docs_df, weights_df).targets.select("source", "target")
    assert dict(targets_df.collect()) == {"a": 9, "b": 0, "empty": 0, None: 0}


@pytest.mark.parametrize("rows", [[], [(0, None, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs_df = create_documents_df(spark, rows, SCHEMA)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    assert sort_rows(mix.taken().collect()) == [(0, 0, 0, 0, 0, None)] * len(rows)
    assert mix.blocks().count() == 0


def test_shard_counts_match_multinomial_mean_and_variance(spark):
    quotas_df = spark.createDataFrame(
        [("a", 10_000), ("b", 30_000)], "source string, quota long"
    )
    counts = [
        row.drawn
        for row in shard_counts(quotas_df, 100, seed=0).filter("source = 'a'").collect()
    ]
    assert len(counts) == 400 and statistics.mean(counts) == pytest.approx(25, abs=0.7)
    assert statistics.variance(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


def test_permutations_are_bijective_and_differ_by_key(spark):
    permutation_sql = (
        f"transform(sequence(0, n - 1), i -> {permute_index('i', 'n', 'epoch')})"
    )
    cases_df = spark.createDataFrame(
        [(1, 0), (2, 0), (97, 0), (97, 1)], "n long, epoch long"
    )
    permutations = [row[0] for row in cases_df.selectExpr(permutation_sql).collect()]
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert sum(left == right for left, right in zip(*permutations[2:])) < 10


def test_sample_query_meets_targets_without_python_execution(spark):
    docs_df = queries.read_corpus(spark, SAMPLE, "documents").select(
        "doc_id", "text", "source"
    )
    allocations_df = queries.source_mix(spark, SAMPLE)
    assert not uses_python_execution(allocations_df)
    assert_meets_targets(allocations_df.collect(), docs_df.collect())
