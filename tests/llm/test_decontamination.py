import itertools
import random
import re

import numpy as np
import pytest

from firmograph.llm import bloom, queries
from firmograph.llm.decontamination import (
    SpacedSeeds,
    decontaminate,
    find_seed_hits,
    with_overlaps,
)
from tests.llm.corpus import (
    SAMPLE,
    collect_sorted_rows,
    create_documents_df,
    generate_unique_words,
)

RESULT_COLUMNS = (
    "doc_id",
    "contaminated",
    "matched_words",
    "first_word",
    "last_word",
    "item_id",
)


def create_benchmark_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def find_contamination_brute_force(doc: list[str], items: list[list[str]]) -> tuple:
    """Find overlaps by checking every window of every document-item alignment."""
    positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        for offset in range(-len(item), len(doc)):
            matches = [
                n
                for n, word in enumerate(item, offset)
                if n >= 0 and doc[n:][:1] == [word]
            ]
            for start in matches:
                window = [pos for pos in matches if start <= pos < start + 13]
                if len(window) >= min(10, len(item)):
                    positions.update(window)
                    item_ids.add(item_id)
    if not positions:
        return False, 0, None, None, None
    return True, len(positions), min(positions), max(positions), min(item_ids)


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(0)
    items = [generate_unique_words(seed, 8 + 5 * seed) for seed in range(6)]
    items.append(items[4][3:20] + generate_unique_words(9, 5))
    docs = []
    for seed in range(100, 250):
        item, rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.5])
        passage = [
            "other" if rng.random() < rate else word
            for word in item[rng.randrange(3) :]
        ]
        docs.append(
            generate_unique_words(seed, rng.randrange(4))
            + passage
            + generate_unique_words(-seed, rng.randrange(4))
        )
    actual = with_overlaps(
        create_documents_df(spark, map(" ".join, docs)),
        create_benchmark_df(spark, *map(" ".join, items)),
    )
    expected = [
        (i, *find_contamination_brute_force(doc, items)) for i, doc in enumerate(docs)
    ]
    assert collect_sorted_rows(actual, *RESULT_COLUMNS) == expected
    assert 30 < sum(row[1] for row in expected) < 130


def test_phrase_common_to_many_items_produces_no_seed_hits(spark):
    phrase = generate_unique_words(0, 9)
    texts = [
        " ".join(
            generate_unique_words(seed, 8)
            + phrase
            + generate_unique_words(1000 + seed, 8)
        )
        for seed in range(1, 201)
    ]
    hits = find_seed_hits(
        create_documents_df(spark, texts[99:]),
        create_benchmark_df(spark, *texts[:100]),
        SpacedSeeds(),
    )
    assert set(hits.select("key.doc_id", "item_id").collect()) == {(0, 99)}


def test_overlaps_around_common_phrases_match_brute_force_alignment(spark):
    rng = random.Random(1)
    phrases = [generate_unique_words(length, length) for length in (6, 7, 9, 10, 15)]
    items = [
        generate_unique_words(seed, rng.randrange(3))
        + phrases[seed % 5]
        + generate_unique_words(1000 + seed, rng.randrange(6))
        for seed in range(100, 250)
    ]
    docs = []
    for item in rng.sample(items, 80):
        rate = rng.choice([0, 0.1, 0.3])
        docs.append(
            ["first", *("other" if rng.random() < rate else word for word in item)]
        )
    actual = with_overlaps(
        create_documents_df(spark, map(" ".join, docs)),
        create_benchmark_df(spark, *map(" ".join, items)),
    )
    expected = [
        (i, *find_contamination_brute_force(doc, items)) for i, doc in enumerate(docs)
    ]
    assert collect_sorted_rows(actual, *RESULT_COLUMNS) == expected
    assert 20 < sum(row[1] for row in expected) < 75


def test_thirteen_word_window_tolerates_three_substitutions_but_not_four(spark):
    item = generate_unique_words(0, 13)
    substitutions = [
        *itertools.combinations(range(13), 3),
        *itertools.combinations(range(13), 4),
    ]
    docs = [
        " ".join("other" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    ]
    actual = with_overlaps(
        create_documents_df(spark, docs), create_benchmark_df(spark, " ".join(item))
    )
    assert collect_sorted_rows(actual, "doc_id", "contaminated") == [
        (i, len(positions) == 3) for i, positions in enumerate(substitutions)
    ]


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    item = "Élan " + " ".join(generate_unique_words(0, 14))
    chinese = "天地玄黄宇宙洪荒日月盈昃辰宿"
    long_text = " ".join(generate_unique_words(1, 200_000))
    rows = [
        (None, item),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "“" + item.upper().replace(" ", "”!!\n— ")),
        (4, f"{long_text} {item}"),
        (5, f"他说：{chinese}。"),
        (6, item),
        (6, item),
        (6, "too short"),
        (7, " ".join(item.split()[:8])),
        (8, " ".join(item.split()[8:])),
    ]
    docs = (
        create_documents_df(spark, rows)
        .coalesce(1)
        .selectExpr("*", "'mine' AS item_id")
    )
    items = create_benchmark_df(spark, None, "", item, item, chinese, "too short")
    actual = collect_sorted_rows(
        with_overlaps(docs, items).filter("contaminated"), *RESULT_COLUMNS
    )
    assert actual == [
        (None, True, 15, 0, 14, 2),
        (3, True, 15, 0, 14, 2),
        (4, True, 15, 200_000, 200_014, 2),
        (5, True, 14, 2, 15, 4),
        *[(6, True, 15, 0, 14, 2)] * 2,
    ]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [*rows[1:4], *rows[9:]]


def test_handles_empty_tables(spark):
    text = " ".join(generate_unique_words(0, 20))
    assert (
        with_overlaps(
            create_documents_df(spark, []), create_benchmark_df(spark, text)
        ).count()
        == 0
    )
    assert (
        decontaminate(
            create_documents_df(spark, [text]), create_benchmark_df(spark)
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("111111",))


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    hashes = spark.range(2000).selectExpr("xxhash64(id) AS hash")
    values = np.array([row.hash for row in hashes.collect()])
    sparse_filter = bloom.build_bloom_filter(hashes.limit(1000), "hash").value
    assert 1000 <= len(bloom.probe_bloom_filter(sparse_filter, values)) < 1005
    monkeypatch.setattr(bloom, "MAX_CELLS", 4)
    saturated_filter = bloom.build_bloom_filter(hashes, "hash").value
    assert (
        len(saturated_filter) == 4
        and len(bloom.probe_bloom_filter(saturated_filter, values)) == 2000
    )


def test_sample_query_flags_exactly_the_documents_containing_a_benchmark_item(spark):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = [
        normalize(row.text)
        for row in queries.read_corpus(spark, SAMPLE, "benchmark").collect()
    ]
    docs = queries.read_corpus(spark, SAMPLE, "documents").collect()
    texts = {doc.doc_id: normalize(doc.text) for doc in docs}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = queries.benchmark_overlaps(spark, SAMPLE).select("doc_id", "contaminated")
    assert dict(actual.collect()) == expected and any(expected.values())
