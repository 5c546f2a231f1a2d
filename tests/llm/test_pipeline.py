import random

import pytest

import corpus_pipeline
from firmograph.llm.queries import SCHEMAS
from firmograph.sources.scratch import materialize
from tests.llm.corpus import (
    collect_sorted_rows,
    create_documents_df,
    uses_python_execution,
)


def generate_sentence(seed: int, language: str = "en") -> str:
    """Generate 40 synthetic words from language-specific syllables."""
    rng = random.Random(seed)
    syllables = {"en": "th ing er wh ly ed sh", "fr": "eau é oi ment ç que ê"}[
        language
    ].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(0, generate_sentence(999)), (None, None)], SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    texts = {
        doc_id: generate_sentence(doc_id, ["en", "fr"][doc_id % 2])
        for doc_id in range(40)
    }
    rows = [
        (doc_id, text, ["en", "fr"][doc_id % 2], f"s{doc_id % 3}", 0)
        for doc_id, text in texts.items()
    ]
    edge_cases = {
        50: None,
        51: "",
        52: "1234 5678",
        **{
            doc_id: f"{generate_sentence(doc_id)}\nthing shed"
            for doc_id in (53, 54, 55)
        },
        56: "thing shed",
        57: texts[0],
        58: texts[2] + " thing",
        59: f"{generate_sentence(59)} {generate_sentence(999)}",
        60: " ".join(generate_sentence(seed) for seed in range(1000, 3000)),
        None: generate_sentence(61),
    }
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in edge_cases.items()
    ] + rows[:1]
    docs_df = create_documents_df(spark, rows, SCHEMAS["documents"])

    expected_ids = [row[0] for row in collect_sorted_rows(docs_df, "doc_id")]
    dropped_ids_by_stage = [(50, 51, 52), (56,), (0, 57, 58), (59,)]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize(stage(spark, docs_df, folder), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            output_df.dtypes == docs_df.dtypes
            and [row[0] for row in collect_sorted_rows(output_df, "doc_id")]
            == expected_ids
        )
        docs_df = output_df
    assert docs_df.filter("doc_id = 53").first().text == generate_sentence(53)

    blocks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert not uses_python_execution(blocks_df)
    block_rows = blocks_df.collect()
    total_words = sum(len(row.text.split()) for row in docs_df.collect())
    assert sum(block.n_words for block in block_rows) == pytest.approx(
        total_words, abs=2
    )
    assert (
        set(texts)
        <= {doc_id for block in block_rows for doc_id in block.doc_ids}
        <= set(expected_ids)
    )


def test_handles_empty_input(spark, folder):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).count() == 0
