import random
import zlib

import pytest

from firmograph.llm import queries
from firmograph.llm.languages import (
    ClassPair,
    fit_languages,
    filter_by_language,
    with_language,
)
from firmograph.llm.rows import sample_per_label
from tests.llm.corpus import SAMPLE, collect_sorted_rows, create_documents_df

SCHEMA = "doc_id long, text string, lang string"

# The two Scandinavian and the two Iberian vocabularies share most of their words.
VOCABULARIES = {
    "da": "og i det er en til som på med han af ikke hvad nogle meget",
    "nb": "og i det er en til som på med han av ikke hva noen mye",
    "es": "de que para como casa por se mesa gato una pero muy también",
    "pt-BR": "de que para como casa por se mesa gato uma mas muito também",
    "zh": "我们 你们 今天 天气 很好 学习 工作 朋友",
}


def generate_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(rng.choices(words.split(), k=30)), language)
        for language, words in VOCABULARIES.items()
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(0, None, "da"), (0, "123", "xx"), (0, "og det er", None)]
    return fit_languages(
        create_documents_df(spark, generate_documents(0, 40) + invalid_rows, SCHEMA),
        per_language=30,
    )


def test_fits_pairwise_classifiers_between_and_within_families(model):
    assert set(model.weights) == {
        ClassPair(None, "germanic", "romance"),
        ClassPair(None, "germanic", "zh"),
        ClassPair(None, "romance", "zh"),
        ClassPair("germanic", "da", "nb"),
        ClassPair("romance", "es", "pt-BR"),
    }


def test_distinguishes_related_languages_in_held_out_texts(spark, model):
    predictions_df = with_language(
        create_documents_df(spark, generate_documents(1, 40), SCHEMA), model
    )
    correct = [
        lang == predicted
        for lang, predicted in collect_sorted_rows(predictions_df, "lang", "lang_pred")
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_handles_edge_case_rows(spark, model):
    long_text = "hvad nogle meget " * 100 + "pero muy también " * 60_000
    texts = [None, "", "12 3 !?", "\u0301", long_text, "HVAD NOGLE MEGET", "ทดสอบ"]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *[(None, "hva noen mye")] * 2]
    )
    predictions_df = with_language(docs_df.selectExpr("*", "'mine' AS score"), model)
    rows = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in rows[:-1]] == ["nb", "nb", *["und"] * 4, "es", "da"]
    assert all(
        0 <= score <= 1 and (score == 0) == (predicted == "und")
        for _, predicted, score in rows
    )
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [
        (None,),
        (None,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["es"]), "doc_id"
    ) == [(4,)]
    assert with_language(create_documents_df(spark, []), model).count() == 0


def test_handles_models_with_zero_or_one_language(spark):
    docs_df = create_documents_df(spark, ["some words", "42"])
    empty_model = fit_languages(create_documents_df(spark, [], SCHEMA))
    assert (
        collect_sorted_rows(with_language(docs_df, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, empty_model), "doc_id") == [
        (0,)
    ]
    english_model = fit_languages(
        create_documents_df(spark, [(0, "words", "en")], SCHEMA)
    )
    assert collect_sorted_rows(
        with_language(docs_df, english_model), "lang_pred", "score"
    ) == [("en", 1), ("und", 0)]


def test_training_sample_is_bounded_distinct_and_deterministic(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 6, 'rare', 'common') AS label", "id DIV 2 AS x"
    )
    sample = sorted(sample_per_label(df, 50).collect())
    assert [row.label for row in sample] == ["common"] * 50 + ["rare"] * 3
    assert sorted(sample_per_label(df.repartition(7), 50).collect()) == sample


def test_sample_query_classifies_held_out_documents(spark):
    docs_df = queries.read_corpus(spark, SAMPLE, "documents")
    rows = (
        queries.document_languages(spark, SAMPLE)
        .join(docs_df.drop("text"), "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)
