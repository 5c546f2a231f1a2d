from collections import Counter

from firmograph.llm import queries, statements
from firmograph.llm.boilerplate import strip_boilerplate, filter_boilerplate
from firmograph.llm.urls import extract_host
from tests.llm.corpus import (
    SAMPLE,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    run_reference_sql,
)

SCHEMA = "doc_id long, text string, source string"


def test_strips_line_only_when_above_max_share_for_host(spark):
    rows = []
    for host, num_footers in [("a.test", 6), ("b.test", 5), ("c.test", 1)]:
        for i, variant in enumerate([host, host.upper()] * 5):
            rows.append(
                (f"https://{variant}/{i}", f"page {i}" + "\nfooter" * (i < num_footers))
            )
    pages = create_documents_df(spark, rows, "url string, text string")
    stripped = strip_boilerplate(pages, extract_host("url"), max_share=0.5)
    assert collect_sorted_rows(stripped, "url", "text") == sorted(
        (url, text.removesuffix("\nfooter") if "a.test" in url.lower() else text)
        for url, text in rows
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    cases = [
        ((None, "menu\none\n\n menu\r", None), ("one\n", 4, 2)),
        ((1, "\n\ntwo\nmenu", None), ("\n\ntwo", 4, 1)),
        ((2, f"{long_text}\n\nmenu", None), (f"{long_text}\n", 100_002, 1)),
        ((3, "menu", None), ("", 1, 1)),
        ((4, None, None), (None, 0, 0)),
        ((5, "", None), ("", 1, 0)),
        *[((6, "copied\nmenu", "other"), ("copied\nmenu", 2, 0))] * 4,
        ((7, "again\nagain\nagain", "other"), ("again\nagain\nagain", 3, 0)),
    ]
    pages = create_documents_df(spark, [row for row, _ in cases], SCHEMA).selectExpr(
        "*", "-1L n_chars"
    )
    stripped = strip_boilerplate(pages.selectExpr("*", "'mine' AS n_lines"))
    assert collect_sorted_rows(
        stripped, "doc_id", "text", "n_lines", "dropped_lines"
    ) == [(row[0], *expected) for row, expected in cases]
    filtered = filter_boilerplate(pages)
    assert filtered.dtypes == pages.dtypes
    assert collect_sorted_rows(filtered, "doc_id", "text", "n_chars") == [
        (row[0], text, len(text) if dropped_lines else -1)
        for row, (text, _, dropped_lines) in cases
        if row[0] != 3
    ]
    assert strip_boilerplate(create_documents_df(spark, [], SCHEMA)).count() == 0


def test_sample_query_matches_python_and_sql_references(spark):
    docs = queries.read_corpus(spark, SAMPLE, "documents").collect()
    pages = {(doc.source, doc.text) for doc in docs}
    totals = Counter(source for source, _ in pages)
    counts = Counter(
        (source, line)
        for source, text in pages
        for line in {*map(str.strip, text.split("\n"))}
    )
    frequent = {
        key
        for key, n in counts.items()
        if key[1] and n >= 3 and n > totals[key[0]] / 50
    }
    expected = {
        doc.doc_id: "\n".join(
            line
            for line in doc.text.split("\n")
            if (doc.source, line.strip()) not in frequent
        )
        for doc in docs
    }
    actual = queries.boilerplate_free_texts(spark, SAMPLE).collect()
    assert frequent and {row.doc_id: row.text for row in actual} == expected
    assert sort_rows(actual) == run_reference_sql(statements.BOILERPLATE_FREE_TEXTS)
