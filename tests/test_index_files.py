"""Tests for reading IDs from indexed documents."""

import json

from firmograph.sources.index_files import IndexFiles, write_indexes
from tests.test_scale import get_executed_plan

# Synthetic data: typical documents, plus ones with escaped, missing or out-of-order IDs.
DOCUMENTS = [
    {"docId": "1", "entId": "公司", "name": '"entId":"other"'},
    {"entId": "a", "name": '"docId":"other"'},
    {"entId": "a"},
    {"docId": "", "entId": "null"},
    {"docId": '1","entId":"b', "entId": "a"},
    {"docId": "1", "entId": "a\\"},
    {"entId": 'a"\n'},
    {"entId": "a", "name": "n", "docId": "2"},
    {"docId": "3"},
    {},
]


def test_reads_ids_without_parsing_every_document(spark, tmp_path):
    json_docs = [
        json.dumps(doc, ensure_ascii=False, separators=(",", ":")) for doc in DOCUMENTS
    ]
    rows = [("ent_brand", json_doc) for json_doc in json_docs]
    write_indexes(
        spark.createDataFrame(rows, "index_name string, document string"), tmp_path
    )
    index_df = IndexFiles(spark, tmp_path).read()
    assert {row.document: row[:3] for row in index_df.collect()} == {
        json_doc: ("ent_brand", doc.get("entId"), doc.get("docId"))
        for json_doc, doc in zip(json_docs, DOCUMENTS)
    }
    assert "json_tuple" not in get_executed_plan(index_df)
