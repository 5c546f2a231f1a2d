import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import BinaryType, StringType, StructType

from firmograph.llm import queries, statements, warc_records
from firmograph.llm.warc import archive_index, archive_pages, read_warc
from firmograph.llm.warc_source import WarcReader
from tests.llm.corpus import SAMPLE, create_documents_df, sort_rows, run_reference_sql

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def build_index_row(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def build_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.fixture
def crawl(tmp_path):
    """Write a synthetic third-party crawl three ways: plain, per-record gzip and whole-file gzip."""
    compressed = gzip.compress(b"WARC/1.0\r\n\r\nbody")
    content_type_header = "Content-Type: application/http"
    http_headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunked_body = b"3\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    records = [
        build_warc_record("warcinfo", b"", "Note: folded", "\tline"),
        build_warc_record(
            "request",
            b"GET / HTTP/1.1\r\n\r\n",
            "WARC-Target-URI: http://a.test/",
            content_type_header,
        ),
        build_warc_record(
            "response",
            http_headers + chunked_body,
            "WARC-Target-URI: http://a.test/",
            content_type_header,
        ),
        build_warc_record("resource", b"raw", "WARC-Target-URI: ftp://b.test/x"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "_unfinished.warc").write_bytes(b"junk")
    return tmp_path


@pytest.mark.parametrize("level", ["0", "3"])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, level):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = "\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [
        (7, "http://a.test/7", large_html),
        (-2, None, large_html),
        (None, "http://a.test/n", large_html),
    ]
    rows += [
        (3, "http://a.test/\r\nWARC-Type: revisit", small_html),
        (4, "", small_html),
    ]
    rows += [
        (5, "u", None),
        (6, "u", ""),
        *[(8, "u", huge_html)] * 2,
        (9, "u", huge_html),
    ]
    pages_df = create_documents_df(spark, rows, PAGE_SCHEMA)
    archive_dir = tmp_path / "odd name"
    archive_pages(
        pages_df, archive_dir, CAPTURE_TIME, compressionLevel=level, maxFileBytes="900"
    )
    assert sort_rows(
        archive_index(spark, archive_dir).select(*INDEX_COLUMNS).collect()
    ) == [
        build_index_row(None, large_html, -2),
        build_index_row(-2, large_html),
        build_index_row(3, small_html),
        build_index_row(4, small_html),
        build_index_row(5, None),
        build_index_row(6, ""),
        build_index_row(7, large_html, -2),
        *[build_index_row(8, huge_html)] * 2,
        build_index_row(9, huge_html, 8),
    ]
    revisits = read_warc(spark, archive_dir).filter("record_type = 'revisit'").collect()
    assert {(row.payload, row.date) for row in revisits} == {
        (b"", "2024-05-01T12:00:00Z")
    }
    for file in archive_dir.iterdir():
        content = (
            gzip.decompress(file.read_bytes()) if level != "0" else file.read_bytes()
        )
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        create_documents_df(spark, [], PAGE_SCHEMA), tmp_path / "new", CAPTURE_TIME
    )
    assert archive_index(spark, tmp_path / "new").count() == 0


def test_reads_third_party_archives_and_decodes_payloads(spark, crawl):
    records_df = read_warc(spark, crawl).select(
        "record_type", "http_status", "payload", "other_headers"
    )
    assert sorted(map(tuple, records_df.collect())) == [
        *[("request", None, b"", {})] * 3,
        *[("resource", None, b"raw", {})] * 3,
        *[("response", 404, b"WARC/1.0\r\n\r\nbody", {})] * 3,
        *[("warcinfo", None, b"", {"note": "folded line"})] * 3,
    ]


@pytest.mark.parametrize(
    "condition, kinds",
    [
        (
            "record_type IN ('response', 'resource') AND content_length > 3",
            ["response"],
        ),
        ("NOT target_uri LIKE 'http:%'", ["resource"]),
        ("target_uri IS NULL", ["warcinfo"]),
        ("NOT target_uri <=> 'http://a.test/'", ["resource", "warcinfo"]),
    ],
)
def test_header_predicate_pushdown_preserves_null_semantics(
    spark, crawl, condition, kinds
):
    filtered_df = read_warc(spark, crawl / "plain.warc", where=condition)
    assert sorted(row.record_type for row in filtered_df.collect()) == kinds
    assert "Filter " not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, crawl):
    records_df = read_warc(spark, crawl / "plain.warc", where="target_uri IS NOT NULL")
    requests_df, responses_df = (
        records_df.filter(f"record_type = '{record_type}'")
        for record_type in ("request", "response")
    )
    assert (requests_df.count(), records_df.count()) == (1, 3)
    union_rows = requests_df.union(responses_df).collect()
    assert sorted(row.record_type for row in union_rows) == ["request", "response"]


def test_decodes_only_selected_payloads(crawl, monkeypatch):
    decode_calls = []
    original_content = warc_records.Record.content
    monkeypatch.setattr(
        warc_records.Record,
        "content",
        lambda *args: decode_calls.append(args) or original_content(*args),
    )

    def count_rows_per_partition(schema, *predicates, **options):
        reader = WarcReader({"path": str(crawl)} | options, schema)
        assert not reader.pushFilters(list(predicates))
        return [
            sum(map(len, reader.read(partition))) for partition in reader.partitions()
        ]

    assert (
        count_rows_per_partition(StructType().add("record_type", StringType())) == [12]
        and not decode_calls
    )
    payload_schema = StructType().add("payload", BinaryType())
    filter_column = ("record_type",)
    assert count_rows_per_partition(
        payload_schema, api.EqualTo(filter_column, "response"), maxPartitionBytes="1"
    ) == [1, 1, 1]
    assert len(decode_calls) == 3


def test_returns_raw_payload_and_encoding_when_decompression_is_unsafe(spark, tmp_path):
    # Synthetic test data: a miniature decompression bomb, a truncated body and an unsupported encoding.
    page = b"x" * 1000
    valid_cases = [
        ("gzip", gzip.compress(page)),
        ("Deflate", zlib.compress(page)),
        ("identity", page),
    ]
    valid_cases.append(("deflate", zlib.compress(page, wbits=-zlib.MAX_WBITS)))
    unsafe_cases = [
        ("gzip", gzip.compress(page + b"x")),
        ("gzip", valid_cases[0][1][:-9]),
        ("br", b"\x0b"),
    ]
    response_template = b"HTTP/1.1 200 OK\r\nContent-Encoding: %b\r\n\r\n%b"
    content_type = "application/http"
    blocks = (
        response_template % (encoding.encode(), body)
        for encoding, body in valid_cases + unsafe_cases
    )
    records = (
        build_warc_record("response", block, f"Content-Type: {content_type}")
        for block in blocks
    )
    (tmp_path / "bodies.warc").write_bytes(b"".join(records))
    payloads_df = read_warc(
        spark, tmp_path, ["payload_encoding", "payload"], maxInflatedBytes="1000"
    )
    assert payloads_df.collect() == [(None, page)] * 4 + unsafe_cases


def test_truncated_file_raises_unless_corrupt_files_are_ignored(spark, tmp_path):
    # Deliberately corrupted for this test.
    (tmp_path / "cut.warc").write_bytes(
        (build_warc_record("resource", b"x" * 50) * 2)[:-20]
    )
    with pytest.raises(Exception, match="cut.warc is corrupt"):
        read_warc(spark, tmp_path).collect()
    assert read_warc(spark, tmp_path, ignoreCorruptFiles="true").count() == 1


def test_round_trip_preserves_sample_pages(spark):
    pages = queries.read_corpus(spark, SAMPLE, "pages").collect()
    index_rows = sort_rows(queries.archived_pages(spark, SAMPLE).collect())
    assert [row[:5] for row in index_rows] == sorted(
        build_index_row(page.page_id, page.html) for page in pages
    )
    assert index_rows == run_reference_sql(statements.ARCHIVED_PAGES)
