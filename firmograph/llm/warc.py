"""Write pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmograph.functions.sql import literal
from firmograph.llm.warc_source import COLUMNS, WarcSource
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.sources.folders import Folder, Location
from firmograph.sources.scratch import materialize, scratch_scope

# The WARC revisit profile for identical payloads, and the HTTP header written for each page.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source and enable the filter pushdown it requires.

    Spark 4.1 retains the predicates last pushed into a loaded Python source and applies them to
    other uses of the same DataFrame. Reload the source for each filter, or use ``read_warc``.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: Folder,
    columns: Sequence[str] = tuple(COLUMNS),
    where: str = "true",
    **options: str,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a folder.

    Header predicates in ``where`` are pushed down. Later filters are not, so the result is safe
    to reuse. Spark does not prune columns for Python sources, so list only the ``columns`` that
    the filter and the caller need. Missing headers are null. A corrupt file raises an error unless
    ``ignoreCorruptFiles`` is true, in which case the records before the corruption are returned.
    """
    register_warc(spark)
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    options = {"minPartitions": str(spark.sparkContext.defaultParallelism)} | options
    reader = spark.read.format("warc").schema(schema).options(**options)
    records = reader.load(Location(spark, path).uri()).filter(where)
    # Pushdown barrier: the optimizer cannot push these columns' filters through the generator.
    return records.selectExpr("inline(array(struct(*)))")


def _record_id(page: str, date: str) -> str:
    """Build SQL for a deterministic, name-based UUID, so record references survive task retries."""
    name_hash = f"md5(concat(to_json({page}), digest, {date}))"
    uuid_pattern = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})'"
    return f"regexp_replace({name_hash}, {uuid_pattern}, '<urn:uuid:$1-$2-3$3-8$4-$5>')"


@scratch_scope()
def archive_pages(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    **options: str,
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to an archive folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. Null ids sort
    last and ties go to the smallest URL; exact duplicate rows produce identical records. Null html
    becomes an empty payload, and a null id or URL omits the corresponding header. Extra columns
    are ignored. Empty input writes no files.
    """
    spark = pages.sparkSession
    payloads = pages.selectExpr(
        "struct(page_id IS NULL AS is_unnumbered, page_id, url) AS page",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "sha2(payload, 256) AS digest")
    candidates = payloads.filter(f"length(payload) >= {min_revisit_bytes}")
    duplicates = aggregate(
        candidates, ["digest"], original="min(page)", copies="count(*)"
    )
    duplicates = materialize(
        duplicates.filter("copies > 1").drop("copies"), "repeated-payloads"
    )

    date = literal(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = (
        rf"binary(concat({literal(_HTTP_HEADER_PREFIX)}, length(payload), '\r\n\r\n'))"
    )
    joined = join_skewed(payloads, duplicates, ["digest"], "left")
    records = joined.selectExpr(
        "*", "coalesce(page != original, false) AS revisits"
    ).selectExpr(
        "IF(revisits, 'revisit', 'response') AS record_type",
        f"{_record_id('page', date)} AS record_id",
        f"{date} AS date",
        "page.url AS target_uri",
        "'sha256:' || digest AS payload_digest",
        f"IF(revisits, '{_IDENTICAL_PAYLOAD_PROFILE}', NULL) AS profile",
        f"IF(revisits, {_record_id('original', date)}, NULL) AS refers_to",
        "IF(revisits, original.url, NULL) AS refers_to_uri",
        "'application/http; msgtype=response' AS content_type",
        "map('Page-ID', string(page.page_id)) AS other_headers",
        f"concat({http_header}, IF(revisits, binary(''), payload)) AS block",
    )
    register_warc(spark)
    records.write.save(Location(spark, folder).uri(), "warc", "append", **options)


def archive_index(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each archived page's record type and the size and SHA-256 of its stored payload.

    A revisit inherits the size and digest of its original response, whose ``page_id`` is given in
    ``refers_to``. All three are null if that response is not in the folder. Only response payloads
    are decoded.
    """
    page_id = "try_cast(other_headers['page-id'] AS bigint) AS page_id"
    common_columns = ["record_type", "target_uri", "other_headers"]
    responses = read_warc(
        spark,
        folder,
        [*common_columns, "record_id", "payload"],
        "record_type = 'response'",
    ).selectExpr(
        page_id,
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "bigint(NULL) AS refers_to",
        "target_uri AS url",
        "record_id",
    )
    responses = materialize(responses, "responses")

    revisits = read_warc(
        spark, folder, [*common_columns, "refers_to"], "record_type = 'revisit'"
    )
    revisits = revisits.selectExpr(
        page_id, "record_type", "target_uri url", "refers_to record_id"
    )
    originals = responses.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    resolved = join_skewed(revisits, originals.distinct(), ["record_id"], "left")
    return responses.unionByName(resolved).drop("record_id")
