"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmograph.functions.sql import is_in
from firmograph.llm.boilerplate import strip_boilerplate
from firmograph.llm.decontamination import with_overlaps
from firmograph.llm.languages import fit_languages, with_language
from firmograph.llm.metric_tree import build_forest, quantize_embeddings, search
from firmograph.llm.mixing import assign_cyclic_weights, plan_mix
from firmograph.llm.near_duplicates import near_duplicate_groups
from firmograph.llm.pii import find_pii, fit_pii_model
from firmograph.llm.pii_labelers import BASE_KINDS
from firmograph.llm.urls import fit_url_model, classify_urls, label_urls_from_lists
from firmograph.llm.warc import archive_index, archive_pages
from firmograph.sources.scratch import scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}

# Allow and block rules for the crawl, keyed by host and path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Selects the 20% of documents held out from language identification training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    return with_overlaps(docs, read_corpus(spark, sf_dir, "benchmark")).drop("text")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours by dot product for each vector whose id is divisible by 100."""
    vectors = quantize_embeddings(read_corpus(spark, sf_dir, "embeddings"))
    return search(build_forest(vectors), vectors.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_corpus(spark, sf_dir, "documents").selectExpr(
        "*", f"{HELD_OUT} AS held_out"
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def url_filter_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to boosted trees."""
    pages = read_corpus(spark, sf_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_urls_from_lists(pages, URL_RULES))
    return classify_urls(pages, model, URL_RULES).drop("url")


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using ``source`` as the site."""
    stripped = strip_boilerplate(read_corpus(spark, sf_dir, "documents"))
    return stripped.select("doc_id", "source", "n_lines", "dropped_lines", "text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2 and 3."""
    docs = read_corpus(spark, sf_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).taken()


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the archive index."""
    folder = scratch_folder(spark, "archives")
    archive_pages(read_corpus(spark, sf_dir, "pages"), folder, datetime.now(UTC))
    return archive_index(spark, folder)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicate_groups(read_corpus(spark, sf_dir, "documents"))


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 of its base spans."""
    docs = read_corpus(spark, sf_dir, "documents")

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans = f"filter(pii, span -> {is_in('span.kind', BASE_KINDS)})"
    return find_pii(docs, fit_pii_model(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pii, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans(base_spans)}, 256) AS base_sha256",
        f"{serialize_spans('pii')} AS spans",
    )
