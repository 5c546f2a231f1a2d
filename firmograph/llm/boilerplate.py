"""Remove boilerplate: lines that appear on a large share of a site's pages.

Frequencies are computed per site, so a line removed from one site's footer is kept where another
site quotes it once. Counting shuffles only line hashes and uses partial aggregation, so neither a
large site nor a frequent line causes task skew.
"""

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal, evaluate_once
from firmograph.llm.rows import pack_rows, unpack_rows
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.sources.scratch import materialize

_WHITESPACE = literal(" \t\n\v\f\r")
_LINES = r"split(text, '\n')"
_NUM_BUCKETS = 256


def _line_hash(line: str) -> str:
    return f"xxhash64(btrim({line}, {_WHITESPACE}))"


def compute_line_frequencies(
    pages: DataFrame, site: str, min_pages: int = 1
) -> DataFrame:
    """Compute the page count (``pages``) and page ``share`` per ``site`` and ``line_hash``.

    Lines that appear on fewer than ``min_pages`` pages are excluded.
    """
    hashes_expr = f"array_distinct(transform({_LINES}, line -> {_line_hash('line')}))"
    hashed_pages = pages.filter("text IS NOT NULL").selectExpr(
        f"{site} AS site",
        "xxhash64(text) AS page",
        f"array_remove({hashes_expr}, {_line_hash(literal(''))}) AS line_hashes",
    )
    distinct_pages = materialize(hashed_pages.distinct(), "line-hashes").filter(
        "size(line_hashes) > 0"
    )
    site_totals = aggregate(distinct_pages, ["site"], site_pages="count(*)")
    lines = distinct_pages.selectExpr("site", "explode(line_hashes) AS line_hash")
    line_counts = aggregate(lines, ["site", "line_hash"], pages="count(*)")
    frequent_lines = join_skewed(
        line_counts.filter(f"pages >= {min_pages}"), site_totals, ["site"], "inner"
    )
    return frequent_lines.selectExpr(
        "site", "line_hash", "pages", "pages / site_pages AS share"
    )


def _with_filtered_lines(
    pages: DataFrame, site: str, max_share: float, min_pages: int
) -> DataFrame:
    """Return packed pages with all their ``lines`` and the non-boilerplate ones in ``kept``.

    Each site's boilerplate hashes are collected into one row. Their number is bounded by the
    average lines per page divided by ``max_share``, regardless of the page count. The hashes are
    bucketed to keep lookups fast.
    """
    boilerplate_lines = compute_line_frequencies(pages, site, min_pages).filter(
        f"share > {max_share}"
    )
    bucket_expr = f"pmod(line_hash, {_NUM_BUCKETS}) AS shelf"
    buckets = aggregate(
        boilerplate_lines, ["site", bucket_expr], hashes="collect_list(line_hash)"
    )
    bucket_map_expr = "map_from_entries(collect_list((shelf, hashes)))"
    site_boilerplate = materialize(
        aggregate(buckets, ["site"], shelves=bucket_map_expr), "boilerplate"
    )

    is_boilerplate = evaluate_once(
        _line_hash("line"),
        lambda key: f"array_contains(shelves[pmod({key}, {_NUM_BUCKETS})], {key})",
    )
    return (
        join_skewed(
            pack_rows(pages, f"{site} AS site"), site_boilerplate, ["site"], "left"
        )
        .selectExpr("*", "row.text AS text")
        .selectExpr("*", f"{_LINES} AS lines")
        .selectExpr("*", f"filter(lines, line -> {is_boilerplate} IS NOT TRUE) AS kept")
    )


def strip_boilerplate(
    pages: DataFrame, site: str = "source", max_share: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_share`` of the site's pages.

    ``site`` is a column or an expression such as ``urls.extract_host("url")``; null is treated as
    its own site. A line must also appear on at least ``min_pages`` pages, which protects the
    content of small sites. ``n_lines`` and ``dropped_lines`` are added or overwritten; all rows
    and other columns are preserved.

    Lines are trimmed for comparison and counted once per page. Pages with identical text are
    counted once per site, so that a heavily duplicated page is not mistaken for a template. Blank
    lines are kept, and blank pages are not counted. Null text stays null and has zero lines; a
    page containing only boilerplate becomes empty.
    """
    return unpack_rows(
        _with_filtered_lines(pages, site, max_share, min_pages),
        text=r"array_join(kept, '\n')",
        n_lines="coalesce(array_size(lines), 0)",
        dropped_lines="coalesce(array_size(lines) - array_size(kept), 0)",
    )


def filter_boilerplate(
    pages: DataFrame, site: str = "source", max_share: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Like ``strip_boilerplate``, but add no columns and drop pages that become blank.

    If an ``n_chars`` column exists, it is recomputed for the pages that changed.
    """
    stripped_pages = _with_filtered_lines(pages, site, max_share, min_pages).selectExpr(
        "row",
        r"inline(array((array_join(kept, '\n'), size(kept) < size(lines)))) (text, changed)",
    )
    filtered_pages = stripped_pages.filter(
        f"changed IS NOT TRUE OR btrim(text, {_WHITESPACE}) != ''"
    )
    length_update = {"n_chars": "IF(changed, length(text), row.n_chars)"}
    return unpack_rows(
        filtered_pages,
        text="text",
        **(length_update if "n_chars" in pages.columns else {}),
    )
