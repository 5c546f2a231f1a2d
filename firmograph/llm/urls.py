"""URL filtering: explicit rules first, then gradient-boosted trees on lexical URL features.

Rules and keyword lists only cover known sites. The model learns the lexical patterns of those
URLs and generalizes to the rest of a crawl. Everything runs as Spark SQL.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal, map_lookup, is_in
from firmograph.llm.rows import pack_rows, unpack_rows
from firmograph.llm.trees import TreeEnsemble, entropy, fit_boosted_trees, match_ratio
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.sources.scratch import materialize

# Hostname keywords for gambling, drug, adult, piracy, spam and advertising sites.
UNWANTED_HOST_WORDS = (
    "ads adserver adult bet bets betting casino escort jackpot keygen loans lottery pharmacy "
    "pills poker porn slots spam torrent viagra warez xxx"
).split()

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")

# Additive smoothing: with this many labelled URLs, a suffix's block rate is halfway between the
# 0.5 prior and its observed rate.
_SUFFIX_SMOOTHING = 20

_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[.]')",
    "path_depth": "regexp_count(path, '/[^/]')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": match_ratio("url", "'[0-9]+'"),
    "host_digit_ratio": match_ratio("host", "'[0-9]+'"),
    "symbol_ratio": match_ratio("url", "'[^A-Za-z0-9]+'"),
    "entropy": entropy("url"),
    "host_entropy": entropy("host"),
    "parameters": "regexp_count(query, '[^&;]+')",
    "query_length": "length(query)",
    "suffix_length": "length(suffix)",
    "suffix_urls": "log1p(coalesce(suffix_urls, 0))",
    "suffix_block_rate": "coalesce(suffix_block_rate, 0.5)",
}


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble, plus the labelled URL count and block rate for each host ``suffix``."""

    trees: TreeEnsemble
    suffixes: DataFrame


def extract_host(url: str) -> str:
    """Build a SQL expression for the URL's ASCII-lowercased host, or '' if there is none.

    The host is the text after the first ``://``, up to the next ``/``, ``?`` or ``#``.
    """
    host = f"coalesce(regexp_extract({url}, {_HOST_AND_PATH_PATTERN}, 1), '')"
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _parse_urls(pages: DataFrame) -> DataFrame:
    return pack_rows(pages, "coalesce(url, '') AS url").selectExpr(
        "*",
        f"{extract_host('url')} AS host",
        f"regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 2) AS path",
        "regexp_extract(url, '^[^?#]*[?]([^#]*)', 1) AS query",
        "substring_index(substring_index(host, '.', -1), ':', 1) AS suffix",
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> str:
    """Build SQL for the longest rule matching ``host`` and ``path``; the longer host wins ties."""
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError("rules map 'host/path' to 'allow' or 'block'")
    branches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        condition = f"endswith('.' || host, {literal('.' + host.lower())})"
        condition += f" AND startswith(path, {literal('/' + path)})"
        branches.append(f"WHEN {condition} THEN {literal(rule)}")
    return f"CASE {' '.join(branches)} END" if rules else "string(NULL)"


def label_urls_from_lists(
    pages: DataFrame,
    rules: Mapping[str, str],
    unwanted_words: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Derive weak labels (``url``, ``blocked``) for training when no labelled URLs are available.

    URLs whose host contains an unwanted word are positive examples; other URLs that the rules
    allow are negative examples. Block rules produce no examples, because blocking one section of
    a site says nothing about the lexical features of unwanted URLs.
    """
    is_unwanted = (
        f"exists(split(host, '[^a-z]+'), word -> {is_in('word', unwanted_words)})"
    )
    allow_rules = [rule for rule, verdict in rules.items() if verdict == "allow"]
    labelled = _parse_urls(pages).selectExpr("*", f"{is_unwanted} AS blocked")
    return labelled.filter(
        f"blocked OR {is_in(_longest_matching_rule(rules), allow_rules)}"
    )["url", "blocked"]


def fit_url_model(
    labelled: DataFrame,
    max_per_class: int = 5000,
    num_trees: int = 15,
    max_depth: int = 4,
) -> UrlModel:
    """Train on ``url`` and the boolean label ``blocked``, ignoring rows where either is null.

    Suffix statistics use all labelled rows. The trees are trained on at most ``max_per_class``
    distinct URLs per class. With no training examples, the model allows every URL.
    """
    parsed = _parse_urls(labelled.filter("url IS NOT NULL AND blocked IS NOT NULL"))
    parsed = parsed.selectExpr("* EXCEPT (row)", "boolean(row.blocked) AS label")
    block_rate = f"(count_if(label) + {_SUFFIX_SMOOTHING} / 2) / (count(*) + {_SUFFIX_SMOOTHING})"
    suffix_stats = aggregate(
        parsed, ["suffix"], suffix_urls="count(*)", suffix_block_rate=block_rate
    )
    suffix_stats = materialize(suffix_stats, "url-suffixes")
    examples = join_skewed(parsed, suffix_stats, ["suffix"], "left")
    return UrlModel(
        fit_boosted_trees(examples, _FEATURES, max_per_class, num_trees, max_depth),
        suffix_stats,
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and the model's ``block_score``.

    ``rules`` is a small set of overrides, such as ``{"example.org/private/": "block"}``. A rule
    matches its host and all subdomains by path prefix, and the longest match takes precedence.
    If no rule matches, URLs scoring above ``threshold`` are blocked. A URL that is null or has no
    ``://`` gets an empty host and path and is scored normally. All rows are preserved, including
    duplicates, as are all input columns whose names do not collide with an output column.
    """
    scored = join_skewed(
        _parse_urls(pages), model.suffixes, ["suffix"], "left"
    ).selectExpr(
        "*",
        f"{_longest_matching_rule(rules)} AS rule",
        f"{model.trees.chance(_FEATURES)} AS block_score",
    )
    rule_verdicts = {rule: literal(verdict) for rule, verdict in rules.items()}
    verdict = map_lookup(
        "rule", rule_verdicts, f"IF(block_score > {threshold}, 'block', 'allow')"
    )
    return unpack_rows(
        scored,
        host="host",
        path="path",
        rule="rule",
        verdict=verdict,
        block_score="block_score",
    )
