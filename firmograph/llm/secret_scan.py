"""Secret scanning with high-recall patterns and a random forest that filters false positives.

The patterns match every long token and assigned value, most of which are checksums, identifiers
and placeholders. The forest is trained on labelled findings to distinguish these from secrets
using character composition, file path and surrounding words. Everything runs as Spark SQL.
"""

import string

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal
from firmograph.llm.trees import TreeEnsemble, entropy, fit_random_forest, match_ratio

# The published formats of well-known credentials.
KNOWN_FORMATS = {
    "private_key": "-----BEGIN ",
    "aws_access_key": "A[KS]IA[0-9A-Z]{16}$",
    "github_token": r"(gh[pousr]|github_pat)_\w{30}",
    "google_api_key": r"AIza[\w-]{35}$",
    "json_web_token": r"eyJ[\w-]+\.eyJ",
    "slack_token": "xox[abprs]-",
    "stripe_key": "[rs]k_live_",
}

# Words that are common in identifiers, placeholders and prose.
DICTIONARY = (
    "access account admin and api application array auth base buffer build cache change class "
    "client code config connection content context control create data default delete demo dummy "
    "env error event example exception factory false field file for format from function get "
    "handler header here host http index info insert item key length list load local log main "
    "manager message method model module name none null number object option pass path place "
    "private project provider public query read redacted replace request resource response result "
    "sample secret server service session set source start state string system table test text "
    "the this time token true type update url user value version with word write your"
).split()

# Context keywords that indicate a secret, and keywords that indicate a false positive.
_SECRET_WORDS = (
    "api.?key|access.?key|auth|bearer|credential|passw|private|pwd|secret|token"
)
_NON_SECRET_WORDS = r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha\d|uuid|version|[\W_]id\b"
_PLACEHOLDER_WORDS = (
    r"change.?me|dummy|example|fake|placeholder|redacted|sample|xxxx|your|\*{4}"
)

# Prefixes that introduce a value: an assignment, or the username in a URL.
_ASSIGNMENT = r"""[:=](?!//)[ \t]{0,3}["']?"""
_URL_USER = r"://[^\s:/@]{1,64}:"
_CANDIDATE = literal(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,40}-----)?"
    rf"|{_URL_USER}[^\s/@]{{4,}}+(?=@)"
    rf"""|{_ASSIGNMENT}(?![a-z]{{2,12}}://)[^\s"'`,;<>()\[\]{{}}]{{6,}}+"""
    r"|(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}(?:={1,2}+(?![^\s,;)]))?"
)

_CHAR_CLASSES = f"translate(value, '{string.ascii_letters}{string.digits}', '{'a' * 26}{'A' * 26}{'9' * 10}')"


def _matches_keywords(text: str, pattern: str) -> str:
    return f"{text} RLIKE {literal(f'(?i){pattern}')}"


_FEATURES = {
    "length": "length(value)",
    "entropy": entropy("value"),
    "transitions": f"(regexp_count({_CHAR_CLASSES}, 'a+|A+|9+|[^aA9]+') - 1) / length(value)",
    "digit_transitions": f"regexp_count({_CHAR_CLASSES}, '[aA](?=9)|9(?=[aA])') / length(value)",
    "digits": match_ratio("value", "'[0-9]+'"),
    "capitals": match_ratio("value", "'[A-Z]+'"),
    "separators": match_ratio("value", "'[-_./]+'"),
    "dictionary_coverage": match_ratio(
        "value", literal("(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True)))
    ),
    "known_format": "kind != 'generic'",
    "placeholder": _matches_keywords("value", _PLACEHOLDER_WORDS),
    "test_path": _matches_keywords(
        "path", r"(^|[\W_])(test|example|sample|fixture|doc)s?([\W_]|$)"
    ),
    "config_path": _matches_keywords(
        "path", r"config|credential|settings|\.(env|ini|pem|toml|ya?ml)$"
    ),
    "generated_path": _matches_keywords("path", r"[.-]lock|\.(sum|map|svg|min\.js)$"),
    "secret_word_before": _matches_keywords(
        "before", rf"({_SECRET_WORDS})\w*\W*$|{_URL_USER}$"
    ),
    "secret_word_near": _matches_keywords("before || after", _SECRET_WORDS),
    "harmless_word_before": _matches_keywords(
        "before", rf"({_NON_SECRET_WORDS})\w*\W*$"
    ),
    "placeholder_near": _matches_keywords("before || after", _PLACEHOLDER_WORDS),
    "assigned": _matches_keywords("before", f"{_ASSIGNMENT}$"),
    "quoted": _matches_keywords("before", "[\"']$"),
    "called": _matches_keywords("after", r"^[(\[]"),
}


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate secret, for scoring or manual labelling.

    Each row has ``doc_id``, ``path``, ``start`` and ``end`` (zero-based code points, end
    exclusive), ``kind``, ``value``, and ``before`` and ``after`` context, which never extends
    into an adjacent candidate. The ``path`` argument is the column or expression giving each
    document's origin; null is treated as ''.

    Null and empty texts have no candidates. Documents are deduplicated on id, path and text.
    Texts are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    matching_docs = docs.filter(f"text RLIKE {_CANDIDATE}").selectExpr(
        "doc_id",
        f"coalesce(string({path}), '') AS path",
        "xxhash64(text) AS text_hash",
        f"inline(array((regexp_extract_all(text, {_CANDIDATE}, 0), split(text, {_CANDIDATE}))))"
        " AS (hits, gaps)",
    )
    hit_expr = "(i, hit, length(gaps[i]) + length(hit), right(gaps[i], 40), left(gaps[i + 1], 24))"
    hits = matching_docs.selectExpr(
        "* EXCEPT (hits, gaps)",
        f"inline_outer(transform(hits, (hit, i) -> {hit_expr})) AS (number, hit, advance, gap, after)",
    )
    prefix_pattern = literal(f"^(?:{_URL_USER}|{_ASSIGNMENT})")
    with_offsets = hits.distinct().selectExpr(
        "*",
        "sum(advance) OVER (PARTITION BY doc_id, path, text_hash ORDER BY number) AS end",
        f"regexp_extract(hit, {prefix_pattern}, 0) AS lead",
    )
    kind_cases = " ".join(
        f"WHEN value RLIKE {literal('^' + pattern)} THEN '{kind}'"
        for kind, pattern in KNOWN_FORMATS.items()
    )
    return with_offsets.selectExpr(
        "*", "substr(hit, length(lead) + 1) AS value"
    ).selectExpr(
        "doc_id",
        "path",
        "`end` - length(value) AS start",
        "`end`",
        f"CASE {kind_cases} ELSE 'generic' END AS kind",
        "value",
        "gap || lead AS before",
        "after",
    )


def fit_secret_filter(
    findings: DataFrame, per_class: int = 5000, num_trees: int = 31, max_depth: int = 8
) -> TreeEnsemble:
    """Fit a random forest on ``find_candidates`` rows with a non-null boolean ``is_secret`` label.

    Training uses at most ``per_class`` distinct findings per class. Null paths and context are
    treated as ''. Without positive examples, the model flags nothing.
    """
    text_exprs = (
        f"coalesce({name}, '') AS {name}" for name in ("path", "before", "after")
    )
    examples = findings.filter("value != ''").selectExpr(
        "boolean(is_secret) AS label",
        "value",
        "coalesce(kind, 'generic') AS kind",
        *text_exprs,
    )
    return fit_random_forest(examples, _FEATURES, per_class, num_trees, max_depth)


def scan_secrets(
    docs: DataFrame, forest: TreeEnsemble, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Score ``find_candidates`` rows and set ``is_secret`` where ``score`` exceeds ``threshold``.

    To avoid leaking secrets, the output has only a ``preview`` of each value and no context.
    """
    return find_candidates(docs, path).selectExpr(
        "* EXCEPT (value, before, after)",
        "left(value, int(least(4, length(value) DIV 5))) || '…' AS preview",
        f"{forest.chance(_FEATURES)} AS score",
        f"score > {threshold} AS is_secret",
    )
