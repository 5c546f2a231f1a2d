"""SQL expressions for parsing schemaless JSON as text while preserving the original values.

Spark's JSON parser is lenient in ways that would alter crawled data. It ignores content after
the first value, keeps duplicate keys, reformats decimals (``1.50`` as ``1.5``, ``12345678.9`` as
``1.23456789E7``), escapes supplementary characters inside arrays, and returns the same text for
an array and for a string containing that array's JSON.

To avoid this, ``protect_json_tokens`` runs before parsing: in a single pass, it rewrites the
affected tokens as sentinel-prefixed strings, which the parser leaves unchanged.
``restore_json_value`` and ``unwrapped`` remove the sentinels afterwards.
"""

import secrets

from firmograph.functions.sql import literal, evaluate_once

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Randomized per process to avoid collisions with the input. It starts with "[" like an array, so
# checking the first character is enough to identify values that need no further processing.
_SENTINEL = f"[~{secrets.token_hex(8)}"

# Java runs an atomic group of enumerated characters as a single loop, unlike a possessive
# quantifier or a character range.
_STRING_CONTENT = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_BETWEEN_TOKENS = r'(?>[^"0123456789-]*)'
_NESTED_START = r"(?:[\[{]|\\u00[57][bB])"
_SAFE_TOKEN = rf'"(?!{_NESTED_START}){_STRING_CONTENT}"|(?!-0)-?[0-9]++(?![.eE])|"{_STRING_CONTENT}"(?=\s*+:)'
_SAFE_RUN = rf"(?:{_BETWEEN_TOKENS}(?:{_SAFE_TOKEN}))*+{_BETWEEN_TOKENS}"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_UNSAFE_TOKEN = (
    rf'\G({_SAFE_RUN})(?:({_NUMBER})(?=\s*+[,\]}}])|"({_STRING_CONTENT})")'
)

# MongoDB Extended JSON wrappers for ObjectIds and numbers.
_EXTENDED_JSON_WRAPPER = (
    rf'\A\{{"\$(?:oid|numberLong|numberDouble)":(?:"{_STRING_CONTENT}"|[^"{{\[,]*)\}}\z'
)
_OBJECT_ID = r'\A\{"\$oid":"[0-9a-f]{24}"\}\z'

_UP_TO_NEXT_STRING_END = rf'\G([^"]*"{_STRING_CONTENT})"'
_ESCAPED_PAIR_OR_OTHER = r"(?s)\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}|\\.?|[^\\]+"


def protect_json_tokens(text: str) -> str:
    """Prefix the sentinel to decimals and to strings that start like an array or object."""
    return f"""regexp_replace({text}, {literal(_NEXT_UNSAFE_TOKEN)}, '$1"{_SENTINEL}$2$3"')"""


def parse_object_with_sentinel(text: str) -> str:
    """Parse a JSON object with a sentinel appended, for use with ``extract_single_object``."""
    wrapped_json = f"""concat('[', {text}, ',{{"":"{_SENTINEL}"}}]')"""
    return f"from_json({wrapped_json}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"


def extract_single_object(parsed: str) -> str:
    """Extract the object parsed by ``parse_object_with_sentinel``.

    The result is null if the JSON is malformed or has trailing content.
    """
    return f"IF(get({parsed}, 1)[''] = '{_SENTINEL}', get({parsed}, 0), NULL)"


def json_array(text: str) -> str:
    """Parse exactly one JSON array into an array of strings; other input gives an empty array."""
    wrapped_json = (
        f"""IF(contains({text}, '['), concat('[', {text}, ',["{_SENTINEL}"]]'), NULL)"""
    )
    elements = evaluate_once(
        f"from_json({wrapped_json}, 'array<array<string>>', {_STRICT_JSON_OPTIONS})",
        lambda parsed: f"IF(get({parsed}, 1) = array('{_SENTINEL}'), get({parsed}, 0), NULL)",
    )
    return f"coalesce({elements}, array())"


def parse_json_records(text: str, record_schema: str) -> str:
    """Parse the objects in a JSON array as structs of the given schema, skipping other elements."""
    objects = f"filter({json_array(text)}, item -> startswith(item, '{{'))"
    return f"transform({objects}, item -> from_json(item, {literal(record_schema)}))"


def deduplicate_keys(document: str) -> str:
    """Keep only the first value of each key in a parsed object, the one a map lookup returns."""
    keys = f"map_keys({document})"
    is_first = f"(entry, at) -> array_position({keys}, entry.key) = at + 1"
    return (
        f"IF(size(array_distinct({keys})) < size({document}), "
        f"map_from_entries(filter(map_entries({document}), {is_first})), {document})"
    )


def pad_json_strings(text: str) -> str:
    """Append a space to every JSON string and key so strings stay identifiable after parsing."""
    return f"""regexp_replace({text}, {literal(_UP_TO_NEXT_STRING_END)}, '$1 "')"""


def _is_marked_or_nested(value: str) -> str:
    return f"startswith({value}, '[') OR startswith({value}, '{{')"


def _restore_tokens(value: str) -> str:
    """Restore the original text of a sentinel-prefixed value, an array or an object."""
    protected_number = literal(rf'"\Q{_SENTINEL}\E([-0-9][^"]*)"')
    stripped = (
        f"replace(regexp_replace({value}, {protected_number}, '$1'), '{_SENTINEL}')"
    )
    escape_prefix = literal("\\uD")
    decoded = """get_json_object(concat('["', piece, '"]'), '$[0]')"""
    segments = f"regexp_extract_all({stripped}, {literal(_ESCAPED_PAIR_OR_OTHER)}, 0)"
    unescaped = f"transform({segments}, piece -> IF(startswith(piece, {escape_prefix}), {decoded}, piece))"
    return (
        f"CASE WHEN startswith({value}, '{_SENTINEL}') THEN substr({value}, {len(_SENTINEL) + 1}) "
        f"WHEN contains({value}, {escape_prefix}) THEN array_join({unescaped}, '') "
        f"WHEN contains({value}, '{_SENTINEL}') THEN {stripped} ELSE {value} END"
    )


def restore_json_value(value: str) -> str:
    """Restore the original numbers and characters in a top-level value of a protected object."""
    return f"IF({_is_marked_or_nested(value)}, {_restore_tokens(value)}, {value})"


def is_object_id(value: str) -> str:
    """Check whether a value is an ``$oid`` of 24 hex digits, as ``extract_object_id`` expects."""
    return f"({value} RLIKE {literal(_OBJECT_ID)})"


def extract_object_id(value: str) -> str:
    """Extract an ObjectId's hex string; equivalent to ``unwrapped`` when ``is_object_id`` holds."""
    return f"substr({value}, 10, 24)"


def is_scalar(value: str) -> str:
    """Check whether a value of a protected object is neither an array nor an object."""
    return (
        f"(NOT ({_is_marked_or_nested(value)}) OR startswith({value}, '{_SENTINEL}'))"
    )


def scalar(value: str) -> str:
    """Strip any sentinel prefix; equivalent to ``unwrapped`` when ``is_scalar`` holds."""
    return f"IF(startswith({value}, '{_SENTINEL}'), substr({value}, {len(_SENTINEL) + 1}), {value})"


def unwrapped(value: str) -> str:
    """Like ``as_written``, but the content of an ``$oid``, ``$numberLong`` or ``$numberDouble``."""
    string_content = f"replace(get(map_values(from_json({value}, 'map<string,string>')), 0), '{_SENTINEL}')"
    unquoted_content = f"regexp_extract({value}, ':(?:null|(.*)).', 1)"
    content = f"""IF(endswith({value}, '"}}'), {string_content}, {unquoted_content})"""
    extracted = (
        f"CASE WHEN {is_object_id(value)} THEN {extract_object_id(value)} "
        f"WHEN {value} RLIKE {literal(_EXTENDED_JSON_WRAPPER)} THEN {content} END"
    )
    restored = f"""coalesce(IF(startswith({value}, '{{"$'), {extracted}, NULL), {_restore_tokens(value)})"""
    return f"IF({_is_marked_or_nested(value)}, {restored}, {value})"
