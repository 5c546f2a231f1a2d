"""SQL string helpers. Whitespace is defined as the characters U+0000 through U+0020 only."""

import re

from firmograph.functions.sql import literal

_NON_WHITESPACE = literal(r"[^\x00-\x20]")
_OUTER_WHITESPACE = literal(r"\A[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]++\z")


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace. Checking both ends first usually avoids the regex."""
    is_trimmed = f"{text} >= '!' AND substr({text}, -1) >= '!'"
    return f"IF({is_trimmed}, {text}, regexp_replace({text}, {_OUTER_WHITESPACE}, ''))"


def has_text(text: str) -> str:
    """Check whether a string is non-blank; never null. Testing the first byte usually suffices."""
    return f"coalesce({text} >= '!' OR {text} RLIKE {_NON_WHITESPACE}, false)"


def null_if_blank(text: str) -> str:
    """Return null for an empty or whitespace-only string, otherwise the string unchanged."""
    return f"IF({has_text(text)}, {text}, NULL)"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def split_on_any(text: str, separators: str) -> str:
    """Split on any of the given characters, keeping empty tokens."""
    return f"split({text}, {literal('[' + re.escape(separators) + ']')})"


def remove_substrings(text: str, *substrings: str) -> str:
    """Remove all occurrences of each literal substring, in the order given."""
    for substring in substrings:
        text = f"replace({text}, {literal(substring)}, '')"
    return text


def join_non_null(items: str, separator: str = ",") -> str:
    """Join an array's non-null elements with the separator; return null if the result is empty."""
    return f"nullif(array_join({items}, {literal(separator)}), '')"


def comma_set_union(*lists: str) -> str:
    """Merge comma-separated lists (or arrays of them) into sorted, distinct, non-empty values."""
    tokens = f"split(concat_ws(',', {', '.join(lists)}), ',')"
    return f"array_join(sort_array(array_distinct(array_remove({tokens}, ''))), ',')"


def quoted_csv(values: str) -> str:
    """Format a string array as a CSV line: all fields quoted, quotes doubled, nulls as empty."""
    quoted_field = """concat('"', replace(coalesce(cell, ''), '"', '""'), '"')"""
    return f"array_join(transform({values}, cell -> {quoted_field}), ',')"


def folder_name(text: str) -> str:
    """Return the string if it is a portable directory name, otherwise a name based on its hash."""
    is_safe = matches(text, "[a-z][a-z0-9_]{0,99}")
    return f"IF({is_safe}, {text}, concat('other-', md5({text})))"
