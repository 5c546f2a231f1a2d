"""Helpers for rendering Python values and identifiers as Spark SQL."""

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import date

# Characters that must be escaped in a string literal; "${" would trigger variable substitution.
_NEEDS_ESCAPE = re.compile(r"[\\'\x00-\x1f]|\$(?=\{)")


def literal(value: str | int | date) -> str:
    """Render a string, integer or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + _NEEDS_ESCAPE.sub(_escape, value) + "'"
    return str(value)


def _escape(match: re.Match) -> str:
    character = match.group()
    return "\\" + character if character in "\\'" else f"\\u{ord(character):04x}"


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str | int | date]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def map_lookup(value: str, mapping: Mapping[str, str], default: str = "NULL") -> str:
    """Build a ``CASE`` that maps a string value to an expression, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {expr}" for key, expr in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {default} END" if mapping else default


def evaluate_once(value: str, build_expr: Callable[[str], str]) -> str:
    """Apply ``build_expr`` to a value that is evaluated once, however often it is referenced."""
    return f"transform(array({value}), evaluated -> {build_expr('evaluated')})[0]"


def codegen_barrier(value: str) -> str:
    """Return the value unchanged, but exclude its projection from whole-stage codegen.

    When projections are fused, dozens of map lookups generate a method too large for the JVM to
    compile, and inside a lambda they are interpreted. Placed alongside a lambda, they are compiled
    into small methods.
    """
    return evaluate_once(value, str)


def snake_case(name: str) -> str:
    """Convert a crawled field name to a column name: ``entTypeCN`` becomes ``ent_type_cn``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def camel_case(name: str) -> str:
    """Convert a column name to a field name: ``created_at`` becomes ``createdAt``."""
    return re.sub(r"(?<=[^_])_([a-z0-9])", lambda match: match.group(1).upper(), name)
