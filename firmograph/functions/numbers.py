"""Strict numeric parsing: invalid input yields null, never NaN or an error."""

from firmograph.functions.sql import literal
from firmograph.functions.text import matches

_INTEGER = "[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def integer(text: str) -> str:
    """Parse an optional sign and digits as a 32-bit integer; ``3.0`` is rejected."""
    return f"IF({matches(text, _INTEGER)}, try_cast({text} AS INT), NULL)"


def number(text: str) -> str:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({matches(text, _NUMBER)} AND abs({value}) < double('Infinity'), {value}, NULL)"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal from its exact digits, rounding half up; return null on overflow.

    Near-zero values are replaced with zero first, because rescaling ``1e-99999999`` exactly would
    stall a task for minutes.
    """
    is_negligible = f"abs(try_cast({text} AS DOUBLE)) < 1e-{scale + 1}"
    decimal_value = (
        f"try_cast(IF({is_negligible}, '0', {text}) AS DECIMAL({precision}, {scale}))"
    )
    return f"IF({matches(text, _NUMBER)}, {decimal_value}, NULL)"


def rounded_down(text: str) -> str:
    """Parse a decimal number and return its floor.

    Unsigned values without an exponent are truncated before the cast, so that a long run of nines
    cannot round up.
    """
    pattern = literal(rf"\A(?:[0-9]++(?=(?:\.[0-9]*)?\z)|{_NUMBER}\z)")
    return f"floor(double(regexp_substr({text}, {pattern})))"


def digit_count(value: str) -> str:
    """Count the digits in the integer part of a number, ignoring the sign; zero has one digit."""
    return f"length(string(abs(bigint({value}))))"
