"""SQL expressions for crawled dates and epoch times. Timestamps are parsed and formatted in UTC."""

from datetime import date

from firmograph.functions.sql import literal, is_in

# Envelope fields that hold epoch seconds.
EPOCH_FIELDS = ("createdAt", "updatedAt", "checkedAt")

# Any other field is treated as a date if it matches one of these suffixes or exact names.
DATE_SUFFIXES = ("Date", "date", "Time", "time", "At", "lastActive")
DATE_FIELDS = ("valFrom", "valTo")

EARLIEST_DATE = date(1800, 1, 1)

# The crawler's export day ends at midnight UTC+8.
EXPORT_OFFSET_SECONDS = 8 * 3600

_EPOCH_LIMIT = 2**31


def is_date_field(name: str) -> str:
    """Check whether a field name identifies a date field."""
    suffix_check = " OR ".join(
        f"endswith({name}, {literal(suffix)})" for suffix in DATE_SUFFIXES
    )
    return f"(({suffix_check} OR {is_in(name, DATE_FIELDS)}) AND NOT {is_in(name, EPOCH_FIELDS)})"


def may_be_time_field(name: str) -> str:
    """Build a cheap prefilter matching all epoch and date field names, with few false positives."""
    short_suffixes = [suffix for suffix in DATE_SUFFIXES if len(suffix) < 3]
    suffix_lookup = " ".join(
        sorted(
            {pattern[-3:] for pattern in (*EPOCH_FIELDS, *DATE_SUFFIXES, *DATE_FIELDS)}
        )
    )
    predicates = [f"endswith({name}, {literal(suffix)})" for suffix in short_suffixes]
    return f"({' OR '.join([*predicates, f'contains({literal(suffix_lookup)}, substr({name}, -3))'])})"


def _starts_like_date(text: str) -> str:
    return f"({text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"


def _rollover_date(text: str) -> str:
    year, month, day = (
        f"int(substr({text}, {span}))" for span in ("1, 4", "6, 2", "9, 2")
    )
    return f"date_add(add_months(make_date({year}, 1, 1), {month} - 1), {day} - 1)"


def lenient_date(text: str) -> str:
    """Parse a string's date prefix, returning null if absent or outside the years 1800 to 9999.

    Out-of-range months and days roll over, so ``2019-02-30`` becomes ``2019-03-02``.
    """
    in_range = f"year({_rollover_date(text)}) BETWEEN {EARLIEST_DATE.year} AND 9999"
    return f"IF({_starts_like_date(text)}, IF({in_range}, {_rollover_date(text)}, NULL), NULL)"


def is_standard_date(text: str) -> str:
    """Check whether a string starts with a date that is guaranteed not to need rollover."""
    return f"({text} RLIKE '^(?:19|20)[0-9]{{2}}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])')"


def strict_date_text(text: str) -> str:
    """Return the date prefix as is if after 1800-01-01, else null; non-date text is unchanged."""
    date_prefix = f"IF({_rollover_date(text)} > {literal(EARLIEST_DATE)}, substr({text}, 1, 10), NULL)"
    return f"IF({_starts_like_date(text)}, {date_prefix}, {text})"


def epoch_to_timestamp(seconds: str) -> str:
    """Convert integer epoch seconds to a timestamp, returning null outside [0, 2^31)."""
    return f"timestamp_seconds(IF({seconds} >= 0 AND {seconds} < {_EPOCH_LIMIT}, {seconds}, NULL))"


def utc_text(timestamp: str) -> str:
    """Format a second-precision timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01'))"


def utc_time(text: str) -> str:
    """Parse a UTC timestamp string produced by ``utc_text``."""
    return f"try_cast(concat({text}, 'Z') AS TIMESTAMP)"


def export_day(timestamp: str) -> str:
    """Convert a timestamp to its export date (UTC+8)."""
    return f"date_from_unix_date(int((unix_seconds({timestamp}) + {EXPORT_OFFSET_SECONDS}) DIV 86400))"


def age_in_days(date_expr: str, as_of: date) -> str:
    """Return the number of days from a cleaned date to ``as_of``; negative for later dates."""
    return f"datediff({literal(as_of)}, try_cast({date_expr} AS DATE))"
